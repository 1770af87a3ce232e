"""PII detection using strict patterns for well-formed values and a learned tagger for the rest.

The tagger covers what patterns cannot validate: national phone numbers, obfuscated addresses and mistyped card
numbers. Train it with :meth:`seriescast.llm.tagger.Tagger.train` on :mod:`seriescast.llm.pii_examples`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from seriescast.llm.automaton import Rule, Scanner
from seriescast.llm.spans import Span, map_spans
from seriescast.llm.tagger import Tagger
from seriescast.llm.texts import Texts


def _extract_digits(match: bytes) -> list[int]:
    return [int(char) for char in match.decode() if char.isdigit()]


def _is_ip_address(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in match.split(b".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: bytes) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


RULES = (
    Rule("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    Rule("ip", r"[0-9]+(\.[0-9]+){3}", check=_is_ip_address),
    Rule("card", r"[0-9]([\x20-]?[0-9]){12,}", check=_is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", check=_is_phone_number),
)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``rule_spans`` and ``learned_spans`` per row, plus the text with both redacted if ``redact``.

    Rule spans are sorted by their order in :data:`RULES`, then by start. Learned spans are sorted by start and include
    every tagger span not fully covered by rule spans, however short, so every tagged character falls within a span.
    The tagger scans each text in full, regardless of length. No shuffle is required.

    A null text is treated as empty and has no spans. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored. Empty input returns no rows.
    """
    scanner = Scanner(RULES)

    def find_spans(texts: Texts) -> list[list[list[Span]]]:
        rule_spans = scanner.scan(texts)
        return [
            rule_spans,
            list(map(_filter_uncovered_spans, tagger.tag(texts), rule_spans)),
        ]

    return map_spans(docs, find_spans, ["rule_spans", "learned_spans"], redact)


def _filter_uncovered_spans(learned: list[Span], by_rule: list[Span]) -> list[Span]:
    if not learned or not by_rule:
        return learned
    covered = np.zeros(learned[-1].end, bool)
    for span in by_rule:
        covered[span.start : span.end] = True
    return [span for span in learned if not covered[span.start : span.end].all()]
