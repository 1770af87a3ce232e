"""Detect passwords, keys and tokens using rules compiled into a single automaton."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from seriescast.llm.automaton import Rule, Scanner
from seriescast.llm.spans import Span, map_spans
from seriescast.llm.texts import Texts


def _assigns_long_value(match: bytes) -> bool:
    value = re.split(rb"[:=]", match, maxsplit=1)[1].lstrip(b" \"'")
    return len(value) >= 12


# Generic patterns: a long value assigned to a credential-like name, a cloud access key id, and a long hex string.
CORE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        check=_assigns_long_value,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Well-known formats: PEM private keys, JSON web tokens, passwords in URLs, bearer headers and prefixed service tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$&*=~-]+@"),
    Rule("bearer", r"Bearer [\w.~+/=-]+", min_length=32),
    Rule("service_token", r"(gh[pousr]_|xox[abprs]-|sk_live_)[\w-]+", min_length=24),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = CORE_RULES + FORMAT_RULES,
    redact: bool = False,
) -> DataFrame:
    """Scan for secrets and return ``doc_id`` and ``spans``, plus the ``redacted`` text if ``redact`` is set.

    Matches of the same rule never overlap, but matches of different rules may. Spans are sorted by start offset, with
    ties broken by rule order. The automaton is compiled once and serialized with the task closure.

    Null texts are treated as empty and have no spans. Texts are never truncated. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    scanner = Scanner(rules)

    def find_spans(texts: Texts) -> list[list[list[Span]]]:
        return [
            [
                sorted(spans, key=lambda span: span.start)
                for spans in scanner.scan(texts)
            ]
        ]

    return map_spans(docs, find_spans, ["spans"], redact)
