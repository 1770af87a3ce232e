"""Labelled text spans returned by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from seriescast.llm.tasks import map_texts
from seriescast.llm.texts import Texts
from seriescast.schemas import LONG, STRING, schema
from seriescast.session import repartition_if_small

SPANS_TYPE = ArrayType(schema(kind=STRING, start=LONG, end=LONG))


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def map_spans(
    docs: DataFrame,
    find_spans: Callable[[Texts], list[list[list[Span]]]],
    columns: list[str],
    redact: bool,
) -> DataFrame:
    """Return ``doc_id`` and the span ``columns`` from ``find_spans``, plus ``redacted`` text if ``redact`` is set."""

    def process_batch(texts: Texts) -> list[list]:
        span_cols = find_spans(texts)
        if not redact:
            return span_cols
        spans_per_text = (sum(span_lists, []) for span_lists in zip(*span_cols))
        return [
            *span_cols,
            [
                redact_spans(text.decode(errors="replace"), spans)
                for text, spans in zip(texts, spans_per_text)
            ],
        ]

    output_fields = dict.fromkeys(columns, SPANS_TYPE) | (
        {"redacted": STRING} if redact else {}
    )
    return map_texts(
        repartition_if_small(docs.select("doc_id", "text")),
        process_batch,
        schema(**output_fields),
    )


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
