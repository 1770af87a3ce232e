"""Quality filtering with adaptive thresholds per language and source.

German words are longer than English ones and a programming forum has more symbols than a newspaper, so a global
cutoff does not work. Instead, a document fails when one of its signals is far outside the quartiles of its own group.
Unlike a percentile cutoff, this rejects nothing from a group that has no outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm import quantile_sketch
from seriescast.llm.frames import (
    hint_hash_join_if_small,
    row_key,
    salted_join,
    unpack_row,
    pack_row,
)
from seriescast.llm.tasks import map_texts, with_computed_columns
from seriescast.llm.texts import Texts, Words, dictionary_encode
from seriescast.schemas import LONG, schema
from seriescast.session import repartition_if_small
from seriescast.sources.parquet import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_COUNTS_SCHEMA = schema(**dict.fromkeys(COUNT_COLUMNS, LONG))
# About 20 MB at this limit, with one threshold entry per group and signal.
_MAX_BROADCAST_THRESHOLDS = 250_000
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two :data:`COUNT_COLUMNS`.

    ``least_spread`` is a floor on the interquartile range, which collapses when, for example, most documents score
    zero. Only a ``two_sided`` signal can fail for being too low.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and for the thresholds, which lie ``reach`` interquartile ranges past the quartiles.

    The smaller median-to-quartile distance is used on both sides. One-sided outliers therefore cannot widen the
    thresholds while they make up less than half of a group, and even a tiny group can have its own thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 4.0
    signals: tuple[Signal, ...] = (
        Signal(
            "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
        ),
        Signal("symbols", "n_symbols", "n_words", least_spread=0.025),
        Signal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
        Signal("repeated_words", "n_repeat_words", "n_words", least_spread=0.1),
        Signal("capitals", "n_capitals", "word_chars", least_spread=0.05),
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``failed_signals`` per input row.

    ``base_failed`` flags documents with too few words or too many words in repeated trigrams. They are always
    rejected and are excluded when computing thresholds. Thresholds are inclusive.

    A null or empty text has no words and therefore fails; long texts are not truncated. A null language or source
    forms its own group. Duplicate rows are each counted and get the same result. Other columns are ignored.
    Empty input returns no rows.
    """
    counts = materialize(compute_quality_counts(docs))
    flagged = _join_and_apply_thresholds(
        counts, _thresholds_by_group(counts, rules), rules
    )
    return flagged.select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def keep_good_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, preserving all input columns regardless of their names.

    To avoid shuffling text in a join, the thresholds are broadcast and the counts are recomputed map-side. If there
    are too many groups to broadcast, this falls back to an anti join on the rejected keys, with the same result.

    Null and empty texts are dropped. Duplicate rows get the same result, and rows with a null or duplicate id are
    each evaluated on their own full text. Empty input returns no rows.
    """
    counts = materialize(compute_quality_counts(docs))
    thresholds = materialize(_thresholds_by_group(counts, rules))
    if thresholds.count() * len(rules.signals) <= _MAX_BROADCAST_THRESHOLDS:
        rows = with_computed_columns(
            repartition_if_small(docs.select(pack_row(), _group_key())),
            F.col("row.text"),
            _compute_batch_counts,
            _COUNTS_SCHEMA,
        )
        return unpack_row(
            _with_quality_flags(
                rows.join(F.broadcast(thresholds), "group", "left"), rules
            ).filter("kept")
        )
    rejected_keys = (
        _join_and_apply_thresholds(counts, thresholds, rules)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    rows = docs.select(pack_row(), _document_key())
    return unpack_row(
        rows.join(
            hint_hash_join_if_small(rejected_keys, counts.count()),
            "row_key",
            "left_anti",
        )
    )


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``group`` (language and source) and the :data:`COUNT_COLUMNS` for each document."""
    return map_texts(
        repartition_if_small(docs.select(_document_key(), _group_key(), "text")),
        _compute_batch_counts,
        _COUNTS_SCHEMA,
    )


def compute_thresholds(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``group`` and ``signal``.

    Makes one pass over the output of :func:`compute_quality_counts`. Each task builds a quantile sketch per group and
    signal, and the aggregation merges them.
    """
    values = counts.select(
        "group", *(signal.value().alias(signal.name) for signal in rules.signals)
    )
    values = values.unpivot(
        "group", [signal.name for signal in rules.signals], "signal", "value"
    )
    sketches = quantile_sketch.build_sketches(values, ["group", "signal"], "value")
    quartiles = quantile_sketch.estimate_quantiles(
        sketches, ["group", "signal"], lower=0.25, median=0.5, upper=0.75
    )

    def get_signal_setting(field: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("signal") == signal.name, getattr(signal, field))
                for signal in rules.signals
            )
        )

    median = F.col("median")
    quartile_distance = F.least(F.col("upper") - median, median - F.col("lower"))
    margin = quartile_distance + rules.reach * F.greatest(
        2 * quartile_distance, get_signal_setting("least_spread")
    )
    low = F.when(get_signal_setting("two_sided"), median - margin).otherwise(0.0)
    return quartiles.select(
        "group", "signal", low.alias("low"), (median + margin).alias("high")
    )


def _document_key() -> Column:
    return row_key("text", "lang", "source")


def _group_key() -> Column:
    return F.struct("lang", "source").alias("group")


def _fails_base_rules(rules: QualityRules) -> Column:
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | too_repetitive


def _thresholds_by_group(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per ``group``, with ``limits`` mapping each signal to its :func:`compute_thresholds` bounds."""
    by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    return (
        compute_thresholds(counts.filter(~_fails_base_rules(rules)), rules)
        .groupBy("group")
        .agg(by_signal.alias("limits"))
    )


def _join_and_apply_thresholds(
    counts: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    return _with_quality_flags(
        salted_join(counts, thresholds, "group", spread_by="row_key", how="left"), rules
    )


def _with_quality_flags(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` and ``kept``. Requires the count columns and ``limits``."""

    def flag_if_out_of_bounds(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(
            ~signal.value().between(bounds["low"], bounds["high"]), signal.name
        )

    failed_signals = F.concat_ws(",", *map(flag_if_out_of_bounds, rules.signals))
    df = df.withColumns(
        {"base_failed": _fails_base_rules(rules), "failed_signals": failed_signals}
    )
    return df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("failed_signals") == "")
    )


def _compute_batch_counts(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    non_blank_lines = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(texts.offsets)
        - texts.count(texts.is_space() | texts.is_continuation()),
        "n_symbols": texts.count(_IS_SYMBOL.take(texts.data)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines]
        ),
        "n_repeat_words": _words_in_repeated_trigrams(words),
        "n_lines": np.array([len(lines) for lines in non_blank_lines]),
        "n_capitals": texts.count((texts.data >= ord("A")) & (texts.data <= ord("Z"))),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def _words_in_repeated_trigrams(words: Words) -> np.ndarray:
    """Count the words in each document that belong to a repeated trigram.

    Trigrams are dictionary-encoded in two steps so that their keys fit in 64 bits without collisions.
    """
    doc_idx = words.owners()
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    bigram_ids, _ = dictionary_encode(
        pa.array(
            (doc_idx[starts] * vocab_size + words.ids[starts]) * vocab_size
            + words.ids[starts + 1]
        )
    )
    trigram_ids, _ = dictionary_encode(
        pa.array(bigram_ids * vocab_size + words.ids[starts + 2])
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(doc_idx), bool)
    for offset in range(3):
        covered[repeated_starts + offset] = True
    return np.bincount(doc_idx[covered], minlength=len(words.offsets) - 1)
