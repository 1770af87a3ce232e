"""Detect and remove benchmark contamination in training documents, using only built-in DataFrame functions.

The benchmark is split into *windows*, or n-grams of terms (see :mod:`seriescast.llm.terms`), and their hashes are
broadcast so that documents can be scanned without a shuffle. Only windows with a matching hash become candidates.
These are then compared with the benchmark term by term, so hash collisions never cause false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import (
    split_into_broadcast_blocks,
    row_key,
    unpack_row,
    pack_row,
)
from seriescast.llm.sieve import split_by_bloom_filter
from seriescast.llm.terms import TERM_PATTERN, extract_terms
from seriescast.operators.joins import lookup_join, union_by_name
from seriescast.session import repartition_if_small
from seriescast.sources.parquet import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Window size in terms and the maximum number of hashes to broadcast per scan.

    A benchmark with more distinct windows than the limit is split into blocks, with one document scan per block.
    """

    window_words: int = 10
    hashes_per_scan: int = 8_000_000

    def __post_init__(self) -> None:
        if min(self.window_words, self.hashes_per_scan) < 1:
            raise ValueError(f"a window needs a word and a scan a hash: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find n-gram overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window),
    ``spans`` (runs of those words, as zero-based word offsets with exclusive ends) and the sorted ``item_ids`` of the
    matched items. An item shorter than the window size forms a single window.

    Null and empty texts have no words and never match. Texts are scanned in full, whatever their length. Rows with
    null or duplicate document ids are preserved. Items that share an id count as one, and an item with a null id still
    matches but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark matches nothing, and empty
    ``docs`` returns no rows.
    """
    windows = materialize(benchmark_windows(benchmark, matching.window_words))
    candidates = _find_candidate_matches(docs, windows, matching)
    df = lookup_join(
        candidates.filter("opens_row").select("row_key", "n_words"),
        _verify_matches(candidates, windows),
        "row_key",
    )
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    ]
    return df.select(
        "row_key.doc_id", "n_words", F.zeroifnull("n_hit").alias("n_hit"), *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    tolerated_percent: float = 0,
) -> DataFrame:
    """Keep rows in which at most ``tolerated_percent`` of the words are contaminated, with all columns unchanged.

    Rows without words are kept, and duplicate rows get the same result. See :func:`find_contamination` for other
    edge cases.
    """
    df = _with_contamination(docs, benchmark, matching)
    exceeds_threshold = 100 * F.col("n_hit") > tolerated_percent * F.col("n_scanned")
    return unpack_row(df.filter(F.col("n_hit").isNull() | ~exceeds_threshold))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove each contaminated span from ``text``, from its first word to its last, and add ``n_removed_words``.

    All rows are kept. The remaining text retains its case and punctuation, and null text stays null. Words that become
    adjacent after a removal are not rescanned. Other columns are preserved, except that an existing
    ``n_removed_words`` is replaced. Duplicate rows get the same result. See :func:`find_contamination` for other
    edge cases.
    """
    text = F.col("row.text")
    flagged_text = F.when(F.col("spans").isNotNull(), text)
    df = _with_contamination(docs, benchmark, matching).withColumns(
        {
            "words": F.regexp_extract_all(flagged_text, F.lit(TERM_PATTERN), 0),
            "gaps": F.split(flagged_text, TERM_PATTERN),
        }
    )

    def rebuild_segment(start: Column, end: Column) -> Column:
        separators = F.slice("gaps", start + 1, end - start + 1)
        words = F.slice("words", start + 1, end - start)
        return F.array_join(
            F.zip_with(
                separators,
                words,
                lambda separator, word: F.concat_ws("", separator, word),
            ),
            "",
        )

    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.size("words"))
    cleaned_text = F.when(
        F.col("gaps").isNotNull(),
        F.array_join(F.zip_with(starts, ends, rebuild_segment), ""),
    )
    return unpack_row(
        df, text=F.coalesce(cleaned_text, text), n_removed_words=F.zeroifnull("n_hit")
    )


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return each distinct ``window`` (space-separated terms) with its ``length``, ``hash`` and source ``item_ids``."""
    items = benchmark.select("item_id", extract_terms(F.col("text")).alias("words"))
    starts = _explode_start_positions(items).filter(
        F.col("start") <= F.greatest(F.size("words") - window_words, F.lit(0))
    )
    words = _window_words(window_words)
    return starts.groupBy(
        F.concat_ws(" ", *words).alias("window"),
        F.least(F.size("words"), F.lit(window_words)).alias("length"),
        _hash(words).alias("hash"),
    ).agg(F.collect_set("item_id").alias("item_ids"))


def _hash(words: list[Column]) -> Column:
    """Hash the words. Nulls are skipped, so a short item hashes the same as a document window of the same words."""
    return F.xxhash64(*words)


def _explode_start_positions(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``start`` offset. A text without words yields one row with a null offset."""
    return df.select("*", F.posexplode_outer("words").alias("start", "word")).drop(
        "word"
    )


def _window_words(length: int) -> list[Column]:
    return [F.get("words", F.col("start") + offset) for offset in range(length)]


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return document windows whose hash is in the benchmark, and one row per document flagged ``opens_row``."""
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    ) or [matching.window_words]
    hashes = F.array(
        *(
            F.struct(F.lit(n).alias("length"), _hash(_window_words(n)).alias("hash"))
            for n in lengths
        )
    )
    texts = repartition_if_small(docs.select("doc_id", "text"))
    doc_windows = _explode_start_positions(
        texts.select(row_key("text"), extract_terms(F.col("text")).alias("words"))
    )
    doc_windows = doc_windows.select("*", F.inline_outer(hashes))
    is_first = (F.zeroifnull("start") == 0) & (F.col("length") == lengths[0])
    is_candidate = F.col("is_known") & (
        F.col("start") + F.col("length") <= F.size("words")
    )

    def probe_hashes(benchmark_hashes: DataFrame, is_doc_marker: Column) -> DataFrame:
        joined = doc_windows.join(
            F.broadcast(benchmark_hashes.withColumn("is_known", F.lit(True))),
            "hash",
            "left",
        )
        return joined.filter(is_doc_marker | is_candidate).select(
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            is_doc_marker.alias("opens_row"),
            "start",
            F.when(
                is_candidate,
                F.array_join(F.slice("words", F.col("start") + 1, "length"), " "),
            ).alias("window"),
        )

    blocks = split_into_broadcast_blocks(
        windows.select("hash").distinct(), "hash", F.lit(1), matching.hashes_per_scan
    )
    return union_by_name(
        *(
            materialize(probe_hashes(block, is_first & F.lit(not i)))
            for i, block in enumerate(blocks)
        )
    )


def _verify_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify candidates by exact match and return one row per contaminated ``row_key``.

    A window repeated within a document is looked up only once.
    """
    grouped = candidates.filter(F.col("window").isNotNull()).groupBy(
        "row_key", "n_words", "window"
    )
    matches = lookup_join(
        grouped.agg(F.collect_set("start").alias("starts")),
        windows,
        "window",
        how="inner",
    )
    matched_offsets = F.flatten(
        F.transform(
            "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
        )
    )
    doc_matches = matches.groupBy("row_key", F.col("n_words").alias("n_scanned")).agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_list(matched_offsets)))
        ).alias("hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    run_starts = F.filter(
        "hit", lambda offset, i: ~F.get("hit", i - 1).eqNullSafe(offset - 1)
    )
    run_ends = F.filter(
        "hit", lambda offset, i: ~F.get("hit", i + 1).eqNullSafe(offset + 1)
    )
    spans = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = F.size("hit").cast("long")
    return doc_matches.select(
        "row_key", "n_scanned", n_hit.alias("n_hit"), spans.alias("spans"), "item_ids"
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join matches to their documents. Documents ruled out by a Bloom filter skip the join and its shuffle."""
    windows = materialize(benchmark_windows(benchmark, matching.window_words))
    matches = materialize(
        _verify_matches(_find_candidate_matches(docs, windows, matching), windows).drop(
            "item_ids"
        )
    )
    candidate_docs, clean_docs = split_by_bloom_filter(
        docs.select(pack_row(), row_key("text")), matches
    )
    return union_by_name(lookup_join(candidate_docs, matches, "row_key"), clean_docs)
