"""Remove lines that appear on many different sites, such as banners, menus, licence notices and syndicated passages.

Boilerplate is identified by distinct site count: a line repeated within a single site, however often, is treated as
that site's own content. Implemented entirely with DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import (
    hint_hash_join_if_small,
    hot_key_join,
    releasing_shuffles,
    row_key,
    unpack_row,
    pack_row,
)
from seriescast.llm.sieve import split_by_bloom_filter
from seriescast.llm.texts import WORD_PATTERN
from seriescast.operators.joins import lookup_join, union_by_name
from seriescast.session import repartition_if_small
from seriescast.sources.parquet import materialize

MIN_SITES = 10

_WHITE_SPACE = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 6
_MINHASH_WORDS = 3
# Two texts that each have 80% Jaccard similarity to a third are at least 60% similar to each other.
_SHINGLE_WORDS, _NEAR_PERCENT = 5, 60


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    spare_mirrors: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` distinct sites from ``text``, and add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared with leading and trailing whitespace trimmed.

    An article mirrored on many sites would lose all its lines, and its edited copies would shrink to fragments that
    no longer match each other. Set ``spare_mirrors`` when near-duplicate removal follows: if most documents containing
    a line are exact or near duplicates of one document, they retain the line, so deduplication keeps one intact copy.
    The line is still removed from the other documents if they alone span at least ``min_sites`` sites.

    Every row is returned, even if all its lines are removed. Blank lines and null texts are preserved. Null sites are
    not counted, but their documents are still cleaned. Duplicate rows and lines do not increase the site count and
    are all cleaned, as are rows with a null id. Texts are never truncated. Other columns are preserved, except that
    an existing ``n_removed_lines`` is overwritten. Empty input gives empty output.
    """
    lines = hash_lines(docs, site)
    lines = materialize(lines if spare_mirrors else lines.drop("family"))
    matches = hot_key_join(
        lines,
        find_common_lines(lines, min_sites, sketch_bits),
        "line_hash",
        spread_by="row_key",
    )
    if spare_mirrors:
        with releasing_shuffles(docs.sparkSession):
            matches = materialize(matches.select(lines.columns))
            exemptions = materialize(_find_mirror_exemptions(matches, docs, min_sites))
        matches = matches.join(exemptions, ["row_key", "line_hash"], "left_anti")
    removals = materialize(
        matches.groupBy("row_key").agg(F.collect_set("line_no").alias("removed"))
    )

    candidates, unchanged = split_by_bloom_filter(
        docs.select(pack_row(), row_key("text")), removals
    )
    df = union_by_name(
        candidates.join(
            hint_hash_join_if_small(removals, removals.count()), "row_key", "left"
        ),
        unchanged,
    )
    df = df.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return unpack_row(
        df,
        text=F.coalesce(cleaned, "row.text"),
        n_removed_lines=F.zeroifnull(F.array_size("removed")).cast("long"),
    )


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line: ``row_key``, ``site``, ``family``, ``line_no`` and ``line_hash``."""
    texts = repartition_if_small(
        docs.select(row_key("text"), F.col(site).cast("string").alias("site"), "text")
    )
    texts = texts.withColumn("family", _minhash_signature())
    doc_cols = ["row_key", "site", "family"]
    lines = texts.select(
        *doc_cols, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.filter(trimmed_line != "").select(
        *doc_cols, "line_no", F.unhex(F.md5(trimmed_line)).alias("line_hash")
    )


def find_common_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = 12
) -> DataFrame:
    """Return the :func:`hash_lines` hashes seen on at least ``min_sites`` sites, with ``n_sites`` and an ``exact`` flag.

    Each task builds one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line and the aggregation merges
    them, so even the most frequent line costs one small row per task. Lines whose estimate is within the error margin
    of the threshold are then counted exactly; they have about ``min_sites`` sites each, so those groups stay small.
    """
    error_margin = max(
        1.0, min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketch = F.hll_sketch_agg(_non_empty_sketch_key("site"), sketch_bits)
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(F.col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + error_margin

    borderline_lines = hot_key_join(
        lines, candidates.filter(~is_above_margin), "line_hash", spread_by="row_key"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed)
    )


def _find_mirror_exemptions(
    matches: DataFrame, docs: DataFrame, min_sites: int
) -> DataFrame:
    """Return ``row_key`` and ``line_hash`` for matches that are in mirrors or reach the threshold only due to them."""
    doc_lines = matches.drop("line_no").distinct()
    doc_lines = materialize(
        hot_key_join(
            doc_lines, _find_canonical_docs(doc_lines), "line_hash", spread_by="row_key"
        )
    )
    is_exact = F.col("row_key.content").eqNullSafe(F.col("original.content"))
    pairs = _with_near_duplicate_flag(
        materialize(
            doc_lines.filter(~is_exact).select("row_key", "original").distinct()
        ),
        docs,
    )
    flagged = doc_lines.join(pairs, ["row_key", "original"], "left")
    flagged = materialize(
        flagged.select(
            "line_hash",
            "row_key",
            "site",
            (is_exact | F.col("is_near")).alias("is_copy"),
        )
    )

    line_stats = flagged.groupBy("line_hash").agg(
        (2 * F.count_if("is_copy") > F.count("*")).alias("is_mirrored"),
        F.count_distinct(F.when(~F.col("is_copy"), F.col("site"))).alias(
            "n_other_sites"
        ),
    )
    mirrored_lines = hot_key_join(
        flagged, line_stats.filter("is_mirrored"), "line_hash", spread_by="row_key"
    )
    return mirrored_lines.filter(
        F.col("is_copy") | (F.col("n_other_sites") < min_sites)
    ).select("row_key", "line_hash")


def _find_canonical_docs(doc_lines: DataFrame) -> DataFrame:
    """For each line with a majority ``family``, return a row key of that family's most common text as ``original``."""
    text_counts = doc_lines.groupBy("line_hash", "family", "row_key.content")
    text_counts = text_counts.agg(
        F.count("*").alias("n"), F.min("row_key").alias("original")
    )
    most_common = F.max(F.struct("n", "original"))["original"].alias("original")
    family_counts = text_counts.groupBy("line_hash", "family").agg(
        most_common, F.sum("n").alias("n")
    )
    lines = family_counts.groupBy("line_hash").agg(
        most_common, (2 * F.max("n") > F.sum("n")).alias("is_dominated")
    )
    return lines.filter("is_dominated").select("line_hash", "original")


def _with_near_duplicate_flag(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``is_near`` to each (``row_key``, ``original``) pair, based on the Jaccard similarity of the full texts.

    The MinHash ``family`` is not enough: an edit can change it, and a banner's long words can cause false matches.
    """
    keys = materialize(
        pairs.select(
            F.explode(F.array("row_key", "original")).alias("row_key")
        ).distinct()
    )
    texts = split_by_bloom_filter(docs.select(row_key("text"), "text"), keys).suspects
    texts = materialize(
        texts.join(
            hint_hash_join_if_small(keys, keys.count()), "row_key"
        ).dropDuplicates(["row_key"])
    )
    canonical_docs = texts.toDF("original", "text").join(
        pairs.select("original").distinct(), "original"
    )
    canonical_docs = canonical_docs.select(
        "original", _shingle_hashes().alias("theirs")
    )
    joined = lookup_join(
        texts.join(pairs, "row_key"), canonical_docs, "original"
    ).withColumn("own", _shingle_hashes())

    sizes = [F.size(name).cast("long") for name in ("own", "theirs")]
    passes_size_filter = 100 * F.least(*sizes) >= _NEAR_PERCENT * F.greatest(*sizes)
    n_shared = F.size(F.array_intersect("own", "theirs")).cast("long")
    is_near_duplicate = passes_size_filter & (
        (100 + _NEAR_PERCENT) * n_shared >= _NEAR_PERCENT * sum(sizes)
    )
    return joined.select("row_key", "original", is_near_duplicate.alias("is_near"))


def _shingle_hashes() -> Column:
    """Hash the distinct lowercase word shingles of a text. A text shorter than the shingle size is one shingle."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    # Bind the words to a lambda argument so they are extracted once, not once per shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(words), hash_shingles)))


def _minhash_signature() -> Column:
    """Compute a MinHash signature of a text's long words. Near duplicates usually share it; other texts rarely do."""
    long_words = F.regexp_extract_all("text", F.lit(r"(?<!\S)\S{8,}"), 0)
    hashes = F.sort_array(
        F.array_distinct(F.transform(long_words, lambda word: F.xxhash64(word)))
    )
    # Fall back to the hash of the full text when there are too few long words.
    return F.xxhash64(
        F.slice(F.array_append(hashes, F.xxhash64("text")), 1, _MINHASH_WORDS)
    )


def _non_empty_sketch_key(col_name: str) -> Column:
    """Prefix the value so that an empty site name is still counted, since the HLL sketch ignores empty strings."""
    return F.concat(F.lit("/"), col_name)
