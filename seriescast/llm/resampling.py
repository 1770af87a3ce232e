"""Select documents similar to a target distribution using importance resampling (DSIR).

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The corpus and the target
are each modelled as a bag of hashed n-grams (see :mod:`seriescast.llm.hashed_features`). A document's weight is its
log-likelihood ratio between the target and corpus models. Adding Gumbel noise and taking the top-k scores then samples
without replacement in proportion to the likelihood ratio.

The corpus is scanned three times: to find frequent n-grams, to count features per bucket, and to compute the weights.
Only counts and one narrow row per document are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from seriescast.llm.frames import row_key, unpack_row, pack_row, with_row_index
from seriescast.llm.hashed_features import FeatureHasher, top_ngrams
from seriescast.llm.sieve import split_by_bloom_filter
from seriescast.llm.tasks import map_batches, map_texts, iter_text_slices
from seriescast.llm.terms import Terms
from seriescast.llm.texts import Texts, lengths_to_offsets
from seriescast.operators.joins import lookup_join, union_by_name
from seriescast.schemas import LONG, schema
from seriescast.session import run_concurrently, repartition_if_small
from seriescast.sources.parquet import materialize


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing n-grams of 1 to ``longest_run`` terms into ``n_buckets`` buckets.

    ``head_size`` affects performance only, never the results.
    """

    n_buckets: int = 10_000
    longest_run: int = 3
    head_size: int = 16_384

    def __post_init__(self) -> None:
        if min(self.n_buckets, self.longest_run) < 1 or self.head_size < 0:
            raise ValueError(
                f"features need a bucket and a word, and the head cannot be negative: {self}"
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` terms. The count rounds down."""

    percent: float = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"the percentage must lie between 0 and 100: {self}")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to corpus probability, scaled by 1000."""

    hasher: Broadcast
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: FeatureConfig = FeatureConfig(),
    ) -> ImportanceModel:
        """Fit on all features in the ``text`` column of both inputs. Add-one smoothing allows either to be empty."""
        spark = docs.sparkSession
        head_vocab = build_head_vocabulary(docs, features.head_size)
        hasher = spark.sparkContext.broadcast(
            FeatureHasher(head_vocab, features.n_buckets, features.longest_run)
        )
        totals = run_concurrently(
            spark,
            lambda: count_features_by_bucket(docs, hasher),
            lambda: count_features_by_bucket(target, hasher),
        )
        corpus_counts, target_counts = ((counts + 1).tolist() for counts in totals)
        corpus_size = float(sum(corpus_counts))
        target_size = float(sum(target_counts))
        ratios = (
            n_target * corpus_size / (n_corpus * target_size)
            for n_corpus, n_target in zip(corpus_counts, target_counts)
        )
        return cls(
            hasher, np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_words``, ``n_features`` and ``weight`` (the sum of the features' log ratios)."""
        hasher = self.hasher
        log_ratios = np.append(self.gains, 0)

        def compute_weights(batch: Texts) -> list[np.ndarray]:
            terms = Terms.of(batch)
            buckets = hasher.value.buckets(terms)
            n_words = terms.per_text()
            n_features = sum(
                np.maximum(n_words - offset, 0) for offset in range(len(buckets))
            )
            return [
                n_words,
                n_features,
                np.diff(
                    lengths_to_offsets(log_ratios.take(buckets).sum(axis=0))[
                        terms.offsets
                    ]
                ),
            ]

        return map_texts(
            repartition_if_small(docs),
            compute_weights,
            schema(n_words=LONG, n_features=LONG, weight=LONG),
        )


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) against the ``text`` of ``target`` and rank the sampled ones.

    Returns one row per input row: ``row_key``, ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the
    weight plus Gumbel noise derived from the seed and the id) and ``rank``. Sampled rows are ranked from 1 by
    descending score; all other rows have a null rank. Ties are broken by ascending id, nulls last.

    Null or empty texts have no features and a weight of 0. Texts are never truncated. A null id gets the same noise
    as an empty id. Duplicate rows are counted separately and get consecutive ranks. Other columns are ignored. An
    empty target is treated as uniform over the buckets. Empty ``docs`` produces an empty result.
    """
    weighted_df = ImportanceModel.fit(docs, target, features).weigh(
        docs.select(row_key("text"), "text")
    )
    doc_id = F.col("row_key.doc_id")
    # The serial column only acts as a salt, so that duplicates of one row can be spread across tasks.
    extra_cols = {
        "score": F.col("weight") + _gumbel_noise(doc_id, sampling.seed),
        "serial": F.monotonically_increasing_id(),
    }
    scored_df = materialize(weighted_df.withColumns(extra_cols))

    is_eligible = F.col("n_words") >= sampling.min_words
    sample_size = (
        Fraction(str(sampling.percent)) * scored_df.filter(is_eligible).count() // 100
    )
    sort_keys = (
        F.desc("score"),
        doc_id.asc_nulls_last(),
        F.col("row_key.content"),
        F.col("serial"),
    )
    indexed_df = union_by_name(
        with_row_index(scored_df.filter(is_eligible), *sort_keys),
        scored_df.filter(~is_eligible),
    )
    rank = F.when(F.col("place") < sample_size, F.col("place") + 1)
    return indexed_df.select(
        "row_key",
        doc_id,
        "n_words",
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return the rows sampled by :func:`importance_ranks` with all their columns, adding or overwriting ``rank``.

    Rows with the same id and text are treated as one document, and a single representative row is used for every
    sampled duplicate. Other edge cases are handled as in :func:`importance_ranks`.
    """
    sampled_df = materialize(
        importance_ranks(docs, target, sampling, features)
        .select("row_key", "rank")
        .dropna(subset="rank")
    )
    candidates_df = split_by_bloom_filter(
        docs.select(pack_row(), row_key("text")), sampled_df
    ).suspects
    matched_df = lookup_join(
        candidates_df, sampled_df.select("row_key").distinct(), "row_key", how="inner"
    )
    return unpack_row(
        lookup_join(sampled_df, matched_df.dropDuplicates(["row_key"]), "row_key"),
        rank=F.col("rank"),
    )


def build_head_vocabulary(docs: DataFrame, size: int) -> list[bytes]:
    """Return up to ``size`` frequent unigrams and bigrams by summing the top n-gram counts of each corpus slice."""

    def find_local_top_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            top_ngrams(Terms.of(texts), size) for _, texts in iter_text_slices(batches)
        )

    partial_counts_df = map_batches(
        repartition_if_small(docs.select("text")),
        find_local_top_ngrams,
        schema(run=BinaryType(), n=LONG),
    )
    counts_df = partial_counts_df.groupBy("run").agg(F.sum("n").alias("n"))
    return (
        counts_df.orderBy(F.desc("n"), "run").limit(size).toArrow()["run"].to_pylist()
    )


def count_features_by_bucket(docs: DataFrame, hasher: Broadcast) -> np.ndarray:
    """Count the features of all texts per bucket of the broadcast hasher. Each task pre-aggregates by bucket."""
    n_buckets = hasher.value.n_buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for _, texts in iter_text_slices(batches):
            counts += np.bincount(
                hasher.value.buckets(Terms.of(texts)).ravel(), minlength=len(counts)
            )
        nonempty_buckets = np.flatnonzero(counts[:n_buckets])
        yield [nonempty_buckets, counts[nonempty_buckets]]

    partial_counts_df = map_batches(
        repartition_if_small(docs.select("text")),
        count_partition,
        schema(bucket=LONG, n=LONG),
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return Gumbel noise scaled by 1000.

    Uses a hash instead of an RNG so the noise is reproducible across task retries and in other engines.
    """
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))
