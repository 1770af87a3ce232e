"""BM25 lexical search over an index of bit-sliced Bloom signatures.

The index is a Parquet table with one row per block of documents (see :mod:`seriescast.llm.signatures`), written
without a shuffle. A search broadcasts a size-limited batch of queries. Each task computes an upper bound on every
document's score from weighted sums of bit slices, then computes exact scores only for documents that could enter its
local top-k. The result is identical to exhaustive scoring, and only each task's top-k results are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from seriescast.llm.frames import split_into_broadcast_blocks
from seriescast.llm.signatures import TIERS, IndexBlock, term_hashes
from seriescast.llm.tasks import map_batches, iter_text_slices
from seriescast.llm.terms import Terms, extract_terms
from seriescast.operators.joins import union_by_name
from seriescast.schemas import INT, LONG, schema
from seriescast.session import repartition_if_small
from seriescast.sources.parquet import materialize

_BINARY = BinaryType()
_PACKED_COLUMNS = ("term_ids", "counts", "slices")
_STATISTICS_SCHEMA = schema(
    n_docs=LONG, n_terms=LONG, vocabulary=ArrayType(_BINARY), holders=ArrayType(INT)
)
_BLOCK_SCHEMA = schema(
    _STATISTICS_SCHEMA,
    doc_ids=ArrayType(LONG),
    n_distinct=ArrayType(INT),
    **dict.fromkeys(_PACKED_COLUMNS, _BINARY),
)

# Readers load a whole row group and each block is about 1 MB, so keep row groups small and check the size on every row.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
# Texts up to this size share one size bucket. Above it, text sizes within a block differ by less than a factor of two.
_SMALL_TEXT_BYTES = 512
# Query terms processed per chunk. Bounds memory usage and keeps sums of weights exact in float32.
_TERMS_PER_STEP = 256
# Estimated task memory per query term (excluding the term's own bytes) and per buffered result.
_BYTES_PER_TERM, _BYTES_PER_RESULT = 32, 128


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. Defaults to k1 = 0.8 and b = 0.9."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 cannot be negative and b lies between 0 and 100 percent: {self}"
            )

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return the IDF of a term that occurs in ``doc_freq`` documents, scaled by 1000. Never negative."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length-normalized k1, scaled by 1000: the frequency at which a term contributes half its IDF."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(relative_lengths))

    def share(self, term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 10**6. Non-decreasing in ``term_freqs``."""
        return 10**9 * term_freqs // np.maximum(1000 * term_freqs + damping, 1)


def build_index(docs: DataFrame, path: str) -> SearchIndex:
    """Build an index from the ``doc_id`` and ``text`` columns and write it to the new directory ``path``.

    Null and empty texts have no terms, so they never match and are excluded from corpus statistics. Texts are never
    truncated. Each row is a separate document, even if its id is null or duplicated. Other columns are ignored. Empty
    input produces an index that returns no results.
    """
    texts_df = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    map_batches(texts_df, _index_batches, _BLOCK_SCHEMA).write.options(
        **_ROW_GROUP_OPTIONS
    ).parquet(path)
    return SearchIndex.open(docs.sparkSession, path)


@dataclass(frozen=True)
class SearchIndex:
    """An index written by :func:`build_index`, reusable across searches and BM25 settings."""

    blocks: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> SearchIndex:
        """Open one or more indexes as a single corpus.

        Statistics are aggregated at query time, so new documents only need an additional index, not a rebuild.
        """
        return cls(spark.read.schema(_BLOCK_SCHEMA).parquet(*paths))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        block_bytes: int = 32 * 2**20,
    ) -> DataFrame:
        """Find the top ``k`` documents with a positive score for each query (``item_id``, ``text``).

        Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Query terms are deduplicated. Ties are
        broken by ascending ``doc_id``, nulls last. Queries are broadcast in batches that exceed ``block_bytes`` by at
        most one query, and the index is scanned once per batch.

        Rows with the same ``item_id``, including null, are merged into one query. A query with no terms returns no
        rows, and queries are never truncated. Other columns are ignored. Empty input produces an empty result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms_df = queries.select(
            "item_id", F.explode(extract_terms(F.col("text"))).alias("term")
        )
        query_terms_df = materialize(
            terms_df.groupBy("item_id").agg(
                F.collect_set(F.col("term").cast("binary")).alias("terms")
            )
        )
        result_bytes = F.lit(k * _BYTES_PER_RESULT).cast("long")
        query_bytes = F.aggregate(
            "terms",
            result_bytes,
            lambda acc, term: acc + F.length(term) + _BYTES_PER_TERM,
        )
        corpus_stats = self.blocks.agg(
            *(F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms"))
        ).first()
        query_batches = split_into_broadcast_blocks(
            query_terms_df, "item_id", query_bytes, block_bytes
        )
        return union_by_name(
            *(
                self._answer(batch, _RankingParams(k, bm25, *corpus_stats))
                for batch in query_batches
            )
        )

    def _answer(self, queries_df: DataFrame, params: _RankingParams) -> DataFrame:
        doc_freqs = self._holders(queries_df.select(F.explode("terms").alias("term")))
        queries_bc = queries_df.sparkSession.sparkContext.broadcast(
            _QueryBatch.of(queries_df.toArrow(), doc_freqs, params)
        )

        def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            yield _search_partition(batches, queries_bc.value, params)

        result_schema = schema(
            queries_df.select("item_id").schema, doc_id=LONG, score=LONG
        )
        local_top_k_df = map_batches(
            self.blocks.drop("holders"), search_batches, result_schema
        )
        window = Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked_df = local_top_k_df.select(
            "item_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
        )
        top_k_df = materialize(ranked_df.filter(F.col("rank") <= params.k))
        queries_bc.unpersist()
        return top_k_df

    def _holders(self, terms_df: DataFrame) -> dict[bytes, int]:
        """Return the corpus-wide document frequency of each term in a query batch."""
        block_freqs_df = self.blocks.select(
            F.inline(F.arrays_zip("vocabulary", "holders")).alias("term", "holders")
        )
        doc_freqs = (
            block_freqs_df.join(F.broadcast(terms_df), "term", "left_semi")
            .groupBy("term")
            .sum("holders")
            .toArrow()
        )
        return dict(zip(*(column.to_pylist() for column in doc_freqs.columns)))


@dataclass(frozen=True)
class _RankingParams:
    """Search settings and the corpus statistics needed for scoring."""

    k: int
    bm25: Bm25
    n_docs: int
    n_terms: int


@dataclass(frozen=True)
class _QueryBatch:
    """A batch of queries stored as flat arrays. Query ``i`` consists of ``terms[offsets[i] : offsets[i + 1]]``."""

    item_ids: pa.Array
    offsets: list[int]
    terms: pa.Array
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, queries: pa.Table, doc_freqs: dict[bytes, int], params: _RankingParams
    ) -> _QueryBatch:
        term_lists = queries["terms"].combine_chunks()
        weights = [
            params.bm25.weight(doc_freqs.get(term, 0), params.n_docs)
            for term in term_lists.values.to_pylist()
        ]
        item_ids = queries["item_id"].combine_chunks()
        offsets = term_lists.offsets.to_pylist()
        return cls(
            item_ids,
            offsets,
            term_lists.values,
            term_hashes(term_lists.values),
            np.array(weights, np.int64),
        )


class _TopKCollector:
    """Tracks a task's top-k documents for one query. ``bar`` is the minimum score a new candidate must reach."""

    def __init__(self, k: int):
        self.k, self.bar = k, 1
        self.entries: list[tuple[int, int | None]] = []

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        meets_threshold = scores >= self.bar
        entries = [
            *self.entries,
            *zip(scores[meets_threshold].tolist(), doc_ids[meets_threshold]),
        ]
        self.entries = sorted(
            entries, key=lambda entry: (-entry[0], entry[1] is None, entry[1])
        )[: self.k]
        if len(self.entries) == self.k:
            self.bar = self.entries[-1][0]


class _BlockScorer:
    """Computes score upper bounds and exact scores for the documents in one index block."""

    def __init__(
        self, block: IndexBlock, doc_ids: list[int | None], params: _RankingParams
    ):
        self._block = block
        self._doc_ids = np.array(doc_ids, object)
        self._bm25 = params.bm25
        self._damping = params.bm25.damping(
            block.lengths, params.n_docs, params.n_terms
        )
        max_term_freqs = np.stack(
            [
                *(np.minimum(block.lengths, min_freq - 1) for min_freq in TIERS[1:]),
                block.lengths,
            ]
        )
        self._gain_of_tier = np.diff(
            params.bm25.share(max_term_freqs, self._damping), axis=0, prepend=0
        )

    def search(
        self,
        hashes: np.ndarray,
        ids: np.ndarray,
        weights: np.ndarray,
        collector: _TopKCollector,
    ) -> None:
        """Score the top-k candidates, highest upper bound first, to raise the pruning threshold early."""
        bounds = self.upper_bounds(hashes, weights)
        candidates = np.flatnonzero(bounds >= collector.bar)
        candidates = candidates[np.argsort(-bounds[candidates])]
        batch_size = collector.k
        while len(candidates):
            doc_indices = candidates[:batch_size]
            candidates = candidates[batch_size:]
            collector.offer(
                self.exact_scores(doc_indices, ids[ids >= 0], weights[ids >= 0]),
                self._doc_ids[doc_indices],
            )
            candidates = candidates[bounds[candidates] >= collector.bar]
            batch_size = 4 * batch_size

    def upper_bounds(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Bound each document's score by giving every term the maximum frequency of its highest matching tier."""
        bounds = np.zeros(len(self._doc_ids), np.int64)
        for chunk in _iter_term_chunks(len(hashes)):
            weight_sums = weights[chunk].astype(np.float32) @ self._block.may_reach(
                hashes[chunk]
            ).astype(np.float32)
            bounds += (weight_sums.astype(np.int64) * self._gain_of_tier).sum(axis=0)
        return bounds

    def exact_scores(
        self, doc_indices: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(doc_indices), np.int64)
        damping = self._damping[doc_indices, None]
        for chunk in _iter_term_chunks(len(ids)):
            scores += (
                self._bm25.share(
                    self._block.occurrences(doc_indices, ids[chunk]), damping
                )
                @ weights[chunk]
            )
        return scores


def _iter_term_chunks(n_terms: int) -> Iterator[slice]:
    return (
        slice(start, start + _TERMS_PER_STEP)
        for start in range(0, n_terms, _TERMS_PER_STEP)
    )


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for other_cols, texts in iter_text_slices(_bucket_by_text_size(batches)):
        if terms := Terms.of(texts):
            block = IndexBlock.of(terms)
            n_distinct, *packed = block.stored()
            array_cols = (
                block.vocabulary,
                block.holders(),
                other_cols["doc_id"],
                n_distinct,
            )
            yield [
                [np.count_nonzero(block.lengths)],
                [len(terms)],
                *(
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in array_cols
                ),
                *([buffer] for buffer in packed),
            ]


def _bucket_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into size buckets, because the longest text in a block sets the width of all its signatures.

    The bucket with the most rows comes first, since pruning improves as a search sees more documents.
    """
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        buckets = np.ceil(np.log2(np.maximum(n_bytes, _SMALL_TEXT_BYTES)))
        yield from (
            batch.filter(buckets == bucket)
            for bucket, _ in Counter(buckets.tolist()).most_common()
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch], queries: _QueryBatch, params: _RankingParams
) -> Sequence:
    """Return the ``item_id``, ``doc_id`` and ``score`` columns for each query's top-k documents in this partition."""
    collectors = [_TopKCollector(params.k) for _ in queries.item_ids]
    for row in (row for batch in batches for row in batch.to_struct_array()):
        packed = (row[name].as_buffer() for name in _PACKED_COLUMNS)
        block = IndexBlock.from_stored(
            row["vocabulary"].values, row["n_distinct"].values.to_numpy(), *packed
        )
        scorer = _BlockScorer(block, row["doc_ids"].as_py(), params)
        term_ids = pc.index_in(queries.terms, block.vocabulary).fill_null(-1).to_numpy()
        for collector, (start, end) in zip(collectors, pairwise(queries.offsets)):
            scorer.search(
                queries.hashes[start:end],
                term_ids[start:end],
                queries.weights[start:end],
                collector,
            )
    hits = [
        (query_index, *entry)
        for query_index, collector in enumerate(collectors)
        for entry in collector.entries
    ]
    query_indices, scores, doc_ids = (
        pa.array([row[field] for row in hits], pa.int64()) for field in range(3)
    )
    return [queries.item_ids.take(query_indices), doc_ids, scores]
