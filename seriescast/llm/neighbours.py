"""Nearest neighbour search by inner product, using one vantage-point tree per shard of the vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.tasks import map_batches, iter_consecutive_groups
from seriescast.llm.vantage_tree import KnnSearch, VantageTree
from seriescast.schemas import DOUBLE, LONG, schema
from seriescast.session import get_task_count

_NEIGHBOUR_SCHEMA = schema(query_id=LONG, vec_id=LONG, score=DOUBLE)
_SHARD_KEYS = ("dimensions", "shard")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding vectors with the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    the inner product in double precision. Ties go to the smaller id. A ``relaxation`` of 1 gives an exact search;
    larger values prune more and may miss neighbours. Check :func:`recall` before raising it: if the vectors have low
    intrinsic dimensionality and varying norms, even 2 can miss a quarter of the neighbours.

    Vectors are hash-partitioned by id into shards of about ``shard_rows``, so duplicate embeddings cause no skew. Each
    shard's tree is built once and searched by all queries in blocks of ``block_rows``, so a task holds one shard and
    one block in memory.

    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite element, are dropped. Vectors
    of different lengths are never compared. Rows that share an id are deduplicated, keeping the best score. A query
    with fewer than ``k`` candidates returns all of them. Other columns are ignored. Empty input returns an empty result.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = iter_consecutive_groups(
            batches, [*_SHARD_KEYS, "is_query"], block_rows
        )
        for _, shard_chunks in groupby(
            chunks, lambda chunk: [chunk[key][0] for key in _SHARD_KEYS]
        ):
            tree = None
            for is_query, blocks in groupby(
                shard_chunks, lambda chunk: chunk["is_query"][0].as_py()
            ):
                if not is_query:
                    tree = VantageTree(
                        *_to_ids_and_matrix(pa.concat_tables(blocks)), leaf_size
                    )
                elif tree is not None:
                    yield from (
                        _search_tree(tree, block, k, relaxation) for block in blocks
                    )

    def assign_shards(df: DataFrame, shard: Column, is_query: bool) -> DataFrame:
        shard_columns = {
            "dimensions": F.size("embedding"),
            "shard": shard,
            "is_query": F.lit(is_query),
        }
        return df.distinct().withColumns(shard_columns)

    combined = assign_shards(vectors, _hash_bucket(n_shards), False).union(
        assign_shards(queries, _explode_buckets(n_shards), True)
    )
    partitioned = combined.repartition(
        get_task_count(vectors), *_SHARD_KEYS
    ).sortWithinPartitions(*_SHARD_KEYS, "is_query", "vec_id")
    candidates = map_batches(
        partitioned, search_partition, _NEIGHBOUR_SCHEMA
    ).repartition("query_id")
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _search_tree(
    tree: VantageTree, block: pa.Table, k: int, relaxation: float
) -> Sequence:
    query_ids, query_vectors = _to_ids_and_matrix(block)
    # Over-fetch so that an id with several vectors cannot push other ids out of the top k.
    n_candidates = k + int(np.sort(np.unique_counts(tree.ids).counts - 1)[-k:].sum())
    neighbours = KnnSearch(tree, query_ids, query_vectors, n_candidates, relaxation)
    is_filled = neighbours.scores > -np.inf
    return [
        query_ids[is_filled.nonzero()[0]],
        neighbours.ids[is_filled],
        neighbours.scores[is_filled],
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        df.select(F.col("vec_id").cast("long"), "embedding")
        .toDF("vec_id", "embedding")
        .filter(is_valid)
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
