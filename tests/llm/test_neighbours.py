"""Tests for vantage-point tree search against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from seriescast.llm import queries
from seriescast.llm.neighbours import nearest_neighbours, recall
from seriescast.llm.vantage_tree import KnnSearch, VantageTree
from seriescast.schemas import DOUBLE, LONG, schema
from tests.llm.builders import table, with_clashing_columns
from tests.support import values

VECTORS = schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def run_search(vectors: np.ndarray, relaxation: float) -> KnnSearch:
    ids = np.arange(len(vectors))
    return KnnSearch(
        VantageTree(ids, vectors, leaf_size=16),
        ids[:100],
        vectors[:100],
        10,
        relaxation,
    )


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_relaxation_of_one_is_exact_for_any_vector_norm(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(2000, dimensions)) * rng.lognormal(size=(2000, 1))
    expected = brute_force_neighbours(
        dict(enumerate(vectors.tolist())), list(range(100)), 10
    )
    search = run_search(vectors, relaxation=1)
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == [
        row[2:] for row in expected
    ]


def test_pruning_reduces_comparisons_and_relaxation_trades_recall_for_speed():
    vectors = np.random.default_rng(0).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact, relaxed, aggressive = (run_search(vectors, factor) for factor in (1, 2, 50))
    assert (
        len(vectors) / 4
        > exact.n_compared.mean()
        > 1.5 * relaxed.n_compared.mean()
        > 3 * aggressive.n_compared.mean()
    )
    recalls = [
        np.mean([np.isin(a, b) for a, b in zip(exact.ids, search.ids)])
        for search in (relaxed, aggressive)
    ]
    assert recalls[0] > 0.9 > recalls[1]


def test_query_meets_recall_target_with_exact_scores(spark, corpus_dir):
    columns = pq.read_table(f"{corpus_dir}/../sf0.1/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = values(queries.nearest_embeddings(spark, f"{corpus_dir}/../sf0.1"))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    assert len(hits) >= 0.95 * len(expected)


@pytest.mark.parametrize("is_unit", [True, False])
def test_default_relaxation_has_full_recall_in_low_dimensions(spark, is_unit):
    matrix = np.random.default_rng(2).normal(size=(4000, 8))
    vectors = dict(
        enumerate(
            (
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                if is_unit
                else matrix
            ).tolist()
        )
    )
    df = table(spark, VECTORS, vectors.items())
    assert values(
        nearest_neighbours(df, df.filter("vec_id < 50"))
    ) == brute_force_neighbours(vectors, list(range(50)), 20)


def test_search_is_exact_across_shards_and_blocks_and_breaks_ties_by_lowest_id(cluster):
    rng = np.random.default_rng(1)
    vectors = {
        -50 + i: [0.1, 0.7, 0.3] if i % 3 == 0 else rng.normal(0, 0.2, 3).tolist()
        for i in range(300)
    }
    df = with_clashing_columns(
        table(cluster, VECTORS, vectors.items()), "block", "score"
    )
    result = nearest_neighbours(
        df, df, k=5, relaxation=1, shard_rows=70, block_rows=120, leaf_size=4
    )
    assert values(result) == brute_force_neighbours(vectors, list(vectors), 5)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [3.0, 0.0]),
        (3, [-1.0, 1.0]),
        (4, [1.0] * 5000),
    ]
    df = table(
        spark,
        VECTORS,
        [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), *valid_rows],
    )
    assert values(nearest_neighbours(df, df.filter("vec_id != 2"), k=2)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]


def test_recall_is_fraction_of_exact_neighbours_found(spark):
    pair_schema = schema(query_id=LONG, vec_id=LONG)
    assert (
        recall(
            table(spark, pair_schema, [(1, 2), (2, 3)]),
            table(spark, pair_schema, [(1, 2), (1, 3)]),
        )
        == 0.5
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            table(spark, VECTORS, []), table(spark, VECTORS, [(1, [1.0])])
        ).collect()
        == []
    )
