"""Tests for importance resampling against a reference that builds every n-gram. The small texts are synthetic."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriescast.llm import frames, queries
from seriescast.llm.hashed_features import FeatureHasher, top_ngrams
from seriescast.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    build_head_vocabulary,
    importance_ranks,
    resample,
)
from seriescast.llm.terms import Terms
from seriescast.llm.texts import Texts
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    items,
    plain_terms,
    random_text,
    with_clashing_columns,
)
from tests.support import values

RESULT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "of", "été", "w" * 32, "x" * 33, "y" * 300]),
        max_size=9,
    ).map(" ".join),
    max_size=5,
)


def reference_buckets(
    text: str | None, n_buckets: int = 10_000, max_ngram: int = 3
) -> list[int]:
    words = plain_terms(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_ngram + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def brute_force_resample(
    docs: list[tuple], target: list[tuple], percent: int = 5, min_words: int = 20
) -> Counter:
    src_counts, tgt_counts = (
        Counter(bucket for _, text in rows for bucket in reference_buckets(text))
        for rows in (docs, target)
    )
    src_total = src_counts.total() + 10_000
    tgt_total = tgt_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (tgt_counts[b] + 1) * src_total / ((src_counts[b] + 1) * tgt_total)
            )
        )
        for b in src_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in docs:
        buckets = reference_buckets(text)
        weight = sum(map(log_ratios.get, buckets))
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(plain_terms(text)) >= min_words else ineligible).append(
            (doc_id, len(buckets), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    n_sampled = percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= n_sampled else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


def terms(texts: list[str]) -> Terms:
    return Terms.of(Texts.of(pa.array(texts, pa.string())))


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(0, 30), st.integers(1, 4))
def test_buckets_match_reference_for_any_head_vocabulary(
    texts, head_texts, head_size, max_ngram
):
    head_vocabulary = top_ngrams(terms(head_texts), head_size)[0].to_pylist()
    buckets = FeatureHasher(head_vocabulary, 2**31, max_ngram).buckets(terms(texts))
    buckets_per_text = [
        buckets[:, start:end].ravel() for start, end in pairwise(terms(texts).offsets)
    ]
    expected = [reference_buckets(text, 2**31, max_ngram) for text in texts]
    assert [
        text_buckets[text_buckets < 2**31].tolist() for text_buckets in buckets_per_text
    ] == expected


def test_head_vocabulary_contains_most_frequent_short_unigrams_and_within_text_bigrams(
    spark,
):
    rows = enumerate(
        ["Of the", "of, the", "the of the", "the", "rare", f"{'x' * 33} " * 9, None]
    )
    assert build_head_vocabulary(documents(spark, rows), 3) == [
        b"the",
        b"of",
        b"of the",
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus, benchmark_items):
    result = queries.importance_draw(spark, corpus_dir)
    assert result.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert Counter(values(result)) == brute_force_resample(
        list(corpus.items()), benchmark_items
    )


@pytest.mark.parametrize("head_size", [0, 100])
def test_handles_edge_case_rows_ties_and_long_text(cluster, head_size):
    docs = list(
        enumerate(
            [
                *(random_text(seed, 15 + seed) for seed in range(20)),
                *EDGE_CASE_TEXTS,
                random_text(99, 150_000),
            ]
        )
    )
    docs += [docs[9]] * 3 + [
        (9, random_text(50, 30)),
        (None, random_text(8, 40)),
        (None, random_text(8, 40)),
        (-3, random_text(7, 20)),
    ]
    target = [
        (None, random_text(9, 30)),
        (1, random_text(8, 30)),
        (1, random_text(8, 30)),
        (2, None),
    ]
    input_dfs = (
        with_clashing_columns(df, "weight")
        for df in (documents(cluster, docs), items(cluster, target))
    )
    ranks = importance_ranks(
        *input_dfs, SamplingConfig(percent=50), FeatureConfig(head_size=head_size)
    )
    assert Counter(values(ranks, *RESULT_COLUMNS)) == brute_force_resample(
        docs, target, percent=50
    )


def test_resample_selects_held_out_target_domain_documents_and_preserves_columns(spark):
    def make_target_text(seed: int) -> str:
        return random_text(seed, 60, letters=(1, 1))

    rows = [
        (seed, make_target_text(seed) if seed < 10 else random_text(seed, 60))
        for seed in range(109)
    ]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0]]), "rank")
    sampled = resample(
        docs,
        items(spark, [(seed, make_target_text(seed)) for seed in range(200, 220)]),
        SamplingConfig(percent=10),
    )
    assert sampled.columns == docs.columns
    assert values(sampled, "doc_id", "text") == [rows[0], *rows[:10]]
    assert values(sampled, "rank") == [(rank,) for rank in range(1, 12)]


def test_ranking_spreads_skewed_duplicates_across_tasks(cluster, monkeypatch):
    session = cluster.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    materialized, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    docs = session.range(3000).select(
        F.least("id", F.lit(2000)).alias("doc_id"), F.lit("a b").alias("text")
    )
    ranks = importance_ranks(
        docs, items(session, []), SamplingConfig(percent=100, min_words=1)
    )
    assert values(ranks, "rank") == [(rank,) for rank in range(1, 3001)]
    assert max(values(materialized[0].groupBy("_range").count(), "count")) < (500,)


def test_empty_tables(spark):
    docs = [(1, random_text(1, 30))]
    ranks = importance_ranks(
        documents(spark, docs), items(spark, []), SamplingConfig(percent=100)
    )
    assert Counter(values(ranks, *RESULT_COLUMNS)) == brute_force_resample(
        docs, [], percent=100
    )
    assert resample(documents(spark, []), items(spark, docs)).collect() == []
