"""Tests that the Bloom filter lets unaffected rows skip the shuffle without changing any result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriescast.llm import boilerplate, decontamination, jaccard, resampling, sieve
from seriescast.llm.frames import row_key
from tests.llm.builders import EDGE_CASE_TEXTS, documents, items, random_text
from tests.support import get_executed_plan, values

PASSAGE = random_text(-1, 12)

OPERATORS = {
    "boilerplate": lambda docs, benchmark: boilerplate.remove_boilerplate(
        docs, min_sites=3
    ),
    "near_duplicates": lambda docs, benchmark: jaccard.keep_one_per_group(docs),
    "decontamination": decontamination.remove_contaminated_spans,
    "resampling": lambda docs, benchmark: resampling.resample(
        docs, benchmark, resampling.SamplingConfig(percent=20)
    ),
}


def make_keyed_df(spark, n_rows: int):
    return (
        spark.range(n_rows)
        .selectExpr("id AS doc_id", "string(id) AS text")
        .select("doc_id", row_key("text"))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cluster):
    df = make_keyed_df(cluster, 30_000)
    candidates, unmatched = (
        set(values(split_df, "doc_id"))
        for split_df in sieve.split_by_bloom_filter(df, df.filter("doc_id % 3 = 0"))
    )
    assert candidates.isdisjoint(unmatched) and len(candidates | unmatched) == 30_000
    assert all(doc_id % 3 for (doc_id,) in unmatched) and len(unmatched) > 0.98 * 20_000


def test_split_preserves_partitioning(cluster):
    df = make_keyed_df(cluster, 1000).withColumn("origin", F.spark_partition_id())
    for split_df in sieve.split_by_bloom_filter(df, make_keyed_df(cluster, 100)):
        assert split_df.columns == df.columns and "Python" not in get_executed_plan(
            split_df
        )
        assert all(
            row.origin == row.now
            for row in split_df.withColumn("now", F.spark_partition_id()).collect()
        )


@pytest.mark.parametrize(
    "n_decisions, n_untouched",
    [(0, range(1000, 1001)), (200, range(400, 801)), (241, range(1))],
)
def test_saturated_filter_prunes_fewer_rows_and_is_skipped_over_capacity(
    cluster, monkeypatch, n_decisions, n_untouched
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", 10)
    candidates, unmatched = sieve.split_by_bloom_filter(
        make_keyed_df(cluster, 1000), make_keyed_df(cluster, n_decisions)
    )
    assert (
        unmatched.count() in n_untouched
        and candidates.filter(F.col("doc_id") < n_decisions).count() == n_decisions
    )


def test_matches_null_and_duplicate_keys(cluster):
    docs = documents(
        cluster, [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    )
    df = docs.select("*", row_key("text"))
    candidates, unmatched = sieve.split_by_bloom_filter(df, df)
    assert (values(candidates), values(unmatched)) == (values(df), [])
    assert [
        split_df.count() for split_df in sieve.split_by_bloom_filter(df.limit(0), df)
    ] == [0, 0]


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_same_rows_without_bloom_filter(cluster, monkeypatch, name):
    texts = [
        random_text(seed, 40) + f"\n{PASSAGE}" * (seed % 5 == 0)
        for seed in range(2, 40)
    ]
    texts += [texts[0], f"{texts[1]} more", *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, "en", f"site{doc_id % 4}") for doc_id, text in enumerate(texts)
    ]
    docs = documents(cluster, [*rows, rows[2], rows[3], (None, texts[3])])
    benchmark = items(cluster, [(1, PASSAGE)])

    result_with_filter = values(OPERATORS[name](docs, benchmark))
    monkeypatch.setattr(sieve, "_MOST_KEYS_PER_WORD", 0)
    assert result_with_filter and result_with_filter == values(
        OPERATORS[name](docs, benchmark)
    )
    assert [row[:4] for row in result_with_filter] != values(docs)
