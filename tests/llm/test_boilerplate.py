"""Test cross-site boilerplate removal against reference SQL, at the threshold, and on edge cases."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import duckdb
import pytest
from pyspark.sql import functions as F

from seriescast.llm import queries
from seriescast.llm.boilerplate import hash_lines, remove_boilerplate, find_common_lines
from tests.llm.builders import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

# Synthetic test data.
BANNER = "Subscribe to our newsletter for exclusive discounts"


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.TEXTS_WITHOUT_BOILERPLATE_SQL
        ).to_arrow_table()
    assert sum(expected["n_removed_lines"].to_pylist()) > 100
    assert_same_rows(queries.texts_without_boilerplate(spark, corpus_dir), expected)


def test_query_matches_python_reference(spark, corpus_dir):
    rows = values(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "source", "text"
    )
    line_site_pairs = {
        (line.strip(" \t\x0b\x0c\r"), source)
        for _, source, text in rows
        for line in text.split("\n")
    }
    n_sites = Counter(line for line, _ in line_site_pairs if line)
    expected_lines = [
        [line for line in text.split("\n") if n_sites[line.strip(" \t\x0b\x0c\r")] < 10]
        for *_, text in rows
    ]
    cleaned_rows = values(
        queries.texts_without_boilerplate(spark, corpus_dir), "doc_id", "text"
    )
    assert [text for _, text in cleaned_rows] == list(map("\n".join, expected_lines))


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    cross_site_rows = [
        (site, f"own {site}\n banner\r\n\nbanner", "en", name)
        for site, name in enumerate(["a", "b", ""])
    ]
    repeated_rows = [
        (10 + i, "house style\nhouse style", "en", source)
        for i, source in enumerate(["a", "b", None] * 5)
    ]
    cleaned_df = remove_boilerplate(
        documents(
            spark, [*cross_site_rows, *repeated_rows, (99, "banner", "en", None)]
        ),
        min_sites=3,
    )
    assert values(cleaned_df, "doc_id", "text", "n_removed_lines") == [
        *((site, f"own {site}\n", 2) for site in range(3)),
        *((doc_id, text, 0) for doc_id, text, *_ in repeated_rows),
        (99, "", 1),
    ]


def test_low_precision_sketch_falls_back_to_exact_count_near_threshold(spark):
    site_counts = [5, *range(290, 311), 2000]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            "en",
            f"site {site}",
        )
        for site in range(2000)
    ]
    lines_df = hash_lines(documents(spark, rows))
    estimates_df = lines_df.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 7)), F.count("*")
    )
    assert any(
        (estimate >= 300) != (exact >= 300)
        for _, estimate, exact in estimates_df.collect()
    )

    *exact_rows, estimated_row = values(
        find_common_lines(lines_df, min_sites=300, sketch_bits=7), "n_sites", "exact"
    )
    assert exact_rows == [(n, True) for n in range(300, 311)]
    assert estimated_row[0] > 1000 and not estimated_row[1]


def test_spare_mirrors_preserves_exact_and_near_duplicate_articles(spark):
    article = "\n".join(random_text(line, 40, letters=(3, 10)) for line in range(5))
    texts = (
        [article] * 3
        + [f"{article} edit{i}" for i in range(3)]
        + [random_text(seed, 30) for seed in range(10, 20)]
    )
    docs = documents(
        spark,
        [
            (doc_id, f"{text}\nsubscribe", "en", str(doc_id))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert values(
        remove_boilerplate(docs, 3, spare_mirrors=True), "doc_id", "text"
    ) == list(enumerate(texts))
    assert values(remove_boilerplate(docs, 3), "doc_id", "text")[0] == (0, "")


def remove_boilerplate_sparing_mirrors(
    spark, texts: list[str], sites: str
) -> list[str]:
    docs = documents(spark, zip(range(len(texts)), texts, cycle(["en"]), cycle(sites)))
    return [
        text
        for _, text in values(
            remove_boilerplate(docs, 3, spare_mirrors=True), "doc_id", "text"
        )
    ]


@pytest.mark.parametrize("other_sites, is_removed", [("abc", True), ("abb", False)])
def test_removes_banner_from_non_mirrors_only_if_they_alone_reach_threshold(
    spark, other_sites, is_removed
):
    mirrors = [f"{random_text(0, 80, letters=(3, 10))}\n{BANNER}"] * 4
    unique_texts = [random_text(seed, 80, letters=(3, 10)) for seed in (1, 2, 3)]
    with_banner = [f"{text}\n{BANNER}" for text in unique_texts]
    assert remove_boilerplate_sparing_mirrors(
        spark, mirrors + with_banner, f"abcd{other_sites}"
    ) == mirrors + (unique_texts if is_removed else with_banner)


def test_preserves_near_duplicates_with_different_long_words(spark):
    article = "\n".join([*(random_text(line, 40) for line in range(5)), BANNER])
    mirrors = [article] * 9 + [
        f"{random_text(seed, 12, letters=(9, 12))} {article}" for seed in range(10, 14)
    ]
    unique_texts = [random_text(seed, 200, letters=(3, 10)) for seed in range(20, 23)]
    assert (
        remove_boilerplate_sparing_mirrors(
            spark, mirrors + [f"{text}\n{BANNER}" for text in unique_texts], "abcd"
        )
        == mirrors + unique_texts
    )


def test_shared_long_words_and_repeated_lines_do_not_trigger_mirror_detection(spark):
    texts = [random_text(seed, 80) for seed in range(3)]
    assert (
        remove_boilerplate_sparing_mirrors(
            spark,
            [text + f"\n{BANNER}" * repeats for text, repeats in zip(texts, (1, 1, 9))],
            "abc",
        )
        == texts
    )


def test_preserves_edge_case_rows_and_extra_columns(cluster):
    unique_lines = [f"line {i}" for i in range(30_000)]
    cases = {(doc_id, text): text for doc_id, text in enumerate(EDGE_CASE_TEXTS)}
    cases |= {
        (50, "ad\nkeep"): "keep",
        (50, "keep too\nad"): "keep too",
        (None, "ad\nnameless"): "nameless",
    }
    cases[60, "\nad\n".join(unique_lines)] = "\n".join(unique_lines)
    rows = [(*case, None, str(site)) for site, case in enumerate(cases)] * 2
    cleaned_df = remove_boilerplate(
        with_clashing_columns(documents(cluster, rows), "n_removed_lines"), min_sites=2
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CLASHING_NAMES,
        "n_removed_lines",
    ]
    expected = [(doc_id, text, "extra") for (doc_id, _), text in cases.items()] * 2
    assert Counter(
        (row.doc_id, row.text, row["row"]) for row in cleaned_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
