"""Tests for the prefix-tree similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seriescast.llm import jaccard, queries
from seriescast.llm.components import connected_components
from seriescast.llm.jaccard import SimilarityConfig, keep_one_per_group, similar_groups
from seriescast.llm.prefix_tree import PrefixTree
from seriescast.schemas import LONG, schema
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import values


def is_similar(left: set, right: set, percent: int) -> bool:
    passes_size_filter = (
        0 < percent * max(len(left), len(right)) <= 100 * min(len(left), len(right))
    )
    return passes_size_filter and 100 * (overlap := len(left & right)) >= percent * (
        len(left) + len(right) - overlap
    )


def brute_force_groups(
    texts: dict[int, str | None], n: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        shingles[doc_id] = {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n, 0) + 1)
            if words
        }
    groups, link_counts = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left, right in combinations(texts, 2):
        if is_similar(shingles[left], shingles[right], percent):
            link_counts.update([left, right])
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), link_counts[doc_id])
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = rng.choices(
            ["x", "Y", "extraordinarily"], k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_prefix_tree_matches_brute_force(monkeypatch, percent):
    monkeypatch.setattr("seriescast.llm.prefix_tree._EDGE_TOKENS", 3)
    monkeypatch.setattr("seriescast.llm.prefix_tree._TABLE_CELLS", 1000)
    rng = random.Random(percent)
    indexed, probes = (
        [set(rng.sample(range(-3, end), rng.randint(1, 10))) for _ in range(200)]
        for end in (8, 10)
    )
    tree = PrefixTree([np.array(sorted(tokens)) for tokens in indexed])
    matches = tree.similar([np.array(sorted(tokens)) for tokens in probes], percent)
    expected = [
        (i, j)
        for i in range(200)
        for j in range(200)
        if is_similar(indexed[i], probes[j], percent)
    ]
    assert (
        sorted(
            (set_id, probe_id)
            for set_id, probe_ids in matches
            for probe_id in probe_ids
        )
        == expected
        != []
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_groups(corpus, 3, 90)
    docs = queries.read_table(spark, corpus_dir, "documents")
    assert values(queries.near_duplicate_groups(spark, corpus_dir)) == [
        row[:-1] for row in expected
    ]
    assert (
        values(similar_groups(docs, SimilarityConfig(3, 90), count_links=True))
        == expected
    )


@pytest.mark.parametrize(
    "n, percent, count_links",
    [(3, 90, True), (5, 80, False), (1, 50, True), (2, 70, False)],
)
def test_edit_chains_and_clusters_match_brute_force_with_small_trees(
    spark, n, percent, count_links
):
    rng = random.Random(n)
    suffix = random_text(0, 25, letters=(9, 12))
    texts = [
        random_text(seed, rng.choice([4, 12, 40, 90])) + rng.choice(["", " " + suffix])
        for seed in range(1, 30)
    ]
    while len(texts) < 500:
        texts.append(
            apply_random_edits(
                rng.choice(rng.choice([texts, texts[:2], texts[-3:]])),
                rng,
                rng.randint(1, 4),
            )
        )
    texts = dict(zip(rng.sample(range(-300, 300), 506), [*texts, *EDGE_CASE_TEXTS]))
    expected = brute_force_groups(texts, n, percent)
    groups = similar_groups(
        documents(spark, texts.items()),
        SimilarityConfig(n, percent, tree_sets=5),
        count_links,
    )
    assert values(groups) == [row if count_links else row[:-1] for row in expected]
    assert 10 < len({row[2] for row in expected}) < 450


def test_handles_threshold_boundary_letter_case_and_long_texts(cluster):
    words = random_text(1, 12).split()
    long_text = random_text(2, 300_000)
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        " ".join(words[3:]),
        "A b",
        "a\tB",
        "\u00c9 b",
        "\u00e9 b",
    ]
    texts += [
        long_text,
        long_text[: len(long_text) * 92 // 100],
        long_text[: len(long_text) // 2] + random_text(3, 150_000),
    ]
    groups = similar_groups(
        with_clashing_columns(documents(cluster, enumerate(texts)), "digest"),
        SimilarityConfig(3, 90),
    )
    assert [row[1] for row in values(groups, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        7,
        9,
    ]


def test_query_searches_large_near_duplicate_cluster_with_small_trees_and_linear_work(
    spark, monkeypatch, tmp_path
):
    search_sizes = []
    search_trees = jaccard._search_trees

    def spy_search_trees(assignments, *args, **kwargs):
        search_sizes.extend(
            row["count"]
            for row in assignments.groupBy("hub", "tree", "visit").count().collect()
        )
        return search_trees(assignments, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_search_trees", spy_search_trees)
    words = random_text(0, 200).split()
    near_duplicates = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(2000)
    ]
    documents(spark, enumerate(near_duplicates)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        values(queries.near_duplicate_groups(spark, str(tmp_path)), "component_id")
    ) == {(0,)}
    assert max(search_sizes) < 2 * SimilarityConfig().tree_sets and sum(
        search_sizes
    ) < 1.5 * len(near_duplicates)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    retained = [
        (2, text),
        (None, random_text(3, 9)),
        (5, other_text),
        (8, None),
        (9, ""),
    ]
    duplicates = [(2, text), (None, text), (5, text + " more"), (7, other_text.upper())]
    docs, expected = (
        with_clashing_columns(documents(spark, rows), "leader")
        for rows in (duplicates + retained, retained)
    )
    assert Counter(keep_one_per_group(docs).collect()) == Counter(expected.collect())


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (1000, 2000),
        (7000, 7000),
    ]
    roots = values(
        connected_components(table(spark, schema(one=LONG, other=LONG), edges))
    )
    assert roots == [(node, 0) for node in range(300)] + [
        (node, 1000) for node in [*range(1000, 1500), 2000]
    ]


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(documents(spark, [])).collect() == []
