"""Test benchmark decontamination against reference SQL and brute force. Inline documents and items are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from seriescast.llm import decontamination, queries
from seriescast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.builders import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    items,
    plain_terms,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, values

QUESTION = "Which of the seven rivers flows north through the valley of Elm and why"


def brute_force_matches(docs: list[tuple], benchmark: list[tuple], n: int) -> Counter:
    ngrams = [
        (item_id, words[start : start + n])
        for item_id, text in benchmark
        if (words := plain_terms(text))
        for start in range(max(1, len(words) - n + 1))
    ]
    rows = Counter()
    for doc_id, text in docs:
        words = plain_terms(text)
        matches = [
            (i, pos, len(ngram))
            for i, ngram in ngrams
            for pos in range(len(words))
            if words[pos : pos + len(ngram)] == ngram
        ]
        matched_indices = sorted(
            {index for _, pos, length in matches for index in range(pos, pos + length)}
        )
        spans = [
            [index for _, index in group]
            for _, group in groupby(
                enumerate(matched_indices), lambda pair: pair[1] - pair[0]
            )
        ]
        item_ids = tuple(sorted({item_id for item_id, *_ in matches} - {None}))
        rows[
            doc_id,
            len(words),
            len(matched_indices),
            tuple((span[0], span[-1] + 1) for span in spans),
            item_ids,
        ] += 1
    return rows


def collect_matches(
    spark,
    docs: list[tuple],
    benchmark: list[tuple],
    config: MatchConfig = MatchConfig(),
) -> Counter:
    input_dfs = documents(spark, docs), items(spark, benchmark)
    rows = find_contamination(
        *(with_clashing_columns(df, "words", "start") for df in input_dfs), config
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in rows
    )


@pytest.fixture(scope="module")
def tangle() -> tuple[list[tuple], list[tuple]]:
    """Return documents and benchmark items with a vocabulary so small that n-grams of every length overlap.

    Both include edge-case texts, null ids and duplicate ids.
    """
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("abCÉé") + rng.choice([" ", ",\n", "_"]) for _ in range(n_words)
        )

    docs = list(
        enumerate(
            [*(make_text(rng.randrange(40)) for _ in range(60)), *EDGE_CASE_TEXTS]
        )
    )
    benchmark = list(
        enumerate([*map(make_text, (2, 3, 4, 5, 9, 30)), *EDGE_CASE_TEXTS])
    )
    docs += [*docs[:3], (0, make_text(30)), (None, make_text(30))]
    return docs, [*benchmark, benchmark[4], (4, make_text(6)), (None, make_text(3))]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert 0 < sum(expected["contaminated"].to_pylist()) < expected.num_rows / 10
    assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_edge_cases_and_short_items_match_brute_force(cluster, tangle):
    assert collect_matches(cluster, *tangle, MatchConfig(4)) == brute_force_matches(
        *tangle, 4
    )


def test_splits_large_benchmark_across_multiple_broadcasts(spark, tangle, monkeypatch):
    broadcast_sizes = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    assert collect_matches(
        spark, *tangle, MatchConfig(4, hashes_per_scan=20)
    ) == brute_force_matches(*tangle, 4)
    assert len(broadcast_sizes) > 1 and max(broadcast_sizes) <= 20


def test_hash_collisions_cause_no_false_positives(spark, tangle, monkeypatch):
    monkeypatch.setattr(decontamination, "_hash", lambda words: F.xxhash64(*words) % 2)
    assert collect_matches(spark, *tangle, MatchConfig(4)) == brute_force_matches(
        *tangle, 4
    )


def test_ignores_nine_word_overlap_and_detects_match_at_end_of_long_text(spark):
    docs = [
        (1, " ".join(QUESTION.split()[:9])),
        (2, f"{random_text(0, 300_000)} {QUESTION.upper()}"),
    ]
    clean = (1, 9, 0, (), ())
    contaminated = (2, 300_014, 14, ((300_000, 300_014),), (7,))
    assert set(collect_matches(spark, docs, [(7, QUESTION)])) == {clean, contaminated}


def test_removes_contaminated_spans_and_preserves_other_content(spark):
    leaked = QUESTION.replace(" ", ",\n")
    texts = {
        1: f"Dear Émile: {leaked}? Then... ({QUESTION}) End.",
        2: QUESTION,
        3: " Clean,  text. ",
        4: None,
    }
    docs = with_clashing_columns(
        documents(spark, [*texts.items(), (2, QUESTION)]), "spans", "words"
    )
    cleaned_df = remove_contaminated_spans(docs, items(spark, [(7, QUESTION)]))
    assert cleaned_df.columns == [*docs.columns, "n_removed_words"]
    assert values(cleaned_df, "doc_id", "text", "n_removed_words", "spans") == [
        (1, "Dear Émile: ? Then... () End.", 28, "extra"),
        *[(2, "", 14, "extra")] * 2,
        (3, texts[3], 0, "extra"),
        (4, None, 0, "extra"),
    ]


def test_drops_documents_above_contamination_threshold(spark):
    rows = [
        (1, f"{QUESTION} {random_text(1, 126)}"),
        (2, f"{QUESTION} {random_text(2, 125)}"),
        (2, "clean"),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_hit")
    benchmark = items(spark, [(7, QUESTION)])
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.columns[4:] == [*CLASHING_NAMES, "n_hit"] and values(
        filtered_df, "doc_id", "text"
    ) == [rows[3], rows[2]]
    assert values(
        drop_contaminated(docs, benchmark, tolerated_percent=10), "doc_id"
    ) == [(None,), (1,), (2,)]


def test_empty_tables(spark):
    assert set(collect_matches(spark, [(1, QUESTION)], [])) == {(1, 14, 0, (), ())}
    assert not collect_matches(spark, [], [(7, QUESTION)])
    assert remove_contaminated_spans(documents(spark, []), items(spark, [])).isEmpty()


def test_plans_have_no_python_udfs_and_scan_does_not_shuffle_documents(
    cluster, corpus_dir, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    monkeypatch.setattr("seriescast.session._SMALL_BYTES_PER_CORE", 0)
    plans.append(
        get_executed_plan(queries.benchmark_contamination(cluster, corpus_dir))
    )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    plan_above_scan = plans[1].split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
