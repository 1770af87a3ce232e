"""Test the data mix against a reference target allocation, and positions against the integral of the schedules."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from seriescast.llm import queries
from seriescast.llm.curriculum import (
    apply_mix_plan,
    plan_mix,
    assign_schedules_round_robin,
)
from seriescast.schemas import DOUBLE, STRING, schema
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_clashing_columns,
    split_words,
)

SCHEDULES = schema(source=STRING, weights=ArrayType(DOUBLE))


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_words, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            name: remaining_words * weight / total_weight
            for name, weight in weights.items()
        }
        over_cap = [name for name in targets if targets[name] > 2 * sizes[name]]
        if not over_cap:
            return capped | targets
        capped |= {name: 2 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_mixed_to_targets(rows: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= 0.5 + 1e-6
        assert (
            sum(
                row.taken not in (0, row.size, 2 * row.size)
                for row in rows
                if row.source == source
            )
            <= 1
        )


def test_query_meets_all_targets_and_returns_training_order(spark, corpus_dir, corpus):
    rows = queries.curriculum_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (i, len(split_words(text))) for i, text in corpus.items()
    ]
    assert_mixed_to_targets(rows)
    positions = [row.first_position for row in rows if row.taken]
    assert positions == sorted(positions)


def test_edge_case_plan_is_independent_of_partitioning(spark, cluster):
    sources = [None, "", "B", "a", "\uff21", "\U0001f326"]
    rows = [
        (doc_id, random_text(doc_id, 10 + 40 * (doc_id % 6)), "en", sources[doc_id % 6])
        for doc_id in range(120)
    ]
    rows += [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS]
    rows += [(7, None, "en", "silent"), (7, "w " * 100_000, "en", "a"), *rows[:20]]
    plans = []
    for docs in documents(spark, rows), documents(cluster, rows[::-1]).repartition(7):
        docs = with_clashing_columns(docs, "target", "weights", "origin")
        plans.append(plan_mix(docs, assign_schedules_round_robin(docs)).collect())
    assert len(plans[0]) == len(rows) and sorted(map(repr, plans[0])) == sorted(
        map(repr, plans[1])
    )
    assert_mixed_to_targets(plans[0])


def test_cumulative_count_per_source_matches_schedule_integral(cluster):
    schedules = {
        "rising": [0.0, 4.0],
        "early": [4.0, 2.0, 0.0, 0.0],
        "late": [0.0, 0.0, 3.0],
        "off": [0.0, 0.0],
    }
    names = [*schedules, "unscheduled"]
    rows = [(doc_id, "two words", "en", names[doc_id % 5]) for doc_id in range(2000)]
    docs = with_clashing_columns(documents(cluster, rows), "position")
    plan = plan_mix(
        docs,
        table(cluster, SCHEDULES, schedules.items()),
        total_share=0.6,
        whole_documents=True,
    )
    mixed_df = apply_mix_plan(docs, plan)
    mixed_pdf = mixed_df.toPandas()
    assert (
        mixed_df.columns == docs.columns and mixed_pdf.position.is_monotonic_increasing
    )
    assert mixed_pdf.doc_id.value_counts().max() == 2 and set(mixed_pdf.source) == {
        "rising",
        "early",
        "late",
    }

    positions = np.linspace(0, 1, 6001)
    integrals = {
        name: np.interp(positions, np.linspace(0, 1, len(w)), w).cumsum()
        for name, w in schedules.items()
    }
    scale = 0.6 * len(rows) / sum(integral[-1] for integral in integrals.values())
    for name, integral in integrals.items():
        cumulative_counts = mixed_pdf[mixed_pdf.source == name].position.searchsorted(
            positions
        )
        assert np.abs(cumulative_counts - integral * scale).max() < 1


def test_truncates_last_document_at_target_word_count(spark):
    docs = documents(spark, [(1, " one\n\ttwo\u00a0too three four\n", "en", "s")])
    schedules = table(spark, SCHEDULES, [("s", [1.0, 1.0])])
    assert [
        row.text for row in apply_mix_plan(docs, plan_mix(docs, schedules)).collect()
    ] == [
        " one\n\ttwo\u00a0too three four\n",
        " one\n\ttwo\u00a0too",
    ]
    assert plan_mix(docs, schedules, whole_documents=True).first().taken == 4


def test_assigns_schedules_round_robin_across_partitions(cluster):
    names = [*sorted(f"site {i}" for i in range(1000)), None]
    docs = documents(cluster, [(1, "a", "en", name) for name in names[::-1] * 2])
    assignments = dict(
        assign_schedules_round_robin(docs, [(i, i) for i in range(7)]).collect()
    )
    assert assignments == {name: [i % 7] * 2 for i, name in enumerate(names)}


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0], [2.0, 2.0]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(Exception, match="needs one schedule"):
        plan_mix(
            documents(spark, [(1, "a", "en", "s")]),
            table(spark, SCHEDULES, [("s", schedule) for schedule in weights]),
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        apply_mix_plan(
            docs, plan_mix(docs, assign_schedules_round_robin(docs))
        ).collect()
        == []
    )
