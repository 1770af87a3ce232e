"""Tests that scratch tables are deleted once no longer needed, without affecting other data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from seriescast.sources import files
from seriescast.sources.parquet import materialize, materialize_chain, releasing_tables
from tests.support import values


def is_stored(rows: DataFrame) -> bool:
    return all(files.exists(rows.sparkSession, path) for path in rows.inputFiles())


def test_releasing_tables_cleans_up_only_its_own_scope_even_on_error(spark):
    existing_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), releasing_tables():
        outer_df = materialize(existing_df)
        with releasing_tables():
            inner_df = materialize(outer_df)
        assert is_stored(outer_df) and not is_stored(inner_df)
        raise InterruptedError("made-up stop")
    assert not is_stored(outer_df)
    assert is_stored(existing_df) and is_stored(materialize(existing_df))


def test_materialize_chain_keeps_only_input_and_final_result(spark):
    step_inputs, intermediates = [], []

    def double_ids(rows: DataFrame) -> DataFrame:
        assert not any(map(is_stored, step_inputs[1:] + intermediates))
        step_inputs.append(rows)
        intermediates.append(materialize(rows))
        return intermediates[-1].selectExpr("2 * id AS id")

    result_df = materialize_chain(materialize(spark.range(3)), [double_ids] * 3)
    assert values(result_df) == [(0,), (8,), (16,)]
    assert is_stored(step_inputs[0]) and not any(
        map(is_stored, step_inputs[1:] + intermediates)
    )
