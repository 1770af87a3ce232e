"""Tests for checkpointing stage outputs and resuming after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from seriescast.llm.stages import run_stages
from tests.support import values


@pytest.fixture
def source(spark, tmp_path) -> str:
    spark.range(6).write.parquet(str(tmp_path / "source"))
    return str(tmp_path / "source")


def even(rows: DataFrame) -> DataFrame:
    return rows.filter("id % 2 = 0")


def halved(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("id div 2 AS id")


def stopping(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("if(id = 4, raise_error('made-up stop'), id) AS id")


def test_resume_after_write_failure_reruns_only_incomplete_stage(
    spark, source, tmp_path
):
    run_dir = tmp_path / "run"
    with pytest.raises(Exception, match="made-up stop"):
        run_stages(spark, source, {"even": even, "halved": stopping}, str(run_dir))
    assert (run_dir / "1-even").exists() and not (run_dir / "2-halved").exists()
    assert values(
        run_stages(spark, source, {"even": stopping, "halved": halved}, str(run_dir))
    ) == [(0,), (1,), (2,)]


def test_resume_rejects_different_source_or_stages(spark, source, tmp_path):
    run_dir = str(tmp_path / "run")
    run_stages(spark, source, {"even": even}, run_dir)
    for source_path, stages in (f"{run_dir}/1-even", {"even": even}), (
        source,
        {"halved": halved},
    ):
        with pytest.raises(ValueError, match="another source or other stages"):
            run_stages(spark, source_path, stages, run_dir)


def test_handles_empty_stage_output(spark, source, tmp_path):
    stages = {"none": lambda rows: rows.limit(0), "halved": halved}
    assert run_stages(spark, source, stages, str(tmp_path / "run")).collect() == []
