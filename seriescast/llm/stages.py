"""Run pipeline stages with checkpointing, so an interrupted run resumes after the last completed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from seriescast.sources import files
from seriescast.sources.parquet import releasing_tables

_logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    checkpoint_dir: str,
) -> DataFrame:
    """Apply ``stages`` in order to the Parquet data at ``source``, checkpoint each output, and return the last.

    Each output is committed atomically by writing to a staging directory and renaming it to
    ``<checkpoint_dir>/<number>-<name>``. Stages that already have a checkpoint are skipped. A checkpoint directory is
    tied to one source and one list of stages, and reusing it with others raises ``ValueError``. Use a new directory
    after changing the source data or a stage's code.
    """
    _write_or_verify_manifest(
        spark,
        checkpoint_dir,
        "\n".join([files.qualify_path(spark, source), *stages, ""]),
    )
    df = spark.read.parquet(source)
    for number, (name, stage) in enumerate(stages.items(), 1):
        output_path = f"{checkpoint_dir}/{number}-{name}"
        has_checkpoint = files.exists(spark, output_path)
        if not has_checkpoint:
            with releasing_tables():
                _write_parquet_atomically(stage(df), output_path)
        df = spark.read.parquet(output_path)
        _logger.info(
            "%s: %d rows%s",
            name,
            df.count(),
            " from an earlier run" if has_checkpoint else "",
        )
    return df


def _write_or_verify_manifest(
    spark: SparkSession, checkpoint_dir: str, manifest: str
) -> None:
    path = f"{checkpoint_dir}/recipe.txt"
    if not files.exists(spark, path):
        files.write_text_atomically(spark, path, manifest)
    elif files.read_text(spark, path) != manifest:
        raise ValueError(
            f"{checkpoint_dir} holds the results of another source or other stages; see {path}"
        )


def _write_parquet_atomically(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    staging_dir = files.create_unique_folder(spark, f"{path}.draft")
    try:
        df.write.parquet(f"{staging_dir}/rows")
        files.move(spark, f"{staging_dir}/rows", path)
    finally:
        files.remove_if_owned(spark, staging_dir)
