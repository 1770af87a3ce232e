"""Read Parquet with an explicit schema and materialize expensive results to scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriescast.functions.numbers import nan_to_null
from seriescast.schemas import DOUBLE
from seriescast.session import limit_scan_partition_size
from seriescast.sources.files import (
    remove_if_owned,
    create_scratch_folder,
    short_lived_folder,
)

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it can be optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Operators expect their input to be normalized this way."""
    double_columns = [field.name for field in rows.schema if field.dataType == DOUBLE]
    return rows.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or folders. Missing columns and NaN values are read as null."""
    limit_scan_partition_size(spark)
    return (
        without_nan(spark.read.schema(schema).parquet(*paths))
        if paths
        else empty_dataframe(spark, schema)
    )


def read_partitions(
    spark: SparkSession, schema: StructType, base_path: str, *paths: str
) -> DataFrame:
    """Read ``column=value`` folders from separate writes under ``base_path`` as a single partitioned table."""
    reader = spark.read.schema(schema).options(
        basePath=base_path, ignoreInvalidPartitionPaths=True
    )
    return (
        without_nan(reader.parquet(*paths)) if paths else empty_dataframe(spark, schema)
    )


def absent_columns(spark: SparkSession, schema: StructType, path: str) -> list[str]:
    """Return the ``schema`` columns missing from every Parquet file at ``path``. Footers are read on the executors."""
    stored_columns = {
        name.lower()
        for name in spark.read.option("mergeSchema", True).parquet(path).columns
    }
    return [name for name in schema.names if name not in stored_columns]


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back, avoiding recomputation on reuse or executor loss."""
    if stack := _cleanup_stack.get():
        return stack.enter_context(materialized_briefly(rows))
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created with :func:`materialize` inside the context.

    They cannot be read afterwards. This limits the scratch usage of a sequence of jobs that each persist their result
    to that of the largest job, rather than the sum of all jobs.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_chain(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, materializing each result. Only the final scratch table is retained."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark)
        with releasing_tables():
            rows = _write_and_read_back(step(rows), folder)
        if previous_folder:
            remove_if_owned(spark, previous_folder)
        previous_folder = folder
    return rows


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows as :func:`materialize` does, and delete the scratch table on context exit."""
    with short_lived_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


@contextmanager
def measured_briefly(
    rows: DataFrame, *aggregates: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like :func:`materialized_briefly`, but also yield named aggregate metrics without an extra pass over the data.

    Metrics are observed in the write stage, the only stage in which Spark counts each task once despite retries.
    """
    observation = Observation()
    with materialized_briefly(
        rows.observe(observation, *aggregates)
    ) as materialized_df:
        yield materialized_df, observation.get


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
