"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriescast.llm.texts import Texts
from seriescast.schemas import schema
from seriescast.sources import files

# Kernels allocate arrays many times the size of their input, so limit the text passed per call.
_SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{files.create_scratch_folder(spark)}/{package.name}-tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _configure_session(spark: SparkSession) -> None:
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``output_schema`` order.

    Several copies of each batch are held off-heap, so a small batch size limit (in bytes) is set unless the session
    already has one.
    """
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into size-limited slices, yielding each as a pair of its other columns and its ``text`` column."""
    for batch in batches:
        passthrough = batch.drop_columns("text")
        for start, texts in Texts.of(batch["text"]).slices(_SLICE_BYTES):
            yield passthrough.slice(start, len(texts)), texts


def iter_consecutive_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], max_rows: int
) -> Iterator[pa.Table]:
    """Yield consecutive rows with equal numeric ``keys`` in chunks of up to ``max_rows``, across batch boundaries."""

    def iter_segments() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack(
                [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            )
            boundaries = np.flatnonzero(np.diff(key_values, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, group in groupby(iter_segments(), itemgetter(0)):
        pending: list[pa.RecordBatch] = []
        for _, segment in group:
            table = pa.Table.from_batches([*pending, segment])
            while len(table) > max_rows:
                yield table[:max_rows]
                table = table[max_rows:]
            pending = table.to_batches()
        yield pa.Table.from_batches(pending)


def map_texts(
    df: DataFrame, kernel: Callable[[Texts], Sequence], computed_schema: StructType
) -> DataFrame:
    """Replace ``text`` with the columns in ``computed_schema``, which ``kernel`` returns with one value per text."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for passthrough, texts in iter_text_slices(batches):
            yield [*passthrough.columns, *kernel(texts)]

    return map_batches(
        df, apply_kernel, schema(df.drop("text").schema, computed_schema)
    )


def with_computed_columns(
    df: DataFrame,
    text: Column,
    kernel: Callable[[Texts], Sequence],
    computed_schema: StructType,
) -> DataFrame:
    """Like :func:`map_texts`, but keep all columns. Only ``text`` is sent to Python, so the rest can be of any type."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(computed_schema)

    def apply_kernel(batch: pa.Array) -> pa.Array:
        results = (
            list(kernel(texts)) for _, texts in Texts.of(batch).slices(_SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer can't inline it into a later filter and process every text twice.
    kernel_udf = F.arrow_udf(apply_kernel, computed_schema).asNondeterministic()
    return (
        df.withColumn("_computed", kernel_udf(text))
        .select("*", "_computed.*")
        .drop("_computed")
    )
