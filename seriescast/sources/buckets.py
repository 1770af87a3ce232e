"""Read and write bucketed Parquet files, so windows and joins on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each read and write registers a temporary external table
that exists just long enough to plan the operation. Dropping it leaves the files intact and nothing in the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriescast.sources.parquet import without_nan


@dataclass(frozen=True)
class BucketSpec:
    """Layout of ``count`` buckets hashed on ``key``, with each file sorted by ``key`` and ``then_by``."""

    count: int
    key: str
    then_by: str

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, output_dir: str, partition_col: str) -> None:
        """Write one file per bucket and ``partition_col`` value to ``output_dir``, which must be empty."""
        writer = (
            self.deal(df)
            .write.partitionBy(partition_col)
            .bucketBy(self.count, self.key)
        )
        with _temporary_table(df.sparkSession) as table_name:
            writer.sortBy(self.key, self.then_by).saveAsTable(
                table_name, "parquet", path=output_dir
            )

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        root: str,
        partition_dirs: Sequence[str],
    ) -> DataFrame:
        """Scan partitions written by :meth:`write` under ``root``, with one task per bucket."""
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}, {self.then_by}) INTO {self.count} BUCKETS"
        path_glob = f"{root}/{{{','.join(partition_dirs)}}}"
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :at",
                {"at": path_glob},
            )
            return without_nan(spark.table(table_name))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"seriescast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
