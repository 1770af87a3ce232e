"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so an interrupted write would lose the table. Instead, each
write is staged in a new folder and then committed with a small, numbered JSON file listing the table's folders.
Readers use the highest version. Writes never delete data; see :mod:`seriescast.plans.versions`.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
import time
from bisect import bisect_left
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriescast.functions.dates import month_start
from seriescast.schemas import DATE, LONG, schema
from seriescast.session import (
    get_bucket_count,
    run_concurrently,
    coalesce_for_large_files,
    round_up_to_core_multiple,
    is_tiny,
)
from seriescast.sources import files
from seriescast.sources.buckets import BucketSpec
from seriescast.sources.parquet import absent_columns, read_parquet, read_partitions

_logger = logging.getLogger(__name__)

# Writing up to this many files per task (one per month) is cheaper than shuffling to consolidate them.
_FEW_MONTHS = 6
# Also skip the shuffle if output files would average at least this many rows without it.
_FULL_FILE_ROWS = 20_000

# Internal column of a table of record: the version in which a row became final. Null for adopted rows.
_FINAL_SINCE = "_final_since"


@dataclasses.dataclass(frozen=True)
class Layout:
    """The partitioning and bucketing configuration of a table.

    ``monthly_by`` partitions rows by the month of that date column, and ``bucketed_by`` also buckets them by that key.
    A table of record (``is_record``) never loses rows and supports incremental reads. With ``closed_by``, a row in such
    a table becomes final only once that column is non-null, and is then stored in a separate partition.
    """

    monthly_by: str | None = None
    bucketed_by: str | None = None
    is_record: bool = False
    closed_by: str | None = None

    def month(self) -> Column:
        """Return a row's month, formatted as in partition folder names."""
        return month_start(self.monthly_by).cast("string")

    def part(self) -> Column:
        """Return a row's partition value; see :func:`part_of`."""
        return (
            F.when(self.is_final(), "closed").otherwise(self.month())
            if self.closed_by
            else self.month()
        )

    def would_scatter(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce small files. May scan the data once."""
        if not self.monthly_by or is_tiny(df):
            return True
        per_file = df.select(
            F.spark_partition_id().alias("task"), self.part().alias("part")
        ).groupBy("task", "part")
        return (per_file.count().agg(F.avg("count")).first()[0] or 0) < _FULL_FILE_ROWS

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by month, so each small month goes to one task and large months are split across tasks."""
        return (
            df.withColumn("_month", self.month())
            .hint("rebalance", "_month")
            .drop("_month")
        )

    def is_final(self) -> Column:
        """Return a predicate matching the rows in a table of record that can no longer change."""
        return F.col(self.closed_by).isNotNull() if self.closed_by else F.lit(True)


@dataclasses.dataclass(frozen=True)
class Table:
    """A snapshot of a table at one version. Writes return the next version and leave this one readable.

    ``marks`` holds metadata committed atomically with the data, such as input offsets, which jobs use to avoid
    reprocessing. ``epoch`` is the version of the last full overwrite.

    Only one writer is supported at a time: committing from a stale version fails.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout = Layout()
    version: int = 0
    epoch: int = 0
    n_buckets: int = 0
    committed_at: float = 0.0
    folders: list[str] = dataclasses.field(default_factory=list)
    marks: dict[str, Any] = dataclasses.field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout = Layout(),
    ) -> Table:
        """Load the latest version. A missing table is treated as empty; any other read error is raised.

        Versions are contiguous, so an exponential search finds the latest one without listing all commits.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(spark, _commit_path(path, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return cls(spark, path, schema, layout).as_of(latest_version)

    def as_of(self, version: int) -> Table:
        """Return the snapshot at the given version. Version 0 is the empty table."""
        state = (
            json.loads(files.read_text(self.spark, _commit_path(self.path, version)))
            if version
            else {}
        )
        return Table(self.spark, self.path, self.schema, self.layout, **state)

    def emptied(self) -> Table:
        """Return an empty snapshot whose next commit overwrites the whole table."""
        return dataclasses.replace(self, folders=[], epoch=self.version + 1)

    def emptied_for(self, df: DataFrame) -> Table:
        """Like :meth:`emptied`, but with a bucket count sized for ``df``."""
        n_buckets = (
            round_up_to_core_multiple(self.spark, get_bucket_count(df))
            if self.layout.bucketed_by
            else 0
        )
        return dataclasses.replace(self.emptied(), n_buckets=n_buckets)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self.version > 0

    @property
    def closed_folders(self) -> list[str]:
        """The folders known to contain only closed rows, which a new version can reuse without rewriting."""
        return [folder for folder in self.folders if part_of(folder) == "closed"]

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec, or None if the table is not bucketed."""
        return (
            BucketSpec(self.n_buckets, self.layout.bucketed_by, self.layout.monthly_by)
            if self.n_buckets
            else None
        )

    @property
    def absent_columns(self) -> list[str]:
        """The columns missing from every file of the adopted data. They are read as null."""
        return self.marks.get("absent_columns", [])

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given months (see :meth:`months_of`)."""
        return self.scan(
            [
                folder
                for folder in self.folders
                if months is None or part_of(folder) in months
            ]
        )

    def read_with_month(self) -> DataFrame:
        """Read all rows with a ``month`` column. Filters and joins on that column allow partition pruning."""
        month_folders = [
            folder for folder in self.folders if part_of(folder) not in ("", "closed")
        ]
        other_df = self.read_except(month_folders).withColumn(
            "month", month_start(self.layout.monthly_by)
        )
        paths = map(self.locate, month_folders)
        return read_partitions(
            self.spark, schema(self.schema, month=DATE), f"{self.path}/data", *paths
        ).union(other_df)

    def read_between(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read rows dated from ``start`` to ``end`` inclusive, pruning other months. Both bounds are optional."""
        df = self.read_with_month()
        date_col = F.col(self.layout.monthly_by)
        df = (
            df.filter((F.col("month") >= start.replace(day=1)) & (date_col >= start))
            if start
            else df
        )
        return (
            df.filter((F.col("month") <= end) & (date_col <= end)) if end else df
        ).drop("month")

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, scanning only their month partitions."""
        months = {day.replace(day=1).isoformat() for day in days}
        return self.read(months).filter(F.col(self.layout.monthly_by).isin(*days))

    def read_bucketed(self) -> DataFrame:
        """Read all rows, preserving any bucketing so Spark knows that each key's rows are in a single partition."""
        if not (self.buckets and self.folders):
            return self.read()
        return self.buckets.read(
            self.spark,
            self.schema,
            files.qualify_path(self.spark, self.path),
            self.folders,
        )

    def read_except(self, folders: Collection[str]) -> DataFrame:
        """Read the rows outside the given folders, for example to skip data shared with another version."""
        return self.scan(sorted(set(self.folders).difference(folders)))

    def added_since(self, version: int) -> DataFrame:
        """Read the rows of a table of record that became final after ``version``, which must be 0 or >= ``epoch``.

        Folders already present in that version are skipped without being listed. Compaction does not make existing
        rows appear new.
        """
        if not version:
            return self.read().filter(self.layout.is_final())
        new_folders = sorted(set(self.folders).difference(self.as_of(version).folders))
        return (
            self._scan_as_stored(new_folders)
            .filter(F.col(_FINAL_SINCE) > version)
            .drop(_FINAL_SINCE)
        )

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the given table folders, whether committed or only staged."""
        return read_parquet(self.spark, self.schema, *map(self.locate, folders))

    def scan_to_rewrite(self, folders: list[str]) -> DataFrame:
        """Like :meth:`scan`, but include ``_final_since`` so :meth:`stage` does not treat final rows as new."""
        return self._stamped(self._scan_as_stored(folders), 1)

    def locate(self, folder: str) -> str:
        """Return a folder's full path. Managed folders are stored as relative paths so the table can be moved."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def months_of(self, df: DataFrame) -> set[str]:
        """Return the distinct month partition values in ``df``."""
        return {
            month for (month,) in df.select(self.layout.month()).distinct().collect()
        }

    def new_folder(self) -> str:
        """Create a unique data folder that no other write, completed or interrupted, has used."""
        return files.create_unique_folder(
            self.spark, f"{self.path}/data/{self.version + 1:010d}"
        ).removeprefix(f"{self.path}/")

    def parts_in(self, folder: str) -> list[str]:
        """List the partition folders written under one of the table's managed folders."""
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, self.locate(folder))
            if "=" in name
        ]

    def stage(self, df: DataFrame, regroup: bool = True) -> list[str]:
        """Write ``df`` without making it visible to readers, and return the staged folders for :meth:`commit`.

        Unless ``regroup`` rebalances the rows by month first, every task writes one file per month.
        """
        if self.layout.closed_by:
            partition = self.layout.part()
            return self.stage_apart(
                self.layout.regrouped(df) if regroup else df,
                "month",
                partition,
                regroup=False,
            )
        if self.layout.monthly_by:
            return self.stage_apart(df, "month", self.layout.month(), regroup)
        folder = self.new_folder()
        self._as_stored(df).write.parquet(self.locate(folder), mode="append")
        return [folder]

    def stage_apart(
        self,
        df: DataFrame,
        partition_col: str,
        partition_expr: Column,
        regroup: bool = True,
    ) -> list[str]:
        """Like :meth:`stage`, but partition by ``partition_col``, computed from ``partition_expr``."""
        folder = self.new_folder()
        df = self._as_stored(df).withColumn(partition_col, partition_expr)
        if self.buckets:
            self.buckets.write(
                df, files.qualify_path(self.spark, self.locate(folder)), partition_col
            )
        else:
            df = df.hint("rebalance", partition_col) if regroup else df
            df.write.parquet(
                self.locate(folder), mode="append", partitionBy=partition_col
            )
        return self.parts_in(folder)

    def stage_parts(self, folders_by_partition: dict[str, list[str]]) -> list[str]:
        """Like :meth:`stage`, but compact each partition's folders into large files without a shuffle."""
        folder = self.new_folder()

        def compact_partition(partition: str) -> None:
            df = coalesce_for_large_files(
                self.scan_to_rewrite(folders_by_partition[partition])
            )
            self._as_stored(df).write.parquet(
                self.locate(f"{folder}/month={partition}")
            )

        run_concurrently(
            self.spark,
            *(
                partial(compact_partition, partition)
                for partition in folders_by_partition
            ),
        )
        return self.parts_in(folder)

    def commit(self, folders: list[str], **marks: Any) -> Table:
        """Commit a new version consisting of exactly ``folders``. Marks that are not given keep their values."""
        state = {
            "version": self.version + 1,
            "epoch": self.epoch,
            "n_buckets": self.n_buckets,
        }
        state |= {
            "committed_at": time.time(),
            "folders": folders,
            "marks": self.marks | marks,
        }
        files.write_text_atomically(
            self.spark, _commit_path(self.path, self.version + 1), json.dumps(state)
        )
        _logger.info("%s is now at version %d", self.path, self.version + 1)
        return dataclasses.replace(self, **state)

    def append(self, df: DataFrame, **marks: Any) -> Table:
        """Append ``df``, skipping the shuffle if its current partitioning already produces large files."""
        return self.commit(
            self.folders + self.stage(df, regroup=self.layout.would_scatter(df)),
            **marks,
        )

    def replace(self, df: DataFrame, **marks: Any) -> Table:
        """Overwrite the table and recompute its bucket count. ``df`` may be derived from this table."""
        empty_table = self.emptied_for(df)
        return empty_table.commit(empty_table.stage(df), **marks)

    def replace_months(
        self, months: Collection[str], df: DataFrame, regroup: bool = True, **marks: Any
    ) -> Table:
        """Drop the given month partitions and add ``df``, leaving the files of other months unchanged."""
        retained_folders = [
            folder for folder in self.folders if part_of(folder) not in months
        ]
        return self.commit(
            retained_folders
            + self.stage(df, regroup=regroup and len(months) > _FEW_MONTHS),
            **marks,
        )

    def adopt(self, parquet_path: str) -> Table:
        """Initialize the table from existing Parquet data, which is read in place without being copied or modified."""
        if self.exists or not self.layout.is_record:
            raise ValueError(
                f"{self.path} cannot adopt data: it exists already or is derived from other tables"
            )
        source = files.qualify_path(self.spark, parquet_path)
        return self.commit(
            [source], absent_columns=absent_columns(self.spark, self.schema, source)
        )

    def _stored_schema(self) -> StructType:
        return (
            schema(self.schema, **{_FINAL_SINCE: LONG})
            if self.layout.is_record
            else self.schema
        )

    def _scan_as_stored(self, folders: list[str]) -> DataFrame:
        return read_parquet(
            self.spark, self._stored_schema(), *map(self.locate, folders)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self._stamped(df.to(self._stored_schema()), self.version + 1)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        final_since = F.when(
            self.layout.is_final(), F.coalesce(_FINAL_SINCE, F.lit(version))
        )
        return df.withColumn(_FINAL_SINCE, final_since) if self.layout.is_record else df


def part_of(folder: str) -> str:
    """Return a folder's ``month`` partition value (e.g. ``2024-01-01`` or ``closed``), or ``""`` if it has none."""
    match = re.fullmatch(r"data/[^/]+/month=(.+)", folder)
    return match[1] if match else ""


def _commit_path(table_path: str, version: int) -> str:
    return f"{table_path}/commits/{version:010d}.json"
