"""Views over a store's tables that enable partition pruning for plain date filters.

Tables are partitioned by month, and Spark cannot derive a month filter from a date predicate. Each view therefore
joins its table to a calendar with exactly one row per day of the stored months. Spark propagates the predicate to the
calendar and uses the remaining months for dynamic partition pruning. This works for any predicate on the date alone,
such as ``year(date) = 2031`` or ranges combined with ``OR``. When joining two views, filter each one explicitly: a
predicate that Spark infers from the other side is added too late to be pushed down to the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.plans.store import TABLES, Store
from seriescast.schemas import DATE, schema
from seriescast.sources.parquet import read_partitions
from seriescast.sources.table import Table, part_of


def build_view(table: Table) -> DataFrame:
    """Return the same rows and columns as ``table.read()``, with partition pruning on date filters.

    Rows outside the month partitions (adopted data, scored forecasts and rows with a null date) can only be skipped
    using file statistics. The broadcast calendar has at most 31 rows per stored month.
    """
    month_folders = [
        folder for folder in table.folders if part_of(folder)[:1].isdigit()
    ]
    if not month_folders:
        return table.read()
    spark = table.spark
    date_col = table.layout.monthly_by
    months = F.lit(sorted(set(map(part_of, month_folders)))).cast("array<date>")
    calendar = spark.range(1, numPartitions=1).select(F.explode(months).alias("month"))
    calendar = calendar.withColumn(
        date_col, F.explode(F.sequence("month", F.last_day("month")))
    )
    df = read_partitions(
        spark,
        schema(table.schema, month=DATE),
        f"{table.path}/data",
        *map(table.locate, month_folders),
    )
    joined = df.join(F.broadcast(calendar), ["month", date_col], "left_semi")
    return joined.select(table.schema.names).union(table.read_except(month_folders))


def register_views(store: Store) -> list[str]:
    """Register each existing Parquet table as a temporary view of the same name, and return the names.

    Each view is pinned to the table's current version; call this again to pick up later commits.
    """
    tables = {name: store.table(name) for name in TABLES if not name.endswith("_csv")}
    names = [name for name, table in tables.items() if table.exists]
    for name in names:
        build_view(tables[name]).createOrReplaceTempView(name)
    return names
