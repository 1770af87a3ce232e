"""Store maintenance: compact small files and clean up obsolete ones. Rows are never modified."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import functions as F

from seriescast.plans.store import TABLES, Store
from seriescast.plans.versions import RetentionPolicy, expire_versions
from seriescast.sources.table import Table, part_of


def compact_store(
    store: Store,
    table_names: Iterable[str] = TABLES,
    retention: RetentionPolicy = RetentionPolicy(),
) -> list[str]:
    """Compact each Parquet table, expire old versions, and return the folders that are safe to delete manually.

    If interrupted, every table remains readable; rerun to recover.
    """
    tables = (
        store.table(name) if name.endswith("_csv") else compact(store.table(name))
        for name in table_names
    )
    return [folder for table in tables for folder in expire_versions(table, retention)]


def compact(table: Table) -> Table:
    """Compact the folders added since the last compaction into large files, in one commit that preserves all marks.

    Previously compacted data and adopted external data are not read, so the cost scales with the new data.
    """
    compacted = set(table.marks.get("settled", []))
    candidates = [
        folder
        for folder in table.folders
        if folder.startswith("data/") and folder not in compacted
    ]
    folders_per_partition = Counter(map(part_of, candidates))
    fragmented = {
        folder for folder in candidates if folders_per_partition[part_of(folder)] > 1
    }
    if not fragmented:
        return table
    df = table.scan_to_rewrite(sorted(fragmented))
    if folders_by_partition := _group_folders_by_partition(table, fragmented):
        output_folders = table.stage_parts(folders_by_partition)
    else:
        output_folders = table.stage(
            df if table.layout.monthly_by else df.hint("rebalance")
        )
    if len(table.scan(output_folders).inputFiles()) > len(df.inputFiles()):
        output_folders = sorted(fragmented)
    unchanged = [folder for folder in table.folders if folder not in fragmented]
    return table.commit(
        unchanged + output_folders,
        settled=[folder for folder in unchanged if folder in compacted]
        + output_folders,
    )


def _group_folders_by_partition(
    table: Table, folders: set[str]
) -> dict[str, list[str]]:
    """Map each partition to its folders, or return {} if bucketing or a multi-partition folder requires a shuffle.

    If a folder's name does not include its partition, the partition is inferred from its rows.
    """
    if table.buckets or not table.layout.monthly_by:
        return {}
    folder_partitions = [
        (folder, part_of(folder)) for folder in folders if part_of(folder)
    ]
    if unpartitioned := sorted(folder for folder in folders if not part_of(folder)):
        source_folder = F.regexp_extract(
            F.input_file_name(), r"/(data/[^/]+/[^/]+)/[^/]+$", 1
        )
        folder_partitions += (
            table.scan(unpartitioned)
            .select(source_folder, table.layout.part())
            .distinct()
            .collect()
        )
    if sorted(folder for folder, _ in folder_partitions) != sorted(folders) or not all(
        partition for _, partition in folder_partitions
    ):
        return {}
    folders_by_partition: dict[str, list[str]] = {}
    for folder, partition in sorted(map(tuple, folder_partitions)):
        folders_by_partition.setdefault(partition, []).append(folder)
    return folders_by_partition
