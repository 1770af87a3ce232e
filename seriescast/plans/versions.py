"""Table versioning: time travel, restore and version expiration.

A table owns the folders it wrote under its ``data`` folder, each named after the write's target version. Adopted data
is external and is never deleted. Expiration deletes owned folders that no retained version references, but only those
written by the current run. The remaining unreferenced folders are returned and are safe to delete manually.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from seriescast.sources import files
from seriescast.sources.table import Table

_VERSION_FOLDER_PATTERN = re.compile(r"(?P<version>\d{10})-[0-9a-f]{32}")


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain the latest ``versions`` that differ in their files, plus any that was current in the last ``hours``.

    A reader is pinned to the version it opened, so ``hours`` should exceed the longest job that reads the store.
    """

    versions: int = 1
    hours: float = 0

    def __post_init__(self) -> None:
        if self.versions < 1 or self.hours < 0:
            raise ValueError(
                f"the current version is always kept, and hours cannot be negative: {self}"
            )


def iter_versions(table: Table) -> Iterator[Table]:
    """Iterate over the unexpired versions, newest first."""
    return map(table.as_of, reversed(_readable_version_range(table)))


def get_version(table: Table, version: int) -> Table:
    """Return a version from :func:`iter_versions`. An expired one raises ``LookupError`` even if its files exist."""
    if version not in _readable_version_range(table):
        raise LookupError(
            f"version {version} of {table.path} has expired or was never committed"
        )
    return table.as_of(version)


def restore_version(table: Table, version: int) -> Table:
    """Restore the log or the ledger to an earlier version, for example after a bad import.

    No data is copied. The restore commits a new version, so it can itself be undone. Derived tables and reports are
    rebuilt on their next refresh.
    """
    if not table.layout.is_record:
        raise ValueError(
            f"{table.path} is derived from other tables; restore those instead"
        )
    return table.emptied().commit(get_version(table, version).folders)


def expire_versions(
    table: Table, retention: RetentionPolicy = RetentionPolicy()
) -> list[str]:
    """Expire the versions outside ``retention`` and return the folders left for manual deletion.

    The oldest retained version is committed first, so an interrupted run never exposes a version with missing files.
    """
    retained = list(_iter_retained_versions(table, retention))
    unreferenced = _list_unreferenced_folders(
        table, {folder for version in retained for folder in version.folders}
    )
    if unreferenced and retained[-1].version > _readable_version_range(table).start:
        table.commit(table.folders, oldest_version=retained[-1].version)
    return [
        folder
        for folder in unreferenced
        if not files.remove_if_owned(table.spark, folder)
    ]


def list_unused_folders(table: Table) -> list[str]:
    """List the folders left by expired versions and aborted writes. They are safe to delete while jobs are running."""
    return _list_unreferenced_folders(
        table,
        {folder for version in iter_versions(table) for folder in version.folders},
    )


def count_data_files(table: Table) -> int:
    """Count the data files in the table's own folder, including those of older versions."""
    if not files.exists(table.spark, f"{table.path}/data"):
        return 0
    reader = table.spark.read.schema(table.schema).option("recursiveFileLookup", True)
    return len(reader.parquet(f"{table.path}/data").inputFiles())


def _readable_version_range(table: Table) -> range:
    return range(table.marks.get("oldest_version", 1), table.version + 1)


def _iter_retained_versions(
    table: Table, retention: RetentionPolicy
) -> Iterator[Table]:
    cutoff = time.time() - 3600 * retention.hours
    successor = table
    n_distinct = 1
    for version in iter_versions(table):
        n_distinct += version.folders != successor.folders
        if n_distinct > retention.versions and successor.committed_at <= cutoff:
            return
        yield version
        successor = version


def _list_unreferenced_folders(table: Table, referenced: Collection[str]) -> list[str]:
    """List unreferenced owned folders, skipping uncommitted versions because their writes may still be in progress."""
    referenced_parents, owned = {folder.rpartition("/")[0] for folder in referenced}, []
    for name in files.list_names(table.spark, f"{table.path}/data"):
        if (match := _VERSION_FOLDER_PATTERN.fullmatch(name)) and int(
            match["version"]
        ) <= table.version:
            owned += (
                table.parts_in(folder)
                if (folder := f"data/{name}") in referenced_parents
                else [folder]
            )
    return [table.locate(folder) for folder in owned if folder not in referenced]
