"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Nothing outside them is ever deleted.
_made_here: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    filesystem, target_path = _resolve_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    move(spark, temp_path, path)


def create_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder at ``prefix`` plus a random suffix, so it cannot contain another writer's files."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    _made_here.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this process created it or its parent with :func:`create_unique_folder`; return True if so."""
    if _made_here.isdisjoint((folder, folder.rpartition("/")[0])):
        return False
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)
    _made_here.discard(folder)
    return True


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is accessible to all executors and deleted when the application exits.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = create_unique_folder(spark, f"{base_dir.rstrip('/')}/seriescast")
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it on context exit, so long-running streams do not accumulate files."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        remove_if_owned(spark, folder)
