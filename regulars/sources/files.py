"""Helpers for directories and small JSON metadata files on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = (".", "_")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, which for a scan is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return any non-hidden name in a directory, or None, avoiding a potentially large listing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(_HIDDEN_PREFIXES):
            return name
    return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises OSError if `target` exists or the rename fails."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_metadata(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Atomically create a JSON metadata file by writing a hidden temp file and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON metadata file at `path`, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
