"""Hadoop FileSystem helpers for any storage the session can access: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_OWNER_MARKER = f"_written-by-{uuid.uuid4().hex}"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI for use outside Spark."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet."""
    fs, source_path = _resolve(spark, source)
    target_path = _resolve(spark, target)[1]
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"cannot rename {source} to {target}")
    fs.cancelDeleteOnExit(source_path)


def write_owner_marker(spark: SparkSession, folder: str) -> None:
    """Mark a new folder as owned by this run. Readers skip the marker file because its name starts with ``_``."""
    write_text(spark, f"{folder}/{_OWNER_MARKER}", "")


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if it contains this run's owner marker."""
    if exists(spark, f"{folder}/{_OWNER_MARKER}"):
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    create_folder(spark, folder)
    fs.deleteOnExit(hadoop_path)


def remove_early(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder created by ``create_temp_folder``. Other paths are ignored."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
