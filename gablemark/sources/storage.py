"""Directory and small-file utilities for any Hadoop file system Spark is configured to use."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str = "Input") -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path, which may be a glob pattern."""
    if not exists(spark, path) and not glob_exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Set the modification times of a directory's files so that they increase in name order."""
    now_ms = int(time.time() * 1000)
    for age_ms, name in enumerate(reversed(list_dir(spark, directory))):
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, now_ms - age_ms, -1)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory to a new path."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        False,
        conf,
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def committed_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` if the block succeeds.

    Readers therefore never see a partially written ``target``, and a failed attempt does not
    block a retry.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    staging_dir = f"{fs.makeQualified(hadoop_path).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    yield staging_dir
    if fs.exists(hadoop_path):
        raise FileExistsError(f"Another writer has already committed {target}")
    rename(spark, staging_dir, target)
