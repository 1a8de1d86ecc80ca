"""Path utilities for any Hadoop-compatible file system that Spark can resolve."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` with a clear message if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input does not exist: {path}")


def split_fs_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its file system URI and the absolute path within that file system."""
    file_system, hadoop_path = _resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", uri.getPath()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a success marker, which Spark writes after all other output."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_completion_time_ms(spark: SparkSession, path: str) -> int:
    """Return when Spark finished writing ``path``, in milliseconds on the file system's clock."""
    file_system, marker_path = _resolve(spark, f"{path}/{SUCCESS_MARKER}")
    return file_system.getFileStatus(marker_path).getModificationTime()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the sorted glob matches under ``folder``, each as a list of relative path segments."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(glob_path) or []
    return sorted(
        status.getPath().toString().split("/")[-depth:] for status in statuses
    )


def list_complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``path`` that have a success marker."""
    return [name for name, _ in glob_paths(spark, path, f"*/{SUCCESS_MARKER}")]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
