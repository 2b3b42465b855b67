"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to ``folder``. Creating an empty file is atomic on object stores too."""
    file_system, marker_path = locate(spark, f"{folder}/{_COMMIT_MARKER}")
    file_system.create(marker_path, True).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a commit marker."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_subdirs(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of committed directories in ``folder`` that start with ``prefix``."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, pattern = locate(spark, f"{escaped_folder}/{prefix}*/{_COMMIT_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)
