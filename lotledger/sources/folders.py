"""Path utilities built on the Hadoop FileSystem API, using the session's configuration."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSize(NamedTuple):
    """File count and total size in bytes at or under a path."""

    n_files: int
    n_bytes: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def children(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each direct child, using the store's paginated listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    status_iterator = file_system.listStatusIterator(hadoop_path)
    while status_iterator.hasNext():
        status = status_iterator.next()
        yield status.getPath().getName(), status.isDirectory()


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the folder's ``column=N`` partitions in ascending order."""
    matches = (
        re.fullmatch(f"{column}=(-?[0-9]+)", name)
        for name in list_child_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def get_content_size(spark: SparkSession, path: str) -> ContentSize:
    """Return the count and total size in bytes of the files at or under the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return ContentSize(summary.getFileCount(), summary.getLength())


def get_modified_millis(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every executor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")
