"""Distributed, paginated listing of a folder tree, regardless of file names or file count.

Spark's built-in listing is held entirely on the driver, and omits empty files and names starting
with ``_`` or ``.``. This module distributes the top folder levels across tasks, and each task
streams its results in batches.
"""

import os
import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, struct, timestamp_micros, when
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.session import new_scratch_folder, get_shuffle_partitions
from lotledger.sources.folders import children, qualify_path

_ENTRY_SCHEMA = pa.schema(
    dict(
        file_path=pa.string(),
        is_folder=pa.bool_(),
        n_bytes=pa.int64(),
        micros=pa.int64(),
    )
)
# Number of folder levels listed one at a time, so their entries can be redistributed across tasks.
_DISTRIBUTED_LISTING_LEVELS = 2
_TASK_PAGE = 1024
_TOP_PAGE = 100_000
# A remote tree is listed in parallel from the first level that has more folders than this.
_PARALLEL_LISTING_THRESHOLD = 16


class Entry(NamedTuple):
    """A file or folder. A file's size and modification time are None until fetched."""

    file_path: str
    is_folder: bool
    n_bytes: int | None = None
    micros: int | None = None


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at the qualified ``uri``, for use in tasks."""
    file_system, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(root, file_system)


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _file_infos_to_entries(infos: Iterable[fs.FileInfo]) -> Iterator[Entry]:
    for info in infos:
        if info.is_file:
            yield Entry(info.path, False, info.size, info.mtime_ns // 1000)
        elif info.type == fs.FileType.Directory:
            yield Entry(info.path, True)


def _is_folder(dir_entry: os.DirEntry) -> bool:
    """Return whether the entry is a folder, following symlinks unless they point to an ancestor."""
    if not dir_entry.is_symlink():
        return dir_entry.is_dir()
    return os.path.isdir(dir_entry) and not any(
        parent.samefile(dir_entry) for parent in Path(dir_entry).parents
    )


def _join_path(folder: str, name: str) -> str:
    return f"{folder}/{name}" if folder else name


def iter_folder_entries(root: fs.SubTreeFileSystem, folder: str) -> Iterator[Entry]:
    """Yield a folder's direct children. Mounted folders are scanned lazily, without metadata."""
    if isinstance(root.base_fs, fs.LocalFileSystem):
        with os.scandir(root.base_path + folder) as dir_entries:
            for dir_entry in dir_entries:
                yield Entry(_join_path(folder, dir_entry.name), _is_folder(dir_entry))
    else:
        yield from _file_infos_to_entries(root.get_file_info(fs.FileSelector(folder)))


def _batch_entries(entries: Iterator[Entry], size: int) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, size)):
        yield pa.record_batch(list(zip(*batch)), schema=_ENTRY_SCHEMA)


def _next_level(entries: DataFrame, uri: str, glob: str, is_last: bool) -> DataFrame:
    """List each folder and fetch metadata for matching files. The last level is fully recursive."""

    def expand_entry(root: fs.SubTreeFileSystem, entry: Entry) -> Iterator[Entry]:
        if entry.is_folder:
            for child in iter_folder_entries(root, entry.file_path):
                yield from expand_entry(root, child) if is_last else [child]
        elif fnmatchcase(entry.file_path.rpartition("/")[2], glob):
            has_metadata = entry.n_bytes is not None
            yield from (
                [entry]
                if has_metadata
                else _file_infos_to_entries(root.get_file_info([entry.file_path]))
            )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = open_folder(uri)
        inputs = (Entry(**row) for batch in batches for row in batch.to_pylist())
        return _batch_entries(
            chain.from_iterable(expand_entry(root, entry) for entry in inputs),
            _TASK_PAGE,
        )

    expanded = entries.mapInArrow(expand_batches, from_arrow_schema(_ENTRY_SCHEMA))
    return expanded.repartition(
        get_shuffle_partitions(entries.sparkSession), "file_path"
    )


def _walk_top_levels(spark: SparkSession, path: str) -> Iterator[Entry]:
    """Walk a tree breadth-first until a level has enough folders to list in parallel.

    Yields the files found so far and the folders still to be listed. Distributing a level with
    few folders risks skew, because any one of them may hold most of the tree.
    """
    folders = [""]
    while folders:
        entries = (
            Entry(_join_path(folder, name), is_folder)
            for folder in folders
            for name, is_folder in children(spark, f"{path}/{folder}")
        )
        subfolders = []
        for entry in entries:
            if not entry.is_folder:
                yield entry
            elif len(subfolders) < _PARALLEL_LISTING_THRESHOLD:
                subfolders.append(entry)
            else:
                yield from chain(subfolders, [entry], entries)
                return
        folders = [entry.file_path for entry in subfolders]


def _list_top_level(spark: SparkSession, path: str, uri: str) -> DataFrame:
    """List the root folder or, for a remote tree, all levels covered by ``_walk_top_levels``.

    Arrow returns a remote folder's entries all at once. Hadoop's client paginates them, but can
    only be called from the driver, so each batch is written out before the next is fetched.
    """
    if _is_mounted(uri):
        (root_batch,) = _batch_entries(iter([Entry("", True)]), 1)
        return _next_level(
            spark.createDataFrame(pa.table(root_batch)), uri, "*", is_last=False
        )
    scratch_path = new_scratch_folder(spark)
    written_paths = []
    for batch in _batch_entries(_walk_top_levels(spark, path), _TOP_PAGE):
        spark.createDataFrame(pa.table(batch)).write.parquet(
            scratch_path, mode="append"
        )
        written_paths = [scratch_path]
    entries = spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(
        *written_paths
    )
    return entries.repartition(get_shuffle_partitions(spark), "file_path")


def list_documents(
    spark: SparkSession, path: str, glob: str = "*.pdf", skip: Column | None = None
) -> DataFrame:
    """List all files under ``path`` whose name matches ``glob``, including empty and hidden ones.

    The columns are ``file_path`` (relative to ``path``), ``n_bytes`` and ``modified_at``. Files
    deleted during listing are omitted.

    ``skip`` is a predicate on ``file_path`` for files to exclude. It is also applied to the folders
    distributed across tasks, with a trailing slash on their paths. A matching folder is pruned
    without being listed, so everything under it must match the predicate too.
    """

    def apply_skip_filter(entries: DataFrame) -> DataFrame:
        if skip is None:
            return entries
        match_path = concat("file_path", when(col("is_folder"), "/").otherwise(""))
        candidates = entries.select(
            struct("*").alias("entry"), match_path.alias("file_path")
        )
        return candidates.where(~skip.eqNullSafe(True)).select("entry.*")

    uri = qualify_path(spark, path)
    entries = apply_skip_filter(_list_top_level(spark, path, uri))
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        entries = apply_skip_filter(
            _next_level(
                entries, uri, glob, is_last=level == _DISTRIBUTED_LISTING_LEVELS
            )
        )
    return entries.select(
        "file_path", "n_bytes", timestamp_micros("micros").alias("modified_at")
    )
