"""Output tables stored as versioned, immutable folders.

The current version of a table at ``path`` is the highest of ``path/v00001``, ``path/v00002``, ...
that contains a ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job can read a table
while writing its next version, an interrupted write leaves the last complete version current, and
a rerun cannot duplicate rows.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.session import run_concurrently
from lotledger.sources.folders import list_child_names, create_marker, exists, rename

SUCCESS_MARKER = "_SUCCESS"
WITHDRAWN_MARKER = "_WITHDRAWN"
# Writer options that suppress the _SUCCESS marker, so the caller decides when a folder is complete.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = list_child_names(spark, path)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{5,}", name))


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version's folder, or None if there is none or it is withdrawn."""
    folders = (
        f"{path}/v{version:05d}"
        for version in reversed(_list_version_numbers(spark, path))
    )
    latest = next(
        (folder for folder in folders if exists(spark, f"{folder}/{SUCCESS_MARKER}")),
        None,
    )
    return (
        None
        if latest is None or exists(spark, f"{latest}/{WITHDRAWN_MARKER}")
        else latest
    )


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` on the table's next version folder, mark it complete and return its path."""
    folder = f"{path}/v{max(_list_version_numbers(spark, path), default=0) + 1:05d}"
    write(folder)
    create_marker(spark, f"{folder}/{SUCCESS_MARKER}")
    return folder


def withdraw(spark: SparkSession, path: str) -> None:
    """Publish a tombstone, leaving the table without a current version until the next publish."""
    if find_current_version(spark, path):
        publish(
            spark,
            path,
            lambda folder: create_marker(spark, f"{folder}/{WITHDRAWN_MARKER}"),
        )


def write_snapshot(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = False,
) -> DataFrame:
    """Write the rows as the table's next Parquet version and return a DataFrame that reads it.

    Use ``rebalance`` when there are many partitions: the shuffle keeps the file count per
    partition low while splitting a skewed partition across many tasks.
    """
    spark = rows.sparkSession
    output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    folder = publish(spark, path, output_df.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def write_snapshots(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write independent tables concurrently, each under its name, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_snapshot, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(spark, *writes)


def write_lines(lines: DataFrame, path: str, extension: str = ".txt") -> str:
    """Write one string column as the next version of a UTF-8 text table; return its folder."""
    spark = lines.sparkSession

    def write_text_files(folder: str) -> None:
        lines.write.options(**NO_SUCCESS_MARKER_OPTIONS).text(folder)
        for name in list_child_names(spark, folder):
            if (new_name := re.sub(r"\.txt$", extension, name)) != name:
                rename(spark, f"{folder}/{name}", f"{folder}/{new_name}")

    return publish(spark, path, write_text_files)


def _require_current_version(spark: SparkSession, path: str) -> str:
    if (folder := find_current_version(spark, path)) is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return folder


def read_snapshot(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the table's latest complete version.

    Pass ``schema`` for a partitioned table, since partition folder names carry no types.
    """
    folder = _require_current_version(spark, path)
    if schema is None:
        return spark.read.parquet(folder)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .select(*StructType.fromDDL(schema).names)
    )


def read_commune_partitions(
    spark: SparkSession, path: str, schema: str, codes: Iterable[int]
) -> DataFrame:
    """Read the given communes' partitions without listing any other partition folder."""
    folder = _require_current_version(spark, path)
    partition_paths = filter(
        partial(exists, spark), (f"{folder}/commune_code={code}" for code in codes)
    )
    df = spark.read.schema(schema).option("basePath", folder).parquet(*partition_paths)
    return df.select(*StructType.fromDDL(schema).names)


def pin_setting(spark: SparkSession, folder: str, name: str, value: object) -> None:
    """Record a setting that the folder's data depends on; raise ValueError if it has changed."""
    if (recorded := get_or_record_setting(spark, folder, name, value)) != str(value):
        raise ValueError(
            f"{folder} was started with {name}={recorded}; use a new folder for {value}"
        )


def get_or_record_setting(
    spark: SparkSession, folder: str, name: str, value: object
) -> str:
    """Return the folder's recorded value for a setting, recording ``value`` if there is none."""
    prefix = f"_{name}="
    marker = next(
        (n for n in list_child_names(spark, folder) if n.startswith(prefix)), None
    )
    if marker is None:
        create_marker(spark, f"{folder}/{prefix}{value}")
    return marker.removeprefix(prefix) if marker else str(value)


def reuse_or_publish(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    refresh: bool = False,
    built_for: str | None = None,
) -> str:
    """Return the current version's folder, publishing a new version if needed or on ``refresh``.

    ``built_for`` is a cache key describing the settings that the table depends on. A version built
    with different settings is not reused.
    """
    marker = (
        f"_BUILT_FOR_{hashlib.sha256(built_for.encode()).hexdigest()}"
        if built_for
        else SUCCESS_MARKER
    )
    folder = find_current_version(spark, path)
    if refresh or folder is None or not exists(spark, f"{folder}/{marker}"):
        folder = publish(spark, path, write)
        create_marker(spark, f"{folder}/{marker}")
    return folder


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    built_for: str | None = None,
) -> DataFrame:
    """Read a Parquet table, calling ``build`` to create it only if no version can be reused."""

    def build_and_write(folder: str) -> None:
        build().write.parquet(folder)

    reuse_or_publish(spark, path, build_and_write, refresh, built_for)
    return read_snapshot(spark, path)


def _list_complete_parts(spark: SparkSession, path: str) -> dict[int, str]:
    names = (
        name
        for name in list_child_names(spark, path)
        if re.fullmatch("part-[0-9]+", name)
    )
    folders = {name: find_current_version(spark, f"{path}/{name}") for name in names}
    return {
        int(name.removeprefix("part-")): folder
        for name, folder in folders.items()
        if folder
    }


def write_part(rows: DataFrame, path: str, number: int) -> None:
    """Write one part of an incremental table, superseding any earlier part with that number."""
    publish(rows.sparkSession, f"{path}/part-{number}", rows.write.parquet)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all complete parts of an incremental table."""
    return spark.read.schema(schema).parquet(
        *_list_complete_parts(spark, path).values()
    )


def append_parts(spark: SparkSession, path: str, parts: Iterable[DataFrame]) -> None:
    """Commit the parts one at a time, so an interruption loses only the part in progress."""
    next_number = max(_list_complete_parts(spark, path), default=0) + 1
    for number, df in enumerate(parts, next_number):
        write_part(df, path, number)
