"""Tables that are updated by key, stored as Parquet partitioned by ``version`` and ``key_bucket``.

An update writes the affected buckets under the next version. Reads take each bucket from the
highest version that contains it and has a ``_SUCCESS`` marker. Nothing is overwritten, so an
interrupted write leaves the table unchanged.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lotledger.session import get_key_buckets
from lotledger.sources.folders import create_marker, exists, list_partition_numbers
from lotledger.sources.snapshots import (
    SUCCESS_MARKER,
    NO_SUCCESS_MARKER_OPTIONS,
    get_or_record_setting,
)

_VERSION, _BUCKET = "version", "key_bucket"


def _list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    folders = (
        f"{path}/{_VERSION}={version}"
        for version in list_partition_numbers(spark, path, _VERSION)
    )
    return [folder for folder in folders if exists(spark, f"{folder}/{SUCCESS_MARKER}")]


def read_versioned_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Read current rows, optionally limited to ``buckets``. An empty table requires ``schema``."""
    latest_paths = {
        bucket: f"{version_path}/{_BUCKET}={bucket}"
        for version_path in _list_complete_versions(spark, path)
        for bucket in list_partition_numbers(spark, version_path, _BUCKET)
        if buckets is None or bucket in buckets
    }
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        *latest_paths.values()
    )


class VersionedTable:
    """A versioned table whose rows are bucketed by a hash of their ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = schema

    def _bucket(self) -> Column:
        n_buckets = get_or_record_setting(
            self._spark, self._path, "buckets", get_key_buckets(self._spark)
        )
        # Cast keys to string so that the hash does not depend on integer width.
        key_hash = xxhash64(*(col(key).cast("string") for key in self._keys))
        return pmod(key_hash, lit(int(n_buckets)))

    def _write(self, df: DataFrame, replaced_buckets: Collection[int] = ()) -> None:
        next_version = (
            max(list_partition_numbers(self._spark, self._path, _VERSION), default=0)
            + 1
        )
        folder = f"{self._path}/{_VERSION}={next_version}"
        # Rebalance to write few files per bucket while still splitting buckets skewed by a hot key.
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        bucketed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            _BUCKET
        ).parquet(folder)
        for empty_bucket in set(replaced_buckets) - set(
            list_partition_numbers(self._spark, folder, _BUCKET)
        ):
            create_marker(self._spark, f"{folder}/{_BUCKET}={empty_bucket}/_EMPTY")
        create_marker(self._spark, f"{folder}/{SUCCESS_MARKER}")

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table is not initialized."""
        return read_versioned_table(self._spark, self._path, self._schema, buckets)

    def start_with(self, build: Callable[[], DataFrame]) -> None:
        """Write the initial rows, unless the table is already initialized."""
        if not _list_complete_versions(self._spark, self._path):
            self._write(build())

    def revise(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the buckets that the keys in ``updates_df`` hash to, and return the full table.

        ``merge`` maps the existing rows of those buckets to their new rows, and may only add keys
        that are present in ``updates_df``.
        """
        if affected_buckets := set(
            updates_df.agg(collect_set(self._bucket())).first()[0]
        ):
            self._write(merge(self.read(affected_buckets)), affected_buckets)
        return self.read()


def upsert_rows(updates_df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert rows by ``keys``, creating the table if it does not exist."""

    def merge(existing_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
        return existing_df.join(updates_df, join_condition, "anti").unionByName(
            updates_df
        )

    VersionedTable(updates_df.sparkSession, path, keys, updates_df.schema).revise(
        updates_df, merge
    )
