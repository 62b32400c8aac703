"""Streaming readers for landed tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.session import get_batch_bytes
from lotledger.sources.folders import get_content_size, is_folder, get_modified_millis
from lotledger.sources.snapshots import pin_setting, reuse_or_publish
from lotledger.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, max_bytes: int
) -> DataFrame:
    """Stream a folder's Parquet files, even those a week late, which Spark skips by default."""
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader.schema(schema).parquet(folder)


def _split_into_delivery_files(
    spark: SparkSession, input_dir: str, name: str, out: str, n_files: int
) -> str:
    """Split a single-file table into several files once. The source must not change afterwards."""
    path = table_path(input_dir, name)
    df = read_table(spark, input_dir, name)
    fingerprint = f"{get_content_size(spark, path).n_bytes}-bytes-at-{get_modified_millis(spark, path)}"
    pin_setting(spark, out, name, fingerprint)
    write_files = df.repartition(n_files).write.parquet
    return reuse_or_publish(spark, f"{out}/deliveries/{name}", write_files)


def read_arrivals(
    spark: SparkSession, input_dir: str, name: str, out: str, n_batches: int
) -> DataFrame:
    """Read a landed table as a stream of micro-batches within the session's byte limit.

    A table that would fit in fewer batches is still split into about ``n_batches``. A folder is
    streamed in place, so files added later are picked up. New rows cannot be detected in a
    single-file table, so resuming raises an error if that file has changed.
    """
    path = table_path(input_dir, name)
    if not is_folder(spark, path):
        min_files = math.ceil(
            get_content_size(spark, path).n_bytes / get_batch_bytes(spark)
        )
        path = _split_into_delivery_files(
            spark, input_dir, name, out, max(min_files, n_batches)
        )
    max_bytes = min(
        get_batch_bytes(spark), get_content_size(spark, path).n_bytes // n_batches + 1
    )
    return read_parquet_stream(spark, path, SCHEMAS[name], max_bytes)
