"""Sinks that write a stream to a table until all available input is processed.

Per-key state lives in Spark's state store, so a batch never reads its output table back. Final
rows go to Spark's Parquet sink. Rows that a later batch may update are appended with their
``batch_id``, and the latest row per key is the current one. Retries are idempotent: a batch
replayed after an interruption appends the same rows again, which does not change the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotledger.operators.rows import latest
from lotledger.session import get_batch_bytes, checkpointed
from lotledger.sources.folders import create_marker
from lotledger.streaming.arrivals import read_parquet_stream

BATCH_ID_COLUMN = "batch_id"


class ParquetSink(NamedTuple):
    """A folder of Parquet files that a stream appends to."""

    spark: SparkSession
    path: str
    schema: StructType

    def rows(self) -> DataFrame:
        """Read all rows written so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the sink as a streaming source for a downstream query."""
        return read_parquet_stream(
            self.spark, self.path, self.schema, get_batch_bytes(self.spark)
        )


def get_latest_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from the output of ``write_update_stream``."""
    return latest(updates, keys, [BATCH_ID_COLUMN]).drop(BATCH_ID_COLUMN)


def get_current_group_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's current rows from the table written by ``maintain_derived_groups``."""
    return get_latest_updates(updates, keys).select(inline("rows"))


def _run_until_caught_up(writer: DataStreamWriter, out: str, name: str) -> None:
    checkpoint = f"{out}/progress/{name}"
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, out: str, name: str, on_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call ``on_batch`` with the new and updated rows of each uncommitted micro-batch."""
    _run_until_caught_up(
        stream.writeStream.outputMode("update").foreachBatch(on_batch), out, name
    )


def write_append_stream(stream: DataFrame, out: str, name: str) -> ParquetSink:
    """Append each row to the table ``name`` exactly once."""
    _run_until_caught_up(
        stream.writeStream.format("parquet").option("path", f"{out}/{name}"), out, name
    )
    return ParquetSink(stream.sparkSession, f"{out}/{name}", stream.schema)


def write_update_stream(
    aggregates: DataFrame,
    out: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ParquetSink:
    """Apply ``transform`` to each batch's updated aggregates and append the result to ``name``."""
    spark = aggregates.sparkSession
    path = f"{out}/{name}"

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return transform(batch_df).withColumn(
            BATCH_ID_COLUMN, lit(batch_id).cast("bigint")
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepare_batch(batch_df, batch_id).write.parquet(path, mode="append")

    create_marker(spark, f"{path}/_STARTED")
    for_each_batch(aggregates, out, name, append_batch)
    return ParquetSink(
        spark,
        path,
        prepare_batch(spark.createDataFrame([], aggregates.schema), 0).schema,
    )


def maintain_derived_groups(
    stream: DataFrame,
    out: str,
    name: str,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``derive`` to each group's rows so far, store the result in ``name`` and return it.

    A late row may invalidate everything derived from its group, so each updated group is fully
    recomputed. The state holds a group's distinct rows in one array, so pre-aggregate the input to
    a bounded number of rows per group.
    """

    def recompute_groups(updated_groups: DataFrame) -> DataFrame:
        # Checkpoint the batch, since each re-evaluation would update the state store again.
        updated_groups = checkpointed(updated_groups)
        derived = derive(updated_groups.select(*keys, inline("known")))
        # Union in the updated keys so that a group with no derived rows left is cleared.
        rows = derived.select(*keys, struct("*").alias("row"))
        rows_and_keys = rows.unionByName(
            updated_groups.select(*keys), allowMissingColumns=True
        )
        return rows_and_keys.groupBy(*keys).agg(collect_list("row").alias("rows"))

    distinct_rows = collect_set(struct(*stream.drop(*keys).columns)).alias("known")
    sink = write_update_stream(
        stream.groupBy(*keys).agg(distinct_rows), out, name, recompute_groups
    )
    return get_current_group_rows(sink.rows(), keys)


def maintain_running_totals(
    versions: DataFrame,
    out: str,
    name: str,
    keys: Sequence[str],
    compute_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain and return the sums from ``compute_totals`` over each key's highest row version.

    Versions are compared by their non-key columns, in order, and a key should receive at most one
    per batch. Each batch retracts the sums of superseded rows and adds those of their
    replacements, so the table ``name`` stores per-batch deltas.
    """
    # In a streaming query this is the batch timestamp, which is stable when a batch is replayed.
    batch_timestamp = current_timestamp()
    version = struct(
        *versions.drop(*keys).columns, batch_timestamp.alias("seen_in")
    ).alias("version")
    by_key = versions.select(*keys, version).groupBy(*keys)
    prior_versions = F.filter("known", lambda row: row["seen_in"] != batch_timestamp)
    changes = by_key.agg(collect_list("version").alias("known")).select(
        *keys, array_max(prior_versions).alias("old"), array_max("known").alias("new")
    )

    columns = compute_totals(versions).columns
    group_keys = [column for column in columns if column in keys]
    measures = [column for column in columns if column not in keys]

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(column).alias(column) for column in measures)
        )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        batch_df = checkpointed(batch_df)
        old_totals = compute_totals(
            batch_df.dropna(subset="old").select(*keys, "old.*")
        )
        retractions = old_totals.withColumns(
            {column: -col(column) for column in measures}
        )
        return sum_measures(
            compute_totals(batch_df.select(*keys, "new.*")).union(retractions)
        )

    return sum_measures(
        write_update_stream(changes, out, name, compute_deltas).rows().distinct()
    )
