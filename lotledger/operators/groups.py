"""Exact ranks, medians and sliding-window metrics for groups of any size.

A window function processes a whole group in one task. That is fastest for a small group such as
a city block, but causes severe skew for a commune holding a third of the country's rows.
``apply_per_group`` counts the rows in each group, then runs the same computation with window
functions for ordinary groups and across multiple partitions for hot groups.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
)

from lotledger.operators.joins import lookup_skewed
from lotledger.session import checkpointed, get_hot_group_rows, get_shuffle_partitions

SortOrder = Sequence[Column | str]
WindowMeasures = Callable[[WindowSpec], Mapping[str, Column]]


class GroupAggregator:
    """Adds per-group measures when each group fits in one task. All measures share one shuffle."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self._window = Window.partitionBy(*keys)

    def aggregate(self, df: DataFrame, **measures: Column) -> DataFrame:
        """Add a column for each aggregate, computed over the row's entire group."""
        return df.withColumns(
            {name: m.over(self._window) for name, m in measures.items()}
        )

    def position(self, df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group. ``order`` must not produce ties."""
        row_number = F.row_number().over(self._window.orderBy(*order))
        return df.withColumn(output_col, row_number.cast("bigint"))

    def rank(
        self, df: DataFrame, value_col: str, output_col: str, descending: bool = False
    ) -> DataFrame:
        """Add the row's rank: 1 plus the number of rows in its group that sort strictly before it."""
        rank_expr = F.rank().over(
            self._window.orderBy(desc(value_col) if descending else value_col)
        )
        return df.withColumn(output_col, rank_expr.cast("bigint"))

    def median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the group's exact median as a double. ``value_col`` must not contain nulls."""
        return self.aggregate(df, **{output_col: F.median(value_col)})

    def sliding(
        self, df: DataFrame, order: SortOrder, max_offset: int, measures: WindowMeasures
    ) -> DataFrame:
        """Add window measures that read at most ``max_offset`` preceding or following rows."""
        return df.withColumns(dict(measures(self._window.orderBy(*order))))


class SkewedGroupAggregator(GroupAggregator):
    """Computes the same measures for hot groups that must be split across multiple tasks."""

    def aggregate(self, df: DataFrame, **measures: Column) -> DataFrame:
        aggregates = df.groupBy(*self.keys).agg(
            *[m.alias(name) for name, m in measures.items()]
        )
        return lookup_skewed(df, aggregates, self.keys)

    def position(self, df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
        running_counts = self._running_count(df.withColumn("_count", lit(1)), order)
        return running_counts.select(*df.columns, col("_through").alias(output_col))

    def rank(
        self, df: DataFrame, value_col: str, output_col: str, descending: bool = False
    ) -> DataFrame:
        running_counts = self._running_count(
            self._value_counts(df, value_col),
            [desc(value_col) if descending else value_col],
        )
        ranks = running_counts.select(
            *self.keys,
            value_col,
            (col("_through") - col("_count") + 1).alias(output_col),
        )
        return lookup_skewed(df, ranks, [*self.keys, value_col])

    def median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        running_counts = self._running_count(
            self._value_counts(df, value_col), [value_col]
        )
        cumulative = col("_through")
        size = col("_size")
        middle = running_counts.filter(
            (2 * (cumulative - col("_count")) <= size) & (2 * cumulative >= size)
        )
        medians = middle.groupBy(*self.keys).agg(
            avg(col(value_col).cast("double")).alias(output_col)
        )
        return lookup_skewed(df, medians, self.keys)

    def sliding(
        self, df: DataFrame, order: SortOrder, max_offset: int, measures: WindowMeasures
    ) -> DataFrame:
        # Split each group into chunks, replicating rows near a boundary into the adjacent chunk.
        chunk_size = max(get_hot_group_rows(df.sparkSession), max_offset)
        lag_chunk, own_chunk, lead_chunk = (
            floor((col("_at") + n) / chunk_size) for n in (-max_offset, 0, max_offset)
        )
        replicated = self.position(df, order, "_at").withColumn(
            "_stretch", explode(array_distinct(array(lag_chunk, own_chunk, lead_chunk)))
        )
        window = Window.partitionBy(*self.keys, "_stretch").orderBy("_at")
        with_measures = replicated.withColumns(dict(measures(window)))
        return with_measures.filter(col("_stretch") == own_chunk).drop(
            "_at", "_stretch"
        )

    def _value_counts(self, df: DataFrame, value_col: str) -> DataFrame:
        return df.groupBy(*self.keys, value_col).agg(F.count("*").alias("_count"))

    def _running_count(self, df: DataFrame, order: SortOrder) -> DataFrame:
        """Add the running total (``_through``) and the group total (``_size``) of ``_count``.

        Rows are range-partitioned. Each partition's running total is computed independently, then
        offset by the totals of the preceding partitions. Range boundaries are sampled, so the
        checkpoint is required for both steps to see the same partitions.
        """
        repartitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *order
        )
        with_partition_id = checkpointed(
            repartitioned.withColumn("_slice", spark_partition_id())
        )
        partition_keys = [*self.keys, "_slice"]

        count = F.sum("_count")
        offsets = (
            with_partition_id.groupBy(*partition_keys)
            .agg(count.alias("_count"))
            .select(
                *partition_keys,
                (count.over(self._window.orderBy("_slice")) - col("_count")).alias(
                    "_offset"
                ),
                count.over(self._window).alias("_size"),
            )
        )
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = lookup_skewed(
            with_partition_id.withColumn("_through", count.over(window)),
            offsets,
            partition_keys,
        )
        return totals.withColumn("_through", col("_through") + col("_offset"))


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot`` to groups above the hot-group row threshold and ``ordinary`` to the rest."""
    df = checkpointed(df)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys = group_sizes.filter(
        col("_size") > get_hot_group_rows(df.sparkSession)
    ).drop("_size")
    if hot_keys.isEmpty():
        return ordinary(df)
    hot_keys = checkpointed(hot_keys)
    hot_rows = checkpointed(lookup_skewed(df, hot_keys, keys, "semi"))
    return ordinary(lookup_skewed(df, hot_keys, keys, "anti")).unionByName(
        hot(hot_rows)
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupAggregator], DataFrame],
) -> DataFrame:
    """Run ``transform(df, aggregator)`` with the ``GroupAggregator`` suited to each group's size."""
    return dispatch_by_group_size(
        df,
        keys,
        ordinary=lambda subset: transform(subset, GroupAggregator(keys)),
        hot=lambda subset: transform(subset, SkewedGroupAggregator(keys)),
    )
