"""Helpers for adding columns and for deduplicating, ranking and nesting rows by group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from lotledger.functions.logic import evaluate_once


def with_parsed_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, without downstream filters re-evaluating them."""
    parsed = evaluate_once(
        struct(*[column.alias(name) for name, column in columns.items()])
    )
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, parsed.alias("_parsed")).select(
        *passthrough_cols, "_parsed.*"
    )


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key by ``order``, with ``summed`` columns totalled over the group.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles one row per
    task. The whole row is shuffled as one struct, so select only the required columns beforehand.
    """
    row = struct(*[name for name in rows.columns if name not in (*keys, *summed)])
    latest_rows = rows.groupBy(*keys).agg(
        max_by(row, struct(*order)).alias("_winner"),
        *[F.sum(name).alias(name) for name in summed]
    )
    return latest_rows.select(*keys, "_winner.*", *summed)


def top_n_rows(
    rows: DataFrame,
    n: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows overall, or per group with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle. For groups, this requires ``n`` to be
    within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not by:
        return rows.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(position, row_number).filter(col(position) <= n)


def collect_sorted_list(
    order: Sequence[str], columns: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate ``columns`` of rows matching ``where`` into a struct array sorted by ``order``."""
    item = struct(*order, *[name for name in columns if name not in order])
    items = sort_array(collect_list(item if where is None else when(where, item)))
    if list(columns[: len(order)]) == list(order):
        return items
    return transform(
        items, lambda row: struct(*[row[name].alias(name) for name in columns])
    )


def nest_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return one row per group, with its rows collected into the sorted array ``output_col``.

    Each array is held as a single value, so use this only when group sizes are bounded.
    """
    return rows.groupBy(*by).agg(collect_sorted_list(order, columns).alias(output_col))
