"""Shard rows in Hilbert-curve order so that filters on any clustering column skip most files.

Each dimension is quantised into equal-frequency cells, rows are sorted by their cell's Hilbert
index, and the sorted table is split into contiguous ranges. Rows that are close on the curve are
close in every dimension, so each range has a small bounding box.

Only built-in expressions are used. Rows are shuffled once, with range partitioning that can split
even identical rows, so neither a shard nor a hot key is confined to a single task.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    count_if,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType

from lotledger.llm.tables import unique_column_name
from lotledger.session import run_concurrently, materialize
from lotledger.sources.snapshots import publish

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class HilbertLayout:
    """Cluster rows by ``dimensions`` of ``2 ** bits`` cells, ordering within a cell by ``ties``.

    Shard row counts differ by at most one. If a ``weight`` column is set, each shard's total weight
    is instead within one row's weight of the mean.
    """

    dimensions: Sequence[str]
    n_shards: int = 16
    bits: int = 8
    ties: Sequence[str] = ("doc_id",)
    weight: str | None = None

    def __post_init__(self):
        if not (0 < len(self.dimensions) <= 8 and 0 < self.bits <= 12):
            raise ValueError("a layout has 1 to 8 dimensions of 1 to 12 bits")
        if len(self.dimensions) * self.bits > 63 or self.n_shards < 1:
            raise ValueError(
                "the curve index must fit 63 bits, and there must be a shard"
            )


def _rotate_right(bits: Column, shift: Column, width: int) -> Column:
    doubled = shiftleft(bits, width).bitwiseOR(bits)
    return call_function("shiftright", doubled, pmod(shift, width)).bitwiseAND(
        (1 << width) - 1
    )


def hilbert_index(coordinates: Column, n_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of a cell from its coordinate array (Hamilton, 2006).

    Each level takes one bit of every coordinate, transforms that corner into the current cube's
    frame, and reads the subcube's position and frame from a small lookup table.
    """

    def gray_encode(number: int) -> int:
        return number ^ number >> 1

    def build_subcube(position: int) -> Column:
        odd = position - 1 | 1
        entry, axis = (
            (gray_encode(odd - 1), (odd ^ odd + 1).bit_length() - 1)
            if position
            else (0, 0)
        )
        fields = {"place": position, "entry": entry, "axis": axis}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    subcube_by_corner = array(
        *map(build_subcube, sorted(range(1 << n_dimensions), key=gray_encode))
    )

    def build_state(index: Column, entry: Column, rotation: Column) -> Column:
        return struct(
            index.alias("index"), entry.alias("entry"), rotation.alias("turn")
        )

    def descend(state: Column, level: Column) -> Column:
        corner = sum(
            getbit(coordinates[i], level) * (1 << i) for i in range(n_dimensions)
        )
        rotated = _rotate_right(
            corner.bitwiseXOR(state["entry"]), state["turn"], n_dimensions
        )
        subcube = get(subcube_by_corner, rotated)
        return build_state(
            shiftleft(state["index"], n_dimensions) + subcube["place"],
            state["entry"].bitwiseXOR(
                _rotate_right(subcube["entry"], -state["turn"], n_dimensions)
            ),
            state["turn"] + subcube["axis"] + 1,
        )

    initial_state = build_state(lit(0).cast("bigint"), lit(0), lit(1))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, descend)["index"]


def _bisect_floor(starts: Column, n_starts: int, value: Column) -> Column:
    """Binary-search sorted ``starts`` for the index of the last item <= ``value``, or 0 if none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(starts, index + step) <= value, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(max(n_starts - 1, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _int_array_literal(numbers: Iterable[int]) -> Column:
    """Build an array from a single literal, since one entry per partition can make it very long."""
    return from_json(lit(str(list(numbers))), "array<bigint>")


class _RankedRows:
    """Sorted ``rows`` with a zero-based global ``rank`` and equal-weight bucket assignment.

    The sorted table is materialized because its range boundaries come from sampling. One row per
    partition is collected to the driver.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], weight: Column):
        row_id_col = unique_column_name(rows, "number")
        self.rows = materialize(
            rows.orderBy(*order).withColumn(row_id_col, monotonically_increasing_id())
        )
        partition_id = shiftright(row_id_col, _ROW_BITS).cast("int")
        totals = self.rows.groupBy(partition_id).agg(struct(count("*"), F.sum(weight)))
        totals_by_partition = dict(totals.collect())
        ordered_totals = (
            totals_by_partition.get(i, (0, 0))
            for i in range(max(totals_by_partition, default=0) + 1)
        )
        row_offsets, weight_offsets = (
            [0, *accumulate(sizes)] for sizes in zip(*ordered_totals)
        )
        self.n_rows = row_offsets[-1]
        self._total = weight_offsets[-1]
        self.rank = get(_int_array_literal(row_offsets), partition_id) + col(
            row_id_col
        ) % (1 << _ROW_BITS)
        running_weight = F.sum(weight).over(
            Window.partitionBy(partition_id).orderBy(row_id_col)
        )
        self._middle = (
            get(_int_array_literal(weight_offsets), partition_id)
            + running_weight
            - weight / 2
        )

    def run(self, n_buckets: int) -> Column:
        """Return the equal-weight bucket that contains the midpoint of the row's weight range."""
        return least(
            floor(self._middle * n_buckets / max(self._total, 1)), lit(n_buckets - 1)
        )


def quantised(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a cell below ``2 ** bits`` using its exact quantile across all rows.

    Cells preserve value order, with nulls first, and equal values map to the same cell.
    """
    counts = rows.select(col(dimension).alias("value")).groupBy("value").count()
    ranked = _RankedRows(counts, ["value"], col("count"))
    cells = ranked.rows.select("value", ranked.run(1 << bits).alias("cell"))
    lower_bounds = sorted(
        cells.groupBy("cell").agg(F.min(struct("value"))["value"]).collect()
    )
    starts = lit([value for _, value in lower_bounds]).cast(
        ArrayType(counts.schema["value"].dataType)
    )
    index = _bisect_floor(starts, len(lower_bounds), col(dimension))
    return get(_int_array_literal(cell for cell, _ in lower_bounds), index)


def _shard_starts(ranked: _RankedRows, layout: HilbertLayout) -> list[int]:
    """Return each shard's starting rank. An empty shard starts where the next one does."""
    shards = range(layout.n_shards)
    if layout.weight is None:
        return [-(-shard * ranked.n_rows // layout.n_shards) for shard in shards]
    buckets = ranked.rows.select(ranked.run(layout.n_shards), ranked.rank).toDF(
        "run", "rank"
    )
    min_ranks = [
        *sorted(buckets.groupBy("run").min("rank").collect()),
        (layout.n_shards, ranked.n_rows),
    ]
    return [min_ranks[bisect_left(min_ranks, (shard,))][1] for shard in shards]


def assign_shards(rows: DataFrame, layout: HilbertLayout) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Dimensions can be of any atomic type. Nulls sort first, and null or negative weights count as 0.
    All rows are preserved regardless of size. Rows with the same cell and ``ties`` get adjacent
    slots in unspecified order. With fewer rows than shards, some shards are empty; empty input
    returns no rows. Existing columns with these three names are replaced; all others pass through.
    """
    curve_col = unique_column_name(rows, "curve")
    row_id_col = unique_column_name(rows, "arrival")
    quantisers = (
        partial(quantised, rows, name, layout.bits) for name in layout.dimensions
    )
    coordinates = array(*run_concurrently(rows.sparkSession, *quantisers))
    indexed = rows.withColumns(
        {curve_col: coordinates, row_id_col: monotonically_increasing_id()}
    ).withColumn(
        curve_col, hilbert_index(col(curve_col), len(layout.dimensions), layout.bits)
    )
    weight = col(layout.weight).cast("bigint") if layout.weight else lit(1)
    ranked = _RankedRows(
        indexed, [curve_col, *layout.ties, row_id_col], greatest(weight, lit(0))
    )
    starts = _int_array_literal(_shard_starts(ranked, layout))
    shard = _bisect_floor(starts, layout.n_shards, ranked.rank)
    slot = ranked.rank - get(starts, shard)
    new_cols = {"curve_index": col(curve_col), "shard": shard, "slot": slot}
    passthrough_cols = [
        f"`{name}`" for name in rows.columns if name.lower() not in new_cols
    ]
    return ranked.rows.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write the next version of ``path``, partitioned by shard with files in curve order.

    No extra shuffle is needed, and large shards are written by multiple tasks. Returns the table
    read back from storage. Parquet min/max statistics let filters on any dimension skip row groups.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    writer = sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    )
    spark = sharded_df.sparkSession
    return spark.read.schema(sharded_df.schema).parquet(
        publish(spark, path, writer.parquet)
    )


def _compute_column_stats(
    rows: DataFrame, group_key: Column, dimensions: Sequence[str]
) -> DataFrame:
    def aggregate_dimensions(agg_func: Callable[[str], Column]) -> Column:
        return struct(*(agg_func(name).alias(name) for name in dimensions))

    return rows.groupBy(group_key).agg(
        count("*").alias("n_rows"),
        aggregate_dimensions(F.min).alias("lowest"),
        aggregate_dimensions(F.max).alias("highest"),
        aggregate_dimensions(lambda name: count_if(isnull(name))).alias("n_nulls"),
    )


def compute_shard_stats(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard ``n_rows`` and each dimension's ``lowest``, ``highest`` and ``n_nulls``."""
    return _compute_column_stats(sharded_df, col("shard"), dimensions)


def _relative_file_path(table: DataFrame) -> Column:
    """Return a row's shard directory and file name, which are stable if the table is copied."""
    return substring_index(table.metadataColumn("_metadata")["file_path"], "/", -2)


def compute_file_stats(table: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute column statistics per ``file`` of a written table.

    A file covers a shorter range of the curve than a shard, so its bounds are tighter.
    """
    return _compute_column_stats(
        table, _relative_file_path(table).alias("file"), dimensions
    )


def read_with_data_skipping(
    table: DataFrame, stats: DataFrame, ranges: Mapping[str, tuple | None]
) -> DataFrame:
    """Return rows within every dimension's range, skipping files that the statistics rule out.

    ``stats`` holds shard-level or file-level statistics. Ranges are inclusive, and a ``None`` bound
    is unbounded. Passing ``None`` instead of a range selects rows where the dimension is null.
    """

    def overlaps(
        min_value: Column, max_value: Column, lower: object, upper: object
    ) -> Column:
        meets_lower = max_value.isNotNull() if lower is None else max_value >= lower
        return meets_lower if upper is None else meets_lower & (min_value <= upper)

    row_filter = lit(True)
    for name, bounds in ranges.items():
        value = col(name)
        min_max = (col("lowest")[name], col("highest")[name])
        stats = stats.filter(
            overlaps(*min_max, *bounds) if bounds else col("n_nulls")[name] > 0
        )
        row_filter &= overlaps(value, value, *bounds) if bounds else value.isNull()
    key_name, key_expr = (
        ("file", _relative_file_path(table))
        if "file" in stats.columns
        else ("shard", col("shard"))
    )
    return table.filter(
        key_expr.isin([row[key_name] for row in stats.select(key_name).collect()])
        & row_filter
    )
