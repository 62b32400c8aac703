"""Tests for Hilbert curve indexing, balanced range sharding, and min/max data skipping."""

import math
import random
import zlib
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotledger.llm.jobs import hilbert_shards
from lotledger.llm.sharding import (
    HilbertLayout,
    assign_shards,
    compute_file_stats,
    hilbert_index,
    quantised,
    read_with_data_skipping,
    compute_shard_stats,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    create_test_df,
)
from tests.support import collect_rows, settings

POINT_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), x=pa.float64(), y=pa.int64(), day=pa.date32())
)
# Disable AQE coalescing so that even small tables span several range partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_cells_in_curve_order(spark, n_dimensions, bits):
    """Return all grid cells sorted by Hilbert index."""
    cells = pa.table({"cell": list(product(range(1 << bits), repeat=n_dimensions))})
    index_col = hilbert_index(col("cell"), n_dimensions, bits)
    indexed_cells = sorted(
        spark.createDataFrame(cells).select(index_col, "cell").collect()
    )
    assert [index for index, _ in indexed_cells] == list(range(len(cells)))
    return [tuple(cell) for _, cell in indexed_cells]


def quantize_values(values, bits):
    counts = Counter(values)
    cumulative_count = 0
    cells = {}
    for value in sorted(counts, key=lambda value: (value is not None, value)):
        cells[value] = (2 * cumulative_count + counts[value] << bits) // (
            2 * len(values)
        )
        cumulative_count += counts[value]
    return [cells[value] for value in values]


def sort_by_slot(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    shard_sizes = Counter(row["shard"] for row in sorted_rows)
    assert [row["slot"] for row in sorted_rows] == [
        n for size in shard_sizes.values() for n in range(size)
    ]
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(sorted_rows))
    return sorted_rows, shard_sizes


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 5), (3, 4), (5, 2)])
def test_curve_visits_adjacent_cells_and_keeps_subcubes_contiguous(
    spark, n_dimensions, bits
):
    cells = get_cells_in_curve_order(spark, n_dimensions, bits)
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(cells))
    for level in range(1, bits):
        subcubes = [tuple(coord >> level for coord in cell) for cell in cells]
        assert sum(a != b for a, b in pairwise(subcubes)) == len(set(subcubes)) - 1


def test_cells_are_exact_quantiles(spark):
    rng = random.Random(0)
    values = [*[None] * 7, *[5] * 200, *(rng.randrange(-50, 500) for _ in range(400))]
    df = create_test_df(
        spark, [(n, 0.0, value) for n, value in enumerate(values)], POINT_SCHEMA
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_row_counts(df, "doc_id", quantised(df, "y", 5))
    assert actual == Counter(enumerate(quantize_values(values, 5)))


def test_shards_match_reference_sort(spark):
    rng = random.Random(1)
    days = [None, *(date(2025, 1, 1 + n) for n in range(9))]
    points = [
        (n, rng.gauss(0, 1), rng.choice([0, 0, n]), rng.choice(days))
        for n in range(500)
    ]
    with settings(spark, NO_COALESCE_CONF):
        layout = HilbertLayout(("x", "y", "day"), n_shards=7, bits=3)
        sorted_rows, shard_sizes = sort_by_slot(
            collect_rows(
                assign_shards(create_test_df(spark, points, POINT_SCHEMA), layout)
            )
        )
    cells = zip(*(quantize_values(values, 3) for values in list(zip(*points))[1:]))
    indexes = list(map(get_cells_in_curve_order(spark, 3, 3).index, cells))
    assert [row["doc_id"] for row in sorted_rows] == sorted(
        range(500), key=indexes.__getitem__
    )
    assert list(shard_sizes) == list(range(7)) and set(shard_sizes.values()) == {71, 72}


@pytest.mark.parametrize("equal_bytes", [False, True])
def test_job_balances_shards_by_rows_or_bytes(
    spark, sample, sample_documents, equal_bytes
):
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = hilbert_shards(spark, sample.folder, equal_bytes=equal_bytes)
    sorted_rows, shard_sizes = sort_by_slot(collect_rows(sharded_df))
    texts = {
        document["doc_id"]: document["text"].encode() for document in sample_documents
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sorted_rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    weights = [row["size"] if equal_bytes else 1 for row in sorted_rows]
    for shard in range(16):
        shard_weight = sum(
            weight for weight, row in zip(weights, sorted_rows) if row["shard"] == shard
        )
        assert abs(shard_weight - sum(weights) / 16) < max(weights)
    assert list(shard_sizes) == list(range(16))
    assert {row["law"] for row in sorted_rows} == {"bytes" if equal_bytes else "rows"}


@pytest.mark.parametrize("weight", [None, "doc_id"])
def test_assigns_slots_to_edge_case_and_heavily_duplicated_rows(spark, weight):
    df = create_test_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(0, 100_000), "ka"),
            *[(2, "same", "vo")] * 300,
        ],
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            df, HilbertLayout(("lang", "text"), 4, weight=weight)
        )
    passthrough_columns = [name for name in df.columns if name != "slot"]
    assert sharded_df.columns == [*passthrough_columns, "curve_index", "shard", "slot"]
    assert collect_row_counts(sharded_df, *passthrough_columns) == collect_row_counts(
        df, *passthrough_columns
    )
    _, shard_sizes = sort_by_slot(collect_rows(sharded_df))
    assert list(shard_sizes) == [0, 1, 2, 3] and (
        weight or set(shard_sizes.values()) == {78}
    )


@pytest.mark.parametrize(
    ("n_rows", "weight"), [(0, None), (0, "y"), (3, None), (3, "y")]
)
def test_fewer_rows_than_shards(spark, n_rows, weight):
    df = create_test_df(spark, [(n, 1.0, 1) for n in range(n_rows)], POINT_SCHEMA)
    sharded_df = assign_shards(df, HilbertLayout(("x",), weight=weight))
    assert list(sort_by_slot(collect_rows(sharded_df))[1].values()) == [1] * n_rows


def test_range_filter_on_either_dimension_prunes_shards(spark, tmp_path):
    grid = [(32 * x + y, float(x), y) for x in range(32) for y in range(32)]
    sharded_df = assign_shards(
        create_test_df(spark, grid, POINT_SCHEMA), HilbertLayout(("x", "y"))
    )
    written_df = write_shards(sharded_df, str(tmp_path))
    stats_df = spark.createDataFrame(
        compute_shard_stats(written_df, ("x", "y")).toArrow()
    )
    matching_shards = {
        row.shard for row in written_df.filter("x < 8 OR y >= 24").collect()
    }
    assert len(matching_shards) == 7
    for shard in set(range(16)) - matching_shards:
        for file in tmp_path.glob(f"v*/shard={shard}/*.parquet"):
            file.write_text("unreadable")
    assert read_with_data_skipping(written_df, stats_df, {"x": (0, 7)}).count() == 256
    assert read_with_data_skipping(written_df, stats_df, {"y": (24, 30)}).count() == 224
    assert (
        read_with_data_skipping(
            written_df, stats_df, {"x": (3, 3), "y": (25, 99)}
        ).count()
        == 7
    )


def test_file_stats_prune_files_within_single_shard(spark, tmp_path):
    grid = [(32 * x + y, float(x), y or None) for x in range(32) for y in range(32)]
    sharded_df = assign_shards(
        create_test_df(spark, grid, POINT_SCHEMA), HilbertLayout(("x", "y"), n_shards=1)
    )
    written_df = write_shards(sharded_df, str(tmp_path), rows_per_file=64)
    stats_df = spark.createDataFrame(
        compute_file_stats(written_df, ("x", "y")).toArrow()
    )
    matching_files = collect_row_counts(
        written_df.filter("x >= 24 OR y IS NULL"), "_metadata.file_name"
    )
    assert (stats_df.count(), len(matching_files)) == (16, 7)
    for file in tmp_path.glob("v*/shard=0/*.parquet"):
        if (file.name,) not in matching_files:
            file.write_text("unreadable")
    assert (
        read_with_data_skipping(written_df, stats_df, {"x": (24, None)}).count() == 256
    )
    assert (
        read_with_data_skipping(
            written_df, stats_df, {"x": (30, 31), "y": (None, None)}
        ).count()
        == 62
    )
    nulls_df = read_with_data_skipping(
        written_df, stats_df, {"x": (None, 2), "y": None}
    )
    assert collect_row_counts(nulls_df, "doc_id") == {(0,): 1, (32,): 1, (64,): 1}
    assert (
        nulls_df.columns == written_df.columns
        and read_with_data_skipping(written_df, stats_df, {"x": (40, 50)}).isEmpty()
    )


@pytest.mark.parametrize(
    "rising",
    [
        [-math.inf, 0.0, math.nan],
        [b"", b"\x7f", b"\xff"],
        ["", "\uffff", "😀"],
        [Decimal("-1.5"), Decimal("0.001"), Decimal(10**20)],
        [datetime(year, 1, 1, tzinfo=UTC) for year in (1970, 2000, 2100)],
    ],
    ids=lambda values: type(values[0]).__name__,
)
def test_quantization_preserves_order_of_atomic_types(spark, rising):
    df = spark.createDataFrame(pa.table({"place": range(4), "value": [None, *rising]}))
    assert collect_row_counts(df, "place", quantised(df, "value", 2)) == {
        (n, n): 1 for n in range(4)
    }


def test_rejects_layout_exceeding_63_bits():
    with pytest.raises(ValueError, match="63 bits"):
        HilbertLayout(tuple("abcdefgh"))
