"""Tests for tracing lot lineage across key changes using the strict matching rule."""

import pytest

from lotledger.plans.comparables import lot_lineage, pooled_lot_lineage
from lotledger.plans.terms_sql import CURRENT_ROLL, KEY, DEDUPLICATED_SNAPSHOTS
from lotledger.sources.snapshots import read_snapshot
from tests.builders import key, build_line_rows, roll_line
from tests.support import Tables, assert_same_rows, collect_rows, tuples

# Lot number, address, and assessed total for each semester from 2023-1 to 2024-2.
STORED_LOTS = [
    (1, "PRAT 10", [100, None, None, None]),
    (2, "prat  10", [None, 120, None, None]),
    (3, "PRAT 10 DP 1", [None, None, 300, 300]),
    (4, "PRAT 10-B", [None, None, 100, 100]),
    (5, "SUR 5 LC 1", [10, 10, 10, 10]),
    (6, "SUR 5 LC 2", [None, 30, 30, 30]),
    (8, "CAMPO S/N", [5, None, None, None]),
    (9, "CAMPO S/N", [None, 5, 5, 5]),
    (10, "TORRE 1 DP 1", [7, 7, None, None]),
    (11, "TORRE 1 DP 2", [None, None, 7, 7]),
    (12, "LAGO 3", [9, None, 9, 9]),
    (13, "LAGO 3", [None, 9, 9, 9]),
]


@pytest.fixture(scope="module")
def traced(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lineage")
    snapshot_rows = [
        key(lot)
        | {"row_id": 10 * lot + n, "tax_year": 2023 + n // 2, "semester": n % 2 + 1}
        | {"refuse_flag": "", "address": address, "assessed_total": total}
        for lot, address, totals in STORED_LOTS
        for n, total in enumerate(totals)
        if total
    ]
    lines = build_line_rows(roll_line(7, address="SUR 5", total=50))
    tables = Tables.write(folder, roll_snapshots=snapshot_rows, roll_lines=lines)
    lineage_df = pooled_lot_lineage(spark, tables.folder, f"{folder}/out")
    history_df = read_snapshot(spark, f"{folder}/out/history")
    return {row.lot: row for row in lineage_df.collect()}, history_df


def test_classifies_key_changes(traced):
    lineage, _ = traced
    changes = {
        lot: (row.change_type, row.parent_lot, row.origin_lot, row.inherited_share)
        for lot, row in lineage.items()
        if row.change_type != "original"
    }
    assert changes == {
        2: ("renumbered", 1, 1, 1.0),
        3: ("subdivided", 2, 1, 0.75),
        4: ("subdivided", 2, 1, 0.25),
        7: ("merged", 6, 5, 1.0),
    }
    successors = {
        lot: row.successor_lot for lot, row in lineage.items() if row.successor_lot
    }
    assert successors == {1: 2, 2: 3, 5: 7, 6: 7}


@pytest.mark.parametrize(
    ("lot", "totals", "n_inherited"),
    [(3, [75, 90, 300, 300], 2), (7, [10, 40, 40, 40, 50], 4)],
)
def test_history_inherits_ancestor_totals(traced, lot, totals, n_inherited):
    _, history_df = traced
    rows = tuples(history_df.filter(history_df.lot == lot))
    expected = [(total, n < n_inherited) for n, total in enumerate(totals)]
    assert [row[-2:] for row in rows] == expected


@pytest.mark.parametrize("job", [lot_lineage, pooled_lot_lineage])
def test_source_precedence_is_lines_then_redrawn_rolls_then_snapshots(
    spark, land, out, kept, job
):
    def make_row(row_id, lot, year, semester, total):
        fields = {"refuse_flag": "", "address": "PRAT 10", "assessed_total": total}
        return (
            key(lot)
            | {"row_id": row_id, "tax_year": year, "semester": semester}
            | fields
        )

    folder = land(
        roll_snapshots=[make_row(90, 1, 2024, 1, 80), make_row(91, 1, 2024, 2, 1)],
        redrawn_rolls=[
            make_row(5, 1, 2024, 2, 2),
            make_row(6, 1, 2024, 2, 90),
            make_row(99, 2, 2025, 1, 3),
        ],
        roll_lines=build_line_rows(roll_line(2, address="PRAT 10", total=100)),
    )
    lineage_df = job(spark, folder, out)
    assert tuples(lineage_df, "lot", "change_type") == [
        (1, "original"),
        (2, "renumbered"),
    ]
    assert kept("history", "lot", "assessed_total", "is_inherited") == [
        (1, 80, False),
        (1, 90, False),
        (2, 80, True),
        (2, 90, True),
        (2, 100, False),
    ]


def test_inherited_shares_sum_to_one_per_parent(spark, sample):
    successors_df = pooled_lot_lineage(spark, sample.folder).filter(
        "change_type != 'original'"
    )
    by_parent = successors_df.groupBy(
        "commune_code", "parent_block", "parent_lot", "change_type"
    )
    shares = tuples(by_parent.sum("inherited_share"))
    assert {change_type for *_, change_type, _ in shares} >= {
        "renumbered",
        "subdivided",
        "merged",
    }
    assert [share for *_, share in shares] == pytest.approx([1.0] * len(shares))


@pytest.mark.parametrize("job", [lot_lineage, pooled_lot_lineage])
def test_returns_one_row_per_property_across_sources(spark, awkward, job):
    rolls = (
        DEDUPLICATED_SNAPSHOTS,
        DEDUPLICATED_SNAPSHOTS.replace("roll_snapshots", "redrawn_rolls"),
        CURRENT_ROLL,
    )
    keys = awkward.query(" UNION ".join(f"SELECT {KEY} FROM {roll}" for roll in rolls))
    assert_same_rows(collect_rows(job(spark, awkward.folder).select(*keys[0])), keys)
