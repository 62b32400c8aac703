"""Tests for lot succession at the same street and house number, using synthetic tax rolls."""

import random

import pytest
from pyspark.sql.functions import col, lit, struct

from lotledger.operators.succession import find_root_ancestors
from lotledger.plans.comparables import lot_lineage
from lotledger.plans.comparables_sql import LOT_LINEAGE
from lotledger.sources.snapshots import read_snapshot
from tests.builders import key
from tests.support import Tables, assert_same_rows, collect_rows, settings, tuples

# (lot, address, assessed totals keyed by semester offset from 2023-1)
LISTED_LOTS = [
    (1, "PRAT 10", {0: 100}),
    (2, "prat  010 dp 1", {1: 300}),
    (3, "PRAT 10 DP 2", {1: 100}),
    (4, "PRÁT 10 DP 2", {2: 100}),
    (5, "PRAT 10 DP 9", {2: 400}),
    (6, "PRAT 10", {3: 600}),
    (7, "CAMPO S/N", {0: 5}),
    (8, "CAMPO S/N", {1: 5}),
    (9, "LAGO 3", {0: 9}),
    (10, "LAGO 3", {2: 9}),
    (11, "SUR 5", {0: 7, 2: 7}),
    (12, "SUR 5", {1: 7, 3: 7}),
    (13, "SUR 5 LC 1", {3: None}),
    (14, "SUR 5 LC 2", {3: -4}),
]


def build_listed_rows(lots) -> list[dict]:
    rows = (
        property_key
        | {"tax_year": 2023 + offset // 2, "semester": offset % 2 + 1}
        | {"refuse_flag": "", "address": address, "assessed_total": total}
        for property_key, address, totals in lots
        for offset, total in totals.items()
    )
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def traced(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("succession")
    rows = build_listed_rows((key(lot), *listing) for lot, *listing in LISTED_LOTS)
    lineage_df = lot_lineage(
        spark, Tables.write(folder, redrawn_rolls=rows).folder, f"{folder}/out"
    )
    return lineage_df, read_snapshot(spark, f"{folder}/out/history")


def test_address_match_takes_precedence_over_weight(traced):
    lineage_df, _ = traced
    new_lots_df = lineage_df.filter("change_type != 'original'")
    assert tuples(
        new_lots_df, "lot", "change_type", "parent_lot", "origin_lot", "inherited_share"
    ) == [
        (2, "subdivided", 1, 1, 0.75),
        (3, "subdivided", 1, 1, 0.25),
        (4, "renumbered", 3, 1, 0.2),
        (5, "renumbered", 2, 1, 0.8),
        (6, "merged", 5, 1, 1.0),
        (13, "subdivided", 11, 11, None),
        (14, "subdivided", 11, 11, None),
    ]
    successors = tuples(
        lineage_df.dropna(subset="successor_lot"), "lot", "successor_lot"
    )
    assert successors == [(1, 2), (2, 5), (3, 4), (4, 6), (5, 6), (11, 13)]


def test_history_is_inherited_across_all_generations(traced):
    _, history_df = traced

    def get_totals(lot):
        return [row[-2:] for row in tuples(history_df.filter(history_df.lot == lot))]

    assert get_totals(4) == [(20, True), (80, True), (100, False)]
    assert get_totals(6) == [(100, True), (400, True), (500, True), (600, False)]
    assert get_totals(14) == [(None, True), (None, True), (-4, False)]


def test_lineage_matches_pairwise_sql_with_skewed_sites_ties_and_large_totals(
    spark, tmp_path
):
    rng = random.Random(3)
    sites = (
        ["PRAT 10"] * 20
        + [f"SUR {number}" for number in range(40)]
        + ["CAMPO S/N", "7"]
    )
    totals = [None, -1, 0, 5, 5, 9, 2**63 - 2, 2**63 - 1]

    def generate_lot(index):
        property_key = key(index // 3, index % 3, rng.choice([15108, 15108, 7401]))
        address = rng.choice(sites) + rng.choice(["", " DP 1", " dp 2", " BX 1"])
        first_period = rng.randrange(7)
        return (
            property_key,
            address,
            {
                n: rng.choice(totals)
                for n in (first_period, first_period + rng.randrange(3))
            },
        )

    tables = Tables.write(
        tmp_path, roll_snapshots=build_listed_rows(map(generate_lot, range(900)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            collect_rows(lot_lineage(spark, tables.folder)), tables.query(LOT_LINEAGE)
        )


def test_long_chain_resolves_to_root_ancestor(spark):
    parent_key = struct(lit(1).alias("block"), (col("id") - 1).alias("lot"))
    edges_df = spark.range(1, 40).select(lit(7), lit(1), "id", parent_key)
    roots_df = find_root_ancestors(
        edges_df.toDF("commune_code", "block", "lot", "origin")
    )
    assert tuples(roots_df, "lot", "origin") == [(lot, (1, 0)) for lot in range(1, 40)]
