"""Tests for code paths that handle very large or skewed data, triggered by lowering thresholds."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, raise_error, spark_partition_id, when

from lotledger.domain import STORED_PERIOD
from lotledger.functions.text import address_form
from lotledger.operators.certificates import extract_from_pages
from lotledger.operators.graphs import connected_components, nearest_sources
from lotledger.operators.joins import (
    join_large_lists,
    build_key_prefilter,
    lookup_skewed,
)
from lotledger.operators.report import stale_reports
from lotledger.plans import (
    arrears,
    certificates,
    comparables,
    inputs,
    reports,
    tax_base,
)
from lotledger.plans.matching import place_selection
from lotledger.session import BROADCAST_ROWS, HOT_GROUP_ROWS
from lotledger.sources.pdf import plain_pdf_pages
from lotledger.sources.tables import read_table
from tests import builders
from tests.brute_force.documents import parse_first_statement
from tests.support import assert_same_rows, collect_rows, settings, tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.collect()
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def get_max_task_share(df) -> float:
    partition_ids = [row[0] for row in df.select(spark_partition_id()).collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_skew_handling_does_not_change_stratified_sample(spark, awkward):
    expected = collect_rows(
        tax_base.portal_check_sample(spark, awkward.folder, share=0.4)
    )
    with settings(spark, {HOT_GROUP_ROWS: 3}):
        actual = collect_rows(
            tax_base.portal_check_sample(spark, awkward.folder, share=0.4)
        )
    assert_same_rows(actual, expected)


def test_long_shuffled_chain_is_one_connected_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    rows = [
        (1, node, position + offset)
        for position, node in enumerate(nodes)
        for offset in (0, 1)
    ]
    members_df = spark.createDataFrame(
        rows, "commune_code bigint, node bigint, hub bigint"
    )
    assert tuples(connected_components(members_df)) == [
        (1, node, 0) for node in range(1, 200)
    ]


def test_nearest_sources_traverses_chain_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, node, node + offset, node in (0, 6))
        for node in (*range(8), 20)
        for offset in (0, 1)
    ]
    members_df = spark.createDataFrame(
        rows, "commune_code int, node int, hub int, is_source boolean"
    )
    actual = tuples(nearest_sources(members_df), "node", "hops", "source")
    assert actual == list(
        zip(range(8), [0, 1, 2, 3, 2, 1, 0, 1], [0, 0, 0, 0, 6, 6, 6, 6])
    )


def test_skewed_lookup_of_aggregates_splits_hot_key(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 24).select("id", join_key)
    counts_df = skewed_df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 0.5,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        assert (
            get_max_task_share(skewed_df.join(counts_df, "key").filter("count > 0"))
            > 1 / 3
        )
        assert (
            get_max_task_share(
                lookup_skewed(skewed_df, counts_df, ["key"]).filter("count > 0")
            )
            < 1 / 6
        )


def test_large_list_join_salts_hot_key(spark):
    skewed_df = spark.createDataFrame(
        [(n, 1) for n in range(2000)], "id bigint, key bigint"
    )
    lists_df = spark.createDataFrame(
        [(1, list(range(50)))], "key bigint, items array<int>"
    )
    with settings(spark, {HOT_GROUP_ROWS: 1000}):
        joined_df = join_large_lists(skewed_df, lists_df, ["key"], "id")
        assert joined_df.count() == 2000
        assert get_max_task_share(joined_df) < 1 / 4


def test_key_prefilter_prunes_rows_above_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_ROWS: 4}):
        filtered_rows = tuples(build_key_prefilter(spark.range(40))(spark.range(1000)))
    assert filtered_rows[:40] == [(n,) for n in range(40)] and len(filtered_rows) < 250


def test_many_requests_for_one_block_do_not_parse_other_blocks(spark, land):
    def decode(content):
        return array(
            when(content.contains(b"other"), raise_error("parsed")).otherwise("")
        )

    input_dir = land(
        communes=[builders.build_commune_row()],
        roll_lines=builders.build_line_rows(
            builders.roll_line(), builders.roll_line(1, 2, address="X")
        ),
        report_requests=map(builders.request, range(50)),
        certificate_files=[
            builders.build_certificate_row(
                builders.build_certificate_path(block=block), builders.build_pdf([text])
            )
            for block, text in ((1, "asked for"), (2, "other"))
        ],
    )
    with settings(spark, {BROADCAST_ROWS: 3}):
        assert reports.property_report(spark, input_dir, decode=decode).count() == 50


def test_filter_after_address_normalization_is_pushed_down(spark, awkward, capsys):
    rolls_df = read_table(spark, awkward.folder, "roll_snapshots")
    normalized_df = rolls_df.select(
        "commune_code", address_form("address").alias("form")
    )
    plan = get_executed_plan(normalized_df.filter("commune_code = 15108"), capsys)
    assert "EqualTo(commune_code,15108)" in plan


def test_property_arrears_scans_movements_once(spark, awkward, capsys):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            arrears.property_arrears(spark, awkward.folder), capsys
        )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_statement_is_extracted_across_any_split_of_long_document(spark):
    # Synthetic certificate: a partial match, a statement with a long gap, then a second statement.
    text = (
        f"{'x' * 45}AVALÚO TOTAL al primer semestre de 2020 {'y' * 45}"
        f"AVALÚO TOTAL al segundo semestre de 2021{' ' * 50}:$ 1.234.567{'z' * 45}89"
        + builders.format_assessment_line()
    )
    split_points = list(combinations(range(0, len(text), 3), 2))
    pages = [
        (1, 1, lot, "a.pdf", 5000 * index, page_text)
        for lot, (first, second) in enumerate(split_points)
        for index, page_text in enumerate(
            [text[:first], text[first:second], text[second:]]
        )
    ]
    schema = "commune_code int, block int, lot int, file_name string, page_no int, page_text string"
    expected = parse_first_statement(text)
    extracted_df = extract_from_pages(spark.createDataFrame(pages, schema))
    assert collect_rows(extracted_df.groupBy(*expected).count()) == [
        {**expected, "count": len(split_points)}
    ]


def test_period_read_pushes_down_filter_and_prunes_columns(spark, awkward, capsys):
    plan = get_executed_plan(
        inputs.read_stored_lots(spark, awkward.folder, STORED_PERIOD), capsys
    )
    assert "EqualTo(tax_year,2024)" in plan
    assert "quarterly_tax" not in plan


def test_stale_report_check_scans_only_new_documents(spark, awkward, capsys):
    lots_df = inputs.read_current_roll(spark, awkward.folder, ["address"])
    subjects_df = inputs.load_requested_properties(spark, awkward.folder, lots_df)
    documents = inputs.read_report_documents(spark, awkward.folder, plain_pdf_pages)
    new_documents = documents.landed(
        lambda ingested_at: ingested_at >= reports.REPORT_CUTOFF
    )
    plan = get_executed_plan(stale_reports(subjects_df, lots_df, new_documents), capsys)
    assert "GreaterThanOrEqual(fetched_at" in plan
    assert "file_bytes" not in plan


def test_commune_filter_is_pushed_down_to_page_scans(spark, awkward, capsys):
    documents = inputs.read_report_documents(
        spark, awkward.folder, plain_pdf_pages, [15108]
    )
    for pages_df in (documents.detail_pages, documents.treasury_pages):
        assert "EqualTo(commune_code,15108)" in get_executed_plan(pages_df, capsys)
    assert set(tuples(documents.pdfs, "commune_code")) == {(15108,)}


def test_first_instalments_applies_limit_before_shuffle(spark, awkward, capsys):
    plan = get_executed_plan(arrears.first_instalments(spark, awkward.folder), capsys)
    assert "row_number(), 100, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [place_selection, arrears.arrears_to_assessment, certificates.assessment_panel],
)
def test_lookups_use_equi_joins_without_python_udfs(spark, awkward, capsys, job):
    plan = get_executed_plan(job(spark, awkward.folder), capsys)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "InArrow")
    )
