"""Tests that page parsing uses bounded memory. The padded pages are synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from lotledger.plans.prepared import prepared_roll_report
from lotledger.plans.reports import report_refresh
from lotledger.sources.pages import extract_fields, extract_table
from lotledger.streaming.requests import property_report_stream
from tests.awkward import generate_edge_case_rows
from tests.expected import compute_expected_rows
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def task_of(spark, monkeypatch):
    """Return a helper that captures the function an extractor passes to mapInArrow."""
    pages_df = spark.createDataFrame([], "page_id bigint, html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, func, schema: func)
    return lambda extract, *args: extract(pages_df, *args)


def measure_peak_bytes(task, html_pages: list[str], is_expected_row) -> int:
    """Run the task on one batch of pages, check its output and return peak Python memory usage."""
    batch = pa.record_batch({"page_id": range(len(html_pages)), "html": html_pages})
    n_read = 0
    tracemalloc.start()
    try:
        output_batches = list(task(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        assert row["page_id"] == n_read and is_expected_row(row)
        n_read += 1
    assert n_read == len(html_pages)
    return peak_bytes


def test_memory_is_bounded_for_large_batch(task_of):
    html_pages = [f"<table id=t><tr><td>{n:020000}</table>" for n in range(1000)]
    task = task_of(extract_table, "t", {"cell": 1})

    def is_expected_row(row):
        return row["body_rows"] == [
            {"row_no": 1, "n_cells": 1, "cell": f"{row['page_id']:020000}"}
        ]

    assert measure_peak_bytes(task, html_pages, is_expected_row) < 5e6


def test_memory_is_bounded_for_pages_with_distinct_templates(task_of):
    html_pages = [
        f"<script>{n:060000}</script><div id=r><b>{n}</b></div>" for n in range(1000)
    ]
    task = task_of(extract_fields, "r", {"value": "b"})
    assert (
        measure_peak_bytes(
            task, html_pages, lambda row: row["value"] == str(row["page_id"])
        )
        < 25e6
    )


def test_evicted_templates_are_freed_without_garbage_collection(task_of):
    html_pages = [
        f"<input value={n:060000}><b id=r>Lot</b><div>{n}</div>" for n in range(1000)
    ]
    task = task_of(extract_fields, "r", {}, {"value": "lot"})
    # Disable GC because thousands of pages may be parsed between full collections.
    gc.disable()
    try:
        assert (
            measure_peak_bytes(
                task, html_pages, lambda row: row["value"] == str(row["page_id"])
            )
            < 40e6
        )
    finally:
        gc.enable()


@pytest.mark.parametrize(
    "job", [prepared_roll_report, property_report_stream, report_refresh]
)
def test_report_jobs_read_large_pages_in_small_batches(
    spark, awkward, land, batch_sizes, job
):
    rows = generate_edge_case_rows()
    padding = f"<!--{' ' * (20_000_000 // len(rows['treasury_pages']))}-->"
    rows["treasury_pages"] = [
        page | {"html": page["html"] and padding + page["html"]}
        for page in rows["treasury_pages"]
    ]
    assert_same_rows(
        collect_rows(job(spark, land(**rows))), compute_expected_rows(job, awkward)
    )
    assert max(batch_sizes()) < 5e6 + len(padding) < sum(batch_sizes())
