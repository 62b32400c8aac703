"""Tests for serving requests from the record store alone, for any as-of date and exchange rate.

All lines, pages and files, including malformed ones, are synthetic.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from lotledger.plans.matching import address_resolution
from lotledger.plans.record_store import (
    answer_from_records,
    answer_one_request,
    property_record_store,
)
from lotledger.plans.reports import property_report
from lotledger.sources.snapshots import read_snapshot
from tests import builders
from tests.builders import (
    build_certificate_row,
    build_certificate_path,
    build_commune_row,
    build_line_rows,
    page,
    build_pdf,
    roll_line,
)
from tests.expected import compute_expected_rows
from tests.support import Tables, assert_same_rows, collect_rows, tuples

ADDRESS = {"region": "r", "commune": "c", "street": "prat", "number": "10"}


@pytest.fixture(scope="module")
def mined(spark, tmp_path_factory) -> Path:
    """Build a small record store, corrupt one commune's partition and return the output folder."""
    unpaid_instalments = [
        (due_date, "CLP", "5")
        for due_date in ("30-11-2025", "30-09-2025", "30-04-2025")
    ]
    input_tables = Tables.write(
        tmp_path_factory.mktemp("input"),
        roll_lines=build_line_rows(
            roll_line(), roll_line(2, address="X"), roll_line(commune_code=5)
        ),
        detail_pages=[
            page(1, builders.build_detail_page(market_m2_text="2 UF")),
            page(2, None),
        ],
        treasury_pages=[
            page(2, ""),
            page(3, builders.build_treasury_page(unpaid_instalments)),
        ],
        certificate_files=[
            build_certificate_row(
                build_certificate_path(name="a.pdf"),
                build_pdf([builders.format_assessment_line(2020)]),
            ),
            build_certificate_row(
                build_certificate_path(name="b.pdf"), build_pdf(["nothing"])
            ),
            build_certificate_row(build_certificate_path(name="c.pdf"), b""),
            build_certificate_row(
                "inbox/d.pdf", build_pdf([builders.format_assessment_line()])
            ),
        ],
    )
    output_dir = tmp_path_factory.mktemp("out")
    property_record_store(spark, input_tables.folder, str(output_dir))
    (other_commune_file,) = output_dir.glob("records/v00001/commune_code=5/*.parquet")
    other_commune_file.write_text("unreadable")
    return output_dir


def test_record_store_and_communes_table_reproduce_all_reports(
    spark, awkward, land, out
):
    property_record_store(spark, awkward.folder, out)
    minimal_input_dir = land(
        communes=awkward.rows("communes"),
        report_requests=awkward.rows("report_requests"),
    )
    responses = collect_rows(
        answer_from_records(spark, minimal_input_dir, record_store=f"{out}/records")
    )
    statuses = {row["request_id"]: row.pop("status") for row in responses}
    expected_resolutions = compute_expected_rows(address_resolution, awkward)
    assert statuses == {
        row["request_id"]: row["status"] for row in expected_resolutions
    }
    reports = [row for row in responses if statuses[row["request_id"]] == "ok"]
    assert_same_rows(reports, compute_expected_rows(property_report, awkward))


@pytest.mark.parametrize(
    ("as_of", "rate", "overdue", "next_due", "labels"),
    [
        (date(2025, 4, 30), 10, [4], [9], ["2020 - 1"]),
        (date(2026, 1, 1), 7, [11, 9, 4], [], []),
    ],
)
def test_single_request_uses_as_of_date_and_rate(
    spark, mined, land, as_of, rate, overdue, next_due, labels
):
    input_dir = land(communes=[build_commune_row(), build_commune_row("D", 5)])
    options = {
        "record_store": f"{mined}/records",
        "as_of": as_of,
        "rate": Decimal(rate),
    }
    (response,) = answer_one_request(spark, input_dir, **options, **ADDRESS).collect()
    assert [row.due_date.month for row in response.overdue] == overdue
    assert [row.due_date.month for row in response.next_due] == next_due
    assert (response.market_m2_display, response.history.labels) == (
        str(2 * rate),
        labels,
    )
    assert [(lot.lot, lot.is_subject) for lot in response.comparables] == [
        (1, True),
        (2, False),
    ]


def test_unusable_pages_and_files_are_quarantined(spark, mined):
    pages_df = read_snapshot(spark, f"{mined}/unusable_pages")
    assert tuples(pages_df, "portal", "page_id") == [("detail", 2), ("treasury", 2)]
    files_df = read_snapshot(spark, f"{mined}/set_aside")
    assert tuples(files_df, "reason") == [("damaged",), ("keyless",), ("no_statement",)]


def test_store_is_reused_until_refreshed_and_rejected_if_incomplete(
    spark, land, empty, out
):
    property_record_store(spark, land(roll_lines=build_line_rows(roll_line())), out)
    assert property_record_store(spark, "/no/such/input", out).count() == 1
    assert property_record_store(spark, empty.folder, out, refresh=True).count() == 0
    for marker in Path(out).glob("records/*/_SUCCESS"):
        marker.unlink()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        answer_one_request(
            spark, empty.folder, record_store=f"{out}/records", **ADDRESS
        )
