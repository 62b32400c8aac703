"""Tests for batch job output tables and rerun behaviour.

All lines, pages and files, including malformed ones, are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pytest

from lotledger.domain import Period
from lotledger.plans import arrears, certificates, reports, roll
from lotledger.sources.markup import build_tree, split_markup
from lotledger.sources.revisions import read_versioned_table
from lotledger.sources.snapshots import find_current_version
from tests import builders
from tests.builders import (
    timestamp_at,
    key,
    build_line_rows,
    page,
    roll_line,
    build_stored_row,
)
from tests.expected import compute_expected_rows
from tests.support import assert_same_rows, collect_rows, tuples


def test_etl_publishes_index_and_reuses_snapshot(spark, land, out, kept):
    lines = build_line_rows(
        *[roll_line(lot) for lot in range(7)], roll_line(commune_code=5)
    )
    roll.roll_etl(spark, land(roll_lines=lines), out)
    assert kept("audit", "n_rows", "n_keys") == [(7, 7)]
    assert kept("preview", "lot") == [(lot,) for lot in range(5)]
    assert spark.read.text(find_current_version(spark, f"{out}/index")).count() == 7

    assert roll.roll_etl(spark, "/no/such/input", out).count() == 7
    assert (
        roll.roll_etl(spark, land(roll_lines=lines), out, commune_codes=[5]).count()
        == 1
    )
    assert (
        roll.roll_etl(spark, land(), out, commune_codes=[5], refresh=True).count() == 0
    )


def test_etl_reports_index_rejected_for_duplicate_keys(spark, land, out, kept):
    roll.roll_etl(
        spark,
        land(roll_lines=build_line_rows(roll_line(9), roll_line(9), roll_line(2))),
        out,
    )
    assert kept("audit") == [(3, 2, "refused: property_key '9-1-15108' names 2 rows")]
    assert kept("repeated_keys", "lot") == [(9,), (9,)]
    assert find_current_version(spark, f"{out}/index") is None


def test_load_reconciles_line_counts_and_is_idempotent(
    spark, land, out, kept, tmp_path
):
    input_dir = land(
        roll_lines=build_line_rows(roll_line(), "junk", " ", roll_line(period="20253"))
    )
    roll.national_roll_load(spark, input_dir, out)
    assert roll.national_roll_load(spark, input_dir, out).count() == 1
    assert kept("file_counts") == [("roll.txt", 4, 1, 2, 1)]
    assert kept("quarantine", "line_id", "reason") == [
        (2, "bad_key"),
        (4, "bad_period"),
    ]
    assert (
        tmp_path / "out/roll/v00002/tax_year=2025/semester=1/commune_code=15108"
    ).is_dir()


def test_reload_overwrites_only_target_period(spark, land, out, kept):
    def reload(*lines, period=Period(2025, 1)):
        stored_rows = [build_stored_row(1, 2024, 2, 7), build_stored_row(2, 2025, 1, 8)]
        input_dir = land(roll_snapshots=stored_rows, roll_lines=build_line_rows(*lines))
        summary_df = roll.roll_period_reload(spark, input_dir, out, period=period)
        return tuples(summary_df, "tax_year", "total_assessed")

    assert reload(roll_line(3, total=5), roll_line(period="20242")) == [
        (2024, 7),
        (2025, 5),
    ]
    assert kept("set_aside", "reason") == [("other_period",)]
    assert reload(period=Period(2024, 2)) == [(2025, 5)]


def test_upsert_is_order_independent_and_idempotent(spark, land, out, revised):
    base_lines = build_line_rows(roll_line(1, total=10), roll_line(3, total=30), "junk")
    correction_lines = build_line_rows(
        roll_line(1, total=11), "more junk", file_name="fix.txt", first_id=9
    )

    def upsert(lines):
        stored_rows = [build_stored_row(1, 2024, 2, 1), build_stored_row(2, 2024, 2, 2)]
        master_df = roll.roll_upsert(
            spark, land(roll_snapshots=stored_rows, roll_lines=lines), out
        )
        return tuples(master_df, "lot", "assessed_total", "outcome")

    upsert(correction_lines)
    merged_rows = upsert(base_lines)
    assert merged_rows == [(1, 11, "updated"), (2, 2, "kept"), (3, 30, "inserted")]
    assert revised("merged_files", "file_name") == [("fix.txt",), ("roll.txt",)]
    assert revised("quarantine", "line_text") == [("junk",), ("more junk",)]

    versions = set(Path(out).glob("master/version=*"))
    assert upsert(base_lines + correction_lines) == merged_rows
    assert set(Path(out).glob("master/version=*")) == versions


def test_older_page_does_not_overwrite_newer_empty_statement(spark, land, out):
    empty_page = page(1, builders.build_treasury_page([]), minutes=5)
    older_page = page(2, builders.build_treasury_page([("30-04-2025", "CLP", "5")]))
    arrears.ledger_refresh(spark, land(treasury_pages=[empty_page]), out)
    assert arrears.ledger_refresh(
        spark, land(treasury_pages=[older_page]), out
    ).isEmpty()


def test_arrears_statement_uses_as_of_date(spark, land, out, kept):
    due_dates = [
        "30-11-2025",
        "30-09-2025",
        "30-09-2025",
        "01-07-2025",
        "31-02-2025",
        "",
    ]
    pages = [
        page(
            1,
            builders.build_treasury_page(
                [(due_date, "CLP", "0,00") for due_date in due_dates]
            ),
        ),
        page(2, ""),
    ]
    statement_df = arrears.arrears_statement(
        spark, land(treasury_pages=pages), out, as_of=date(2025, 7, 1)
    )
    assert tuples(statement_df, "row_no", "status") == [(2, "next_due"), (4, "overdue")]
    assert kept("faulty_rows", "row_no", "reason") == [
        (5, "bad_date"),
        (6, "incomplete"),
    ]
    assert kept("unusable_pages", "page_id", "reason") == [(2, "unusable_page")]


def test_invalid_instalments_are_quarantined_with_raw_values(spark, land, out, kept):
    base_row = {
        **key(),
        "captured_at": timestamp_at(),
        "currency": " CLP ",
        "balance_text": "5",
    }
    due_dates = ["30-04-2025", "30/04/2025 ", None]
    movements = [
        base_row | {"row_no": n, "due_text": due_date}
        for n, due_date in enumerate(due_dates)
    ]
    arrears.instalment_status(spark, land(movements=movements), out)
    assert kept("quarantine", "row_no", "due_text", "currency", "reason") == [
        (1, "30/04/2025 ", " CLP ", "bad_date"),
        (2, None, " CLP ", "incomplete"),
    ]


def test_assessment_history_writes_json_series_and_rejects(spark, land, out, kept):
    contents = {
        builders.build_certificate_path(name="a.pdf"): builders.build_pdf(
            [builders.format_assessment_line()]
        ),
        builders.build_certificate_path(name="b.pdf"): builders.build_pdf(["nothing"]),
        builders.build_certificate_path(name="c.pdf"): b"",
        "inbox/d.pdf": builders.build_pdf([builders.format_assessment_line()]),
    }
    files = [
        {"file_path": path, "modified_at": timestamp_at(), "file_bytes": content}
        for path, content in contents.items()
    ]
    certificates.assessment_history(spark, land(certificate_files=files), out)
    (line,) = spark.read.text(find_current_version(spark, f"{out}/series")).first()
    assert json.loads(line) == {**key(), "labels": ["2024 - 1"], "values": [1000]}
    assert kept("set_aside", "reason") == [
        ("damaged",),
        ("keyless",),
        ("no_statement",),
    ]


def test_incremental_report_refresh_matches_full_rebuild(spark, awkward, out):
    requests = awkward.rows("report_requests")
    stored_ids = {
        row["request_id"]
        for row in requests
        if row["requested_at"] < reports.REPORT_CUTOFF
    }
    all_reports = compute_expected_rows(reports.property_report, awkward)
    expected = [report for report in all_reports if report["request_id"] in stored_ids]
    for _ in range(2):
        reports.report_refresh(spark, awkward.folder, out)
        assert_same_rows(
            collect_rows(read_versioned_table(spark, f"{out}/report_store")), expected
        )


def test_property_report_accepts_single_request(spark, awkward):
    expected_report = compute_expected_rows(reports.property_report, awkward)[0]
    query = "SELECT * EXCLUDE requested_at FROM report_requests"
    single_request = awkward.arrow(
        f"{query} WHERE request_id = {expected_report['request_id']}"
    )
    report_df = reports.property_report(
        spark, awkward.folder, requests=spark.createDataFrame(single_request)
    )
    assert_same_rows(collect_rows(report_df), [expected_report])


def test_export_writes_page_or_rejection_reason_per_request(
    spark, land, out, kept, tmp_path
):
    request = {
        "requested_at": timestamp_at(),
        "region_name": "r",
        "commune_name": "c",
        "street": "prat",
    }
    certificate_rows = [
        {
            "file_path": builders.build_certificate_path(name=f"{year}.pdf"),
            "modified_at": timestamp_at(),
            "file_bytes": builders.build_pdf(
                [builders.format_assessment_line(year, amount=amount)]
            ),
        }
        for year, amount in ((2021, "500"), (2022, "750"), (2025, "1.000"))
    ]
    input_dir = land(
        communes=[
            {"ord": 1, "region_name": "R", "commune_name": "C", "commune_code": 15108}
        ],
        roll_lines=build_line_rows(roll_line(1, address="PRAT 8"), roll_line(2)),
        report_requests=[
            request | {"request_id": n, "house_number": str(n)} for n in (10, 11)
        ],
        # This address simulates HTML injection and must be rendered as plain text.
        detail_pages=[
            page(
                1,
                builders.build_detail_page(address="&lt;b>x", total_text="1234"),
                lot=2,
            )
        ],
        treasury_pages=[
            page(
                1,
                builders.build_treasury_page([("30-04-2025", "UTM", "1.002,5")]),
                lot=2,
            )
        ],
        certificate_files=[
            file | {"file_path": file["file_path"].replace("lot=1", "lot=2")}
            for file in certificate_rows
        ],
    )
    files_df = reports.report_page_export(spark, input_dir, out)
    assert tuples(files_df, "file_path") == [("report_10.html",)]
    assert kept("rejected_requests", "request_id", "reason") == [(11, "no_property")]

    markup, texts = split_markup(
        (tmp_path / "out/pages/v00001/report_10.html").read_text("utf-8")
    )
    document = build_tree(markup)
    row_classes = {
        tuple(
            "".join(texts[cell.span()]) for cell in row.children("td")
        ): row.attribute("class")
        for row in document.descendants("tr")
    }
    assert row_classes["2", "<b>x", "$1.234"] == "subject"
    assert row_classes["1", "–", "–"] is None
    assert ("30-04-2025", "UTM", "1.002,5") in row_classes
    (polyline,) = document.descendants("polyline")
    assert polyline.attribute("points") == "120.0,107.5 255.0,61.3 660.0,15.0"
