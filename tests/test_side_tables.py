"""The tables that jobs write beside their results, and edge cases, against hand-written rows.

The lines, pages and files, broken ones included, are made up for the tests.
"""

import math
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, struct

from lotledger.models import delinquency
from lotledger.plans import certificates, estimates, matching, pages, reports, roll
from tests import builders
from tests.builders import (
    timestamp_at,
    build_certificate_row,
    build_commune_row,
    key,
    build_line_rows,
    page,
    request,
    roll_line,
)
from tests.support import tuples


def index_files(*texts: str) -> list[dict]:
    return [
        {"file_name": f"{n}.json", "json_text": text} for n, text in enumerate(texts)
    ]


def build_certificate_page_row(lot: int, text: str) -> dict:
    return {**key(lot), "file_name": text, "page_no": 1, "page_text": text}


def list_partition_dirs(table: str) -> set[str]:
    return {folder.name for folder in Path(table).glob("v00001/*=*")}


def test_line_findings_are_counted_by_file_and_rule(spark, land, out, kept):
    lines = build_line_rows(
        roll_line(), roll_line(2, period="20253"), roll_line(3, period="20250")
    )
    roll.roll_line_rejects(spark, land(roll_lines=lines), out)
    assert kept("finding_counts") == [("roll.txt", "bad_period", 2)]


@pytest.mark.parametrize("step", [1, -1])
def test_a_byte_order_mark_spoils_its_line_wherever_that_lands(spark, land, step):
    lines = build_line_rows(*[f"﻿{roll_line(1)}", roll_line(2)][::step])
    assert tuples(roll.roll_etl(spark, land(roll_lines=lines)), "lot") == [(2,)]


def test_only_objects_are_records_and_only_whole_documents_count(
    spark, land, out, kept
):
    quoted = (
        r'{"1-2-3":"{\"address\":\"X\",\"tax_year\":2022}", "4-5-6": {"address": "Y"}}'
    )
    forged = '{"1-2-3":{"address":"A"}},{"end of document":null}] junk'
    imported = roll.roll_index_import(
        spark, land(index_files=index_files(quoted, forged)), out
    )
    assert tuples(imported, "lot", "address", "tax_year") == [
        (1, None, None),
        (4, "Y", None),
    ]
    assert kept("quarantine") == [("1.json", forged, "not_a_json_object")]


def test_a_restore_quarantines_what_it_cannot_use(spark, land, out, kept):
    archive = index_files(
        '{"1-1-15108": {"tax_year": 2022, "semester": 2}, "1-<NA>-5": {}}', "{"
    )
    folder = land(index_files=archive, roll_lines=build_line_rows(roll_line()))
    roll.roll_index_restore(spark, folder, out)
    reasons = kept("quarantine", "file_name", "entry_no", "reason")
    assert reasons == [("0.json", 2, "bad_key"), ("1.json", None, "not_a_json_object")]
    assert list_partition_dirs(f"{out}/store") == {"tax_year=2022", "tax_year=2025"}


def test_requests_are_written_as_resolved_or_rejected(spark, land, out, kept):
    asked = [request(1), request(2, number=11)]
    folder = land(
        communes=[build_commune_row()],
        roll_lines=build_line_rows(roll_line(7)),
        report_requests=asked,
    )
    matching.address_resolution(spark, folder, out)
    assert kept("resolved") == [(1, 15108, 1, 7)]
    assert kept("rejected", "request_id", "house_number", "reason") == [
        (2, "11", "no_property")
    ]


def test_pages_to_fetch_are_listed_by_portal_until_they_are_given_up(
    spark, land, out, kept
):
    folder = land(
        communes=[build_commune_row()],
        roll_lines=build_line_rows(*map(roll_line, (1, 2, 3))),
        report_requests=[request(1)],
        detail_pages=[
            page(1, None),
            page(2, ""),
            page(3, None, 2),
            page(4, "<p id=preview>", 3),
        ],
    )
    pages.page_fetch_plan(spark, folder, out, max_attempts=2)
    assert kept("to_fetch", "portal", "lot", "status") == [
        ("detail", 2, "retry"),
        ("treasury", 1, "missing"),
    ]
    assert kept("given_up", "portal", "lot", "n_failed") == [("detail", 1, 2)]


def test_misplaced_certificates_are_listed_and_left_where_they_are(
    spark, land, out, kept
):
    inbox = Path(land(communes=[build_commune_row()]), "certificate_files")
    inbox.mkdir()
    (inbox / "download").write_bytes(
        builders.build_pdf(
            ["Comuna: c", "Rol: 01-7", builders.format_assessment_line()]
        )
    )
    (inbox / "blank.pdf").write_bytes(builders.build_pdf([""]))
    (inbox / "cut.pdf").write_bytes(b"")
    certificates.certificate_refiling(spark, str(inbox.parent), out)
    assert kept("to_refile") == [
        ("download", builders.build_certificate_path(7), "stray")
    ]
    assert kept("set_aside") == [("blank.pdf", "unidentified"), ("cut.pdf", "damaged")]
    assert {file.name for file in inbox.iterdir()} == {
        "download",
        "blank.pdf",
        "cut.pdf",
    }


def test_documents_are_written_as_mined_or_rejected(spark, land, out, kept):
    documents = [
        build_certificate_page_row(1, builders.format_assessment_line()),
        build_certificate_page_row(2, "nothing"),
    ]
    certificates.certificate_assessments(spark, land(certificate_pages=documents), out)
    assert kept("mined", "lot", "tax_year", "amount") == [(1, 2024, 1000)]
    assert kept("rejected", "lot", "reason") == [(2, "no_statement")]


def test_dossiers_are_divided_by_commune(spark, land, out):
    stored = [
        builders.build_stored_row(1, 2024, 2, 7) | {"commune_code": code}
        for code in (5, 6)
    ]
    reports.property_dossier(spark, land(roll_snapshots=stored), out)
    assert list_partition_dirs(f"{out}/dossiers") == {
        "commune_code=5",
        "commune_code=6",
    }


def test_the_certificate_plan_is_divided_by_status(spark, land, out):
    held = [
        build_certificate_row(
            builders.build_certificate_path(), builders.build_pdf(["text"])
        )
    ]
    folder = land(roll_lines=build_line_rows(roll_line()), certificate_files=held)
    certificates.certificate_fetch_plan(spark, folder, out)
    assert list_partition_dirs(f"{out}/plan") == {"status=held", "status=not_offered"}


def test_a_forecast_reports_its_error_beside_that_of_no_growth(spark, land, out, kept):
    series = [(2024, 1, "100"), (2024, 2, "200"), (2025, 1, "400")]
    documents = [
        build_certificate_page_row(1, builders.format_assessment_line(*point))
        for point in series
    ]
    estimates.assessment_forecast(spark, land(certificate_pages=documents), out)
    (errors,) = kept(
        "errors", "n_scored", "model_median_error", "baseline_median_error"
    )
    assert errors == pytest.approx((1, 0, math.log(2)))


def test_market_estimates_report_their_error_beside_that_of_one_ratio(
    spark, land, out, kept
):
    details = [
        dict(
            key(n),
            detail_id=n,
            captured_at=timestamp_at(),
            fiscal_m2_text=f"{n}00",
            market_m2_text=str(n),
        )
        for n in range(1, 11)
    ]
    estimates.market_value_model(spark, land(property_details=details), out)
    (errors,) = kept("errors", "n_scored", "model_rms_error", "baseline_rms_error")
    assert errors == pytest.approx((10, 0, 0))


@pytest.mark.parametrize(
    "balances", [("0", "0", "0"), ("0", "5", "5")], ids=["all paid", "mixed"]
)
def test_the_saved_delinquency_model_scores_again(spark, land, out, balances):
    movements = [
        dict(
            key(lot), captured_at=timestamp_at(), row_no=year, due_text=f"30-04-{year}"
        )
        | {"currency": "CLP", "balance_text": balance}
        for lot, balance in enumerate(balances)
        for year in (2023, 2024, 2025)
    ]
    scores = estimates.delinquency_model(spark, land(movements=movements), out)
    habits = dict.fromkeys(delinquency.HISTORY_FEATURES, 0.0) | {
        "log_dates": math.log(3)
    }
    payer = spark.range(1).select(
        struct(*(lit(value).alias(name) for name, value in habits.items())).alias(
            "after"
        ),
        *(lit(0.0).alias(name) for name in delinquency.ROLL_FEATURES),
    )
    risk = (
        delinquency.score(payer, PipelineModel.load(f"{out}/model/v00001")).first().risk
    )
    assert risk == pytest.approx(scores.filter("lot = 0").first().risk)
    assert risk == 0.2 if len(set(balances)) == 1 else risk < 0.2
