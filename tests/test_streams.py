"""Tests for streaming recovery after a mid-batch failure and incremental file ingestion."""

import os
from datetime import date

import pytest

from lotledger.plans.terms_sql import PARSED_LINES, HAS_VALID_KEY_AND_PERIOD
from lotledger.session import BATCH_BYTES
from lotledger.sources.snapshots import read_parts
from lotledger.streaming import records, requests
from lotledger.streaming.sinks import get_current_group_rows, maintain_derived_groups
from tests import builders
from tests.awkward import generate_edge_case_rows
from tests.builders import timestamp_at, key, build_line_rows, request, roll_line
from tests.expected import compute_expected_rows
from tests.support import (
    Tables,
    assert_same_rows,
    collect_rows,
    settings,
    tuples,
    write_rows,
)

STREAMED_TABLES = {
    records.roll_ingest_stream: ["roll_lines"],
    records.arrears_state_stream: ["movements"],
    records.certificate_history_stream: ["certificate_files"],
    records.valuation_change_stream: ["property_details"],
    requests.request_demand_stream: ["report_requests"],
    requests.request_bursts_stream: ["report_requests"],
    requests.request_page_latency_stream: [
        "report_requests",
        "detail_pages",
        "treasury_pages",
    ],
    requests.property_report_stream: ["report_requests"],
}


def write_input_batch(folder, table: str, name: str, rows) -> None:
    write_rows(folder / f"{table}.parquet" / f"{name}.parquet", table, rows)


def delete_latest_commits(output_dir) -> None:
    """Delete each query's latest commit to simulate a failure between write and commit."""
    commit_dirs = list(output_dir.glob("progress/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        latest_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(latest_batch_id)).unlink()
        (commit_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_mid_batch_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    folder = tmp_path / "input"
    rows = generate_edge_case_rows()

    def run_stream():
        return job(spark, str(folder), str(tmp_path / "out"), n_batches=1)

    for table in rows:
        write_input_batch(
            folder,
            table,
            "first",
            rows[table][:: 2 if table in STREAMED_TABLES[job] else 1],
        )
    run_stream()
    for table in STREAMED_TABLES[job]:
        write_input_batch(folder, table, "second", rows[table][1::2])
    run_stream()
    delete_latest_commits(tmp_path / "out")
    assert_same_rows(
        collect_rows(run_stream()), compute_expected_rows(job, Tables(folder))
    )


def test_invalid_lines_are_quarantined_once_across_batches(spark, awkward, tmp_path):
    for _ in range(2):
        records.roll_ingest_stream(spark, awkward.folder, str(tmp_path), n_batches=2)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    invalid_rows = awkward.query(
        f"SELECT line_id FROM {PARSED_LINES} WHERE ({HAS_VALID_KEY_AND_PERIOD}) IS NOT TRUE"
    )
    assert_same_rows(collect_rows(quarantine_df.select("line_id")), invalid_rows)
    assert len(list(tmp_path.glob("progress/quarantine/commits/[0-9]*"))) == 2


def test_correction_adds_only_its_delta_to_totals(spark, tmp_path):
    def ingest_and_get_totals(first_id, *lines):
        write_input_batch(
            tmp_path,
            "roll_lines",
            str(first_id),
            build_line_rows(*lines, first_id=first_id),
        )
        totals_df = records.roll_ingest_stream(
            spark, str(tmp_path), f"{tmp_path}/out", n_batches=1
        )
        return tuples(totals_df, *columns)

    columns = ("commune_code", "n_lines", "n_properties", "total_assessed")
    ingest_and_get_totals(
        5, roll_line(1, total=10), roll_line(2, total=20), roll_line(commune_code=5)
    )
    write_input_batch(
        tmp_path, "roll_lines", "late", build_line_rows(roll_line(2, total=99))
    )
    assert ingest_and_get_totals(9, roll_line(1, total=7)) == [
        (5, 1, 1, 1000),
        (15108, 4, 2, 27),
    ]
    deltas_df = spark.read.parquet(f"{tmp_path}/out/commune_totals").filter(
        "batch_id = 1"
    )
    assert tuples(deltas_df, *columns) == [(15108, 2, 0, -3)]


def test_batches_stay_within_the_byte_limit(spark, tmp_path):
    for request_id in range(3):
        write_input_batch(
            tmp_path, "report_requests", str(request_id), [request(request_id)]
        )
    with settings(spark, {BATCH_BYTES: 1}):
        requests.request_demand_stream(
            spark, str(tmp_path), f"{tmp_path}/out", n_batches=1
        )
    assert len(list(tmp_path.glob("out/progress/demand/commits/[0-9]*"))) == 3


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path, out):
    write_input_batch(tmp_path, "report_requests", "new", [request(1)])
    requests.request_demand_stream(spark, str(tmp_path), out)
    write_input_batch(tmp_path, "report_requests", "old", [request(2)])
    os.utime(tmp_path / "report_requests.parquet/old.parquet", (1e9, 1e9))
    assert tuples(
        requests.request_demand_stream(spark, str(tmp_path), out), "n_requests"
    ) == [(2,)]


def test_modified_single_file_source_is_rejected(spark, tmp_path, out):
    def run_stream(n_requests: int):
        folder = Tables.write(
            tmp_path, report_requests=map(request, range(n_requests))
        ).folder
        return requests.request_demand_stream(spark, folder, out, n_batches=1)

    assert tuples(run_stream(1), "n_requests") == [(1,)]
    with pytest.raises(ValueError, match="started with report_requests"):
        run_stream(3)


def test_batch_recomputes_only_affected_groups_without_rereading_tables(
    spark, tmp_path
):
    def ingest_and_get_singletons(*rows):
        spark.createDataFrame(rows, "id int, n int").write.parquet(
            f"{tmp_path}/in", "append"
        )
        stream_df = spark.readStream.schema("id int, n int").parquet(f"{tmp_path}/in")
        return maintain_derived_groups(
            stream_df, str(tmp_path), "loners", ["id"], find_singleton_groups
        )

    def find_singleton_groups(df):
        return df.groupBy("id").count().filter("count = 1")

    assert tuples(ingest_and_get_singletons((1, 0), (2, 0), (3, 0), (3, 0)), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("*/*.parquet")
    }
    for file in original_contents:
        file.write_text("unreadable")
    ingest_and_get_singletons((2, 1))
    for file, content in original_contents.items():
        file.write_bytes(content)
    updates_df = spark.read.parquet(f"{tmp_path}/loners")
    assert tuples(updates_df.filter("batch_id = 1"), "id", "rows") == [(2, [])]
    assert tuples(get_current_group_rows(updates_df, ["id"]), "id") == [(1,), (3,)]


def test_rejected_requests_are_written_once(spark, land, out):
    folder = land(
        communes=[builders.build_commune_row()],
        roll_lines=build_line_rows(roll_line()),
        report_requests=[
            request(1),
            request(2, number=11),
            request(3, commune_name="?"),
        ]
        * 3,
    )
    assert tuples(
        requests.property_report_stream(spark, folder, out, n_batches=2), "lot"
    ) == [(1,)]
    rejected_df = read_parts(
        spark, f"{out}/rejected_requests", "request_id bigint, reason string"
    )
    assert tuples(rejected_df) == [(2, "no_property"), (3, "unknown_commune")]


def test_invalid_certificates_are_quarantined(spark, land, out):
    files = [
        builders.build_certificate_row(
            builders.build_certificate_path(1),
            builders.build_pdf([builders.format_assessment_line()]),
        ),
        builders.build_certificate_row(
            builders.build_certificate_path(2), builders.build_pdf(["nothing"])
        ),
        builders.build_certificate_row(builders.build_certificate_path(3), b""),
        builders.build_certificate_row(
            "inbox/a.pdf", builders.build_pdf([builders.format_assessment_line()])
        ),
    ]
    records.certificate_history_stream(
        spark, land(certificate_files=files), out, n_batches=1
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select("reason")
    assert tuples(quarantine_df) == [("damaged",), ("keyless",), ("no_statement",)]


def test_late_request_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_bursts(*minutes):
        address_fields = {"commune_name": "c", "street": "s", "house_number": "1"}
        rows = [
            address_fields
            | {"request_id": minute, "requested_at": timestamp_at(minute)}
            for minute in minutes
        ]
        write_input_batch(tmp_path, "report_requests", str(len(minutes)), rows)
        bursts_df = requests.request_bursts_stream(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return tuples(bursts_df, "first_request_id", "n_requests")

    assert ingest_and_get_bursts(10, 70) == [(10, 1), (70, 1)]
    assert ingest_and_get_bursts(40) == [(10, 3)]
    with pytest.raises(ValueError, match="started with gap_minutes=30"):
        requests.request_bursts_stream(
            spark, str(tmp_path), f"{tmp_path}/out", gap_minutes=5
        )


def test_arrears_are_recomputed_when_as_of_date_changes(spark, tmp_path):
    def ingest_and_get_overdue(lot: int, as_of: date):
        movement_fields = {
            "due_text": "30-09-2025",
            "currency": "CLP",
            "balance_text": "5",
        }
        row = {
            **key(lot),
            "captured_at": timestamp_at(),
            "row_no": 1,
            **movement_fields,
        }
        write_input_batch(tmp_path, "movements", str(lot), [row])
        totals_df = records.arrears_state_stream(
            spark, str(tmp_path), f"{tmp_path}/out", as_of=as_of
        )
        return tuples(totals_df, "n_properties", "overdue_clp")

    assert ingest_and_get_overdue(1, date(2025, 9, 29)) == [(1, 0)]
    assert ingest_and_get_overdue(2, date(2025, 9, 30)) == [(2, 10)]
    assert ingest_and_get_overdue(3, date(2025, 9, 29)) == [(3, 0)]


@pytest.mark.parametrize("minutes_apart", [1, 0.4, 0.1])
def test_valuation_change_is_reassigned_to_late_capture(spark, tmp_path, minutes_apart):
    def ingest_and_get_changes(totals_by_id: dict):
        rows = [
            {
                "detail_id": n,
                **key(),
                "captured_at": timestamp_at(n * minutes_apart),
                "total_text": text,
            }
            for n, text in totals_by_id.items()
        ]
        write_input_batch(tmp_path, "property_details", str(len(totals_by_id)), rows)
        changes_df = records.valuation_change_stream(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return tuples(changes_df, "previous_id", "detail_id")

    assert ingest_and_get_changes({1: "$ 1.000", 3: "2000"}) == [(1, 3)]
    assert ingest_and_get_changes({2: "$ 2.000"}) == [(1, 2)]
