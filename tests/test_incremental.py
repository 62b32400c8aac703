"""Tests that incremental runs read and rewrite only the data needed and never serve stale tables.

All lines, pages and files, including the malformed ones, are synthetic.
"""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit

from lotledger.plans import arrears, certificates, prepared, reports, roll
from lotledger.session import KEY_BUCKETS
from lotledger.sources import snapshots
from lotledger.sources.revisions import VersionedTable
from lotledger.sources.snapshots import find_current_version, read_snapshot
from tests import builders
from tests.builders import (
    build_certificate_row,
    build_commune_row,
    build_line_rows,
    page,
    request,
    roll_line,
)
from tests.support import assert_same_rows, collect_rows, settings, tuples, write_rows


def test_revision_rewrites_only_affected_bucket(spark, out):
    table = VersionedTable(spark, out, ["id"], "id bigint")
    table.start_with(lambda: spark.range(100))

    def drop_zero_id(df):
        assert len(df.inputFiles()) == 1
        return df.filter("id > 0")

    with settings(spark, {KEY_BUCKETS: 3}):
        assert tuples(table.revise(spark.range(1), drop_zero_id)) == [
            (n,) for n in range(1, 100)
        ]
    assert len(list(Path(out).glob("version=2/*/*.parquet"))) == 1

    table.revise(spark.range(0), lambda df: df.limit(0))
    assert not Path(out, "version=3").exists()
    empty_df = table.revise(spark.range(100), lambda df: df.limit(0))
    assert (empty_df.columns, empty_df.count()) == (["id"], 0)
    Path(out, "version=3/_SUCCESS").unlink()
    assert table.read().count() == 99


def test_upsert_applies_correction_file_from_separate_batch(spark, land, out):
    def upsert_file(file_name: str, *lines: str):
        folder = Path(land(), "roll_lines")
        folder.mkdir()
        (folder / file_name).write_text("\n".join(lines))
        return tuples(
            roll.roll_upsert(spark, str(folder.parent), out), "lot", "assessed_total"
        )

    upsert_file("a.txt", *(roll_line(lot, total=10) for lot in range(30, 0, -1)))
    assert upsert_file("b.txt", roll_line(1, total=11))[:2] == [(1, 11), (2, 10)]
    assert len(list(Path(out).glob("master/version=3/*/*.parquet"))) == 1


def test_rejected_index_invalidates_previous_version(spark, land, out):
    roll.roll_etl(spark, land(roll_lines=build_line_rows(roll_line())), out)
    assert find_current_version(spark, f"{out}/index")
    roll.roll_etl(
        spark,
        land(roll_lines=build_line_rows(roll_line(), roll_line())),
        out,
        refresh=True,
    )
    assert find_current_version(spark, f"{out}/index") is None


@pytest.mark.parametrize(
    ("job", "table"),
    [(arrears.ledger_refresh, "treasury_pages")],
)
def test_unusable_pages_accumulate_across_batches(
    spark, land, out, revised, job, table
):
    job(spark, land(**{table: [page(1, None), page(2, "")]}), out)
    job(spark, land(**{table: [page(2, ""), page(3, "<p>error")]}), out)
    assert revised("unusable_pages", "page_id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "change", [{"as_of": date(2025, 7, 1)}, {"rate": Decimal(40000)}]
)
def test_report_refresh_rejects_changed_date_or_rate(
    spark, empty, out, monkeypatch, change
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports, "checkpointed", stop)
        reports.report_refresh(spark, empty.folder, out)
    with pytest.raises(ValueError, match=f"started with {next(iter(change))}"):
        reports.report_refresh(spark, empty.folder, out, **change)


def stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("as_folder", [False, True])
def test_decoding_resumes_with_unprocessed_files(
    spark, tmp_path, out, monkeypatch, as_folder
):
    def write_batch(batch_name: str, file_ids: range) -> None:
        files = [
            build_certificate_row(f"{n}.pdf", builders.build_pdf(["text"]))
            for n in file_ids
        ]
        batch_path = tmp_path / "certificate_files.parquet" / f"{batch_name}.parquet"
        write_rows(batch_path, "certificate_files", files)
        for file in files if as_folder else ():
            (tmp_path / "certificate_files").mkdir(exist_ok=True)
            (tmp_path / "certificate_files" / file["file_path"]).write_bytes(
                file["file_bytes"]
            )

    def run_job(label: str):
        return certificates.certificate_page_texts(
            spark,
            str(tmp_path),
            out,
            decode=lambda _: array(lit(label)),
            files_per_commit=4,
        )

    write_batch("a", range(4))
    write_batch("b", range(3, 8))
    original_write_part = snapshots.write_part
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            snapshots, "write_part", lambda *args: stop(original_write_part(*args))
        )
        run_job("first run")

    pages_df = run_job("second run")
    assert tuples(pages_df, "file_path") == [(f"{n}.pdf",) for n in range(8)]
    assert set(tuples(pages_df, "page_text")) == {("first run",), ("second run",)}
    assert tuples(run_job("third run")) == tuples(pages_df)
    assert len(list(Path(out).glob("pages/part-*"))) == 2


def test_index_export_and_import_round_trip(spark, awkward, out, tmp_path):
    exported_df = roll.roll_index_export(spark, awkward.folder, out)
    shutil.copytree(
        find_current_version(spark, f"{out}/index"), tmp_path / "index_files"
    )
    imported_df = roll.roll_index_import(spark, str(tmp_path), out)
    assert_same_rows(
        collect_rows(imported_df.select(*exported_df.columns)),
        collect_rows(exported_df),
    )
    assert read_snapshot(spark, f"{out}/quarantine").isEmpty()


def test_restore_with_missing_entries_is_not_committed(spark, land, out):
    folder = land(roll_lines=build_line_rows(roll_line()))
    roll.roll_index_export(spark, folder, out)
    export_folder = find_current_version(spark, f"{out}/index")
    with pytest.raises(RuntimeError, match="2 entries were exported, but 1 came back"):
        roll.restore_roll(spark, folder, out, export_folder=export_folder, n_exported=2)
    assert find_current_version(spark, f"{out}/store") is None


@pytest.mark.parametrize("store", [prepared.prepare_roll, roll.national_roll_load])
def test_requests_read_only_matching_commune_partitions(spark, land, out, store):
    lines = build_line_rows(
        roll_line(total=1), roll_line(total=2), roll_line(commune_code=5)
    )
    store(spark, land(roll_lines=lines), out)
    for file in Path(out).glob("roll/**/commune_code=5/*.parquet"):
        file.write_text("unreadable")
    requests = [request(1), request(2, number=11)]
    folder = land(
        communes=[build_commune_row(), build_commune_row("D", 5)],
        report_requests=requests,
    )
    responses_df = prepared.answer_requests(
        spark, folder, out, roll_store=f"{out}/roll"
    )
    assert tuples(responses_df, "status", "roll_total") == [
        ("no_property", None),
        ("ok", 2),
    ]


def test_stored_roll_is_reused_unless_partially_written(spark, land, out, empty):
    prepared.prepare_roll(spark, land(roll_lines=build_line_rows(roll_line())), out)
    assert prepared.prepare_roll(spark, "/no/such/input", out).count() == 1
    Path(out, "roll/v00001/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        prepared.answer_requests(spark, empty.folder, roll_store=f"{out}/roll")
