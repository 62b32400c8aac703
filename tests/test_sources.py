"""Tests for file sources: versioned tables, roll files, JSON indexes and certificate folders.

All files, including corrupt ones, are synthetic.
"""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StringType

from lotledger.operators.history import parse_series_json
from lotledger.plans import certificates, roll
from lotledger.sources.files import publish_files, scan_documents
from lotledger.sources.fixed_width import read_numbered_lines
from lotledger.sources.keyed_json import (
    DuplicateKeyError,
    read_keyed_json,
    write_keyed_json,
)
from lotledger.sources.pdf import extract_document_pages, python_decoder
from lotledger.sources.series_files import read_series
from lotledger.sources.snapshots import load_or_build, read_snapshot, write_snapshot
from tests import builders
from tests.expected import compute_expected_rows
from tests.support import assert_same_rows, collect_rows, settings, tuples


def write_file(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def test_failed_write_keeps_previous_snapshot_current(spark, tmp_path):
    path = str(tmp_path)
    unrelated_file = write_file(tmp_path / "notes.txt", b"not ours")
    write_snapshot(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(spark.range(1).filter(raise_error("stopped").isNull()), path)
    assert tuples(read_snapshot(spark, path)) == [(0,), (1,)]

    write_snapshot(read_snapshot(spark, path).withColumn("id", col("id") + 5), path)
    assert tuples(read_snapshot(spark, path)) == [(5,), (6,)]
    assert unrelated_file.exists()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete table"):
        read_snapshot(spark, f"{tmp_path}/nothing")


def test_load_or_build_rebuilds_only_when_needed(spark, tmp_path):
    def load_and_count(n_rows_if_built: int, **options) -> int:
        return load_or_build(
            spark, str(tmp_path), lambda: spark.range(n_rows_if_built), **options
        ).count()

    assert load_and_count(1, built_for="a") == 1
    assert load_and_count(2, built_for="a") == 1
    (tmp_path / "v00001" / "_SUCCESS").unlink()
    assert load_and_count(3, built_for="a") == 3
    assert load_and_count(4, built_for="b") == 4
    assert load_and_count(5, built_for="b", refresh=True) == 5


def test_keyed_json_preserves_accents_and_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 'Ñ "x" \\'), ("b", None)], "key string, address string"
    )
    files = Path(write_keyed_json(df, "key", str(tmp_path))).glob("part-*")
    lines = sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )
    assert "Ñ" in lines[0]
    assert [*map(json.loads, lines)] == [
        {"a": {"address": 'Ñ "x" \\'}},
        {"b": {"address": None}},
    ]


def test_keyed_json_rejects_duplicate_keys_before_writing(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "key string, n int")
    with pytest.raises(DuplicateKeyError, match="'a' names 2 rows"):
        write_keyed_json(df, "key", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_keyed_json_entries_are_read_in_file_order(spark, tmp_path):
    write_file(
        tmp_path / "codes.json", '{\n  "ÑUBLE": "99",\n  "ALTO": "7"\n}'.encode()
    )
    entries_df = read_keyed_json(spark, str(tmp_path), StringType())
    assert tuples(entries_df) == [
        ("codes.json", 1, "ÑUBLE", "99"),
        ("codes.json", 2, "ALTO", "7"),
    ]


def test_malformed_series_is_parsed_as_empty(spark, tmp_path):
    series = {"labels": ["2024 - 1"], "values": [5]}
    valid_json, json_to_truncate, json_to_mistype = (
        json.dumps(builders.key(lot) | series) for lot in (1, 2, 3)
    )
    # Simulate a truncated record and a type mismatch.
    lines = [valid_json, json_to_truncate[:-3], json_to_mistype.replace("[5]", '"5"')]
    write_file(tmp_path / "series.txt", "\n".join(lines).encode())
    parsed_df = parse_series_json(read_series(spark, str(tmp_path)))
    expected = [(1, ["2024 - 1"], [5]), (2, [], []), (3, [], [])]
    assert tuples(parsed_df, "lot", "labels", "amounts") == expected


@pytest.fixture(scope="module")
def as_folders(awkward, tmp_path_factory):
    """Write three input tables as folders of raw files, under a path that needs escaping."""
    root = tmp_path_factory.mktemp("folders") / "año 2025"
    lines = [line["line_text"] for line in awkward.rows("roll_lines")]
    write_file(root / "roll_lines" / "a.txt", "\r\n".join(lines[:100]).encode())
    write_file(root / "roll_lines" / "b.txt", "\n".join(lines[100:]).encode())
    for file in awkward.rows("index_files"):
        write_file(root / "index_files" / file["file_name"], file["json_text"].encode())
    for file in awkward.query(
        "SELECT *, epoch_ns(modified_at) AS ns FROM certificate_files"
    ):
        path = write_file(
            root / "certificate_files" / file["file_path"], file["file_bytes"]
        )
        os.utime(path, ns=(file["ns"], file["ns"]))
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        roll.roll_etl,
        roll.roll_duplicate_rows,
        roll.roll_index_import,
        certificates.certificate_inventory,
        certificates.assessment_history,
    ],
)
def test_folder_and_table_inputs_produce_same_rows(spark, awkward, as_folders, job):
    assert_same_rows(
        collect_rows(job(spark, as_folders)), compute_expected_rows(job, awkward)
    )


def test_line_order_is_preserved_across_splits_and_files(spark, awkward, as_folders):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        lines_df = read_numbered_lines(spark, f"{as_folders}/roll_lines").drop(
            "file_name"
        )
    assert_same_rows(
        collect_rows(lines_df),
        awkward.query("SELECT line_id, line_text FROM roll_lines"),
    )


def test_empty_folder_has_no_documents(spark, tmp_path):
    assert scan_documents(spark, str(tmp_path)).isEmpty()


def test_publish_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../x", b"1")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="would lie outside"):
        publish_files(files_df, str(tmp_path))
    assert not (tmp_path / "x").exists()


def test_uncompressed_pdfs_are_fully_decoded(spark):
    lines = ["(a) \\ endstream /Filter >> stream", "\\(" * 50_000, "", "€\xa0Ú"]
    compressed_pdf = builders.build_pdf(["x"]).replace(
        b"/Length 0", b"/Filter /FlateDecode"
    )
    files_df = spark.createDataFrame(
        [(1, builders.build_pdf(lines, [])), (2, compressed_pdf)],
        "id int, file_bytes binary",
    )
    assert tuples(
        extract_document_pages(files_df), "id", "page_no", "page_text", "failure"
    ) == [
        (1, 1, "".join(f"{line}\n" for line in lines), None),
        (1, 2, "", None),
        (2, 0, None, "undecodable"),
    ]


def test_decoder_exception_fails_only_affected_file(spark):
    decoder = python_decoder(lambda content: content.decode("ascii").split("|")[1:-1])
    contents = [(1, b"%PDF-|a|b|%%EOF"), (2, b"%PDF-|\xff|%%EOF"), (3, b"|a|")]
    pages_df = extract_document_pages(
        spark.createDataFrame(contents, "id int, file_bytes binary"), decoder
    )
    assert tuples(pages_df, "id", "page_no", "page_text", "failure") == [
        (1, 1, "a", None),
        (1, 2, "b", None),
        (2, 0, None, "undecodable"),
        (3, 0, None, "damaged"),
    ]
