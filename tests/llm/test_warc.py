"""Tests for WARC round trips and corruption reporting. The corrupt records are synthetic."""

import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from lotledger.llm.jobs import warc_round_trip
from lotledger.llm.jobs_sql import ARCHIVED_PAGES
from lotledger.llm.warc import summarise_archived_pages, read_archives, write_archives
from lotledger.llm.warc_format import format_record, read_records, start_archive
from tests.llm.corpus import collect_row_counts, generate_gibberish, create_test_df
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = datetime(2025, 6, 30, 12, tzinfo=UTC)
RECORD = format_record(
    {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-06-30T12:00:00Z",
        "WARC-Payload-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
    },
    b"hello",
)


def read_record_errors(data, max_bytes=1 << 20):
    return [record.error for record in read_records(io.BytesIO(data), max_bytes)]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"WARC/1.0", None),
        (b"Type: resource", b"Type:\r\n resource", None),
        (b"WARC/1.1", b"HTTP/1.1", "unknown WARC version"),
        (b"WARC-Date", b"Other", "missing warc-date"),
        (b"WARC-Type:", b"WARC-Type", "malformed header line"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "missing record end"),
        (b"hello", b"jello", "digest mismatch"),
    ],
)
def test_reader_reports_malformed_record_and_continues(old, new, error):
    dictionary_frame, compressor = start_archive([RECORD])
    frames = map(compressor.compress, [RECORD.replace(old, new), RECORD])
    assert read_record_errors(b"".join([dictionary_frame, *frames])) == [error, None]


def test_reader_validates_zstd_frames():
    dictionary_frame, compressor = start_archive([RECORD])
    frame = compressor.compress(RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"xx"
    dictionary = zstandard.decompress(dictionary_frame[8:])
    raw_dictionary_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
    assert read_record_errors(b"") == []
    assert read_record_errors(zstandard.compress(RECORD)) == [None]
    assert read_record_errors(
        raw_dictionary_frame + frame + skippable_frame + frame
    ) == [None, None]
    assert read_record_errors(dictionary_frame + frame + frame[:-6]) == [
        None,
        "truncated frame",
    ]
    assert read_record_errors(dictionary_frame + frame + b"junk") == [
        None,
        "not a Zstandard frame",
    ]
    assert read_record_errors(zstandard.compress(bytes(5000)), max_bytes=1000) == [
        "frame too large"
    ]
    assert "Dictionary mismatch" in read_record_errors(frame)[0]
    first_error, second_error = read_record_errors(
        dictionary_frame + frame[:-1] + bytes([frame[-1] ^ 1]) + frame
    )
    assert "checksum" in first_error and second_error is None


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>\r\n\r\nWARC/1.1\r\n" * 100_000
    cases = [
        ((5, "http://example.com/a b\r\nWARC-Type: x", duplicate_html), 2),
        *[((2, "http://example.com/ñ", duplicate_html), None)] * 2,
        ((None, None, duplicate_html), 2),
        ((6, "", short_html), None),
        ((7, None, short_html), None),
        ((8, None, None), None),
        ((None, None, long_html), None),
    ]
    pages_df = create_test_df(spark, [page for page, _ in cases], PAGE_SCHEMA)
    archives = write_archives(pages_df, str(tmp_path), NOON, archive_bytes=1000)
    files = list(tmp_path.glob("v*/*.warc.zst"))
    assert len(files) > 2 and all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in files
    )

    records_df = read_archives(archives)
    expected = Counter()
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        ] += 1
    assert collect_row_counts(summarise_archived_pages(records_df), "*") == expected
    rows = records_df.collect()
    payloads = {row.fields["warc-record-id"]: row.payload for row in rows}
    revisits = [row for row in rows if row.fields["warc-type"] == "revisit"]
    assert {
        (row.payload, payloads[row.fields["warc-refers-to"]]) for row in revisits
    } == {(b"", duplicate_html.encode())}


def test_reports_oversized_and_missing_records_without_affecting_others(
    spark, tmp_path
):
    rows = [
        (n, None, generate_gibberish(n, 60_000 if n == 1 else 30)) for n in range(4)
    ]
    archives = write_archives(
        create_test_df(spark, rows, PAGE_SCHEMA, 1).orderBy("page_id"),
        str(tmp_path),
        NOON,
    )
    pages_df = summarise_archived_pages(read_archives(archives, max_record_bytes=5000))
    expected_types = ["response", "damaged", "response", "response"]
    assert collect_row_counts(pages_df, "page_id", "record_type") == Counter(
        enumerate(expected_types)
    )

    (file,) = tmp_path.glob("v*/*.warc.zst")
    file.write_bytes(file.read_bytes()[: read_archives(archives).collect()[2].offset])
    assert collect_row_counts(read_archives(archives), "error") == {
        (None,): 2,
        ("missing record",): 2,
    }


def test_job_matches_reference_sql_on_duplicate_pages(spark, sample, tmp_path):
    rows = [
        (n, None, [None, "short", "é" * 50, generate_gibberish(n % 3, 40)][n % 4])
        for n in range(40)
    ]
    create_test_df(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    pages_cte = f"WITH pages AS (FROM '{tmp_path}/pages.parquet/*.parquet')"
    expected = sample.query(f"{pages_cte} FROM ({ARCHIVED_PAGES})")
    assert sum(row["record_type"] == "revisit" for row in expected) == 16
    assert_same_rows(collect_rows(warc_round_trip(spark, str(tmp_path))), expected)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_test_df(spark, [], PAGE_SCHEMA), str(tmp_path), NOON)
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, sample):
    pages_cte = f"WITH pages AS (FROM '{sample.folder}/pages.parquet')"
    expected = sample.query(f"{pages_cte} FROM ({ARCHIVED_PAGES})")
    assert_same_rows(collect_rows(warc_round_trip(spark, sample.folder)), expected)
