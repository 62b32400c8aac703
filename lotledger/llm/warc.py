"""Write and read web pages as Zstandard WARC archives. Executor tasks write and stream the files."""

import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import repeat
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.batches import SLICE_BYTES, Batches, batch_by_size, in_slices
from lotledger.llm.tables import sanitize_utf8
from lotledger.llm.warc_format import Record, format_record, read_records, start_archive
from lotledger.session import get_shuffle_partitions, materialize
from lotledger.sources.folders import qualify_path
from lotledger.sources.listing import open_folder
from lotledger.sources.snapshots import publish

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_SAMPLES = 200
_MANIFEST_SCHEMA = "folder string, file_path string, n_records bigint, n_bytes bigint"
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload``, ``digest`` and, for duplicates, the ``original`` it revisits."""
    payloads = pages.select(
        col("page_id").cast("bigint"),
        sanitize_utf8("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    duplicate_digests = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    return payloads.join(materialize(duplicate_digests), "digest", "left").withColumn(
        "original", when(is_revisit, col("original"))
    )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _format_page_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    return format_record(fields, http_head if original else http_head + payload)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new version of ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. Each archive holds about
    ``archive_bytes`` before compression and is named by its content hash, so task retries are safe.
    Returns the ``manifest`` table, which is stored alongside the archives and lists only files
    written by successful tasks.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Rows tied for the lowest id are all responses. A row with a null id can be a
    revisit but never a revisit target. Large pages are not split across records. Other columns are
    ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(folder: str, batches: Batches) -> Batches:
        fs = open_folder(folder)
        rows = (
            page
            for batch in in_slices(batches, "payload")
            for page in batch.to_pylist()
        )
        for records in batch_by_size(
            (_format_page_record(page, warc_date) for page in rows), len, archive_bytes
        ):
            dictionary_frame, compressor = start_archive(
                records[:: 1 + len(records) // _DICTIONARY_SAMPLES]
            )
            content = b"".join([dictionary_frame, *map(compressor.compress, records)])
            file_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
            with fs.open_output_stream(file_name, compression=None) as file:
                file.write(content)
            column_names = ["folder", "file_path", "n_records", "n_bytes"]
            yield pa.record_batch(
                [[folder], [file_name], [len(records)], [len(content)]], column_names
            )

    def write_version(version_path: str) -> None:
        folder = qualify_path(spark, version_path)
        manifest = prepared_pages.mapInArrow(
            lambda batches: write_partition(folder, batches), _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{version_path}/manifest")

    prepared_pages = _with_revisit_targets(pages, min_revisit_bytes)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{publish(spark, path, write_version)}/manifest"
    )


def read_archives(manifest: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read one row per record from the files ``manifest`` lists by ``folder`` URI and ``file_path``.

    The output columns are ``file_path``, the frame ``offset``, the header ``fields`` keyed by
    lowercase name, ``http_head``, ``payload`` and ``error``. The WARC version, mandatory fields,
    content length, frame checksum and digests are validated. An invalid record never fails the job;
    its row has only its location and the ``error``. A record larger than ``max_record_bytes``, which
    would not fit in a row, also keeps its ``fields``, and subsequent records are read normally. If
    the manifest includes ``n_records``, an error row is emitted for each missing record. Empty files
    produce no other rows, and manifest rows with a null path are skipped.
    """

    def estimate_size(record: Record) -> int:
        return 1024 + len(record.payload or b"")

    def read_file(entry: dict) -> Iterator[Record]:
        fs, n_read = open_folder(entry["folder"]), 0
        with fs.open_input_stream(entry["file_path"], compression=None) as file:
            for record in read_records(
                io.BufferedReader(file, SLICE_BYTES), max_record_bytes
            ):
                n_read += 1
                yield record
        missing_record = Record(None, {}, error="missing record")
        yield from repeat(missing_record, (entry.get("n_records") or 0) - n_read)

    def read_partition(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for records in batch_by_size(read_file(entry), estimate_size, SLICE_BYTES):
                file_paths = [entry["file_path"]] * len(records)
                yield pa.record_batch(
                    [file_paths, *zip(*records)], schema=_RECORD_SCHEMA
                )

    path_cols = ["folder", "file_path"]
    files = manifest.select(*path_cols, *{"n_records"} & set(manifest.columns)).dropna(
        subset=path_cols
    )
    repartitioned = files.repartition(
        get_shuffle_partitions(manifest.sparkSession), "file_path"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def summarise_archived_pages(records: DataFrame) -> DataFrame:
    """Summarise each page record written by ``write_archives``.

    A revisit reports its original's payload size and digest. An unreadable record has the type
    ``damaged`` and keeps its page id if known.
    """
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes.try_cast("bigint"))
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        when(isnull("error"), fields["warc-type"])
        .otherwise("damaged")
        .alias("record_type"),
        fields["warc-refers-to-page-id"].try_cast("bigint").alias("refers_to"),
    )
