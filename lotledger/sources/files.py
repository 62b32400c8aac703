"""Distributed reads and writes of whole files in a directory tree.

Spark's file sources silently skip empty and hidden files, and its writers cannot set file names.
These functions use Arrow's file systems instead.
"""

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.folders import qualify_path
from lotledger.sources.listing import list_documents, open_folder
from lotledger.sources.snapshots import publish

BLOCK_BYTES = 4 << 20
# Estimated per-row overhead, so that empty files also count towards the batch size.
_ROW_BYTES = 512


def open_file(file_system: fs.FileSystem, file_path: str) -> io.BufferedReader:
    """Open a file for buffered random-access reads."""
    return io.BufferedReader(file_system.open_input_file(file_path), 1 << 16)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches with roughly ``BLOCK_BYTES`` of ``file_bytes`` each."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_BYTES + len(row.get("file_bytes", b""))
        if n_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def with_contents(listing_df: DataFrame, path: str) -> DataFrame:
    """Read each listed file under ``path`` into ``file_bytes`` and drop ``n_bytes``."""
    uri = qualify_path(listing_df.sparkSession, path)
    metadata_df = listing_df.drop("n_bytes")

    def read_file(file_system: fs.FileSystem, row: dict) -> dict:
        with file_system.open_input_file(row["file_path"]) as file:
            return row | {"file_bytes": file.read()}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(uri)
        for batch in batches:
            schema = batch.schema.append(pa.field("file_bytes", pa.binary()))
            yield from to_record_batches(
                (read_file(file_system, row) for row in batch.to_pylist()), schema
            )

    return metadata_df.mapInArrow(
        read_partition, f"{metadata_df.schema.toDDL()}, file_bytes binary"
    )


def scan_documents(spark: SparkSession, path: str, glob: str = "*.pdf") -> DataFrame:
    """Read all files under ``path`` whose names match ``glob``, including empty and hidden files.

    The columns are ``file_path`` (relative to ``path``), ``modified_at`` and ``file_bytes``.
    """
    return with_contents(list_documents(spark, path, glob), path)


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(uri)
    for batch in batches:
        for file_path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"]
        ):
            if file_path.startswith("/") or ".." in file_path.split("/"):
                raise ValueError(f"{file_path!r} would lie outside {uri}")
            if "/" in file_path:
                file_system.create_dir(file_path.rpartition("/")[0])
            with file_system.open_output_stream(file_path, compression=None) as file:
                file.write(content.as_py())
        yield batch.drop_columns("file_bytes")


def publish_files(files_df: DataFrame, path: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_path`` in the next version folder of ``path``.

    Task retries overwrite the same files. The rows, without ``file_bytes``, are written to the
    same folder as the Parquet table ``manifest``, which is returned.
    """
    spark = files_df.sparkSession
    schema = files_df.drop("file_bytes").schema

    def write_version(folder: str) -> None:
        uri = qualify_path(spark, folder)
        manifest_df = files_df.mapInArrow(
            lambda batches: _write_batches(uri, batches), schema
        )
        manifest_df.write.parquet(f"{folder}/manifest")

    return spark.read.schema(schema).parquet(
        f"{publish(spark, path, write_version)}/manifest"
    )
