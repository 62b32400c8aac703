"""Split JSON files of any size into blocks that tasks can parse independently.

JSON Lines files are split at newlines, and single-object files at the commas between top-level
members. Whether a comma is top-level depends on all preceding bytes, so each chunk is scanned for
both possible start states: outside a string and inside one. Cumulative sums over the chunk
statistics then determine the actual state. Only the statistics are shuffled, never the content.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.session import get_shuffle_partitions
from lotledger.sources.files import BLOCK_BYTES, to_record_batches, open_file
from lotledger.sources.folders import qualify_path
from lotledger.sources.listing import open_folder

MAX_TEXT_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_ESCAPE = re.compile(rb"(?s)\\.")
_DEPTH_DELTAS = np.array(
    [(code in b"{[") - (code in b"}]") for code in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.array([code in b'{[}],"' for code in range(256)])
_FILE_FIELDS = {
    "file_path": pa.string(),
    "by_line": pa.bool_(),
    "is_packed": pa.bool_(),
}
_CHUNK_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        **dict.fromkeys(("start", "end", "n_quotes"), pa.int64()),
        "readings": pa.list_(
            pa.struct(dict.fromkeys(("rise", "place", "depth"), pa.int64()))
        ),
    }
)
_BLOCK_CONTENT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "offset": pa.int64(), "file_bytes": pa.binary()}
)


class ChunkScan(NamedTuple):
    """A chunk's net change in nesting depth (``rise``) and its candidate split point.

    The candidate is the first of the shallowest commas; its offset (``place``) and ``depth`` are
    relative to the chunk start. No comma is shallower than a top-level one, so others are ignored.
    """

    rise: int = 0
    place: int | None = None
    depth: int | None = None


def scan_json_chunk(data: bytes, is_escaped: bool) -> tuple[int, list[ChunkScan]]:
    """Return the unescaped quote count and the scans for starting outside and inside a string."""
    codes = np.frombuffer(_ESCAPE.sub(b"__", b"\\" * is_escaped + data), np.uint8)[
        is_escaped:
    ]
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[codes])
    tokens = codes[positions]
    is_quote = tokens == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)

    def scan_tokens(outside_string: np.ndarray) -> ChunkScan:
        depth_deltas = _DEPTH_DELTAS[tokens] * outside_string
        depths = np.cumsum(depth_deltas)
        comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
        if not len(comma_indices):
            return ChunkScan(int(depth_deltas.sum()))
        split_index = comma_indices[depths[comma_indices].argmin()]
        return ChunkScan(
            int(depths[-1]), int(positions[split_index]), int(depths[split_index])
        )

    return int(is_quote.sum()), [scan_tokens(~quote_parity), scan_tokens(quote_parity)]


def _scan_jsonl_chunk(data: bytes) -> tuple[int, list[ChunkScan]]:
    newline_offset = data.find(b"\n")
    return 0, [ChunkScan(place=newline_offset if newline_offset >= 0 else None)]


def _count_trailing_backslashes(data: bytes) -> int:
    return len(data) - len(data.rstrip(b"\\"))


def _is_escaped(file: BinaryIO, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    run_start = offset
    while read_size := min(run_start, 1024):
        file.seek(run_start - read_size)
        run_start -= (
            n_backslashes := _count_trailing_backslashes(file.read(read_size))
        )
        if n_backslashes < read_size:
            break
    return (offset - run_start) % 2 == 1


def _make_chunk_row(
    start: int, end: int | None, n_quotes: int = 0, scans: list | None = None
) -> dict:
    return {"start": start, "end": end, "n_quotes": n_quotes, "readings": scans}


def _scan_uncompressed_chunk(file: BinaryIO, file_range: dict, chunk_size: int) -> dict:
    start = file_range["start"]
    end = min(file_range["start"] + chunk_size, file_range["n_bytes"])
    if file_range["n_bytes"] <= chunk_size:
        return _make_chunk_row(start, end)
    is_escaped = not file_range["by_line"] and _is_escaped(file, start)
    file.seek(start)
    if file_range["by_line"]:
        return _make_chunk_row(
            start, end, *_scan_jsonl_chunk(file.readline(end - start))
        )
    return _make_chunk_row(
        start, end, *scan_json_chunk(file.read(end - start), is_escaped)
    )


def _scan_gzip_chunks(
    file: BinaryIO, is_jsonl: bool, chunk_size: int
) -> Iterator[dict]:
    """Scan all chunks of a gzip file. If it is corrupt, the last chunk has a null ``end``."""
    stream = gzip.open(file)
    start = 0
    n_backslashes = 0
    try:
        while (data := stream.read(chunk_size)) or start == 0:
            scan_result = (
                _scan_jsonl_chunk(data)
                if is_jsonl
                else scan_json_chunk(data, n_backslashes % 2 == 1)
            )
            yield _make_chunk_row(start, start + len(data), *scan_result)
            n_trailing = _count_trailing_backslashes(data)
            n_backslashes = n_trailing + (
                n_backslashes if n_trailing == len(data) else 0
            )
            start += chunk_size
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield _make_chunk_row(start, None)


def _scan_file_chunks(
    listing_df: DataFrame, uri: str, is_jsonl: Column, chunk_size: int
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system = open_folder(uri)
        for file_range in (row for batch in batches for row in batch.to_pylist()):
            with open_file(file_system, file_range["file_path"]) as file:
                file_range["is_packed"] = file.peek().startswith(_GZIP_MAGIC)
                if not file_range["is_packed"]:
                    yield file_range | _scan_uncompressed_chunk(
                        file, file_range, chunk_size
                    )
                elif file_range["start"] == 0:
                    for chunk in _scan_gzip_chunks(
                        file, file_range["by_line"], chunk_size
                    ):
                        yield file_range | chunk

    last_offset = greatest(col("n_bytes") - 1, lit(0))
    start_offsets = explode(sequence(lit(0), last_offset, lit(chunk_size))).alias(
        "start"
    )
    ranges_df = listing_df.select(
        "file_path", "n_bytes", is_jsonl.alias("by_line"), start_offsets
    )
    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), "file_path", "start"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: to_record_batches(scan_partition(batches), _CHUNK_SCHEMA),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def find_blocks(
    listing_df: DataFrame,
    path: str,
    is_jsonl: Column,
    block_bytes: int = BLOCK_BYTES,
    max_text_bytes: int = MAX_TEXT_BYTES,
) -> DataFrame:
    """Return one row per block of the listed files, with its ``offset`` and ``end``.

    Offsets and the file ``length`` on each row are in uncompressed bytes. An unreadable file has a
    ``fault``: ``damaged_gzip``, or ``member_too_long`` if it is a single-object file that has no
    split point for more than ``max_text_bytes`` bytes.
    """
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("start")

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(ordered_window) - col(column)

    chunks_df = _scan_file_chunks(
        listing_df, qualify_path(listing_df.sparkSession, path), is_jsonl, block_bytes
    )
    resolved_df = chunks_df.withColumns(
        {
            "reading": get("readings", (sum_preceding("n_quotes") % 2).cast("int")),
            "length": F.max("end").over(file_window),
            "is_damaged": bool_or(isnull("end")).over(file_window),
        }
    )
    can_split = col("by_line") | (
        sum_preceding("reading.rise") + col("reading.depth") == 1
    )
    after_delimiter = col("start") + col("reading.place") + 1
    offset = when(col("start") == 0, 0).when(can_split, after_delimiter)
    end = coalesce(lead("offset").over(ordered_window) - 1, "length")
    blocks_df = (
        resolved_df.withColumn("offset", offset)
        .dropna(subset="offset")
        .withColumn("end", end)
    )
    largest_block_bytes = F.max(col("end") - col("offset")).over(file_window)
    error_code = when(col("is_damaged"), "damaged_gzip").when(
        ~col("by_line") & (largest_block_bytes > max_text_bytes), "member_too_long"
    )
    return blocks_df.select(
        *_FILE_FIELDS, "offset", "end", "length", error_code.alias("fault")
    )


def read_blocks(blocks_df: DataFrame, path: str) -> DataFrame:
    """Read each block and return its ``file_path``, ``offset`` and ``file_bytes``.

    Object fragments are wrapped in braces to form standalone JSON objects. Gzip is not splittable,
    so one task reads all blocks of a gzip file; other blocks are distributed individually.
    """
    uri = qualify_path(blocks_df.sparkSession, path)

    def read_block(stream: BinaryIO, block: dict) -> bytes:
        stream.seek(block["offset"])
        data = stream.read(block["end"] - block["offset"])
        if block["by_line"]:
            return data
        return (
            b"{" * (block["offset"] > 0)
            + data
            + b"}" * (block["end"] < block["length"])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system = open_folder(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (file_path, is_gzip), file_blocks in groupby(
            rows, itemgetter("file_path", "is_packed")
        ):
            with open_file(file_system, file_path) as file:
                stream = gzip.open(file) if is_gzip else file
                yield from (
                    block | {"file_bytes": read_block(stream, block)}
                    for block in file_blocks
                )

    block_partition_key = when(~col("is_packed"), col("offset"))
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(blocks_df.sparkSession), "file_path", block_partition_key
    )
    return repartitioned_df.sortWithinPartitions("file_path", "offset").mapInArrow(
        lambda batches: to_record_batches(
            read_partition(batches), _BLOCK_CONTENT_SCHEMA
        ),
        from_arrow_schema(_BLOCK_CONTENT_SCHEMA),
    )
