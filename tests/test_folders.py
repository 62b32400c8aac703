"""Tests that folder listings are paginated and complete, and folder reads match table reads.

All files, including the corrupt ones, are synthetic.
"""

import gzip
import os
import tracemalloc

import pytest
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import LongType

from lotledger.plans.inputs import certificate_files
from lotledger.sources import listing
from lotledger.sources.files import scan_documents
from lotledger.sources.keyed_json import (
    Layout,
    read_keyed_json,
    split_index_files,
    split_index_folder,
)
from tests.support import tuples

INDENTED = '{\n  "a": 1,\n  "b": NaN\n}'
LINES = "".join(f'{{"ñ{n}": {n}, "{"x" * n}": 0}}\n' for n in range(1, 60))
INDEX_FILES = {
    "_old.json": INDENTED,
    ".hidden.jsonl": '{"a": 1}\r\n\n{"cut": \n{"b":\r2}',
    "part-1.txt": INDENTED,
    "a [b] 100%.json._COPYING_": INDENTED,
    "year=2022/_more/deep/down/long.jsonl": LINES,
    "lines.json": LINES,
    "marked.jsonl": '﻿{"a": 1}\n{"b": 2}\n',
    "empty.json": "",
    "empty.jsonl": "",
}


def write_files(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    ("layout", "block_bytes"),
    [(Layout.BY_NAME, 18), (Layout.LINES, 500), (Layout.WHOLE, 18)],
)
def test_index_rows_match_between_folder_and_table(
    spark, tmp_path, layout, block_bytes
):
    folder = write_files(
        tmp_path, {name: text.encode() for name, text in INDEX_FILES.items()}
    )
    files_df = spark.createDataFrame(
        INDEX_FILES.items(), "file_name string, json_text string"
    )
    entries, invalid_rows = map(tuples, split_index_files(files_df, LongType(), layout))
    folder_dfs = split_index_folder(spark, folder, LongType(), layout, block_bytes)
    assert list(map(tuples, folder_dfs)) == [entries, invalid_rows]
    assert (("_old.json", 2, "b", None) in entries) == (layout != Layout.LINES)
    assert (("part-1.txt", 1, "a", 1) in entries) == (layout != Layout.LINES)
    assert (("lines.json", 117, "ñ59", 59) in entries) == (layout == Layout.LINES)


def test_decompresses_gzip_index_files_and_skips_checksums(spark, tmp_path):
    files = {
        "a.json.gz": INDENTED,
        "b.jsonl": LINES,
        ".b.jsonl.crc": "crc",
        "_SUCCESS": INDENTED,
    }
    folder = write_files(
        tmp_path, {n: gzip.compress(text.encode()) for n, text in files.items()}
    )
    entries_df, invalid_df = split_index_folder(
        spark, folder, LongType(), block_bytes=100
    )
    expected = [
        ("a.json.gz", 1),
        ("a.json.gz", 2),
        *(("b.jsonl", n) for n in range(1, 119)),
    ]
    assert (
        tuples(entries_df, "file_name", "entry_no") == expected and invalid_df.isEmpty()
    )


def test_empty_folder_has_no_entries(spark, tmp_path):
    assert read_keyed_json(spark, str(tmp_path), LongType()).isEmpty()


def test_flat_folder_listing_uses_bounded_memory(tmp_path):
    write_files(tmp_path, {f"{n:0200}.pdf": b"" for n in range(3000)})
    root = listing.open_folder(tmp_path.as_uri())
    tracemalloc.start()
    n_listed = sum(1 for _ in listing.iter_folder_entries(root, ""))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_listed == 3000 and peak_bytes < 200 * 3000 / 10


@pytest.mark.parametrize("is_mounted", [True, False])
def test_paginated_scan_finds_all_matching_files(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(listing, "_is_mounted", lambda _: is_mounted)
    monkeypatch.setattr(listing, "_TOP_PAGE", 40)
    monkeypatch.setattr(listing, "_TASK_PAGE", 7)
    prefixes = ("", "inbox/", "_a/.b/c.pdf/d/")
    files = {f"{prefix}_{n}.pdf": b"x" * n for prefix in prefixes for n in range(50)}
    folder = write_files(tmp_path, files | {"other.txt": b"", "inbox/other.PDF": b""})
    assert tuples(scan_documents(spark, folder), "file_path", "file_bytes") == sorted(
        files.items()
    )


def test_remote_top_level_listing_stops_where_tree_fans_out(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_is_mounted", lambda _: False)
    flat_files = {f"2025/inbox/{n}.pdf": b"flat" for n in range(30)}
    nested_files = {f"2025/filed/{n}/deep/down/a.pdf": b"filed" for n in range(20)}
    folder = write_files(tmp_path, flat_files | nested_files)
    top_entries = [entry[:2] for entry in listing._walk_top_levels(spark, folder)]
    pending_dirs = [(f"2025/filed/{n}", True) for n in range(20)]
    assert sorted(top_entries) == sorted(
        [*((name, False) for name in flat_files), *pending_dirs]
    )
    scanned = tuples(scan_documents(spark, folder), "file_path", "file_bytes")
    assert scanned == sorted((flat_files | nested_files).items())


def test_follows_symlinks_and_skips_cycles(spark, tmp_path):
    write_files(tmp_path, {"tree/a/1.pdf": b"", "elsewhere/2.pdf": b""})
    links = {"tree/a/up": "tree", "tree/b": "elsewhere", "elsewhere/back": "tree"}
    for name, target in (
        links | {"tree/self.pdf": "tree/self.pdf", "tree/c.pdf": "gone"}
    ).items():
        (tmp_path / name).symlink_to(tmp_path / target)
    os.utime(tmp_path / "tree/a/1.pdf", ns=(0, 1_000_001_000))
    os.utime(tmp_path / "elsewhere/2.pdf", ns=(0, 2_000_002_000))
    scanned_df = scan_documents(spark, f"{tmp_path}/tree")
    actual = tuples(scanned_df.select("file_path", unix_micros("modified_at")))
    assert actual == [("a/1.pdf", 1_000_001), ("b/2.pdf", 2_000_002)]


def test_listing_prunes_other_commune_partitions(spark, tmp_path, monkeypatch):
    included = [
        "commune_code=007/block=1/lot=1/a.pdf",
        "stray/commune_code=7/commune_code=8/b.pdf",
    ]
    excluded = [
        "commune_code=8/block=1/lot=1/c.pdf",
        "stray/commune_code=9/d.pdf",
        "stray/e.pdf",
    ]
    write_files(tmp_path / "certificate_files", dict.fromkeys(included + excluded, b""))
    listed_dirs = set()
    original_next_level = listing._next_level

    def spy_next_level(entries, *args, **kwargs):
        listed_dirs.update(
            row.file_path for row in entries.filter("is_folder").collect()
        )
        return original_next_level(entries, *args, **kwargs)

    monkeypatch.setattr(listing, "_next_level", spy_next_level)
    files_df = certificate_files(spark, str(tmp_path), codes=[7])
    assert tuples(files_df, "file_path") == [(name,) for name in included]
    assert "commune_code=007" in listed_dirs and not listed_dirs & {
        "commune_code=8",
        "stray/commune_code=9",
    }
