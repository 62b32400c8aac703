"""Tests that reading a large JSON object in blocks yields the same rows as a whole-file read.

All files, including the corrupt ones, are synthetic.
"""

import gzip
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import LongType, StringType

from lotledger.sources.json_blocks import (
    ChunkScan,
    find_blocks,
    read_blocks,
    scan_json_chunk,
)
from lotledger.sources.keyed_json import split_index_files, split_index_folder
from lotledger.sources.listing import list_documents
from tests.support import tuples
from tests.test_folders import write_files

JSON_ALPHABET = '{}[],:"\\\\\\ añ\n'
NUMBERS = json.dumps({f"k{n}": n for n in range(300)}, indent=2)


def scan_bytewise(data: bytes, is_escaped: bool, in_string: bool) -> ChunkScan:
    depth, commas = 0, []
    for offset, character in enumerate(data.decode("latin-1")):
        if is_escaped or character == "\\":
            is_escaped = not is_escaped
        elif character == '"':
            in_string = not in_string
        elif not in_string:
            depth += (character in "{[") - (character in "}]")
            commas += [(depth, offset)] * (character == ",")
    return ChunkScan(depth, *reversed(min(commas, default=(None, None))))


def generate_adversarial_json(seed: int) -> str:
    """Generate a JSON object with delimiters and escapes in its keys and string values."""
    rng = random.Random(seed)

    def make_text() -> str:
        return "".join(rng.choices(JSON_ALPHABET, k=rng.randrange(12)))

    def make_value(depth: int):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice([make_text(), "\\" * 40, 7, None, float("nan")])
        children = [make_value(depth - 1) for _ in range(rng.randrange(4))]
        return (
            children
            if rng.random() < 0.5
            else {make_text(): child for child in children}
        )

    members = {f"{n}{make_text()}": make_value(3) for n in range(12)}
    return json.dumps(members, indent=rng.choice([None, 2]), ensure_ascii=seed % 2)


@settings(deadline=None, max_examples=500)
@given(st.text(JSON_ALPHABET).map(str.encode), st.booleans())
def test_chunk_scan_matches_bytewise_reference(data, is_escaped):
    _, scans = scan_json_chunk(data, is_escaped)
    assert scans == [
        scan_bytewise(data, is_escaped, in_string) for in_string in (False, True)
    ]


@pytest.mark.parametrize(
    ("block_bytes", "pack"), [(3, bytes), (61, bytes), (7, gzip.compress)]
)
def test_block_read_matches_full_read_on_valid_and_corrupt_json(
    spark, tmp_path, block_bytes, pack
):
    rng, texts = random.Random(0), [
        generate_adversarial_json(seed) for seed in range(8)
    ]
    for text in texts[:4] * 6:
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos]
            + rng.choice(["", *JSON_ALPHABET])
            + text[pos + rng.choice([0, 1, 9999]) :]
        )
    texts += ["", "{       }", '{"a": 1,']
    texts += ['{"a": 1,   , "b": 2}', '{"a": 1,   }', '{     , "a": 1}']
    texts += [
        '[{"a": 1}, {"b": 2}]',
        '{"a": 1}, {"b": 2, "c": 3}',
        '{"a": 1, "a": 2, "a": 1}',
    ]
    files = {f"{index}.json": text for index, text in enumerate(texts)}
    folder = write_files(
        tmp_path, {name: pack(text.encode()) for name, text in files.items()}
    )
    files_df = spark.createDataFrame(
        files.items(), "file_name string, json_text string"
    )

    entries, invalid_rows = map(tuples, split_index_files(files_df, StringType()))
    block_read_dfs = split_index_folder(
        spark, folder, StringType(), block_bytes=block_bytes
    )
    assert list(map(tuples, block_read_dfs)) == [entries, invalid_rows]
    assert [key for name, _, key, _ in entries if name == "3.json"] == list(
        json.loads(texts[3])
    )
    assert len(invalid_rows) > 15


def test_large_object_is_split_into_small_objects_across_partitions(spark, tmp_path):
    folder = write_files(tmp_path, {"roll.json": NUMBERS.encode()})
    blocks_df = find_blocks(
        list_documents(spark, folder, "*"), folder, lit(False), block_bytes=100
    )
    contents_df = read_blocks(blocks_df, folder)
    block_rows = tuples(
        contents_df.select("offset", "file_bytes", spark_partition_id())
    )
    members = [
        member for _, text, _ in block_rows for member in json.loads(text).items()
    ]
    assert members == list(json.loads(NUMBERS).items())
    assert max(len(text) for _, text, _ in block_rows) < 120
    assert len({partition_id for *_, partition_id in block_rows}) > 4


def test_corrupt_and_oversized_files_are_quarantined_by_name(spark, tmp_path):
    compressed = gzip.compress(NUMBERS.encode())
    files = {
        "sound.json": NUMBERS.encode(),
        "cut off.json": NUMBERS[:-9].encode(),
        "one member.json": json.dumps({"a": "x" * 2000}).encode(),
        "cut off.json.gz": compressed[:-30],
        "wrong sum.jsonl": compressed[:-8] + bytes(8),
        "garbled.json.gz": compressed[:10] + b"\xff" * 50,
    }
    entries_df, invalid_df = split_index_folder(
        spark,
        write_files(tmp_path, files),
        LongType(),
        block_bytes=100,
        longest_text=1000,
    )
    assert tuples(entries_df) == [("sound.json", n + 1, f"k{n}", n) for n in range(300)]
    assert tuples(invalid_df, "file_name", "json_text", "reason") == [
        ("cut off.json", None, "not_a_json_object"),
        ("cut off.json.gz", None, "damaged_gzip"),
        ("garbled.json.gz", None, "damaged_gzip"),
        ("one member.json", None, "member_too_long"),
        ("wrong sum.jsonl", None, "damaged_gzip"),
    ]
