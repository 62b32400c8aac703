"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import hashlib
import os
import struct
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm.bpe import TextEncoder, Vocabulary, decode_tokens, encode_texts
from lotledger.llm.jobs import bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    create_test_df,
    with_invalid_utf8,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aAsté×中😀1٣²'.-_=\x00́",
    *(
        "  ",
        "'s",
        "'ll",
        "'RE",
        "the",
        "ing",
        "aaaa",
        "----",
        "<|",
        "<|endoftext|>",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


def encoded(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts))]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_library(encoder, library_ids, texts):
    assert encoded(encoder, texts) == list(map(library_ids, texts))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(" ".join), min_size=1),
    st.integers(1, 9),
)
def test_token_ids_are_independent_of_window_size(
    encoder, library_ids, texts, window_bytes
):
    actual = encoder.encode(pa.array(texts), window_bytes)
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, library_ids):
    encoded_df = encode_texts(
        with_invalid_utf8(create_test_df(spark, [(1, "text")])), vocabulary
    )
    assert encoded_df.first().token_ids == packed(library_ids("\ufffdtext"))


def test_special_token_is_not_matched_across_texts(encoder, library_ids):
    texts = ["a <|endof", "text|> b"]
    assert encoded(encoder, texts) == list(map(library_ids, texts))


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters(encoder):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(encoder.splitter.pre_tokenize_str(letters)) == 1


@pytest.mark.parametrize("unit", ["a", "-", "ab", "0", " ", "é"])
def test_encodes_very_long_pre_token(encoder, library_ids, unit):
    text = unit * 50_001
    assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 400_000))]
    decoded_df = decode_tokens(
        encode_texts(create_test_df(spark, rows), vocabulary), vocabulary
    )
    expected = Counter(
        (row[0], packed(library_ids(row[1])), row[1] or "") for row in rows
    )
    assert collect_row_counts(decoded_df, "doc_id", "token_ids", "text") == expected


def test_decoding_truncated_characters_and_unknown_ids_matches_library(
    spark, vocabulary, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    cases = [
        tokenizer.encode("😀中").ids[:-1],
        [50256, 70_000, 13],
        [187, 127, 127],
        [],
    ]
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.binary()})
    df = create_test_df(spark, enumerate([*map(packed, cases), None]), schema)
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*cases, []]
    ]
    assert collect_row_counts(
        decode_tokens(df, vocabulary), "doc_id", "text"
    ) == Counter(enumerate(expected))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(create_test_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_job_hashes_token_ids_and_text(spark, sample, sample_documents, library_ids):
    def build_expected_row(document):
        ids = library_ids(document["text"])
        text = document["text"].encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (packed(ids), text))
        return document["doc_id"], len(ids), *digests

    actual = collect_row_counts(bpe_round_trip(spark, sample.folder), "*")
    assert actual == Counter(map(build_expected_row, sample_documents))
