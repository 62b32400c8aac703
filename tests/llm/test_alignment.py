"""Test token alignment against the tokenizer libraries and a brute-force byte range comparison."""

import hashlib
import os
import re
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotledger.llm.alignment import (
    align_texts,
    align_tokens,
    explode_groups,
    explode_links,
    count_token_pairs,
    summarise_alignments,
)
from lotledger.llm.jobs import token_alignments
from lotledger.llm.token_spans import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_multilingual_rows,
    generate_text,
    create_test_df,
    with_invalid_utf8,
)

FRAGMENTS = [
    *" \n\t\xa0aé中😀1'.▁\x00",
    "  ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizers():
    return ByteLevelTokenizer(), SentencePieceTokenizer()


@pytest.fixture(scope="module")
def links_of(tokenizer_file):
    """Provide a byte-by-byte reference aligner returning (group, A index, B index, A ID, B ID)."""
    byte_level = Tokenizer.from_file(tokenizer_file)
    byte_level.encode_special_tokens = True
    sp = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def compute_links(text):
        if not text:
            return []
        a = byte_level.encode(f" {text}", add_special_tokens=False)
        b_ids = sp.encode(text)
        a_ids = a.ids
        b_tokens = [piece_to_bytes(sp.id_to_piece(token_id)) for token_id in b_ids]
        if b"".join(b_tokens) != f" {text}".encode():
            return []
        sides = (a.tokens, b_tokens)
        boundaries = set.intersection(
            *(set(accumulate(map(len, tokens))) for tokens in sides)
        )
        groups = accumulate(offset in boundaries for offset in range(max(boundaries)))
        byte_to_token = (
            [idx for idx, token in enumerate(tokens) for _ in token] for tokens in sides
        )
        return [
            (g, i, j, a_ids[i], b_ids[j])
            for g, i, j in sorted(set(zip(groups, *byte_to_token)))
        ]

    return compute_links


def summarize_alignments(rows, compute_links):
    def serialize_group(group):
        a, b = (
            {link[1 + side]: str(link[3 + side]) for link in group} for side in (0, 1)
        )
        return f"{','.join(a.values())}|{','.join(b.values())}"

    doc_links = [(row[0], compute_links(row[1])) for row in rows]
    counts = Counter(link[3:] for _, links in doc_links for link in links)
    max_counts = {
        b_id: n for (_, b_id), n in sorted(counts.items(), key=lambda entry: entry[1])
    }
    for doc_id, links in doc_links:
        groups = [
            serialize_group(list(group))
            for _, group in groupby(links, lambda link: link[0])
        ]
        yield (
            doc_id,
            len({link[1] for link in links}),
            len({link[2] for link in links}),
            len(groups),
            len(links),
            sum(counts[link[3:]] == max_counts[link[4]] for link in links),
            sum(counts[link[3:]] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "",
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_alignment_in_small_batches_matches_brute_force(tokenizers, links_of, texts):
    prefixed = pa.array(
        [f" {text}".encode() if text else None for text in texts], pa.binary()
    )
    for text, a, b, end_flags in zip(
        texts, *align_texts(prefixed, tokenizers, tokens_at_once=16)
    ):
        actual, group, i, j = [], 0, 0, 0
        for flag in end_flags.tolist():
            actual.append((group, i, j, a[i], b[j]))
            group = group + (flag == 3)
            i = i + flag % 2
            j = j + flag // 2
        assert actual == links_of(text) and (i, j) == (len(a), len(b))


def test_job_matches_brute_force(spark, sample, sample_documents, links_of):
    rows = [(document["doc_id"], document["text"]) for document in sample_documents]
    assert collect_row_counts(token_alignments(spark, sample.folder), "*") == Counter(
        summarize_alignments(rows, links_of)
    )


@pytest.mark.parametrize("listed_pairs", [0, 20, 1_000_000])
def test_edge_case_rows_match_brute_force_at_any_broadcast_limit(
    spark, tokenizers, links_of, listed_pairs
):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_multilingual_rows(9),
        (20, "a▁b"),
        (21, " "),
        (22, generate_text(0, 70_000)),
    ]
    actual = collect_row_counts(
        summarise_alignments(create_test_df(spark, rows), *tokenizers, listed_pairs),
        "*",
    )
    assert actual == Counter(summarize_alignments(rows, links_of))


def test_links_are_exploded_and_counted(spark, tokenizers, links_of):
    rows = [*EDGE_CASE_ROWS, (22, generate_text(0, 70_000)), (23, "after the long one")]
    aligned_df = align_tokens(create_test_df(spark, rows, partitions=1), *tokenizers)
    links = Counter((row[0], *link) for row in rows for link in links_of(row[1]))
    assert (
        Counter(zip(*explode_links(aligned_df).toArrow().to_pydict().values())) == links
    )
    counts = {
        (row.a_id, row.b_id): row.n_links
        for row in count_token_pairs(aligned_df).collect()
    }
    assert counts == Counter(link[4:] for link in links.elements())


def test_groups_cover_text_contiguously_with_tokens_from_both_sides(
    spark, tokenizers, links_of
):
    def compute_groups(text):
        prefixed, start = f" {text}".encode(), 0
        for group_idx, links in groupby(links_of(text), lambda link: link[0]):
            _, i, j, a_ids, b_ids = zip(*links)
            a, b = (
                tuple(dict(zip(*side)).values()) for side in ((i, a_ids), (j, b_ids))
            )
            end = start + sum(len(token_bytes[token_id]) for token_id in a)
            yield group_idx, start, prefixed[start:end], i[0], j[0], a, b
            start = end

    token_bytes = tokenizers[0].spellings.to_pylist()
    rows = [*EDGE_CASE_ROWS, (22, generate_text(0, 70_000)), (23, "after the long one")]
    aligned_df = align_tokens(create_test_df(spark, rows, partitions=1), *tokenizers)
    actual = zip(
        *explode_groups(aligned_df, tokenizers[0]).toArrow().to_pydict().values()
    )
    expected = Counter(
        (row[0], *group) for row in rows for group in compute_groups(row[1])
    )
    assert Counter((*row, tuple(a), tuple(b)) for *row, a, b in actual) == expected
    assert explode_groups(aligned_df.limit(0), tokenizers[0]).count() == 0


def test_invalid_utf8_text_has_no_tokens(spark, tokenizers):
    aligned_df = align_tokens(
        with_invalid_utf8(create_test_df(spark, [(1, "text")])), *tokenizers
    )
    assert tuple(aligned_df.first()) == (1, [], [], [])


def test_empty_input_returns_no_rows(spark, tokenizers):
    assert summarise_alignments(create_test_df(spark, []), *tokenizers).count() == 0
