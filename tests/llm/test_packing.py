"""Tests that packing places each token once, fills sequences by size class, and limits padding."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from lotledger.llm.jobs import harmonic_packing
from lotledger.llm.packing import (
    HarmonicPackingConfig,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, create_test_df
from tests.support import collect_rows


def group_pieces(pieces, key, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[piece[key]].append(piece)
    return groups


def assert_contiguous(pieces, offset_column, max_length):
    offsets = list(accumulate((piece["length"] for piece in pieces), initial=0))
    assert [piece[offset_column] for piece in pieces] == offsets[:-1]
    assert offsets[-1] <= max_length


@pytest.mark.parametrize(
    ("rule", "n_tokens", "lengths"),
    [
        (HarmonicPackingConfig(), 1, [1]),
        (HarmonicPackingConfig(), 2048, [2048]),
        (HarmonicPackingConfig(), 2000, [2000]),
        (HarmonicPackingConfig(), 1500, [1024, 409, 67]),
        (HarmonicPackingConfig(), 4097, [2048, 2048, 1]),
        (HarmonicPackingConfig(max_slack=1), 3548, [2048, 1500]),
    ],
)
def test_documents_are_split_to_fit_slots(rule, n_tokens, lengths):
    assert list(rule.cut(n_tokens)) == lengths


def test_job_packs_every_token_with_low_padding(
    spark, sample, sample_documents, library_ids
):
    pieces = collect_rows(harmonic_packing(spark, sample.folder))
    by_document = group_pieces(pieces, "doc_id", "start")
    for document in sample_documents:
        ids = np.array([*library_ids(document["text"]), 1], "<u4")
        doc_pieces = by_document[document["doc_id"]]
        assert_contiguous(doc_pieces, "start", len(ids))
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == doc_pieces[0]["doc_tokens"]
            == len(ids)
        )
        for piece in doc_pieces:
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] :][: piece["length"]]
            )

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    for sequence in sequences:
        assert_contiguous(sequence, "offset", 2048)
    assert sum(piece["length"] for piece in pieces) > 0.98 * 2048 * len(sequences)
    harmonic_sequences = [
        s for s in sequences if {p["size_class"] for p in s} == {min(len(s), 32)}
    ]
    assert len(sequences) - len(harmonic_sequences) <= 32


def test_placements_match_reference_harmonic_packer(spark, vocabulary, library_ids):
    rows = [(n, generate_text(n, n * 7 % 23)) for n in range(200)]
    sizes = [len(library_ids(text)) + 1 for _, text in rows]

    def fits(sequence, doc_id):
        return sum(sizes[i] for i in [*sequence, doc_id]) <= 96

    closed_bins = []
    open_bins = defaultdict(list)
    leftover_bins = []
    for doc_id, size in enumerate(sizes):
        k = next((k for k in range(1, 8) if 96 / (k + 1) < size <= 96 / k), "small")
        if not fits(open_bins[k], doc_id):
            closed_bins.append(open_bins.pop(k))
        open_bins[k].append(doc_id)
        if len(open_bins[k]) == k:
            closed_bins.append(open_bins.pop(k))
    for doc_id in sorted(sum(open_bins.values(), []), key=lambda i: -sizes[i]):
        if not any(fits(sequence, doc_id) for sequence in leftover_bins):
            leftover_bins.append([])
        next(sequence for sequence in leftover_bins if fits(sequence, doc_id)).append(
            doc_id
        )

    documents = create_test_df(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    pieces = collect_rows(
        pack_documents(
            documents, vocabulary, 1, HarmonicPackingConfig(96, 8, max_slack=1)
        )
    )
    actual = group_pieces(pieces, "sequence_id", "offset").values()
    assert sorted(
        [piece["doc_id"] for piece in sequence] for sequence in actual
    ) == sorted(closed_bins + leftover_bins)


def test_edge_case_rows_are_packed_and_assembled(spark, vocabulary, library_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 20_000)),
        *((n, generate_text(n, n)) for n in range(2, 60)),
    ]
    pieces_df = pack_documents(
        create_test_df(spark, rows, partitions=3),
        vocabulary,
        1,
        HarmonicPackingConfig(96, 8),
    )
    token_counts = Counter()
    for sequence in collect_rows(
        assemble_sequences(pieces_df, pad_id=50256, capacity=96)
    ):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        n_tokens = sequence["n_tokens"]
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [50256] * (96 - n_tokens)
        )
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        token for row in rows for token in [*library_ids(row[1]), 1]
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(create_test_df(spark, []), vocabulary, 1).count() == 0
