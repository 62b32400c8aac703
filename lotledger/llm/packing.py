"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. A piece's class is independent of other
pieces, so each task packs its own partition, keeping one open sequence per class, without a
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.batches import Batches, broadcast_model, in_slices
from lotledger.llm.bpe import TOKEN_ID, TextEncoder, Vocabulary
from lotledger.llm.tables import select_id_and_text
from lotledger.session import limit_arrow_batch_size

_SEQUENCES_PER_BATCH = 256
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Size class settings for harmonic packing.

    Pieces of at most ``capacity / n_classes`` tokens share the last class, which uses next-fit
    packing. ``max_slack`` trades padding against splits: a piece that would leave more than this
    fraction of its slot empty is split to fill a slot of the next class. At 1, only documents
    longer than a sequence are split.
    """

    capacity: int = 2048
    n_classes: int = 32
    max_slack: float = 0.03

    def size_class(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence, capped at ``n_classes``."""
        return min(self.capacity // length, self.n_classes)

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document of ``n_tokens`` tokens."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.n_classes
                and length * size_class < (1 - self.max_slack) * self.capacity
            ):
                length = self.capacity // (size_class + 1) or length
            yield length
            n_tokens -= length


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


class _Packer:
    """Per-task packing state, with at most one open sequence per size class."""

    def __init__(self, rule: HarmonicPackingConfig, first_id: int):
        self.rule = rule
        self.ids = count(first_id)
        self.open: dict[int, list[_Piece]] = {}
        self.small_tokens = 0
        self.closed: list[list[_Piece]] = []

    def add(self, piece: _Piece) -> None:
        size_class = self.rule.size_class(piece.length)
        is_small = size_class == self.rule.n_classes
        if is_small:
            if self.small_tokens + piece.length > self.rule.capacity:
                self.closed.append(self.open.pop(size_class))
                self.small_tokens = 0
            self.small_tokens += piece.length
        self.open.setdefault(size_class, []).append(piece)
        if not is_small and len(self.open[size_class]) == size_class:
            self.closed.append(self.open.pop(size_class))

    def finish(self) -> None:
        """Repack the pieces of the remaining open sequences using first-fit decreasing."""
        pieces = [piece for sequence in self.open.values() for piece in sequence]
        sequences, free_space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            index = next(
                (
                    index
                    for index, free in enumerate(free_space)
                    if free >= piece.length
                ),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self.rule.capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        self.closed += sequences

    def drain(self) -> Batches:
        """Flush the closed sequences as a record batch with one row per piece."""
        rows = []
        for sequence, sequence_id in zip(self.closed, self.ids):
            offset = 0
            for piece in sequence:
                size_class = self.rule.size_class(piece.length)
                rows.append(
                    (*piece[:-1], sequence_id, offset, size_class, piece.token_ids)
                )
                offset += piece.length
        self.closed = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int = 1,
    rule: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack its pieces into sequences.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, ``size_class`` and
    ``token_ids``. Sequence ids are unique but not consecutive. Sequences never span partitions, so
    a task retry over the same file split produces the same sequences.

    A null or empty text consists of just the end token, and invalid UTF-8 is replaced with U+FFFD.
    Very long texts are encoded in windows and fill whole sequences. Duplicate rows are all packed,
    null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_model(documents.sparkSession, TextEncoder(vocabulary))
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()

    def pack_partition(batches: Batches) -> Batches:
        packer = _Packer(rule, TaskContext.get().partitionId() << 32)
        for batch in in_slices(batches):
            encoded = encoder.value.encode(batch["text"])
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), encoded):
                start, n_tokens = 0, len(tokens) + 1
                for length in rule.cut(n_tokens):
                    ids = tokens[start : start + length].tobytes() + eos_bytes * (
                        start + length == n_tokens
                    )
                    packer.add(_Piece(doc_id, start, length, n_tokens, ids))
                    start += length
                    if len(packer.closed) >= _SEQUENCES_PER_BATCH:
                        yield from packer.drain()
        packer.finish()
        yield from packer.drain()

    return select_id_and_text(documents).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so pieces can be verified without storing their token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``n_tokens``, ``offsets`` and ``token_ids``.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("token_ids"),
    )
