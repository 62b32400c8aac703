"""Align two tokenizations, A and B, of the same texts by token byte span.

A *link* is a pair of overlapping tokens. One always starts inside the other, so an as-of join on
start offsets in each direction finds every link. A link whose tokens end at the same offset closes
a *group*: a minimal run of tokens covering the same bytes on both sides. Groups transfer teacher
probabilities to a student with a different vocabulary, and link counts map ids between the two.

Alignment runs map-side, in the tasks that scan the texts. Only id pair counts are shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    try_validate_utf8,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.batches import (
    Batches,
    Ragged,
    lengths_to_offsets,
    broadcast_model,
    find_sorted,
    in_slices,
    factorize,
    ids_to_bytes,
)
from lotledger.llm.tables import min_count_threshold, floor_log2
from lotledger.llm.token_spans import Tokenizer
from lotledger.session import materialize

# Bit flags for what ends at a link: its A token, its B token, or both, which ends the group.
A_ENDS, B_ENDS, GROUP_ENDS = 1, 2, 3
ALIGNMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("a_ids", "b_ids", "links"), pa.list_(pa.int32())),
    }
)
_TEXT_BYTES_PER_BATCH = 1 << 20
_TOKENS_PER_BATCH = 1 << 17
_MAX_BUFFERED_ROWS = 1_000_000
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# ``pairs`` holds a row's distinct id pairs, packed as bigints; ``times`` holds their link counts.
_SUMMARY_SCHEMA = (
    f"doc_id bigint, {', '.join(f'{name} bigint' for name in _SIZE_COLUMNS)}, groups_sha256 string, "
    "pairs array<bigint>, times array<int>"
)


def _round_trip_mask(
    tokenizer: Tokenizer, ids: Ragged, prefixed_texts: pa.Array
) -> np.ndarray:
    """Return a mask of the texts whose tokens decode back to the exact input."""
    decoded = ids_to_bytes(tokenizer.spellings, ids).as_binary()
    return (
        pc.equal(decoded, prefixed_texts)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _mask_rows(ids: Ragged, mask: np.ndarray) -> Ragged:
    return Ragged(
        ids.values[np.repeat(mask, ids.lengths)], lengths_to_offsets(ids.lengths * mask)
    )


class _TokenSpans:
    """Byte offsets of one tokenization's tokens within a batch's concatenated texts."""

    def __init__(self, tokenizer: Tokenizer, ids: Ragged):
        self.ids = ids
        self.edges = lengths_to_offsets(
            pc.binary_length(tokenizer.spellings).to_numpy().take(ids.values)
        )

    def starting(self, start: int, end: int, lead: int = 0) -> pd.DataFrame:
        """Return the tokens that start in a byte range, plus up to ``lead`` preceding tokens."""
        first, last = np.searchsorted(self.edges[:-1], [start, end])
        first = max(first - lead, 0)
        columns = {
            "document": self.ids.between(first, last).owners().astype(np.int64),
            "start": self.edges[first:last],
            "token": np.arange(first, last),
        }
        return pd.DataFrame(columns, copy=False)


def _find_overlapping_tokens(
    left: _TokenSpans, right: _TokenSpans, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match each left token starting in a byte range to the right token covering its first byte."""
    matches = pd.merge_asof(
        left.starting(start, end),
        right.starting(start, end, lead=1),
        on="start",
        by="document",
        suffixes=("", "_covering"),
    )
    return matches["token"].to_numpy(), matches["token_covering"].to_numpy()


def _find_links_in_range(
    a: _TokenSpans, b: _TokenSpans, start: int, end: int
) -> Ragged:
    """Return the links that start in a byte range, in order and grouped by document."""
    from_a, covering_b = _find_overlapping_tokens(a, b, start, end)
    from_b, covering_a = _find_overlapping_tokens(b, a, start, end)
    # Deduplicate: tokens with the same start offset match in both directions.
    starts_inside = b.edges[from_b] != a.edges[covering_a]
    # Links never cross, so sorting each side independently preserves the pairing.
    a_tokens = np.sort(np.append(from_a, covering_a[starts_inside]), kind="stable")
    b_tokens = np.sort(np.append(covering_b, from_b[starts_inside]), kind="stable")
    a_ends = a.edges[a_tokens + 1]
    b_ends = b.edges[b_tokens + 1]
    end_flags = (a_ends <= b_ends) * np.int8(A_ENDS) | (b_ends <= a_ends) * np.int8(
        B_ENDS
    )
    return Ragged(end_flags, np.searchsorted(a_tokens, a.ids.bounds))


def align_texts(
    prefixed_texts: pa.Array,
    tokenizers: tuple[Tokenizer, Tokenizer],
    tokens_at_once: int = _TOKENS_PER_BATCH,
) -> tuple[Ragged, Ragged, Ragged]:
    """Return the A ids, B ids and links for byte strings that are space-prefixed or null."""
    encoded = [tokenizer.encode(prefixed_texts) for tokenizer in tokenizers]
    is_lossless = np.logical_and(
        *(_round_trip_mask(*side, prefixed_texts) for side in zip(tokenizers, encoded))
    )
    a, b = (
        _TokenSpans(tokenizer, _mask_rows(ids, is_lossless))
        for tokenizer, ids in zip(tokenizers, encoded)
    )
    starts = a.edges[::tokens_at_once]
    byte_ranges = zip(starts, [*starts[1:], a.edges[-1]])
    return (
        a.ids,
        b.ids,
        Ragged.rejoined(
            _find_links_in_range(a, b, *byte_range) for byte_range in byte_ranges
        ),
    )


def _map_aligned_batches(
    documents: DataFrame,
    tokenizers: tuple[Tokenizer, Tokenizer],
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Align documents and apply ``transform`` to each ``ALIGNMENT_SCHEMA`` batch in the same worker."""
    tokenizers_bc = broadcast_model(documents.sparkSession, tokenizers)

    def align_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches, size=_TEXT_BYTES_PER_BATCH):
            list_columns = (
                rows.as_lists()
                for rows in align_texts(batch["text"], tokenizers_bc.value)
            )
            yield transform(
                pa.record_batch(
                    [batch["doc_id"], *list_columns], ALIGNMENT_SCHEMA.names
                ).cast(ALIGNMENT_SCHEMA)
            )

    text = nullif(try_validate_utf8(col("text").cast("string")), lit(""))
    prefixed_text = concat(lit(" "), text).cast("binary").alias("text")
    return documents.select(col("doc_id").cast("bigint"), prefixed_text).mapInArrow(
        align_batches, schema
    )


def align_tokens(
    documents: DataFrame, a_tokenizer: Tokenizer, b_tokenizer: Tokenizer
) -> DataFrame:
    """Tokenize and align each row's text, returning ``doc_id``, ``a_ids``, ``b_ids`` and ``links``.

    The first link pairs the first token of each side. Each link's value flags which of its tokens
    end there, and the next link advances on those sides; ``explode_links`` decodes this into rows.

    A text has no tokens or links if it is null, empty, invalid UTF-8, or does not round-trip
    through both tokenizers. Very long texts are aligned in full, in chunks of bounded size.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input yields no rows.
    """
    return _map_aligned_batches(
        documents,
        (a_tokenizer, b_tokenizer),
        lambda batch: batch,
        from_arrow_schema(ALIGNMENT_SCHEMA),
    )


class _LinkChunk(NamedTuple):
    """A chunk of a batch's links, with the index and id of each link's two tokens."""

    links: Ragged
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray

    def usage(self) -> tuple[Ragged, Ragged]:
        """Return each document's distinct id pairs, packed as integers, and their link counts."""
        pairs = self.a_ids.astype(np.int64) << 32 | self.b_ids
        codes, unique_indices = factorize(pairs)
        doc_pair_keys = self.links.owners().astype(np.int64) << 32 | codes
        unique_keys, counts = np.unique(doc_pair_keys, return_counts=True)
        offsets = np.searchsorted(unique_keys >> 32, np.arange(len(self.links) + 1))
        distinct_pairs = Ragged(
            pairs[unique_indices][unique_keys & 0xFFFFFFFF], offsets
        )
        return distinct_pairs, distinct_pairs.holding(counts.astype(np.int32))


def _unpack_alignments(batch: pa.RecordBatch) -> list[Ragged]:
    return [Ragged.of_lists(batch[name]) for name in ALIGNMENT_SCHEMA.names[1:]]


def _iter_link_chunks(a: Ragged, b: Ragged, links: Ragged) -> Iterator[_LinkChunk]:
    """Yield the links in chunks that end on group boundaries."""
    start = a_offset = b_offset = 0
    while start < len(links.values):
        end = min(start + _TOKENS_PER_BATCH, len(links.values))
        while links.values[end - 1] != GROUP_ENDS:
            end += 1
        chunk_links = links.between(start, end)
        a_tokens = a_offset + lengths_to_offsets(chunk_links.values & A_ENDS != 0)
        b_tokens = b_offset + lengths_to_offsets(chunk_links.values & B_ENDS != 0)
        a_ids = a.values.take(a_tokens[:-1])
        b_ids = b.values.take(b_tokens[:-1])
        yield _LinkChunk(chunk_links, a_tokens[:-1], b_tokens[:-1], a_ids, b_ids)
        start = end
        a_offset = a_tokens[-1]
        b_offset = b_tokens[-1]


def explode_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per link: ``doc_id``, ``group``, and each token's index and id (zero-based)."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in batches:
            a, b, links = _unpack_alignments(batch)
            n_prior_groups = np.zeros(len(links), np.int64)
            for chunk in _iter_link_chunks(a, b, links):
                rows = chunk.links.owners()
                is_group_end = chunk.links.values == GROUP_ENDS
                group_indices = lengths_to_offsets(is_group_end)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "group": group_indices[:-1]
                        + (n_prior_groups - group_indices[chunk.links.bounds[:-1]])[
                            rows
                        ],
                        "a_index": chunk.a_tokens - a.bounds[rows],
                        "b_index": chunk.b_tokens - b.bounds[rows],
                        "a_id": chunk.a_ids,
                        "b_id": chunk.b_ids,
                    }
                )
                n_prior_groups += chunk.links.counts(is_group_end)

    schema = "doc_id bigint, group bigint, a_index bigint, b_index bigint, a_id int, b_id int"
    return aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(explode_batches, schema)


def explode_groups(aligned_df: DataFrame, a_tokenizer: Tokenizer) -> DataFrame:
    """Return one row per group, with its ``bytes`` and the ``a_ids`` and ``b_ids`` encoding them.

    ``start`` is the group's byte offset in the space-prefixed text, and ``a_index`` and
    ``b_index`` are the indices of its first tokens. The teacher's log-probability for a group is
    the sum over that token slice, and is the target for the student's slice. Rows without tokens
    produce no groups, and duplicate rows each produce their own.
    """
    tokenizer_bc = broadcast_model(aligned_df.sparkSession, a_tokenizer)

    def split_into_groups(
        ids: Ragged, tokens: np.ndarray, is_group_end: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        offsets = np.append(tokens[0], tokens[is_group_end] + 1)
        return offsets[:-1], Ragged(ids.values, offsets).between(
            offsets[0], offsets[-1]
        )

    def explode_batch(batch: pa.RecordBatch) -> Batches:
        a_ids, b_ids, links = _unpack_alignments(batch)
        byte_offsets = _TokenSpans(tokenizer_bc.value, a_ids).edges
        n_prior_groups = np.zeros(len(links), np.int64)
        for chunk in _iter_link_chunks(a_ids, b_ids, links):
            is_group_end = chunk.links.values == GROUP_ENDS
            rows = chunk.links.owners()[is_group_end]
            n_chunk_groups = chunk.links.counts(is_group_end)
            a_starts, a_groups = split_into_groups(a_ids, chunk.a_tokens, is_group_end)
            b_starts, b_groups = split_into_groups(b_ids, chunk.b_tokens, is_group_end)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "group": np.arange(len(rows))
                    + (n_prior_groups - lengths_to_offsets(n_chunk_groups)[:-1])[rows],
                    "start": byte_offsets[a_starts] - byte_offsets[a_ids.bounds[rows]],
                    "bytes": ids_to_bytes(
                        tokenizer_bc.value.spellings, a_groups
                    ).as_binary(),
                    "a_index": a_starts - a_ids.bounds[rows],
                    "b_index": b_starts - b_ids.bounds[rows],
                    "a_ids": a_groups.as_lists(),
                    "b_ids": b_groups.as_lists(),
                }
            )
            n_prior_groups += n_chunk_groups

    return aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(
        lambda batches: (
            groups for batch in batches for groups in explode_batch(batch)
        ),
        "doc_id bigint, group bigint, start bigint, bytes binary, a_index bigint, b_index bigint, "
        "a_ids array<int>, b_ids array<int>",
    )


def _serialize_groups(chunk: _LinkChunk) -> Ragged:
    """Serialize the chunk's groups to bytes per document, formatted as ``a1,a2|b1;a3|b2,b3;``."""
    end_flags = chunk.links.values
    group_ends = np.flatnonzero(end_flags == GROUP_ENDS)
    a_ends = chunk.a_tokens[group_ends] + 1 - chunk.a_tokens[0]
    b_ends = chunk.b_tokens[group_ends] + 1 - chunk.b_tokens[0]
    sizes = np.diff([a_ends, b_ends], prepend=0).T.ravel()
    from_a = np.repeat(np.tile([True, False], len(group_ends)), sizes)
    ids = np.empty(len(from_a), np.int32)
    ids[from_a], ids[~from_a] = (
        chunk.a_ids[end_flags & A_ENDS != 0],
        chunk.b_ids[end_flags & B_ENDS != 0],
    )

    encoded_ids = pa.array(ids).dictionary_encode()
    id_strings = pc.binary_join_element_wise(
        encoded_ids.dictionary.cast(pa.string()), ",", ""
    )
    serialized = Ragged.of_bytes(id_strings.take(encoded_ids.indices))
    buffer = serialized.values.copy()
    side_offsets = serialized.bounds[lengths_to_offsets(sizes)]
    buffer[side_offsets[1::2] - 1], buffer[side_offsets[2::2] - 1] = b"|;"
    return Ragged(
        buffer, side_offsets[2 * np.searchsorted(group_ends, chunk.links.bounds)]
    )


def _summarise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each aligned row's size columns, group digest and id pair counts."""
    a, b, links = _unpack_alignments(batch)
    n_groups, digests = np.zeros(len(links), np.int64), [
        hashlib.sha256() for _ in links
    ]
    zero_offsets = np.zeros_like(links.bounds)
    chunk_pair_counts = [
        (
            Ragged(np.zeros(0, np.int64), zero_offsets),
            Ragged(np.zeros(0, np.int32), zero_offsets),
        )
    ]
    for chunk in _iter_link_chunks(a, b, links):
        serialized = _serialize_groups(chunk)
        for row in np.flatnonzero(serialized.lengths).tolist():
            digests[row].update(b";" if n_groups[row] else b"")
            digests[row].update(
                serialized.values[
                    serialized.bounds[row] : serialized.bounds[row + 1] - 1
                ]
            )
        n_groups += chunk.links.counts(chunk.links.values == GROUP_ENDS)
        chunk_pair_counts.append(chunk.usage())
    hashes = pa.array(
        [digest.hexdigest() if n else "" for digest, n in zip(digests, n_groups)]
    )
    pair_columns = (
        Ragged.rejoined(chunks).as_lists() for chunks in zip(*chunk_pair_counts)
    )
    columns = [
        batch["doc_id"],
        a.lengths,
        b.lengths,
        n_groups,
        links.lengths,
        hashes,
        *pair_columns,
    ]
    return pa.record_batch(
        columns, ["doc_id", *_SIZE_COLUMNS, "groups_sha256", "pairs", "times"]
    )


def _count_partition_pairs(batches: Batches) -> Batches:
    """Pre-aggregate a partition's link counts by id pair, flushing the buffer to bound memory."""
    buffer = pa.schema({"pair": pa.int64(), "n_sum": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [column.flatten() for column in batch.columns], buffer.column_names
        )
        combined = pa.concat_tables(
            [buffer, batch_counts.cast(buffer.schema)]
        ).rename_columns(["pair", "n"])
        buffer = combined.group_by("pair", use_threads=False).aggregate([("n", "sum")])
        if len(buffer) > _MAX_BUFFERED_ROWS:
            yield from buffer.to_batches()
            buffer = buffer[:0]
    yield from buffer.to_batches()


def _aggregate_pair_counts(summary_df: DataFrame) -> DataFrame:
    partial_counts_df = summary_df.select("pairs", "times").mapInArrow(
        _count_partition_pairs, "pair bigint, n_sum bigint"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(F.sum("n_sum").alias("n_links"))
    b_id = col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    return counts_df.select(
        "pair",
        shiftright("pair", 32).cast("int").alias("a_id"),
        b_id.alias("b_id"),
        "n_links",
        (col("n_links") == F.max("n_links").over(Window.partitionBy(b_id))).alias(
            "is_best"
        ),
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the corpus-wide ``n_links`` and an ``is_best`` flag per ``a_id`` and ``b_id`` pair.

    A pair is best if no other pair with the same B id has more links. The size of each window
    partition is bounded by the A vocabulary size.
    """
    summary_df = aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(
        lambda batches: map(_summarise_batch, batches), _SUMMARY_SCHEMA
    )
    return _aggregate_pair_counts(summary_df).drop("pair")


def _look_up_pair_counts(
    batch: pa.RecordBatch, lookup: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Add per-row metrics for pairs found in ``lookup``, leaving only unmatched pairs in each row."""
    pairs = Ragged.of_lists(batch["pairs"])
    counts = Ragged.of_lists(batch["times"]).values
    codes, unique_indices = factorize(pairs.values)
    positions = find_sorted(lookup["pair"], pairs.values[unique_indices]).take(codes)
    unmatched = Ragged(
        pairs.values[positions < 0], lengths_to_offsets(pairs.counts(positions < 0))
    )
    new_columns = {
        "pairs": unmatched.as_lists(),
        "times": unmatched.holding(counts[positions < 0]).as_lists(),
        "n_best": pairs.sums(counts * lookup["is_best"][positions]),
        "count_sum": pairs.sums(counts * lookup["n_links"][positions]),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | new_columns)


def summarise_alignments(
    documents: DataFrame,
    a_tokenizer: Tokenizer,
    b_tokenizer: Tokenizer,
    max_broadcast_pairs: int = 1_000_000,
) -> DataFrame:
    """Return token, group and link counts and pair frequency metrics per ``align_tokens`` row.

    ``n_best`` counts the links whose pair is best in ``count_token_pairs``, including ties, and
    ``count_sum`` sums the pair counts of all the row's links. Duplicate rows are each counted.
    ``groups_sha256`` hashes the groups' ids, serialized as ``a1,a2|b1;a3|b2,b3``; it is empty for
    a row without tokens.

    Texts are aligned once, and only each row's distinct pairs are stored until the counts are
    known. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. The remaining,
    rarer pairs are resolved with a sort-merge join, so the limit does not affect the result.
    """
    summary_df = materialize(
        _map_aligned_batches(
            documents, (a_tokenizer, b_tokenizer), _summarise_batch, _SUMMARY_SCHEMA
        )
    )
    counts_df = materialize(
        _aggregate_pair_counts(summary_df).select("pair", "n_links", "is_best")
    )
    min_count = min_count_threshold(
        dict(counts_df.groupBy(floor_log2("n_links")).count().collect()),
        max_broadcast_pairs,
    )
    frequent_pairs = (
        counts_df.filter(col("n_links") >= min_count).toArrow().sort_by("pair")
    )
    # Unmatched pairs get index -1, which selects the appended default values.
    lookup_bc = documents.sparkSession.sparkContext.broadcast(
        {
            "pair": frequent_pairs["pair"].to_numpy(),
            "n_links": np.append(frequent_pairs["n_links"].to_numpy(), 0),
            "is_best": np.append(frequent_pairs["is_best"].to_numpy(), False),
        }
    )

    def look_up_counts(batches: Batches) -> Batches:
        return (_look_up_pair_counts(batch, lookup_bc.value) for batch in batches)

    result_df = summary_df.mapInArrow(
        look_up_counts, f"{_SUMMARY_SCHEMA}, n_best bigint, count_sum bigint"
    )
    if min_count > 1:
        result_df = materialize(
            result_df.withColumn("row", monotonically_increasing_id())
        )
        is_best = col("is_best").cast("int")
        n_links = col("n_links")
        rare_metrics_df = (
            result_df.select(
                "row", inline(arrays_zip("pairs", "times")).alias("pair", "times")
            )
            .join(counts_df.filter(n_links < min_count).hint("merge"), "pair")
            .groupBy("row")
            .agg(F.sum(is_best * col("times")), F.sum(n_links * col("times")))
            .toDF("row", "more_best", "more_counts")
        )
        totals = {
            "n_best": col("n_best") + zeroifnull("more_best"),
            "count_sum": col("count_sum") + zeroifnull("more_counts"),
        }
        result_df = result_df.join(rare_metrics_df, "row", "left").withColumns(totals)
    return result_df.select(
        "doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )
