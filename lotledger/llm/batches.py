"""Shared utilities for Python tasks: ragged arrays, word splitting, hashing and broadcasting."""

import ctypes
import pickle
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Approximate bytes of text a task processes at once. Intermediate arrays use about 40x this size.
SLICE_BYTES = 1 << 21
WHITESPACE_BOUNDARY = re.compile(rb"[\x20\x09-\x0D]")
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xBF]")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a column of numeric lists. Nulls become empty rows."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given values."""
        return Ragged(values, self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row. The input must align element-wise with ``self.values``."""
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the true values of ``mask`` per row. Faster than ``sums`` for sparse masks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def between(self, start: int, end: int) -> "Ragged":
        """Slice the flat values to ``[start, end)``, preserving the number of rows."""
        return Ragged(self.values[start:end], np.clip(self.bounds, start, end) - start)

    def stretches(self, size: int) -> Iterator["Ragged"]:
        """Yield one or more windows of up to ``size`` values, each preserving the row count."""
        return (
            self.between(start, start + size)
            for start in range(0, len(self.values) + 1, size)
        )

    def cut(self, max_length: int) -> tuple["Ragged", "Ragged"]:
        """Return chunks of at most ``max_length`` values, and each row's 0-based chunk indices."""
        n_chunks = -(-self.lengths // max_length)
        chunk_indices = Ragged(
            concat_ranges(np.zeros_like(n_chunks), n_chunks),
            lengths_to_offsets(n_chunks),
        )
        starts = self.bounds[chunk_indices.owners()] + chunk_indices.values * max_length
        return Ragged(self.values, np.append(starts, len(self.values))), chunk_indices

    @classmethod
    def rejoined(cls, windows: Iterable["Ragged"]) -> "Ragged":
        """Reassemble full rows from consecutive windows, such as those returned by ``between``."""
        values, offsets = zip(*((window.values, window.bounds) for window in windows))
        return cls(np.concatenate(values), sum(offsets))

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = self.bounds * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def release_freed_memory() -> None:
    """Return unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def in_slices(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``column``.

    Spark reuses its workers, and Arrow, NumPy and Python do not reuse each other's freed memory.
    Freed memory is released before and after iteration so usage does not accumulate across tasks.
    """
    release_freed_memory()
    for batch in batches:
        if batch.num_rows:
            starts = lengths_to_offsets(pc.binary_length(batch[column]).fill_null(0))[
                :-1
            ]
            split_points = np.flatnonzero(np.diff(starts // size)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)
    release_freed_memory()


def iter_byte_windows(
    texts: Ragged, boundary: re.Pattern, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` byte windows covering the texts, to process long texts incrementally.

    A window ends at the first match of ``boundary`` at least ``size`` bytes past its start. Once
    at most 1.5 times ``size`` bytes remain, they form the final window.
    """
    start, total_bytes = 0, len(texts.values)
    while 2 * (total_bytes - start) > 3 * size and (
        match := boundary.search(texts.values, start + size)
    ):
        yield start, match.start()
        start = match.start()
    yield start, total_bytes


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _dictionary_encode_words(
    texts: Ragged, lower: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    in_word = ~is_space(texts.values)
    is_word_start = np.ones(len(in_word) + 1, bool)
    is_word_start[1:] = ~in_word
    is_word_start[texts.bounds] = True
    is_word_start = is_word_start[:-1] & in_word
    word_bytes = texts.values[in_word]
    if lower:
        word_bytes += ((word_bytes >= ord("A")) & (word_bytes <= ord("Z"))) * np.uint8(
            32
        )
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return Ragged(
        word_bytes, word_offsets
    ).as_binary().dictionary_encode(), texts.counts(is_word_start)


def split_words(
    column: pa.Array, lower: bool = False, window_bytes: int = 4 * SLICE_BYTES
) -> tuple[Ragged, pa.Array]:
    """Split on whitespace, returning each text's word indices and the binary word dictionary.

    ``lower`` lowercases ASCII letters only. Long texts are processed in windows.
    """
    texts = Ragged.of_bytes(column)
    spans = iter_byte_windows(texts, WHITESPACE_BOUNDARY, window_bytes)
    chunks, counts = zip(
        *(_dictionary_encode_words(texts.between(*span), lower) for span in spans)
    )
    unified_chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    word_indices = np.concatenate(
        [chunk.indices.to_numpy() for chunk in unified_chunks]
    )
    return (
        Ragged(word_indices, lengths_to_offsets(sum(counts))),
        unified_chunks[0].dictionary,
    )


def ids_to_bytes(token_bytes: pa.Array, ids: Ragged) -> Ragged:
    """Look up and concatenate the bytes for each row's ids. Long rows are processed in windows."""

    def decode_window(window: Ragged) -> Ragged:
        tokens = Ragged.of_bytes(
            token_bytes.take(np.minimum(window.values, len(token_bytes) - 1))
        )
        return Ragged(tokens.values, tokens.bounds[window.bounds])

    return Ragged.rejoined(map(decode_window, ids.stretches(SLICE_BYTES)))


def hash_each(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def chain_hash(columns: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Compute a 64-bit hash per row across unsigned integer columns of length ``size``."""
    hashes = np.full(size, _ODD_MULTIPLIER)
    for column in columns:
        hashes ^= column
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` symbols."""
    n_windows = max(len(symbols) - width + 1, 0)
    return chain_hash(
        (symbols[offset : offset + n_windows] for offset in range(width)), n_windows
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary code, and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, representative_indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


class _SelfContainedPickle:
    """Wrapper that pickles a value with its class definitions and unpickles to the value itself."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
