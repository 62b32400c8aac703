"""Character n-gram extraction from text columns, and the 64-bit hash keys used for model lookups."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotledger.llm.batches import (
    CHARACTER_BOUNDARY,
    SLICE_BYTES,
    Ragged,
    lengths_to_offsets,
    chain_hash,
    factorize,
    window_hashes,
    iter_byte_windows,
)

BEGIN, END = 0x110000, 0x110001
# Unseen characters fall back to a uniform distribution over all code points and the end symbol.
N_SYMBOLS = 0x110001
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramSpec:
    """N-gram model settings. ``fold`` normalizes characters before runs of spaces are collapsed.

    A ``modified`` Kneser-Ney model uses separate discounts for counts of 1, 2 and 3 or more.
    ``max_ngrams`` sets the size of a stored shard and does not affect probabilities.
    """

    fold: Callable[[str], str]
    order: int
    modified: bool
    max_ngrams: int = 1_000_000


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """Hash each row of symbols to a 64-bit key."""
    return chain_hash(grams.T, len(grams)).view(np.int64)


def context_keys(grams: np.ndarray) -> np.ndarray:
    """Hash each row's context, appending a sentinel to distinguish it from n-gram keys."""
    return chain_hash([*grams.T[:-1], np.uint32(END + 1)], len(grams)).view(np.int64)


class Terms(NamedTuple):
    """The distinct ``keys`` of n-gram suffixes and contexts, with each n-gram's indices into them."""

    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> "Terms":
        """Index ``grams``. ``places`` has one column per n-gram and two rows per suffix length."""
        keys = []
        key_indices = []
        gram_indices = np.arange(len(grams))
        while grams.shape[1]:
            suffixes, inverse = np.unique(gram_keys(grams), return_inverse=True)
            unique_indices = np.empty(len(suffixes), np.int64)
            unique_indices[inverse] = np.arange(len(inverse))
            grams = grams.take(unique_indices, axis=0)
            gram_indices = inverse.take(gram_indices)
            contexts, inverse = np.unique(context_keys(grams), return_inverse=True)
            for unique_keys, indices in (
                (suffixes, gram_indices),
                (contexts, inverse.take(gram_indices)),
            ):
                key_indices.append(indices + sum(map(len, keys)))
                keys.append(unique_keys)
            grams = grams[:, 1:]
        return cls(np.concatenate(keys), np.array(key_indices, np.int32))


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: distinct ``grams``, and each text's sequence of indices into them."""

    grams: np.ndarray
    uses: Ragged

    @property
    def real(self) -> np.ndarray:
        """Mask of n-grams that predict a symbol. The rest end in the next text's start padding."""
        return self.grams[:, -1] != BEGIN

    def only(self, chosen: np.ndarray) -> "Ngrams":
        """Filter the n-grams and their occurrences by the ``chosen`` mask."""
        mask = chosen.take(self.uses.values)
        gram_indices = (np.cumsum(chosen, dtype=np.int32) - 1).take(
            self.uses.values[mask]
        )
        return Ngrams(
            self.grams[chosen],
            Ragged(gram_indices, lengths_to_offsets(self.uses.counts(mask))),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's occurrences of ``real`` n-grams."""
        return self.uses.sums((values * self.real).take(self.uses.values))


def _normalize_characters(
    texts: Ragged, normalize: Callable[[str], str], at_word_start: np.ndarray
) -> Ragged:
    """Normalize each row's characters, collapse runs of spaces and strip a text's leading spaces."""
    code_points = np.frombuffer(str(texts.values, "utf-8").encode("utf-32-le"), "<i4")
    char_map = np.bincount(code_points).astype(np.uint32)
    present = np.flatnonzero(char_map)
    char_map[present] = [ord(normalize(chr(code_point))) for code_point in present]
    n_chars = texts.lengths - texts.counts(texts.values & 0xC0 == 0x80)
    normalized = Ragged(char_map.take(code_points), lengths_to_offsets(n_chars))
    is_space = normalized.values == _SPACE
    follows_space = np.append(False, is_space)
    follows_space[normalized.bounds[:-1][at_word_start & (n_chars > 0)]] = True
    redundant = is_space & follows_space[:-1]
    return Ragged(
        normalized.values[~redundant],
        lengths_to_offsets(n_chars - normalized.counts(redundant)),
    )


def ngram_windows(
    column: pa.Array, spec: NgramSpec, window_bytes: int = SLICE_BYTES
) -> Iterator[tuple[Ngrams, np.ndarray]]:
    """Yield n-grams and per-text predicted symbol counts in windows of about ``window_bytes``.

    The last symbols of each window carry over to the next, so no n-gram is lost at a boundary.
    """
    texts = Ragged.of_bytes(column)
    overlap = np.full(spec.order, BEGIN, np.uint32)
    start_pad = np.full(spec.order - 1, BEGIN, np.uint32)
    end_pad = np.full(1, END, np.uint32)
    for start, end in iter_byte_windows(texts, CHARACTER_BOUNDARY, window_bytes):
        in_window = (start <= texts.bounds) & (
            texts.bounds < end + (end == len(texts.values))
        )
        start_mask = in_window[:-1]
        end_mask = in_window[1:]
        at_word_start = start_mask | (overlap[-1] in (_SPACE, BEGIN, END))
        symbols = _normalize_characters(
            texts.between(start, end), spec.fold, at_word_start
        )
        segments = [overlap]
        for row, has_start, has_end in zip(
            symbols, start_mask.tolist(), end_mask.tolist()
        ):
            segments += [start_pad] * has_start + [row] + [end_pad] * has_end
        padded = np.concatenate(segments)
        gram_indices, gram_starts = factorize(window_hashes(padded[1:], spec.order))
        grams = padded[1 + gram_starts[:, None] + np.arange(spec.order)]
        n_predicted = symbols.lengths + end_mask
        overlap = padded[-spec.order :]
        occurrences = Ragged(
            gram_indices, lengths_to_offsets(n_predicted + len(start_pad) * start_mask)
        )
        yield Ngrams(grams, occurrences), n_predicted


def group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray]]:
    """Yield each distinct ``lang`` in a batch, including null, with its row indices."""
    languages = batch["lang"].dictionary_encode(null_encoding="encode")
    for lang_id, lang in enumerate(languages.dictionary.to_pylist()):
        yield lang, np.flatnonzero(languages.indices.to_numpy() == lang_id)
