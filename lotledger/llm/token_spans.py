"""A common interface to token ids and their bytes for byte-level BPE and SentencePiece tokenizers.

Both expect text prefixed with one space, matching the prefix that SentencePiece adds automatically.
"""

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lotledger.llm.batches import Ragged, lengths_to_offsets, iter_byte_windows
from lotledger.llm.bpe import TOKEN_ID, TextEncoder, Vocabulary, build_offset_table

# Default model file in $TOKENIZER_DIR, used when no path is given.
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 300_000
_WORD_BOUNDARY = re.compile(rb"(?<=[^ ]) (?=[^ ])")


class Tokenizer(Protocol):
    """The tokenizer interface required for alignment."""

    spellings: pa.Array

    def encode(self, prefixed_texts: pa.Array) -> Ragged:
        """Encode texts to token ids. Each text must be null or start with the prefix space."""


class ByteLevelTokenizer:
    """Byte-level BPE loaded from a ``tokenizers`` file. Treats special tokens as plain text."""

    def __init__(self, path: str | None = None):
        vocabulary = Vocabulary(path)
        self.spellings = build_offset_table(vocabulary).as_binary()
        self.encode = TextEncoder(vocabulary, special_tokens=False).encode


class SentencePieceTokenizer:
    """SentencePiece tokenizer that encodes each distinct word once. Pieces must not span words."""

    def __init__(self, path: str | None = None):
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_PIECE_MODEL}"
        self._model = Path(path).read_bytes()
        self._known: dict[bytes, bytes] = {}
        model = SentencePieceProcessor(model_proto=self._model)
        pieces = [self._spelling(model, piece_id) for piece_id in range(len(model))]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(
                f"{path} has pieces that reach from one word into the next"
            )
        self.spellings = pa.array(pieces, pa.binary())

    @staticmethod
    def _spelling(model: SentencePieceProcessor, piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = self._processor.encode(
            [words[i][1:].decode() for i in cache_misses], num_threads=1
        )
        flat_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID)
        rows = Ragged(flat_ids, lengths_to_offsets(list(map(len, encoded)))).as_binary()
        for i, ids in zip(cache_misses, rows.to_numpy(zero_copy_only=False)):
            packed_ids[i] = ids
            if len(self._known) < _WORD_CACHE_SIZE and len(words[i]) <= 32:
                self._known[words[i]] = ids
        return packed_ids

    def _encode_window(self, texts: Ragged) -> Ragged:
        is_space = texts.values == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        # Keep a trailing space with its word, since the model emits no tokens for empty text.
        is_word_start[texts.bounds[1:] - 1] = False
        is_word_start[texts.bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(texts.values, word_offsets).as_binary().dictionary_encode()
        encoded = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.of_bytes(pa.array(encoded, pa.large_binary()).take(words.indices))
        bounds = (
            ids.bounds[np.searchsorted(word_offsets, texts.bounds)] // TOKEN_ID.itemsize
        )
        return Ragged(ids.values.view(TOKEN_ID), bounds)

    def encode(self, prefixed_texts: pa.Array) -> Ragged:
        """Encode texts to token ids. Each text must be null or start with the prefix space."""
        texts = Ragged.of_bytes(prefixed_texts)
        windows = (
            texts.between(*span) for span in iter_byte_windows(texts, _WORD_BOUNDARY)
        )
        return Ragged.rejoined(map(self._encode_window, windows))
