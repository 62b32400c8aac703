"""Byte-level BPE for text DataFrames: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning it re-encodes to the same two tokens. The encoder therefore does not need to replay merges.
It picks the longest token compatible with the previous one and backtracks if there is none. Each
position fails at most once, so encoding time is linear in the text length.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import struct
import sys
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lotledger.llm.batches import (
    SLICE_BYTES,
    Batches,
    Ragged,
    lengths_to_offsets,
    broadcast_model,
    in_slices,
    is_space,
    ids_to_bytes,
    iter_byte_windows,
)
from lotledger.llm.tables import select_id_and_text
from lotledger.session import limit_arrow_batch_size

# Tokenizer file in $TOKENIZER_DIR, used when no path is given.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
# Maximum number of entries in each per-worker cache.
_CHUNK_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 300_000
_N_BYTES = 256
# ASCII whitespace after a byte that cannot end a whitespace character. No pre-token crosses this.
_PIECE_END = re.compile(rb"(?<=[\x21-\x7E\x8B-\x9E\xB0-\xBF])[\x20\x09-\x0D]")


def _byte_alphabet() -> dict[int, int]:
    """Map the code points used in a vocabulary file to the bytes they represent."""
    printable = [
        byte for byte in range(_N_BYTES) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(_N_BYTES)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, _N_BYTES))


class Vocabulary:
    """Tokens and merges from a ``tokenizers`` JSON file. Bytes are stored as Latin-1 strings."""

    def __init__(self, path: str | None = None):
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._require_plain_byte_level(config, path)
        alphabet = _byte_alphabet()
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [[token.translate(alphabet) for token in pair] for pair in pairs]
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.ids = {
            token.translate(alphabet): token_id
            for token, token_id in model["vocab"].items()
            if token.encode() not in self.special
        }

    @staticmethod
    def _require_plain_byte_level(config: dict, path: str) -> None:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip")
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
            or any(
                _PIECE_END.search(token["content"].encode())
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class PieceEncoder:
    """Encodes one pre-token (piece). Tokens are indexed internally by rank: bytes, then merges."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [*map(chr, range(_N_BYTES)), *map("".join, vocabulary.merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens):
            raise ValueError("two merges of the vocabulary give the same token")
        pairs = [(ranks[left], ranks[right]) for left, right in vocabulary.merges]
        self.ids = [vocabulary.ids[token] for token in tokens]
        self.lengths = [len(token) for token in tokens]
        self.halves = [None] * _N_BYTES + pairs
        self.merged = {pair: rank for rank, pair in enumerate(pairs, _N_BYTES)}
        self.compatible: dict[int, bool] = {}

        # Exclude unreachable tokens, which BPE merging never produces, from matching.
        for rank, (left, right) in enumerate(pairs, _N_BYTES):
            inputs_reachable = tokens[left] in ranks and tokens[right] in ranks
            if not (inputs_reachable and self._stay_apart(left, right, rank)):
                del ranks[tokens[rank]]
        self.shorter = [
            next(
                (
                    ranks[token[:n]]
                    for n in range(len(token) - 1, 0, -1)
                    if token[:n] in ranks
                ),
                -1,
            )
            for token in tokens
        ]
        # In reversed text, the longest match ending at a position is the longest token that starts
        # there in the original text.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token[::-1], rank)
        self.automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Undo both tokens' merges, latest first, checking no cross-boundary merge has priority."""
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _N_BYTES and right < _N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a non-empty pre-token."""
        longest_matches = []
        for end, token in self.automaton.iter(piece[::-1]):
            if end == len(longest_matches):
                longest_matches.append(token)
        lengths = self.lengths
        longest_prefix = self.shorter
        pair_cache = self.compatible
        token_stack, failed_positions = [], set()
        remaining, token = len(piece), longest_matches[-1]
        while True:
            is_valid = remaining - lengths[token] not in failed_positions
            if is_valid and token_stack:
                pair_key = token_stack[-1] << 32 | token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        token_stack[-1], token
                    )
            if is_valid:
                token_stack.append(token)
                remaining -= lengths[token]
                if not remaining:
                    return [self.ids[rank] for rank in token_stack]
                token = longest_matches[remaining - 1]
            elif longest_prefix[token] >= 0:
                token = longest_prefix[token]
            else:
                failed_positions.add(remaining)
                token = token_stack.pop()
                remaining += lengths[token]


class TextEncoder:
    """Encodes text columns, tokenizing each distinct word only once.

    If ``special_tokens`` is false, special token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, special_tokens: bool = True):
        self.pieces = PieceEncoder(vocabulary)
        self.special = vocabulary.special if special_tokens else {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self.splitter = ByteLevel(add_prefix_space=False)
        self.known: dict[bytes, bytes] = {}

    def _chunk_bounds(self, texts: Ragged) -> np.ndarray:
        """Return the pre-token boundaries that can be determined from ASCII bytes alone."""
        data = texts.values
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        # 0xC3 is the UTF-8 lead byte of accented Latin letters, none of which is whitespace.
        non_space = (data > 0x20) & (data < 0x7F)
        non_space[1:] |= data[:-1] == 0xC3
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_space[:-1] & is_space(data[1:]) | is_letter[
            :-1
        ] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[texts.bounds] = True
        for start, text in zip(texts.bounds, texts):
            for match in self.special_pattern.finditer(text):
                is_boundary[start + match.start() : start + match.end()] = False
                is_boundary[[start + match.start(), start + match.end()]] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if chunk in self.special:
            ids = [self.special[chunk]]
        elif text.removeprefix(" ").isalpha():
            ids = self.pieces.encode(chunk.decode("latin-1"))
        else:
            ids = []
            for _, (start, end) in self.splitter.pre_tokenize_str(text):
                ids += self.pieces.encode(text[start:end].encode().decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) < _CHUNK_CACHE_SIZE and len(chunk) <= 32:
            self.known[chunk] = packed
        return packed

    def encode(self, column: pa.Array, window_bytes: int = SLICE_BYTES) -> Ragged:
        """Return each text's token ids (empty for nulls). Long texts are processed in windows."""
        texts = Ragged.of_bytes(column)
        windows = (
            texts.between(*span)
            for span in iter_byte_windows(texts, _PIECE_END, window_bytes)
        )
        return Ragged.rejoined(map(self._encode_window, windows))

    def _encode_window(self, texts: Ragged) -> Ragged:
        chunk_offsets = self._chunk_bounds(texts)
        chunks = Ragged(texts.values, chunk_offsets).as_binary().dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self.known.get(chunk) or self._encode_chunk(chunk)
            for chunk in distinct_chunks
        ]
        ids = Ragged.of_bytes(pa.array(encoded, pa.large_binary()).take(chunks.indices))
        row_offsets = (
            ids.bounds[np.searchsorted(chunk_offsets, texts.bounds)]
            // TOKEN_ID.itemsize
        )
        return Ragged(ids.values.view(TOKEN_ID), row_offsets)


def build_offset_table(vocabulary: Vocabulary) -> Ragged:
    """Build a lookup table of token bytes, indexed by token id."""
    bytes_by_id = {
        token_id: token.encode("latin-1") for token, token_id in vocabulary.ids.items()
    }
    bytes_by_id |= {token_id: token for token, token_id in vocabulary.special.items()}
    # An extra empty entry at the end is the fallback for unknown ids.
    tokens = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    return Ragged(
        np.frombuffer(b"".join(tokens), np.uint8),
        lengths_to_offsets(list(map(len, tokens))),
    )


def encode_texts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and ``token_ids``.

    The ids match the ``tokenizers`` library with no special tokens added; a special token that
    appears in a text gets its own id. Null or empty texts produce no ids, and invalid UTF-8 is
    treated as U+FFFD. Very long texts are encoded in full, in windows split on word boundaries.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    no rows.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    encoder_broadcast = broadcast_model(
        documents_df.sparkSession, TextEncoder(vocabulary)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            token_ids = encoder_broadcast.value.encode(batch["text"]).as_binary()
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return select_id_and_text(documents_df).mapInArrow(
        encode_batches, "doc_id bigint, token_ids binary"
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``token_ids`` and the decoded ``text``.

    Null ``token_ids`` decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as
    at the split boundary of a packed segment, is replaced with U+FFFD.
    """
    table_broadcast = broadcast_model(
        encoded_df.sparkSession, build_offset_table(vocabulary)
    )

    def decode_batches(batches: Batches) -> Batches:
        token_bytes = table_broadcast.value.as_binary()
        for batch in in_slices(batches, "token_ids"):
            packed = Ragged.of_bytes(batch["token_ids"])
            if np.any(packed.bounds % TOKEN_ID.itemsize):
                raise ValueError("token_ids must hold whole 32-bit integers")
            ids = Ragged(
                packed.values.view(TOKEN_ID), packed.bounds // TOKEN_ID.itemsize
            )
            texts = [
                str(row, "utf-8", "replace") for row in ids_to_bytes(token_bytes, ids)
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    tokens_df = encoded_df.select(encoded_df["doc_id"].cast("bigint"), "token_ids")
    return tokens_df.mapInArrow(
        decode_batches, "doc_id bigint, token_ids binary, text string"
    )
