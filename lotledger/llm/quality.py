"""Text quality filtering: count-based heuristics for obvious junk, perplexity bounds for the rest.

Modified Kneser-Ney character models are trained per language on all texts that the heuristics
classify as prose. Noise has high perplexity and boilerplate has low perplexity, so a text is kept
only if its perplexity falls within a band around the language's median.

A model overfits its training texts, especially random strings. Texts are therefore split into two
folds, and each is scored by the model trained on the other. Duplicates share a fold.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, greatest, percentile, when, xxhash64

from lotledger.llm.batches import (
    CHARACTER_BOUNDARY,
    SLICE_BYTES,
    Batches,
    Ragged,
    in_slices,
    is_space,
    factorize,
    split_words,
    window_hashes,
    iter_byte_windows,
)
from lotledger.llm.kneser_ney import (
    fit_ngram_models,
    assign_text_fold,
    short_text_scale_factor,
)
from lotledger.llm.ngram_arrays import TEXT_SCORES_TYPE
from lotledger.llm.ngrams import NgramSpec
from lotledger.llm.tables import select_id_and_text, sanitize_utf8
from lotledger.session import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
# Texts with more than one symbol per this many words are excluded from training.
WORDS_PER_SYMBOL = 10
QUALITY_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
N_FOLDS = 2

_LINE_BOUNDARY = re.compile(rb"\n")
_ROW_KEY_COLUMNS = ("doc_id", "row_key", "fold")
_METRICS_SCHEMA = (
    f"doc_id bigint, row_key bigint, fold int, {', '.join(f'{name} bigint' for name in QUALITY_COUNT_COLUMNS)}, "
    f"base_failed boolean, is_prose boolean, reading {TEXT_SCORES_TYPE}"
)


def fold_digits(character: str) -> str:
    """Normalize digits to ``0`` and whitespace to a space, preserving case and punctuation."""
    return "0" if character.isdigit() else " " if character.isspace() else character


TEXT_NGRAMS = NgramSpec(fold_digits, order=5, modified=True)


@dataclass(frozen=True)
class EntropyBand:
    """Allowed deviation of a text's bits per character from the median of its language's prose.

    The margin is ``spreads`` interquartile ranges, but at least the fraction ``below`` or ``above``
    of the median. It is widened for short texts.
    """

    spreads: float = 4.0
    below: float = 0.5
    above: float = 0.5


def _count_repeated_words(words: Ragged, at_once: int) -> np.ndarray:
    ngram_hashes = np.empty(max(len(words.values) - REPEAT_WINDOW + 1, 0), np.uint64)
    for start in range(0, len(ngram_hashes), at_once):
        chunk = words.between(start, start + at_once + REPEAT_WINDOW - 1)
        # Tag words with their row index so an n-gram spanning two texts matches no other.
        tagged = chunk.owners().astype(np.uint64) << np.uint64(
            32
        ) | chunk.values.astype(np.uint64)
        ngram_hashes[start : start + at_once] = window_hashes(tagged, REPEAT_WINDOW)
    # Identical n-grams hash to the same bucket, so duplicates can be found one bucket at a time.
    n_buckets = 1 + len(ngram_hashes) // at_once
    is_repeated = np.zeros(len(words.values), bool)
    buckets = ngram_hashes.astype(np.uint16) % n_buckets
    for bucket in range(n_buckets):
        positions = np.flatnonzero(buckets == bucket)
        codes, _ = factorize(ngram_hashes[positions])
        starts = positions[np.bincount(codes)[codes] > 1]
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
    return words.counts(is_repeated)


def _count_duplicate_lines(texts: Ragged, window_bytes: int) -> np.ndarray:
    n_lines = [0] * len(texts)
    line_hashes = [set() for _ in range(len(texts))]
    for span in iter_byte_windows(texts, _LINE_BOUNDARY, window_bytes):
        for row, text in enumerate(texts.between(*span)):
            lines = list(filter(bytes.strip, text.tobytes().split(b"\n")))
            n_lines[row] += len(lines)
            line_hashes[row].update(map(xxhash.xxh3_64_intdigest, lines))
    return np.subtract(n_lines, list(map(len, line_hashes)))


def _sum_over_windows(
    texts: Ragged, count_fn: Callable[[Ragged], np.ndarray], window_bytes: int
) -> np.ndarray:
    return sum(
        count_fn(texts.between(*span))
        for span in iter_byte_windows(texts, CHARACTER_BOUNDARY, window_bytes)
    )


def _count_symbols(texts: Ragged) -> np.ndarray:
    return texts.lengths - [
        len(text.tobytes().translate(None, SYMBOLS)) for text in texts
    ]


def _count_word_chars(texts: Ragged) -> np.ndarray:
    return texts.lengths - texts.counts(
        is_space(texts.values) | (texts.values & 0xC0 == 0x80)
    )


def _compute_filter_metrics(
    column: pa.Array, window_bytes: int = SLICE_BYTES
) -> dict[str, np.ndarray]:
    words, _ = split_words(column, window_bytes=window_bytes)
    n_symbols = _sum_over_windows(Ragged.of_bytes(column), _count_symbols, window_bytes)
    n_repeated = _count_repeated_words(words, at_once=window_bytes // 2)
    failed = (words.lengths < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * words.lengths
    )
    return {
        "n_words": words.lengths,
        "n_symbols": n_symbols,
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "is_prose": ~failed & (WORDS_PER_SYMBOL * n_symbols <= words.lengths),
    }


def compute_text_metrics(
    column: pa.Array, window_bytes: int = SLICE_BYTES
) -> dict[str, np.ndarray]:
    """Compute ``QUALITY_COUNT_COLUMNS`` and the ``base_failed`` and ``is_prose`` flags per text."""
    texts = Ragged.of_bytes(column)
    metrics = _compute_filter_metrics(column, window_bytes) | {
        "word_chars": _sum_over_windows(texts, _count_word_chars, window_bytes),
        "n_dup_lines": _count_duplicate_lines(texts, window_bytes),
    }
    return {
        name: metrics[name]
        for name in (*QUALITY_COUNT_COLUMNS, "base_failed", "is_prose")
    }


def _rounded_entropy() -> Column:
    """Round ``bits`` for the entropy bands, limiting the distinct values a percentile must hold."""
    return F.round("bits", 3)


def _with_entropy_bounds(scored: DataFrame, band: EntropyBand) -> DataFrame:
    """Add ``lowest`` and ``highest`` entropy bounds. Duplicates count once to avoid biasing them."""
    prose = scored.filter("is_prose AND bits IS NOT NULL")
    quartiles = percentile(_rounded_entropy(), [0.25, 0.5, 0.75]).alias("quartiles")
    model_keys = ["model_lang", "fold"]
    bands = (
        prose.select(*model_keys, "bits", "n_predicted")
        .distinct()
        .groupBy(*model_keys)
        .agg(quartiles)
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))

    def compute_margin(min_fraction: float) -> Column:
        margin = greatest(band.spreads * (q3 - q1), min_fraction * median)
        return margin * short_text_scale_factor(col("n_predicted"))

    bounds = {
        "lowest": median - compute_margin(band.below),
        "highest": median + compute_margin(band.above),
    }
    return scored.join(materialize(bands), model_keys, "left").withColumns(bounds)


def quality_key() -> Column:
    """Hash ``lang`` and ``text`` to distinguish rows that share an id but may differ in quality."""
    return xxhash64("lang", "text").alias("row_key")


def assess_quality(
    documents: DataFrame,
    spec: NgramSpec = TEXT_NGRAMS,
    band: EntropyBand = EntropyBand(),
) -> DataFrame:
    """Return a result and its ``quality_key`` for each row of ``doc_id``, ``text`` and ``lang``.

    The output includes ``QUALITY_COUNT_COLUMNS``, ``base_failed`` (too few words, or too many in
    repeated 5-grams), ``kept``, the rejection ``reason``, and the per-character ``perplexity`` with
    its bounds.

    Null or empty texts have no words and fail, and invalid UTF-8 is replaced with U+FFFD. Long
    texts are scored in full, in windows. If a text's language is null or has no prose in one of the
    folds, the best-scoring language is used; if there are no models, only the heuristics apply.
    Bounds are inclusive. Duplicate rows get the same result, extra columns are ignored, and empty
    input returns no rows.
    """
    texts = select_id_and_text(
        documents, sanitize_utf8("lang"), quality_key(), assign_text_fold(N_FOLDS)
    )
    models = fit_ngram_models(
        texts, spec, lambda text: _compute_filter_metrics(text)["is_prose"], N_FOLDS
    )

    def attach_metrics(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, dict]:
        # Copy the keys so rows awaiting rare n-gram lookups don't keep the batch's texts in memory.
        key_columns = {
            name: pa.concat_arrays([batch[name]]) for name in _ROW_KEY_COLUMNS
        }
        return batch, key_columns | compute_text_metrics(batch["text"])

    def score_partition(batches: Batches) -> Batches:
        for scores, metrics in models.read(map(attach_metrics, in_slices(batches))):
            yield pa.record_batch(metrics | {"reading": scores})

    best = array_min(
        F.filter("reading.models", lambda model: model["fold"] != col("fold"))
    )
    score_columns = (
        best["lang"].alias("model_lang"),
        best["bits"].alias("bits"),
        "reading.n_predicted",
    )
    scored = texts.mapInArrow(score_partition, _METRICS_SCHEMA).select(
        "*", *score_columns
    )
    with_bounds = _with_entropy_bounds(materialize(scored.drop("reading")), band)
    lower_bound = col("lowest")
    upper_bound = col("highest")
    reason = (
        when(col("n_words") < MIN_WORDS, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(_rounded_entropy() < lower_bound, "low_perplexity")
        .when(_rounded_entropy() > upper_bound, "high_perplexity")
    )
    return with_bounds.select(
        "doc_id",
        *QUALITY_COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "model_lang",
        F.pow(2, "bits").alias("perplexity"),
        F.pow(2, lower_bound).alias("min_perplexity"),
        F.pow(2, upper_bound).alias("max_perplexity"),
        "row_key",
    )
