"""Language identification by selecting the character model with the lowest cross-entropy.

One in eight labelled texts is held out from training. These texts calibrate the confidence scores
and measure how high a model's cross-entropy gets on its own language and how low on others. Each
language's rejection limit is shrunk towards the pooled limit of all languages, so that even a label
with a single text has one.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    exp,
    greatest,
    inline,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from lotledger.llm.batches import in_slices
from lotledger.llm.kneser_ney import fit_ngram_models, short_text_scale_factor
from lotledger.llm.ngram_arrays import TEXT_SCORES_TYPE, NgramModels
from lotledger.llm.ngrams import NgramSpec
from lotledger.llm.tables import unique_column_name, sanitize_utf8
from lotledger.session import materialize

UNDETERMINED = "und"
CALIBRATION_FOLDS = 8
SOFTMAX_SCALE_GRID = tuple(2.0**power for power in range(-5, 2))
# Weight of the pooled limit in each language's limit, as a pseudo-count of calibration texts.
POOLED_TEXTS = 1
_LIMIT_COLUMNS = ("usual", "leeway")


def fold_letters(character: str) -> str:
    """Lowercase letters and combining marks, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


LETTER_NGRAMS = NgramSpec(fold_letters, order=4, modified=False)


@dataclass(frozen=True)
class LanguageModels:
    """Fitted character models and their rejection limits.

    A limit is a baseline in bits per character (``usual``) plus a tolerance (``leeway``).
    ``limits`` covers each ``lang`` with calibration texts; others fall back to ``pooled``.
    """

    models: NgramModels
    limits: DataFrame
    pooled: dict[str, float | None]
    sharpness: float


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _score_text(models: NgramModels) -> Column:
    """Return the text's cross-entropy under each model, along with its length."""

    @arrow_udf(TEXT_SCORES_TYPE)
    def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unlabelled = (
            pa.record_batch({"text": texts, "lang": pa.nulls(len(texts), pa.string())})
            for texts in text_batches
        )
        for scores, _ in models.read((batch, None) for batch in in_slices(unlabelled)):
            yield scores

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return score_batches.asNondeterministic()(sanitize_utf8())


def _confidence(scores: Column, softmax_scale: float) -> Column:
    """Return the top softmax probability over cross-entropy margins scaled by sqrt(length)."""
    entropies = scores["models"]["bits"]
    weight = softmax_scale * sqrt(scores["n_predicted"])
    best = array_min(entropies)
    exp_sum = aggregate(
        entropies, lit(0.0), lambda acc, bits: acc + exp(weight * (best - bits))
    )
    return try_divide(lit(1.0), exp_sum)


def _is_prediction_correct() -> Column:
    return array_min("reading.models")["lang"] == col("lang")


def _fit_softmax_scale(scored: DataFrame) -> float:
    """Grid-search the softmax scale that minimises the Brier score of the confidences."""
    confidences = (_confidence(col("reading"), scale) for scale in SOFTMAX_SCALE_GRID)
    errors = scored.agg(
        *(F.sum((p - _is_prediction_correct().cast("int")) ** 2) for p in confidences)
    ).first()
    return 1.0 if errors[0] is None else SOFTMAX_SCALE_GRID[np.argmin(errors)]


def _fit_language_limits(
    scored: DataFrame, coverage: float, margin: float
) -> DataFrame:
    """Fit a rejection limit per ``lang`` on its ``n_texts`` calibration texts, before shrinkage."""
    is_same_lang = col("label") == col("lang")
    # Rounding bounds the number of distinct values that an exact percentile keeps in memory.
    quantiles = percentile(F.round("bits", 3), [0.5, coverage, 1 - coverage]).alias(
        "levels"
    )
    by_model = (
        scored.filter(_is_prediction_correct())
        .select(col("lang").alias("label"), inline("reading.models"))
        .groupBy("label", "lang")
        .agg(quantiles, count("*").alias("n_texts"))
        .groupBy("lang")
        .agg(
            F.min(when(is_same_lang, struct("levels", "n_texts"))).alias("own"),
            F.min(when(~is_same_lang, col("levels")[2])).alias("foreign"),
        )
    )
    median = col("own.levels")[0]
    upper = col("own.levels")[1]
    headroom = greatest(least((col("foreign") - upper) / 2, margin * median), lit(0.0))
    return by_model.dropna(subset="own").select(
        "lang",
        "own.n_texts",
        median.alias("usual"),
        (upper - median + headroom).alias("leeway"),
    )


def fit_language_models(
    labelled: DataFrame,
    spec: NgramSpec = LETTER_NGRAMS,
    coverage: float = 0.995,
    margin: float = 0.5,
) -> LanguageModels:
    """Fit and calibrate models on ``text`` and ``lang``, ignoring rows with no label or no letters.

    A language's limit lies halfway between the ``coverage`` quantile of cross-entropy on its
    deduplicated calibration texts and the ``1 - coverage`` quantile on the nearest other language,
    and never below the former. Distant languages say little about unseen ones, so this headroom is
    capped at ``margin`` times the median. Limits are absent only if the corpus is too small to
    leave any calibration texts.
    """
    texts = (
        labelled.select(sanitize_utf8("lang"), "text").dropna().filter(_has_letter())
    )
    texts = texts.withColumn("draw", crc32(col("text").cast("string")))
    # Always train on one text per language, so that every label gets a model.
    min_hashes = materialize(texts.groupBy("lang").agg(F.min("draw").alias("spared")))
    texts = texts.join(min_hashes, "lang")
    held_out = (col("draw") % CALIBRATION_FOLDS == 0) & (col("draw") != col("spared"))
    models = fit_ngram_models(texts.filter(~held_out), spec)

    scored = texts.filter(held_out).select("lang", _score_text(models).alias("reading"))
    scored = materialize(scored.distinct())
    raw_limits = materialize(_fit_language_limits(scored, coverage, margin))
    n_texts = col("n_texts")
    means = (
        (F.sum(n_texts * col(name)) / F.sum(n_texts)).alias(name)
        for name in _LIMIT_COLUMNS
    )
    pooled = raw_limits.agg(*means).first().asDict()

    def shrink_to_pooled(name: str) -> Column:
        weighted_sum = n_texts * col(name) + POOLED_TEXTS * lit(pooled[name])
        return (weighted_sum / (n_texts + POOLED_TEXTS)).alias(name)

    limits = raw_limits.select("lang", *map(shrink_to_pooled, _LIMIT_COLUMNS))
    return LanguageModels(models, limits, pooled, _fit_softmax_scale(scored))


def _with_prediction(
    documents: DataFrame, fitted: LanguageModels, output_col: str
) -> DataFrame:
    """Add the four output fields of ``identify_languages`` as the struct column ``output_col``."""
    scores = col(output_col)
    limit_col = unique_column_name(documents, "language_limit")
    best = array_min(scores["models"])
    limit = col(limit_col)
    limits = fitted.limits.select(struct("*").alias(limit_col))
    scored = documents.withColumn(output_col, _score_text(fitted.models))

    is_scorable = _has_letter() & best.isNotNull()
    baseline, tolerance = (
        coalesce(limit[name], lit(fitted.pooled[name])) for name in _LIMIT_COLUMNS
    )
    exceeds_limit = best["bits"] > baseline + tolerance * short_text_scale_factor(
        scores["n_predicted"]
    )
    prediction = struct(
        when(is_scorable, best["lang"]).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_scorable, _confidence(scores, fitted.sharpness))
        .otherwise(0.0)
        .alias("score"),
        when(is_scorable, best["bits"]).alias("cross_entropy"),
        (~_has_letter() | coalesce(exceeds_limit, lit(False))).alias("rejected"),
    )
    with_limits = scored.join(limits, best["lang"] == limit["lang"], "left")
    return with_limits.withColumn(output_col, prediction).drop(limit_col)


def identify_languages(documents: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on ``text``.

    ``score`` estimates the probability that the prediction is correct among the trained languages;
    ties are broken by language name. A text whose lowest cross-entropy exceeds the limit keeps its
    prediction but is ``rejected``. Null texts and texts without letters are ``und`` with score 0
    and rejected. If no models were fitted, all other texts are ``und`` but not rejected.

    Long texts are scored in full, in windows, and invalid UTF-8 bytes are treated as U+FFFD. All
    rows are preserved, including duplicates, and empty input returns no rows. Existing columns with
    those four names are overwritten.
    """
    pred_col = unique_column_name(documents, "verdict")
    predicted = _with_prediction(documents, fitted, pred_col)
    fields = predicted.schema[pred_col].dataType.names
    return predicted.withColumns({name: col(pred_col)[name] for name in fields}).drop(
        pred_col
    )


def filter_identified(documents: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Drop rejected rows and set ``lang`` to the prediction, leaving other columns unchanged."""
    pred_col = unique_column_name(documents, "verdict")
    accepted = _with_prediction(documents, fitted, pred_col).filter(
        ~col(pred_col)["rejected"]
    )
    return accepted.withColumn("lang", col(pred_col)["lang_pred"]).drop(pred_col)
