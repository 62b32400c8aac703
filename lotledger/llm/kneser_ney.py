"""Interpolated Kneser-Ney character models, one per language, estimated by Spark from all texts.

The texts may be split into folds, each with its own models. Per-fold counts are stored as columns
of the same row, so a second fold adds little shuffle overhead.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    rint,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lotledger.llm.batches import Batches, Ragged, in_slices, factorize
from lotledger.llm.ngram_arrays import BIT_STEP, NgramModels, store_models
from lotledger.llm.ngrams import (
    N_SYMBOLS,
    NgramSpec,
    group_by_language,
    context_keys,
    gram_keys,
    ngram_windows,
)
from lotledger.llm.tables import sanitize_utf8
from lotledger.session import materialize, limit_arrow_batch_size

_MAX_BUFFERED_ROWS = 1_000_000


def assign_text_fold(n_folds: int) -> Column:
    """Assign a fold by hashing the text alone, so that duplicates share a fold."""
    return (
        (coalesce(crc32(sanitize_utf8()), lit(0)) % n_folds).cast("int").alias("fold")
    )


def _fold_column_names(prefix: str, n_folds: int) -> list[str]:
    """Return the per-fold column names for a statistic."""
    return [f"{prefix}{fold}" for fold in range(n_folds)]


def _merge_ngram_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partials))
    codes, unique_idx = factorize(gram_keys(grams))
    return (
        grams[unique_idx],
        np.array([np.bincount(codes, n) for n in counts.T], np.int64).T,
    )


def _count_partition_ngrams(batches: Batches, spec: NgramSpec, n_folds: int) -> Batches:
    """Count a partition's highest-order n-grams, pre-aggregating them in a bounded buffer."""
    buffers = defaultdict(list)

    def count_buffered_rows() -> int:
        return sum(
            len(counts) for partials in buffers.values() for _, counts in partials
        )

    def flush() -> Batches:
        for lang in list(buffers):
            grams, counts = _merge_ngram_counts(buffers.pop(lang))
            ragged = Ragged(
                grams.view(np.int32).ravel(), np.arange(len(grams) + 1) * spec.order
            )
            columns = [pa.repeat(lang, len(grams)), ragged.as_lists(), *counts.T]
            yield pa.record_batch(
                columns, ["lang", "gram", *_fold_column_names("n", n_folds)]
            )

    groups = (
        (lang, batch.take(rows))
        for batch in batches
        for lang, rows in group_by_language(batch)
    )
    for lang, texts in groups:
        for window, _ in ngram_windows(texts["text"], spec):
            bins = window.uses.values * n_folds + np.repeat(
                texts["fold"], window.uses.lengths
            )
            counts = np.bincount(bins, minlength=len(window.grams) * n_folds).reshape(
                -1, n_folds
            )
            buffers[lang].append((window.grams[window.real], counts[window.real]))
            if count_buffered_rows() > _MAX_BUFFERED_ROWS:
                buffers.update(
                    {
                        key: [_merge_ngram_counts(partials)]
                        for key, partials in buffers.items()
                    }
                )
                if 2 * count_buffered_rows() > _MAX_BUFFERED_ROWS:
                    yield from flush()
    yield from flush()


def _adjusted_counts(partial_counts: DataFrame, order: int, n_folds: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders.

    A continuation count is the number of distinct symbols that precede an n-gram. At every order,
    ``uses`` is the n-gram's raw count across all folds.
    """
    count_cols = _fold_column_names("n", n_folds)

    def sum_by_gram(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in columns)
        )

    def build_increment(
        start: int, count_fn: Callable[[Column], Column], uses: Column
    ) -> Column:
        counts = (count_fn(col(name)).cast("bigint").alias(name) for name in count_cols)
        return struct(
            F.slice("gram", start, order).alias("gram"), *counts, uses.alias("uses")
        )

    suffixes = array(*(F.slice("gram", start, order) for start in range(1, order + 1)))
    raw_counts = sum_by_gram(
        sum_by_gram(partial_counts, *count_cols).withColumn("gram", explode(suffixes)),
        *count_cols,
    )
    is_max_order = (size("gram") == order).cast("int")
    gram_increment = build_increment(
        1, lambda n: n * is_max_order, uses=sum(map(col, count_cols))
    )
    suffix_increment = build_increment(2, lambda n: n > 0, uses=lit(0))
    increments = raw_counts.select(
        "lang", inline(array(gram_increment, suffix_increment))
    )
    return sum_by_gram(increments.filter("size(gram) > 0"), *count_cols, "uses")


def _add_ngram_keys(counts: DataFrame) -> DataFrame:
    """Replace each ``gram`` with its length and its n-gram, context and suffix keys."""

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["gram"])
            for length in lengths.unique().to_pylist():
                group = batch.append_column("length", lengths).filter(
                    pc.equal(lengths, length)
                )
                grams = (
                    group["gram"]
                    .flatten()
                    .to_numpy()
                    .astype(np.uint32)
                    .reshape(-1, length)
                )
                keys = gram_keys(grams), context_keys(grams), gram_keys(grams[:, 1:])
                passthrough = group.drop_columns("gram")
                names = [*passthrough.column_names, "key", "context", "suffix"]
                yield pa.record_batch([*passthrough.columns, *keys], names)

    added_fields = "length int, key bigint, context bigint, suffix bigint"
    return counts.mapInArrow(
        add_keys, f"{counts.drop('gram').schema.toDDL()}, {added_fields}"
    )


def estimate_discounts(count_of_counts: Column, modified: bool) -> Column:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    If sparse data leaves an estimate undefined or out of range, it falls back to half the count.
    """
    n1, n2 = count_of_counts[0], count_of_counts[1]
    base = when((n1 > 0) & (n2 > 0), try_divide(n1, n1 + 2 * n2)).otherwise(0.5)

    def modified_discount(count: int) -> Column:
        ratio = try_divide(count_of_counts[count], count_of_counts[count - 1])
        estimate = count - (count + 1) * base * ratio
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return array(
        *(modified_discount(count) if modified else base for count in (1, 2, 3))
    )


def _discount_table(counts: DataFrame, modified: bool, n_folds: int) -> DataFrame:
    """Return per-fold discounts by ``lang`` and ``length``, for languages present in every fold."""
    discount_cols, present = [], []
    for fold, n in enumerate(map(col, _fold_column_names("n", n_folds))):
        count_of_counts = array(*(count_if(n == count) for count in (1, 2, 3, 4)))
        discount_cols.append(
            estimate_discounts(count_of_counts, modified).alias(f"taken{fold}")
        )
        present.append(F.max(n) > 0)
    discounts = counts.groupBy("lang", "length").agg(
        *discount_cols, array(*present).alias("present")
    )
    return discounts.filter(array_min("present")).drop("present")


def _estimate_terms(
    counts: DataFrame, discounts: DataFrame, order: int, n_folds: int
) -> DataFrame:
    """Estimate the quantized log-probability terms for each n-gram or context ``key``.

    ``uses`` is summed over all languages, and ``terms`` lists each ``lang`` with its ``steps``.
    """
    folds = range(n_folds)

    def fold_columns(prefix: str, expr_fn: Callable[[int], Column]) -> list[Column]:
        return [expr_fn(fold).alias(f"{prefix}{fold}") for fold in folds]

    def discounted_count(fold: int) -> Column:
        bucket = least(f"n{fold}", lit(3)).cast("int") - 1
        return col(f"n{fold}") - zeroifnull(get(f"taken{fold}", bucket))

    def count_of_counts(fold: int) -> Column:
        return array(*(count_if(least(f"n{fold}", lit(3)) == n) for n in (1, 2, 3)))

    def backoff_weight(fold: int) -> Column:
        discount_mass = sum(
            col(f"kinds{fold}")[i] * col(f"taken{fold}")[i] for i in range(3)
        )
        return coalesce(try_divide(discount_mass, f"total{fold}"), lit(1.0))

    def discounted_prob(fold: int) -> Column:
        return zeroifnull(try_divide(f"discounted{fold}", f"total{fold}"))

    def backoff_prob(fold: int) -> Column:
        return col(f"left_over{fold}") * col(f"lower{fold}")

    def interpolated_prob(fold: int) -> Column:
        return col(f"own{fold}") + backoff_prob(fold)

    def build_terms(
        df: DataFrame, key_col: str, factor_fn: Callable[[int], Column]
    ) -> DataFrame:
        steps = (
            rint(-log2(factor_fn(fold)) / BIT_STEP).cast("bigint") for fold in folds
        )
        return df.select(
            col(key_col).alias("key"), "uses", "lang", array(*steps).alias("steps")
        )

    totals = fold_columns("total", lambda fold: F.sum(f"n{fold}"))
    context_counts = counts.groupBy("lang", "length", "context").agg(
        F.sum("uses").alias("uses"), *totals, *fold_columns("kinds", count_of_counts)
    )
    contexts = materialize(
        context_counts.join(discounts, ["lang", "length"])
        .select(*context_counts.columns, *fold_columns("left_over", backoff_weight))
        .drop(*_fold_column_names("kinds", n_folds))
    )
    probs = (
        counts.join(discounts, ["lang", "length"])
        .select("*", *fold_columns("discounted", discounted_count))
        .join(contexts.drop("uses").hint("merge"), ["lang", "length", "context"])
        .select("*", *fold_columns("own", discounted_prob))
    )
    prob_cols = *_fold_column_names("own", n_folds), *_fold_column_names(
        "left_over", n_folds
    )
    probs = materialize(
        probs.select("lang", "length", "key", "suffix", "uses", *prob_cols)
    )

    term_dfs = [build_terms(contexts, "context", lambda fold: col(f"left_over{fold}"))]
    lower_order = None
    for length in range(1, order + 1):
        grams = probs.filter(col("length") == length)
        if lower_order is None:
            grams = grams.select(
                "*", *fold_columns("lower", lambda _: lit(1 / N_SYMBOLS))
            )
        else:
            grams = grams.join(lower_order.hint("merge"), ["lang", "suffix"])
        term_dfs.append(
            build_terms(
                grams, "key", lambda fold: interpolated_prob(fold) / backoff_prob(fold)
            )
        )
        lower_order = grams.select(
            "lang",
            col("key").alias("suffix"),
            *fold_columns("lower", interpolated_prob),
        )
    terms = collect_list(struct("lang", "steps")).alias("terms")
    return (
        reduce(DataFrame.union, term_dfs)
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), terms)
    )


def fit_ngram_models(
    texts: DataFrame,
    spec: NgramSpec,
    text_filter: Callable[[pa.Array], np.ndarray] | None = None,
    n_folds: int = 1,
) -> NgramModels:
    """Fit a model per non-null ``lang`` and fold on ``text``, applying ``text_filter`` if given.

    A language gets models only if it has a text in every fold. There is no limit on the number of
    languages.
    """

    def count_ngrams(batches: Batches) -> Batches:
        slices = in_slices(batches)
        filtered = (
            (batch.filter(text_filter(batch["text"])) for batch in slices)
            if text_filter
            else slices
        )
        return _count_partition_ngrams(filtered, spec, n_folds)

    limit_arrow_batch_size(texts.sparkSession)
    labelled = texts.select("lang", sanitize_utf8(), assign_text_fold(n_folds)).dropna(
        subset="lang"
    )
    count_ddl = ", ".join(f"{name} bigint" for name in _fold_column_names("n", n_folds))
    partial_counts = labelled.mapInArrow(
        count_ngrams, f"lang string, gram array<int>, {count_ddl}"
    )
    counts = materialize(
        _add_ngram_keys(_adjusted_counts(partial_counts, spec.order, n_folds))
    )
    discounts = materialize(_discount_table(counts, spec.modified, n_folds))
    terms_by_key = materialize(_estimate_terms(counts, discounts, spec.order, n_folds))
    return store_models(
        spec, n_folds, discounts.filter("length = 1").select("lang"), terms_by_key
    )


def short_text_scale_factor(n_predicted: Column, reference_length: int = 400) -> Column:
    """Return a text's cross-entropy standard error relative to a text of ``reference_length``."""
    return sqrt(greatest(reference_length / n_predicted, lit(1.0)))
