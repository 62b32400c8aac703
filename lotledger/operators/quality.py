"""Generic data quality helpers: type casting, default filling, validation and key audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from lotledger.functions.logic import any_of, first_matching_rule
from lotledger.functions.numbers import as_integer
from lotledger.functions.text import is_blank
from lotledger.operators.groups import SkewedGroupAggregator
from lotledger.operators.joins import lookup_skewed


def coerce_integers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given integer types. Invalid values become null; rows are kept."""
    return df.withColumns(
        {name: as_integer(name, dtype) for name, dtype in types.items()}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, str | list]) -> DataFrame:
    """Replace null or empty strings, and null arrays, with the column's default value."""

    def fill_column(name: str, default: str | list) -> Column:
        value = nullif(name, lit("")) if isinstance(default, str) else name
        return coalesce(value, lit(default))

    return df.withColumns(
        {name: fill_column(name, default) for name, default in defaults.items()}
    )


def has_blank(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null or contains only whitespace."""
    return any_of(map(is_blank, columns))


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the given columns is null or blank."""
    return df.filter(~has_blank(columns))


def split_rejects(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejects get their first violated rule as ``reason``."""
    flagged = df.withColumn("reason", first_matching_rule(rules))
    return flagged.filter(isnull("reason")).drop("reason"), flagged.filter(
        isnotnull("reason")
    )


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all rules whose condition is true for the row."""
    return array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the row count and the exact distinct key count."""
    return df.agg(count("*").alias("n_rows"), count_distinct(key).alias("n_keys"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key as ``n_rows``."""
    return df.groupBy(key).agg(count("*").alias("n_rows"))


def find_duplicate_rows(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return all duplicate-key rows with ``n_rows``. Pass ``counts`` to reuse ``key_counts``."""
    counts = key_counts(df, key) if counts is None else counts
    return lookup_skewed(df, counts.filter(col("n_rows") > 1), [key], "inner")


def number_duplicate_rows(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return ``find_duplicate_rows`` with a 1-based ``sort_no``, ordered by key and ``row_id``.

    Each task numbers one range of the sort order.
    """
    return SkewedGroupAggregator(keys=()).position(
        find_duplicate_rows(df, key), [key, row_id], "sort_no"
    )
