"""Due date parsing, UTC date conversion and semester arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_replace,
    rlike,
    shiftright,
    unix_micros,
    when,
)

from lotledger.domain import Period

_DAY_MONTH_YEAR = r"(?U)^\s*+([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\s*+\z"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def as_date(text: Column | str) -> Column:
    """Parse a zero-padded ``dd-MM-yyyy`` date; return null for other formats or invalid dates."""
    iso_date = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return when(rlike(text, lit(_DAY_MONTH_YEAR)), iso_date.try_cast("date"))


def time_slot(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the timestamp's bucket index since the epoch, for buckets ``bucket_micros`` wide."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(time_slot(timestamp, MICROS_PER_DAY).cast("int"))


def period_number() -> Column:
    """Convert ``tax_year`` and ``semester`` to a sequential semester index."""
    return col("tax_year").cast("bigint") * 2 + col("semester") - 1


def period_number_from_date(date_col: Column | str) -> Column:
    """Return the sequential index of the semester containing the date."""
    return F.year(date_col).cast("bigint") * 2 + (month(date_col) > 6).cast("int")


def period_columns(
    period_index: Column, year_alias: str = "tax_year", semester_alias: str = "semester"
) -> list[Column]:
    """Split a sequential semester index into year and semester columns."""
    return [
        shiftright(period_index, 1).cast("int").alias(year_alias),
        (pmod(period_index, lit(2)) + 1).cast("int").alias(semester_alias),
    ]


def in_period(period: Period) -> Column:
    """Return a predicate for rows in the period that can be pushed down to a Parquet scan."""
    return (col("tax_year") == period.tax_year) & (col("semester") == period.semester)


def period_label(year: Column | str, semester: Column | str) -> Column:
    """Format a chart label such as ``2024 - 1``; return null if either input is null."""
    return concat(year, lit(" - "), semester)
