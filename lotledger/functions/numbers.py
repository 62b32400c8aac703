"""Helpers for integers and Chilean currency strings (``.`` for thousands, ``,`` for decimals)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_divide,
)

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(38,4)"
PESO_TOTAL = "decimal(38,0)"

_INTEGER = r"(?U)^\s*+([+-]?[0-9]++)\s*+\z"
# Capturing five decimal places is enough to round to four.
_LEADING_AMOUNT = r"(?U)^\s*+([+-]?[0-9]++(?:,[0-9]{1,5})?)"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; return null if it is unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def as_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer: ``00782`` is 782 and ``12.0`` is null."""
    return regexp_extract_or_null(text, _INTEGER).try_cast(data_type)


def as_money(text: Column | str) -> Column:
    """Parse the leading amount of a currency string, or return null.

    ``$ 1.234.567`` is 1234567, ``41,25 UF`` is 41.25 and ``UF 41,25`` is null.
    """
    amount = regexp_extract_or_null(
        replace(replace(text, lit(".")), lit("$")), _LEADING_AMOUNT
    )
    return replace(amount, lit(","), lit(".")).try_cast(MONEY)


def as_whole_pesos(text: Column | str) -> Column:
    """Parse a currency string as whole pesos, rounding half away from zero."""
    return F.round(as_money(text)).cast("bigint")


def with_thousands(amount: Column | str) -> Column:
    """Round the amount to an integer and format it with ``.`` as the thousands separator."""
    # Round first, because format_number uses half-even rounding.
    return replace(format_number(F.round(amount), 0), lit(","), lit("."))


def total(amount: Column | str, data_type: str = PESO_TOTAL) -> Column:
    """Sum amounts using a wide type to avoid overflow; return 0 for empty or all-null input."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount.cast(data_type)), lit(0).cast(data_type))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )
