"""Build and parse composite keys made of ``-``-separated integers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, split

from lotledger.functions.numbers import as_integer

# Placeholder for a null part of a property key.
MISSING_PART = "<NA>"


def key_part_text(column: str) -> Column:
    """Cast an integer column to string, replacing nulls with ``MISSING_PART``."""
    return coalesce(col(column).cast("string"), lit(MISSING_PART))


def build_composite_key(*columns: str) -> Column:
    """Concatenate integer columns with ``-``, without leading zeros."""
    return concat_ws("-", *map(key_part_text, columns))


def split_composite_key(key: Column | str, *names: str) -> dict[str, Column]:
    """Parse the leading ``-``-separated parts as named integers; null if missing or invalid."""
    parts = split(key, "-")
    return {
        name: as_integer(get(parts, position)) for position, name in enumerate(names)
    }
