"""Parse, validate and deduplicate the property roll."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from lotledger.domain import LOT_KEY, PERIOD_KEY, Period
from lotledger.functions.dates import in_period
from lotledger.functions.keys import build_composite_key, split_composite_key
from lotledger.functions.logic import any_of
from lotledger.functions.numbers import total
from lotledger.functions.text import (
    address_form,
    split_street_and_number,
    strip_unit_suffix,
)
from lotledger.operators.quality import coerce_integers, fill_defaults, split_rejects
from lotledger.operators.rows import latest, with_parsed_columns
from lotledger.sources.fixed_width import slice_fields

LINE_LENGTH = 117
# Published fixed-width layout: inclusive start and end position per field. 12 to 17 are unused.
ROLL_LAYOUT = {
    "commune_code": (1, 5),
    "tax_year": (6, 9),
    "semester": (10, 10),
    "refuse_flag": (11, 11),
    "address": (18, 57),
    "block": (58, 62),
    "lot": (63, 67),
    "series_code": (68, 68),
    "quarterly_tax": (69, 81),
    "assessed_total": (82, 96),
    "assessed_exempt": (97, 111),
    "exemption_end_year": (112, 115),
    "location_code": (116, 116),
    "use_code": (117, 117),
}
INTEGER_FIELDS = {
    "commune_code": "bigint",
    "tax_year": "int",
    "semester": "int",
    "block": "bigint",
    "lot": "bigint",
    "quarterly_tax": "bigint",
    "assessed_total": "bigint",
    "assessed_exempt": "bigint",
    "exemption_end_year": "int",
}
# The non-key attributes of a property in a period, and all 14 fields in table order.
ATTRIBUTES = tuple(name for name in ROLL_LAYOUT if name not in LOT_KEY + PERIOD_KEY)
ROLL_FIELDS = (*LOT_KEY, *PERIOD_KEY, *ATTRIBUTES)


def cast_roll_fields(df: DataFrame) -> DataFrame:
    """Cast the roll fields present in ``df`` to their types. A null refuse flag becomes ``''``."""
    columns = df.columns
    roll = coerce_integers(
        df, {n: dtype for n, dtype in INTEGER_FIELDS.items() if n in columns}
    )
    if "refuse_flag" in columns:
        roll = fill_defaults(roll, {"refuse_flag": ""})
    return roll


def parse_roll(lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Parse non-blank lines, adding typed columns for the key, period and given attributes."""
    names = [*LOT_KEY, *PERIOD_KEY, *attributes]
    roll = cast_roll_fields(
        slice_fields(lines, {name: ROLL_LAYOUT[name] for name in names})
    )
    return with_parsed_columns(roll, {name: col(name) for name in names})


def with_property_key(roll: DataFrame) -> DataFrame:
    """Add ``property_key``, the ``lot-block-commune_code`` composite key used by indexes."""
    return roll.withColumn(
        "property_key", build_composite_key("lot", "block", "commune_code")
    )


def split_property_key(df: DataFrame, column: str = "property_key") -> DataFrame:
    """Split a property key into ``lot``, ``block`` and ``commune_code`` columns."""
    return df.withColumns(split_composite_key(column, "lot", "block", "commune_code"))


def filter_communes(roll: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Filter the roll to the given commune codes."""
    return roll.filter(col("commune_code").isin(list(codes)))


def roll_validation_rules() -> dict[str, Column]:
    """Return the rules that flag roll rows with an invalid property key or period."""
    return {
        "bad_key": any_of(map(isnull, LOT_KEY)),
        "bad_period": any_of(map(isnull, PERIOD_KEY)) | ~col("semester").isin(1, 2),
    }


def filter_valid_rows(roll: DataFrame) -> DataFrame:
    """Keep rows with a valid property key and period."""
    return roll.filter(~any_of(roll_validation_rules().values()))


def rejected_lines(lines: DataFrame, **extra_rules: Column) -> DataFrame:
    """Return the raw lines that violate a key, period or extra rule, with the ``reason``."""
    _, rejected = split_rejects(
        parse_roll(lines, ()), {**roll_validation_rules(), **extra_rules}
    )
    return rejected.select(*lines.columns, "reason")


def current_roll(lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Return the latest valid row for each property, by period and then ``line_id``."""
    roll = filter_valid_rows(
        parse_roll(lines.select("line_id", "line_text"), attributes)
    )
    return latest(roll.drop("line_text"), LOT_KEY, [*PERIOD_KEY, "line_id"]).drop(
        "line_id"
    )


def deduplicate_roll(
    roll: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    period: Period | None = None,
    row_id: str = "row_id",
) -> DataFrame:
    """Keep the last valid row per property and period, optionally for a single ``period``."""
    candidates = filter_valid_rows(roll).select(
        row_id, *LOT_KEY, *PERIOD_KEY, *attributes
    )
    if period is None:
        return latest(candidates, LOT_KEY + PERIOD_KEY, [row_id]).drop(row_id)
    # Grouping by the property key alone lets a downstream join on that key reuse the shuffle.
    return latest(candidates.filter(in_period(period)), LOT_KEY, [row_id]).drop(row_id)


def valued_lots(
    snapshots: DataFrame, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the period's properties with a positive ``assessed_total``, plus ``attributes``."""
    deduplicated_roll = deduplicate_roll(
        snapshots, ["assessed_total", *attributes], period
    )
    return deduplicated_roll.filter(col("assessed_total") > 0).drop(*PERIOD_KEY)


def merge_latest_lines(lines: DataFrame) -> DataFrame:
    """Keep the parsed line with the highest id per property and period, summing ``n_lines``."""
    return latest(lines, LOT_KEY + PERIOD_KEY, ["line_id"], summed=["n_lines"])


def commune_totals(
    deduplicated_roll: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the property count, total assessment and extra aggregates per period and commune."""
    return deduplicated_roll.groupBy(*PERIOD_KEY, "commune_code").agg(
        *extra_aggregates,
        count("*").alias("n_properties"),
        total("assessed_total").alias("total_assessed"),
    )


def split_addresses(roll: DataFrame) -> DataFrame:
    """Replace ``address`` with ``street`` and ``street_number``, keeping rows that have both."""
    normalised = roll.withColumn("address", strip_unit_suffix(address_form("address")))
    parsed = with_parsed_columns(normalised, split_street_and_number("address")).drop(
        "address"
    )
    return parsed.filter(isnotnull("street_number"))
