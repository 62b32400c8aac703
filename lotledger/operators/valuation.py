"""Parse and compare assessments and land values captured from the tax portal."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from lotledger.domain import LOT_KEY, NOT_APPLICABLE
from lotledger.functions.dates import MICROS_PER_MINUTE, time_slot
from lotledger.functions.keys import split_composite_key
from lotledger.functions.logic import any_of, evaluate_once, first_matching_rule
from lotledger.functions.numbers import as_money, as_whole_pesos, with_thousands
from lotledger.functions.text import address_form, is_blank, trimmed
from lotledger.operators.portals import DETAIL_FIELDS
from lotledger.operators.quality import broken_rules, fill_defaults
from lotledger.operators.rows import latest, collect_sorted_list

# Text columns retained from a detail page: every field except the address.
DETAIL_TEXT_COLUMNS = tuple(name for name in DETAIL_FIELDS if name != "address")
ASSESSMENT_COLUMNS = {
    "assessed_total": "total_text",
    "assessed_taxable": "taxable_text",
    "assessed_exempt": "exempt_text",
}
LAND_VALUE_COLUMNS = {"fiscal_m2": "fiscal_m2_text", "market_m2": "market_m2_text"}
VALUATION_COLUMNS = (
    "roll_id",
    "location_text",
    "land_use",
    "revaluation",
    *ASSESSMENT_COLUMNS,
    "area_code",
    "size_range",
    "fiscal_m2_text",
    "market_m2_text",
    "market_m2_display",
    "fiscal_to_market_pct",
)


def split_roll_id(rows: DataFrame, column: str = "roll_id") -> DataFrame:
    """Split a roll ID such as ``782 - 9`` into ``shown_block`` and ``shown_lot`` columns."""
    return rows.withColumns(split_composite_key(column, "shown_block", "shown_lot"))


def parse_amounts(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse money strings into exact decimals. ``columns`` maps output names to source columns."""
    return rows.withColumns(
        {name: as_money(source) for name, source in columns.items()}
    )


def convert_market_value(rows: DataFrame, rate: Decimal | int) -> DataFrame:
    """Add ``market_m2_pesos``: ``market_m2`` at ``rate`` pesos per indexed unit, unrounded."""
    return rows.withColumn(
        "market_m2_pesos", col("market_m2") * lit(Decimal(str(rate)))
    )


def fiscal_to_market_pct(rows: DataFrame) -> DataFrame:
    """Add the fiscal land value as a percentage of the market value, or null if undefined."""
    percentage = try_divide(col("fiscal_m2") * 100, col("market_m2_pesos"))
    return rows.withColumn(
        "fiscal_to_market_pct", F.round(percentage, 2).try_cast("decimal(19,2)")
    )


def format_amounts(
    rows: DataFrame, columns: Mapping[str, str], prefix: str = ""
) -> DataFrame:
    """Format amounts as whole-peso strings. ``columns`` maps output names to source columns."""
    return rows.withColumns(
        {
            name: concat(lit(prefix), with_thousands(source))
            for name, source in columns.items()
        }
    )


def compare_land_values(
    details: DataFrame, rate: Decimal | int, prefix: str = ""
) -> DataFrame:
    """Add both land values in pesos per square metre, their ratio and a formatted market value."""
    compared = fiscal_to_market_pct(
        convert_market_value(parse_amounts(details, LAND_VALUE_COLUMNS), rate)
    )
    return format_amounts(compared, {"market_m2_display": "market_m2_pesos"}, prefix)


def value_properties(
    details: DataFrame, rate: Decimal | int, kept: Sequence[str] = ()
) -> DataFrame:
    """Build a valuation record from each raw detail row, passing through the ``kept`` columns."""
    valuations = compare_land_values(split_roll_id(details), rate).withColumns(
        {name: as_whole_pesos(source) for name, source in ASSESSMENT_COLUMNS.items()}
    )
    filled = fill_defaults(
        valuations, dict.fromkeys(["size_range", "fiscal_m2_text"], NOT_APPLICABLE)
    )
    return filled.select(
        *LOT_KEY, "shown_block", "shown_lot", *VALUATION_COLUMNS, *kept
    )


def latest_details(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each property's latest capture with ``columns``, ``captured_at`` and ``detail_id``."""
    order = ["captured_at", "detail_id"]
    return latest(details.select(*LOT_KEY, *order, *columns), LOT_KEY, order)


def latest_land_values(details: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``fiscal_m2``, ``market_m2`` and ``extra_cols`` of each property's latest capture."""
    latest_captures = latest_details(
        details, [*LAND_VALUE_COLUMNS.values(), *extra_cols]
    )
    return parse_amounts(latest_captures, LAND_VALUE_COLUMNS).select(
        *LOT_KEY, *LAND_VALUE_COLUMNS, *extra_cols
    )


def validate_details(details: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of all checks that a captured record fails."""
    parsed = parse_amounts(
        split_roll_id(details), {**ASSESSMENT_COLUMNS, "market_m2": "market_m2_text"}
    )
    invalid_id = isnull("shown_block") | isnull("shown_lot")
    key_mismatch = (col("shown_block") != col("block")) | (
        col("shown_lot") != col("lot")
    )
    total, taxable, exempt = map(col, ASSESSMENT_COLUMNS)
    missing_market_value = is_blank("market_m2_text")
    rules = {
        "bad_roll_id": invalid_id,
        "wrong_property": ~invalid_id & key_mismatch,
        "bad_amount": any_of(map(isnull, ASSESSMENT_COLUMNS)),
        "sum_mismatch": total != taxable + exempt,
        "no_area_code": is_blank("area_code"),
        "no_market_value": missing_market_value,
        "bad_market_value": ~missing_market_value
        & (coalesce("market_m2", lit(0)) <= 0),
    }
    return parsed.select(
        *details.columns, evaluate_once(broken_rules(rules)).alias("broken_rules")
    )


def _detail_records(
    rows: DataFrame, origin: str, id_col: str, timestamp_col: str
) -> DataFrame:
    return rows.select(
        *LOT_KEY,
        lit(origin).alias("origin"),
        col(id_col).alias("origin_id"),
        col(timestamp_col).alias("read_at"),
        *[trimmed(name).alias(name) for name in DETAIL_TEXT_COLUMNS],
    )


def initial_details(details: DataFrame) -> DataFrame:
    """Build the initial table of current details from each property's latest capture."""
    latest_captures = latest_details(details, DETAIL_TEXT_COLUMNS)
    return _detail_records(latest_captures, "stored", "detail_id", "captured_at")


def merge_details(table: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert usable pages, keeping the latest record per property and preferring pages on ties."""
    updates = _detail_records(
        pages.filter("is_usable"), "page", "page_id", "fetched_at"
    )
    order = ["read_at", col("origin") == "page", "origin_id"]
    return latest(table.unionByName(updates), LOT_KEY, order)


def _change_between_captures(before: Column, capture: Column) -> Column:
    """Return the change between consecutive captures, or null if their totals are equal."""
    change = capture.withField("previous_id", before["detail_id"])
    return when(
        before["total"] != capture["total"], change.withField("old", before["total"])
    )


def bucket_captures(captures: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` capture and the ``changes`` per property and minute.

    Bucketing spreads skewed properties across tasks, and only each bucket's first and last capture
    need to be ordered afterwards.
    """
    bucket = time_slot("captured_at", MICROS_PER_MINUTE).alias("slot")
    sorted_captures = collect_sorted_list(
        ["captured_at", "detail_id"], ["captured_at", "detail_id", "total"]
    )
    next_captures = F.slice("captures", 2, size("captures"))
    buckets = captures.groupBy(*LOT_KEY, bucket).agg(sorted_captures.alias("captures"))
    return buckets.select(
        *LOT_KEY,
        "slot",
        element_at("captures", 1).alias("first"),
        element_at("captures", -1).alias("last"),
        array_compact(
            zip_with("captures", next_captures, _change_between_captures)
        ).alias("changes"),
    )


def changes_between_buckets(buckets: DataFrame) -> DataFrame:
    """Return each ``change`` from a bucket's last capture to the property's next capture."""
    before = lag("last").over(Window.partitionBy(*LOT_KEY).orderBy("slot"))
    change = _change_between_captures(col("before"), col("first")).alias("change")
    return (
        buckets.withColumn("before", before)
        .select(*LOT_KEY, change)
        .filter(isnotnull("change"))
    )


def assessed_total_changes(
    buckets: DataFrame, cross_bucket_changes: DataFrame
) -> DataFrame:
    """Return the captures whose total differs from the property's previous capture."""
    within_bucket_changes = buckets.select(*LOT_KEY, explode("changes").alias("change"))
    return within_bucket_changes.union(cross_bucket_changes).select(
        "change.detail_id",
        *LOT_KEY,
        "change.captured_at",
        "change.previous_id",
        col("change.old").alias("old_total"),
        col("change.total").alias("new_total"),
    )


def reconcile_with_portal(roll: DataFrame, portal_details: DataFrame) -> DataFrame:
    """Compare the total and address of each property on the roll, the portal, or both."""

    def prepare_join_side(rows: DataFrame, name: str) -> DataFrame:
        normalised_address = when(~is_blank("address"), address_form("address")).alias(
            "address"
        )
        return rows.select(
            *LOT_KEY, struct("assessed_total", normalised_address).alias(name)
        )

    portal = portal_details.withColumn("assessed_total", as_whole_pesos("total_text"))
    difference = col("portal.assessed_total") - col("roll.assessed_total")
    status_rules = {
        "roll_only": isnull("portal"),
        "portal_only": isnull("roll"),
        "unreadable": difference.isNull(),
        "equal": difference == 0,
    }
    joined = prepare_join_side(roll, "roll").join(
        prepare_join_side(portal, "portal"), LOT_KEY, "full"
    )
    return joined.select(
        *LOT_KEY,
        first_matching_rule(status_rules, "differs").alias("status"),
        col("roll.assessed_total").alias("roll_total"),
        col("portal.assessed_total").alias("portal_total"),
        difference.alias("difference"),
        (col("roll.address") == col("portal.address")).alias("address_agrees"),
    )
