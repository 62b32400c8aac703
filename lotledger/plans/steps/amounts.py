"""Steps that clean captured property details and instalments."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import AS_OF, LOT_KEY, NOT_APPLICABLE, PESOS_PER_UNIT
from lotledger.operators import arrears, joins, quality, valuation
from lotledger.sources.tables import read_table


def _read_property_details(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, input_dir, "property_details").select(
        "detail_id", *columns
    )


def fill_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing size ranges and fiscal land values with ``NOT_APPLICABLE``."""
    defaults = dict.fromkeys(["size_range", "fiscal_m2_text"], NOT_APPLICABLE)
    return quality.fill_defaults(
        _read_property_details(spark, input_dir, *defaults), defaults
    )


def split_roll_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split every captured roll id into block and lot."""
    return valuation.split_roll_id(_read_property_details(spark, input_dir, "roll_id"))


def clean_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the five amount columns of every detail record as exact decimals."""
    amount_cols = {**valuation.ASSESSMENT_COLUMNS, **valuation.LAND_VALUE_COLUMNS}
    parsed = valuation.parse_amounts(
        _read_property_details(spark, input_dir, *amount_cols.values()), amount_cols
    )
    return parsed.drop(*amount_cols.values())


def convert_market_value(
    spark: SparkSession, input_dir: str, *, rate: Decimal = PESOS_PER_UNIT
) -> DataFrame:
    """Convert every captured market land value to pesos."""
    land_values = clean_amounts(spark, input_dir).drop(*valuation.ASSESSMENT_COLUMNS)
    return valuation.convert_market_value(land_values, rate)


def fiscal_to_market_pct(
    spark: SparkSession, input_dir: str, *, rate: Decimal = PESOS_PER_UNIT
) -> DataFrame:
    """Express every captured fiscal land value as a percentage of the market value."""
    return valuation.fiscal_to_market_pct(
        convert_market_value(spark, input_dir, rate=rate)
    )


def format_amounts(
    spark: SparkSession, input_dir: str, *, rate: Decimal = PESOS_PER_UNIT
) -> DataFrame:
    """Format every converted market land value for display in a report."""
    converted = convert_market_value(spark, input_dir, rate=rate).drop(
        *valuation.LAND_VALUE_COLUMNS
    )
    return valuation.format_amounts(
        converted, {"market_m2_display": "market_m2_pesos"}, "$"
    )


def lookup_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join every captured total to the latest total for the same property."""
    details = read_table(spark, input_dir, "property_details")
    latest_totals = valuation.latest_details(details, ["total_text"]).select(
        *LOT_KEY, "total_text"
    )
    return joins.lookup_by_key(
        details.select("detail_id", *LOT_KEY, "total_text"),
        latest_totals.withColumnRenamed("total_text", "latest_total_text"),
    )


def clean_due_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the due date of every captured instalment row."""
    movements = read_table(spark, input_dir, "movements").drop(
        "currency", "balance_text"
    )
    return arrears.parse_due_dates(movements)


def classify_instalments(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the current ledger's outstanding instalments, classified as overdue or upcoming."""
    ledger = arrears.latest_unsettled_ledger(read_table(spark, input_dir, "movements"))
    outstanding = arrears.classify_instalments(ledger, as_of)
    return outstanding.select(*LOT_KEY, "row_no", *arrears.INSTALMENT_COLUMNS, "status")


def next_instalment(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each property's earliest upcoming instalment."""
    upcoming = arrears.next_instalment(
        classify_instalments(spark, input_dir, as_of=as_of)
    )
    return upcoming.select(*LOT_KEY, "row_no", *arrears.INSTALMENT_COLUMNS)
