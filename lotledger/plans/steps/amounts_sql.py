"""DuckDB reference queries for the cleaning steps."""

from lotledger.plans.terms_sql import (
    KEY,
    LAND_VALUES,
    TYPED_LEDGER,
    parse_date,
    parse_money,
    split_part_as_int,
)
from lotledger.plans.valuation_sql import DISPLAYED_MARKET_VALUE, PERCENTAGE

FILLED_DETAILS = """
SELECT detail_id, if(size_range <> '', size_range, 'NO APLICA') AS size_range,
       if(fiscal_m2_text <> '', fiscal_m2_text, 'NO APLICA') AS fiscal_m2_text
FROM property_details"""

ROLL_ID_PARTS = f"""
SELECT detail_id, roll_id, {split_part_as_int("roll_id", 1)} AS shown_block, {split_part_as_int("roll_id", 2)} AS shown_lot
FROM property_details"""

CLEAN_AMOUNTS = f"""
SELECT detail_id, {parse_money("total_text")} AS assessed_total,
       {parse_money("taxable_text")} AS assessed_taxable, {parse_money("exempt_text")} AS assessed_exempt,
       fiscal_m2, market_m2
FROM {LAND_VALUES}"""

CONVERTED_VALUES = (
    f"SELECT detail_id, fiscal_m2, market_m2, market_m2_pesos FROM {LAND_VALUES}"
)

PERCENTAGES = (
    f"SELECT *, {PERCENTAGE} AS fiscal_to_market_pct FROM ({CONVERTED_VALUES})"
)

DISPLAYED_VALUES = f"""
SELECT detail_id, market_m2_pesos, {DISPLAYED_MARKET_VALUE} AS market_m2_display
FROM {LAND_VALUES}"""

LATEST_TOTALS = f"""
SELECT detail_id, {KEY}, total_text, first_value(total_text) OVER (
           PARTITION BY {KEY} ORDER BY captured_at DESC, detail_id DESC) AS latest_total_text
FROM property_details"""

DUE_DATES = f"""
SELECT {KEY}, captured_at, row_no, due_text, {parse_date("due_text")} AS due_date FROM movements"""

OWED_INSTALMENTS = f"""
SELECT {KEY}, row_no, due_date, currency, balance, status
FROM {TYPED_LEDGER} WHERE status IN ('overdue', 'upcoming')"""
