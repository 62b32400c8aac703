"""DuckDB reference queries for the roll steps."""

from lotledger.plans.terms_sql import (
    CURRENT_ROLL,
    HAS_KEY,
    KEY,
    PARSED_LINES,
    PERIOD,
    ROLL_FIELDS,
    SLICED_LINES,
    HAS_VALID_KEY_AND_PERIOD,
    DEDUPLICATED_SNAPSHOTS,
)

SLICED_FIELDS = f"SELECT * EXCLUDE (line_id, file_name, line_text) FROM {SLICED_LINES}"

INTEGER_FIELDS = f"""
SELECT line_id, commune_code, {PERIOD}, block, lot, quarterly_tax, assessed_total, assessed_exempt,
       exemption_end_year
FROM {PARSED_LINES}"""

KEYED_LINES = f"SELECT line_id, {KEY}, property_key FROM {PARSED_LINES}"

SERVED_ROWS = f"""
SELECT row_id, {ROLL_FIELDS} FROM roll_snapshots WHERE commune_code IN (15108, 7401)"""

INVALID_ROWS = f"""
SELECT row_id, {ROLL_FIELDS}, if({HAS_KEY}, 'bad_period', 'bad_key') AS reason
FROM roll_snapshots WHERE ({HAS_VALID_KEY_AND_PERIOD}) IS NOT TRUE"""

KEY_COUNTS = f"""
SELECT count(*) AS n_rows, count(DISTINCT property_key) AS n_keys FROM {PARSED_LINES}"""

DUPLICATE_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY row_key, row_id) AS sort_no FROM (
    SELECT *, count(*) OVER (PARTITION BY row_key) AS n_rows FROM (
        SELECT row_id, array_to_string(
                   [coalesce(part::VARCHAR, '<NA>') FOR part IN [{PERIOD}, {KEY}]], '-') AS row_key,
               assessed_total
        FROM roll_snapshots))
WHERE n_rows > 1"""

PREVIEW = f"SELECT line_id, {ROLL_FIELDS} FROM {PARSED_LINES} ORDER BY line_id LIMIT 5"

SAVED_DEDUPLICATED_ROLL = f"SELECT {ROLL_FIELDS} FROM {DEDUPLICATED_SNAPSHOTS}"

SAVED_CURRENT_ROLL = f"SELECT {ROLL_FIELDS} FROM {CURRENT_ROLL}"
