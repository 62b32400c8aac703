"""DuckDB SQL for the expected output of the record streams once all input is processed."""

from lotledger.plans.arrears_sql import PROPERTY_ARREARS
from lotledger.plans.terms_sql import (
    KEY,
    PERIOD,
    DEDUPLICATED_LINES,
    parse_money,
    total,
)

ROLL_INGEST_STREAM = f"""
SELECT {PERIOD}, commune_code, sum(n_lines)::BIGINT AS n_lines, count(*) AS n_properties,
       {total("assessed_total")} AS total_assessed
FROM {DEDUPLICATED_LINES} GROUP BY ALL"""

ARREARS_STATE_STREAM = f"""
SELECT commune_code, count(*) AS n_properties, count(oldest_due_date) AS n_in_arrears,
       sum(n_overdue)::BIGINT AS n_overdue, {total("overdue_clp", 4)} AS overdue_clp
FROM ({PROPERTY_ARREARS}) GROUP BY ALL"""

VALUATION_CHANGE_STREAM = f"""
SELECT detail_id, {KEY}, captured_at, lag(detail_id) OVER timeline AS previous_id,
       lag(new_total) OVER timeline AS old_total, new_total
FROM (SELECT *, {parse_money("total_text")} AS new_total FROM property_details)
WHERE new_total IS NOT NULL
WINDOW timeline AS (PARTITION BY {KEY} ORDER BY captured_at, detail_id)
QUALIFY old_total <> new_total"""
