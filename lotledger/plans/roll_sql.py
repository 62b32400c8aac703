"""DuckDB reference queries for the roll jobs."""

from lotledger.plans.terms_sql import (
    ATTRIBUTES,
    CURRENT_ROLL,
    HAS_KEY,
    KEY,
    LAST_STORED_ROLL,
    PARSED_LINES,
    PERIOD,
    ROLL_FIELDS,
    HAS_VALID_KEY_AND_PERIOD,
    DEDUPLICATED_LINES,
    DEDUPLICATED_SNAPSHOTS,
    normalize_address,
    total,
)

_DELIVERED_PERIOD_FILTER = "tax_year = 2025 AND semester = 1"

ROLL_ETL = f"""
SELECT property_key, {ROLL_FIELDS} FROM {PARSED_LINES} WHERE commune_code IN (15108, 7401)"""

NATIONAL_ROLL_LOAD = f"""
SELECT line_id, file_name, property_key, {ROLL_FIELDS} FROM {PARSED_LINES} WHERE {HAS_VALID_KEY_AND_PERIOD}"""

ROLL_LINE_REJECTS = f"""
SELECT line_id, rule_name, file_name, line_text FROM (
    SELECT *, unnest([
        if(length(line_text) <> 117, 'wrong_length', NULL),
        if({HAS_KEY}, NULL, 'bad_key'),
        if(tax_year IS NOT NULL AND semester IN (1, 2), NULL, 'bad_period'),
        if(quarterly_tax + assessed_total + assessed_exempt + exemption_end_year IS NULL,
           'bad_number', NULL),
        if(quarterly_tax < 0 OR assessed_total < 0 OR assessed_exempt < 0, 'negative_amount', NULL),
        if(assessed_exempt > assessed_total, 'exempt_over_total', NULL),
        if(address IS NULL, 'no_address', NULL)]) AS rule_name
    FROM {PARSED_LINES})
WHERE rule_name IS NOT NULL"""

ROLL_PERIOD_RELOAD = f"""
SELECT {PERIOD}, commune_code, count(*) AS n_properties, {total("assessed_total")} AS total_assessed
FROM (SELECT {ROLL_FIELDS} FROM {DEDUPLICATED_SNAPSHOTS} WHERE NOT ({_DELIVERED_PERIOD_FILTER})
      UNION ALL SELECT {ROLL_FIELDS} FROM {DEDUPLICATED_LINES} WHERE {_DELIVERED_PERIOD_FILTER})
GROUP BY ALL"""

ROLL_KEY_AUDIT = f"""
WITH lines AS (
    SELECT *, count(*) OVER same_key AS n, count(DISTINCT ({ROLL_FIELDS})) OVER same_key AS kinds
    FROM {PARSED_LINES} WINDOW same_key AS (PARTITION BY property_key))
SELECT if(grouping(commune_code) = 1, 'all', coalesce(commune_code::VARCHAR, '<NA>')) AS scope,
       count(*) AS n_rows, count(DISTINCT property_key) AS n_keys,
       count(DISTINCT property_key) FILTER (n > 1) AS n_repeated_keys,
       count(*) FILTER (n > 1) AS n_repeated_rows,
       count(DISTINCT property_key) FILTER (kinds > 1) AS n_conflicting_keys,
       count(*) FILTER (property_key LIKE '%<NA>%') AS n_incomplete_rows
FROM lines GROUP BY ROLLUP (commune_code)"""

ROLL_DUPLICATE_ROWS = f"""
SELECT line_id, row_number() OVER (ORDER BY property_key, line_id) AS sort_no, property_key,
       n_lines, {ROLL_FIELDS}
FROM (SELECT *, count(*) OVER (PARTITION BY property_key) AS n_lines FROM {PARSED_LINES})
WHERE n_lines > 1"""

ROLL_INDEX_EXPORT = f"SELECT property_key, {ROLL_FIELDS} FROM {CURRENT_ROLL}"

_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in ATTRIBUTES.split(", ")
)
ROLL_CHANGES = f"""
WITH o AS (SELECT * REPLACE ({normalize_address("address")} AS address) FROM {LAST_STORED_ROLL}),
     n AS (SELECT * REPLACE ({normalize_address("address")} AS address) FROM {DEDUPLICATED_LINES} WHERE {_DELIVERED_PERIOD_FILTER})
SELECT {KEY},
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_DIFFERENCES}), NULL) AS changed_fields,
       o.assessed_total AS old_total, n.assessed_total AS new_total
FROM o FULL JOIN n USING ({KEY}) WHERE changed_fields IS DISTINCT FROM ''"""

ROLL_VERSIONS = f"""
WITH formed AS (SELECT *, {normalize_address("address")} AS address_form FROM {DEDUPLICATED_SNAPSHOTS}),
     runs AS (SELECT *, period - row_number() OVER (
                  PARTITION BY {KEY}, address_form, use_code, location_code ORDER BY period) AS run
              FROM formed)
SELECT {KEY}, (row_number() OVER (PARTITION BY {KEY} ORDER BY min(period)))::INT AS version_no,
       min(tax_year) AS from_year, arg_min(semester, period) AS from_semester,
       max(tax_year) AS to_year, arg_max(semester, period) AS to_semester,
       address_form, use_code, location_code
FROM runs GROUP BY {KEY}, address_form, use_code, location_code, run"""
