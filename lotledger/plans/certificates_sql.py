"""DuckDB SQL reference queries for the certificate jobs."""

from lotledger.plans.terms_sql import (
    CERTIFIED_TOTALS,
    HISTORY_PERIODS,
    KEY,
    CERTIFICATE_STATEMENTS,
    PERIOD,
    PERIOD_LABEL,
    DEDUPLICATED_SNAPSHOTS,
    parse_integer,
)

_PATH_KEY = ", ".join(
    parse_integer(f"regexp_extract('/' || file_path, '/{name}=([^/]*)/', 1)")
    + f" AS {name}"
    for name in KEY.split(", ")
)
_FILE_NAME_PATTERN = "'(?:^|/)certificado_aval_ant_([0-9]{4})_([12])[^/]*$'"

CERTIFICATE_INVENTORY = f"""
SELECT file_path, {_PATH_KEY},
       try_cast(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 1) AS INT) AS tax_year,
       try_cast(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 2) AS INT) AS semester,
       octet_length(file_bytes) AS n_bytes, modified_at,
       NOT (starts_with(file_bytes::VARCHAR, '%PDF-') AND contains(file_bytes::VARCHAR, '%%EOF'))
           AS is_damaged,
       count(*) OVER (PARTITION BY file_bytes) AS n_copies
FROM certificate_files WHERE ends_with(file_path, '.pdf')"""

CERTIFICATE_ASSESSMENTS = f"""
SELECT {KEY}, file_name, n_pages, status, {PERIOD}, amount FROM {CERTIFICATE_STATEMENTS}"""

HISTORY_SERIES_EXPORT = f"""
SELECT {KEY}, count(amount) AS n_points,
       coalesce(list({PERIOD_LABEL} ORDER BY {PERIOD}) FILTER (status = 'ok'), []) AS labels,
       coalesce(list(amount ORDER BY {PERIOD}, amount) FILTER (status = 'ok'), []) AS amounts
FROM {CERTIFICATE_STATEMENTS} GROUP BY ALL"""

ASSESSMENT_GROWTH = f"""
SELECT *, amount - previous_amount AS amount_change,
       pow(amount / previous_amount, 1 / gap_semesters) AS semester_factor
FROM (SELECT {KEY}, {PERIOD}, amount, lag(amount) OVER timeline AS previous_amount,
             period - lag(period) OVER timeline AS gap_semesters
      FROM {CERTIFIED_TOTALS} WINDOW timeline AS (PARTITION BY {KEY} ORDER BY period))"""

ASSESSMENT_PANEL = f"""
WITH known AS (SELECT {KEY}, period, period AS known_in, amount FROM {CERTIFIED_TOTALS}),
     grid AS (SELECT *, tax_year * 2 + semester AS period
              FROM (SELECT DISTINCT {KEY} FROM known), {HISTORY_PERIODS})
SELECT {KEY}, {PERIOD}, {PERIOD_LABEL} AS period_label, amount,
       grid.period - known_in AS age_semesters
FROM grid ASOF LEFT JOIN known USING ({KEY}, period)"""

CERTIFICATE_ROLL_RECONCILIATION = f"""
WITH roll AS {DEDUPLICATED_SNAPSHOTS}
SELECT {KEY}, {PERIOD}, amount AS certified_total, assessed_total AS roll_total,
       CASE WHEN row_id IS NULL THEN 'not_in_roll' WHEN assessed_total IS NULL THEN 'no_roll_total'
            WHEN amount = assessed_total THEN 'equal'
            WHEN amount > assessed_total THEN 'certificate_higher'
            ELSE 'certificate_lower' END AS status
FROM {CERTIFIED_TOTALS} c LEFT JOIN roll USING ({KEY}, {PERIOD})
WHERE c.period IN (SELECT period FROM roll)"""
