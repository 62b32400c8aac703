"""DuckDB reference queries for the history steps."""

from lotledger.plans.certificates_sql import HISTORY_SERIES_EXPORT
from lotledger.plans.terms_sql import (
    CERTIFIED_TOTALS,
    CURRENT_ROLL,
    DOCUMENT_TEXTS,
    HISTORY_PERIODS,
    KEY,
    PERIOD,
    PERIOD_LABEL,
)

PERIOD_GRID = f"SELECT {KEY}, p.* FROM {CURRENT_ROLL} r, {HISTORY_PERIODS} p"

ASSEMBLED_TEXTS = f"SELECT * FROM {DOCUMENT_TEXTS}"

LABELLED_TOTALS = f"""
SELECT {KEY}, {PERIOD}, amount, {PERIOD_LABEL} AS period_label FROM {CERTIFIED_TOTALS}"""

SERIES = f"""
SELECT {KEY}, n_files, labels, amounts FROM ({HISTORY_SERIES_EXPORT}) s
JOIN (SELECT {KEY}, count(DISTINCT file_name) AS n_files FROM certificate_pages GROUP BY ALL) f
USING ({KEY})"""

SERIES_JSON = f"""
SELECT {KEY}, json_object('labels', labels, 'values', amounts)::VARCHAR AS series_json
FROM ({HISTORY_SERIES_EXPORT})"""
