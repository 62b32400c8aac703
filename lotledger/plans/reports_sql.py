"""DuckDB reference query for the ``property_dossier`` job."""

from lotledger.plans.arrears_sql import PROPERTY_ARREARS
from lotledger.plans.certificates_sql import HISTORY_SERIES_EXPORT
from lotledger.plans.terms_sql import KEY, LAST_STORED_ROLL
from lotledger.plans.valuation_sql import LAND_VALUE_RATIOS

PROPERTY_DOSSIER = f"""
SELECT {KEY}, address, use_code, assessed_total,
       count(*) OVER (PARTITION BY commune_code, block) AS block_lots, fiscal_to_market_pct,
       n_overdue, overdue_clp, next_due_date, coalesce(n_points, 0) AS n_certificates,
       amounts[-1] AS last_certified
FROM {LAST_STORED_ROLL} r LEFT JOIN ({LAND_VALUE_RATIOS}) v USING ({KEY})
LEFT JOIN ({PROPERTY_ARREARS}) a USING ({KEY})
LEFT JOIN ({HISTORY_SERIES_EXPORT}) h USING ({KEY})"""
