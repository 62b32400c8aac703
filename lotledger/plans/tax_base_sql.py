"""DuckDB reference queries for the tax base jobs."""

from lotledger.plans.terms_sql import (
    CURRENT_ROLL,
    KEY,
    PERIOD,
    DEDUPLICATED_SNAPSHOTS,
    total,
)

TAX_BASE_ROLLUP = f"""
SELECT {PERIOD},
       CASE grouping(region_name, commune_code, use_code)
            WHEN 0 THEN 'use' WHEN 1 THEN 'commune' WHEN 3 THEN 'region' ELSE 'nation' END AS grain,
       region_name, commune_code, use_code, count(*) AS n_properties,
       {total("assessed_total")} AS total_assessed, {total("assessed_exempt")} AS total_exempt,
       {total("quarterly_tax")} AS total_quarterly_tax
FROM (SELECT *, coalesce((SELECT arg_min(region_name, ord) FROM communes c
                          WHERE c.commune_code = r.commune_code), 'Desconocido') AS region_name
      FROM {DEDUPLICATED_SNAPSHOTS} r)
GROUP BY {PERIOD}, ROLLUP (region_name, commune_code, use_code)"""

TAX_BASE_BRIDGE = f"""
WITH roll AS (SELECT *, coalesce(assessed_total, 0)::HUGEINT AS amount FROM {DEDUPLICATED_SNAPSHOTS}),
     periods AS (SELECT DISTINCT {PERIOD}, period FROM roll
                 WHERE period - 1 IN (SELECT period FROM roll)),
     moves AS (SELECT * FROM (SELECT {KEY}, period + 1 AS period, amount AS was FROM roll)
               FULL JOIN (SELECT {KEY}, period, amount AS is_now FROM roll) USING ({KEY}, period))
SELECT {PERIOD}, commune_code, {total("was")} AS opening_total,
       {total("if(was IS NULL, is_now, 0)")} AS added_total,
       {total("if(is_now IS NULL, was, 0)")} AS removed_total,
       {total("greatest(is_now - was, 0)")} AS raised_total,
       {total("greatest(was - is_now, 0)")} AS lowered_total, {total("is_now")} AS closing_total
FROM moves JOIN periods USING (period) GROUP BY ALL"""

EXEMPTION_EXPIRY = f"""
WITH exempt AS (
    SELECT *, sum(assessed_exempt) OVER (PARTITION BY commune_code) AS commune_exempt
    FROM {CURRENT_ROLL} WHERE assessed_exempt > 0)
SELECT commune_code, exemption_end_year, count(*) AS n_properties,
       {total("assessed_exempt")} AS expiring_exempt,
       (sum(sum(assessed_exempt)) OVER so_far)::DECIMAL(38,0) AS cumulative_exempt,
       sum(sum(assessed_exempt)) OVER so_far / max(commune_exempt) AS cumulative_share
FROM exempt WHERE exemption_end_year >= 2025 GROUP BY commune_code, exemption_end_year
WINDOW so_far AS (PARTITION BY commune_code ORDER BY exemption_end_year)"""
