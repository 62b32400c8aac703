"""DuckDB reference queries for the valuation jobs on captured property details."""

from lotledger.plans.terms_sql import (
    KEY,
    LATEST_DETAILS,
    blank,
    parse_money,
    split_part_as_int,
    trimmed,
)

_OBSERVED = f"""(
SELECT *, 100 * fiscal_m2::DOUBLE / market_m2_pesos::DOUBLE AS ratio
FROM {LATEST_DETAILS} WHERE fiscal_m2 > 0 AND market_m2 > 0)"""

DISPLAYED_MARKET_VALUE = (
    "'$' || replace(format('{:,}', round(market_m2_pesos)::HUGEINT), ',', '.')"
)

# DuckDB divides decimals as doubles, so the percentage is rounded using integer arithmetic.
_FISCAL = "(fiscal_m2::DECIMAL(38,4) * 10000)::HUGEINT"
_MARKET = "nullif((market_m2_pesos::DECIMAL(38,4) * 10000)::HUGEINT, 0)"
PERCENTAGE = f"""try_cast(
    ((20000 * abs({_FISCAL}) + abs({_MARKET})) // (2 * abs({_MARKET})))::DECIMAL(30,0)
    * sign({_FISCAL}) * sign({_MARKET}) * 0.01 AS DECIMAL(19,2))"""

LAND_VALUE_RATIOS = f"""
SELECT *, if(fiscal_to_market_pct IS NULL, NULL, rank() OVER (
              PARTITION BY commune_code ORDER BY fiscal_to_market_pct NULLS LAST)) AS commune_rank
FROM (SELECT {KEY}, fiscal_m2, market_m2_pesos, {DISPLAYED_MARKET_VALUE} AS market_m2_display,
             {PERCENTAGE} AS fiscal_to_market_pct
      FROM {LATEST_DETAILS})"""

DETAIL_VALIDATION = f"""
WITH parsed AS (
    SELECT *, {split_part_as_int("roll_id", 1)} AS b, {split_part_as_int("roll_id", 2)} AS l,
           {parse_money("total_text")} - {parse_money("taxable_text")} - {parse_money("exempt_text")} AS remainder
    FROM property_details)
SELECT detail_id, rule_name, {KEY} FROM (
    SELECT *, unnest([
        CASE WHEN b IS NULL OR l IS NULL THEN 'bad_roll_id'
             WHEN b <> block OR l <> lot THEN 'wrong_property' END,
        CASE WHEN remainder IS NULL THEN 'bad_amount' WHEN remainder <> 0 THEN 'sum_mismatch' END,
        CASE WHEN {blank("area_code")} THEN 'no_area_code' END,
        CASE WHEN {blank("market_m2_text")} THEN 'no_market_value'
             WHEN {parse_money("market_m2_text")} > 0 THEN NULL ELSE 'bad_market_value' END]) AS rule_name
    FROM parsed)
WHERE rule_name IS NOT NULL"""

AREA_RATIO_STUDY = f"""
WITH areas AS (SELECT * REPLACE ({trimmed("area_code")} AS area_code)
               FROM {_OBSERVED} WHERE NOT {blank("area_code")})
SELECT commune_code, area_code, count(*) AS n_properties, median(ratio) AS median_pct,
       avg(ratio) AS mean_pct,
       100 * sum(fiscal_m2)::DOUBLE / sum(market_m2_pesos)::DOUBLE AS weighted_pct,
       100 * avg(abs(ratio - middle)) / median(ratio) AS dispersion
FROM (SELECT *, median(ratio) OVER (PARTITION BY commune_code, area_code) AS middle FROM areas)
GROUP BY ALL"""

RATIO_BY_VALUE_DECILE = f"""
WITH observed AS {_OBSERVED}
SELECT commune_code, decile, count(*) AS n_properties, min(market_m2) AS min_market,
       max(market_m2) AS max_market, avg(ratio) AS mean_pct
FROM (SELECT *, (SELECT 1 + 10 * count(*) FILTER (o.market_m2 < p.market_m2) // count(*)
                 FROM observed o WHERE o.commune_code = p.commune_code)::INT AS decile
      FROM observed p)
GROUP BY ALL"""
