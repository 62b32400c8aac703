"""DuckDB SQL reference queries for the matching jobs."""

from lotledger.plans.terms_sql import (
    CURRENT_ROLL,
    KEY,
    REQUESTS,
    blank,
    fold_case_and_accents,
    normalize_address,
)

REQUEST_ADDRESS = normalize_address("street || ' ' || house_number")
INCOMPLETE = blank("region_name", "commune_name", "street", "house_number")
_ADDRESSES = f"(SELECT {KEY}, address, {normalize_address('address')} AS address_form FROM {CURRENT_ROLL})"

PLACE_MATCHED_REQUESTS = f"""(
WITH regions AS (
    SELECT *, (SELECT arg_min(c.region_name, ord) FROM communes c
               WHERE contains({fold_case_and_accents("c.region_name")}, {fold_case_and_accents("r.region_name")})
                 AND NOT {blank("r.region_name")}) AS matched_region
    FROM {REQUESTS} r),
places AS (
    SELECT *, (SELECT min(ord) FROM communes c
               WHERE contains({fold_case_and_accents("c.commune_name")}, {fold_case_and_accents("r.commune_name")})
                 AND c.region_name = matched_region AND NOT {blank("r.commune_name")}) AS ord
    FROM regions r)
SELECT p.*, c.commune_name AS matched_commune, commune_code, treasury_label,
       CASE WHEN matched_region IS NULL THEN 'unknown_region'
            WHEN c.ord IS NULL THEN 'unknown_commune'
            WHEN commune_code IS NULL THEN 'no_commune_code' ELSE 'ok' END AS place_status
FROM places p LEFT JOIN communes c ON c.ord = p.ord)"""

ADDRESS_MATCHED_REQUESTS = f"""(
SELECT request_id, p.commune_code, street, house_number, place_status, incomplete,
       arg_min(block, (block, lot)) AS block, arg_min(lot, (block, lot)) AS lot,
       count(lot) AS n_matches
FROM (SELECT *, {REQUEST_ADDRESS} AS address_form, {INCOMPLETE} AS incomplete
      FROM {PLACE_MATCHED_REQUESTS}) p
LEFT JOIN {_ADDRESSES} a USING (commune_code, address_form) GROUP BY ALL)"""

REQUESTS_WITH_STATUS = f"""(
SELECT *, CASE WHEN incomplete THEN 'missing_field' WHEN place_status <> 'ok' THEN place_status
               WHEN n_matches = 0 THEN 'no_property' ELSE 'ok' END AS status
FROM {ADDRESS_MATCHED_REQUESTS})"""

PLACE_SELECTION = f"""
SELECT request_id, matched_region, matched_commune, commune_code, treasury_label,
       place_status AS status
FROM {PLACE_MATCHED_REQUESTS}"""

COMMUNE_DICTIONARY_LOOKUP = rf"""
SELECT request_id, commune_code,
       coalesce(commune_code::VARCHAR, 'Desconocido') AS commune_code_text, treasury_label,
       try_cast(regexp_extract(treasury_label, '\[([0-9]+)\]$', 1) AS BIGINT) AS treasury_code
FROM {REQUESTS} r LEFT JOIN communes USING (commune_name)"""

ADDRESS_RESOLUTION = f"""
SELECT request_id, status, if(status = 'ok', commune_code, NULL) AS commune_code,
       if(status = 'ok', block, NULL) AS block, if(status = 'ok', lot, NULL) AS lot,
       if(status = 'ok', n_matches, 0) AS n_matches
FROM {REQUESTS_WITH_STATUS}"""

ADDRESS_INDEX = f"""
SELECT commune_code, address_form, count(*) AS n_lots, count(DISTINCT block) AS n_blocks,
       count(DISTINCT address) AS n_spellings, min(block) AS block,
       arg_min(lot, (block, lot)) AS lot
FROM {_ADDRESSES} WHERE address_form <> '' GROUP BY ALL"""

# DuckDB's edit distance counts bytes, which equals characters once Spanish is normalised to ASCII.
FUZZY_ADDRESS_MATCH = f"""
WITH failed AS (
    SELECT request_id, commune_code, {normalize_address("street")} AS street,
           ' ' || {normalize_address("house_number")} AS ending
    FROM {REQUESTS_WITH_STATUS} WHERE status = 'no_property'),
candidates AS (
    SELECT request_id, block, lot, address_form,
           levenshtein(left(address_form, -length(ending)), street)::INT AS n_edits
    FROM failed JOIN {_ADDRESSES} a USING (commune_code)
    WHERE ends_with(address_form, ending) AND n_edits <= 2)
SELECT request_id, commune_code, block, lot, address_form AS matched_address, n_edits,
       count(lot) OVER (PARTITION BY request_id) AS n_candidates
FROM failed LEFT JOIN candidates USING (request_id)
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY n_edits, block, lot)"""

FREQUENT_STREETS = f"""
SELECT commune_form, street_form, count(*) AS approx_requests,
       (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT {normalize_address("commune_name")} AS commune_form, {normalize_address("street")} AS street_form
      FROM {REQUESTS} WHERE NOT {blank("commune_name", "street")})
GROUP BY commune_form, street_form QUALIFY approx_requests * 1000 >= total_requests"""
