"""DuckDB reference queries for the request steps."""

from lotledger.plans.matching_sql import (
    COMMUNE_DICTIONARY_LOOKUP,
    INCOMPLETE,
    REQUESTS_WITH_STATUS,
    ADDRESS_MATCHED_REQUESTS,
)
from lotledger.plans.terms_sql import (
    CURRENT_ROLL,
    KEY,
    REQUESTS,
    blank,
    fold_case_and_accents,
)

_REQUESTS_WITH_COMMUNE = (
    f"{REQUESTS} r JOIN ({COMMUNE_DICTIONARY_LOOKUP}) d USING (request_id)"
)

COMPLETE_REQUESTS = f"""
SELECT request_id, region_name, commune_name, street, house_number
FROM {REQUESTS} WHERE NOT {INCOMPLETE}"""

MATCH_KEYS = f"""
SELECT request_id, region_name, commune_name, {fold_case_and_accents("region_name")} AS region_key,
       {fold_case_and_accents("commune_name")} AS commune_key
FROM {REQUESTS}"""

ROLL_CODES = f"SELECT request_id, commune_name, commune_code, commune_code_text FROM {_REQUESTS_WITH_COMMUNE}"

TREASURY_LABELS = f"""
SELECT request_id, commune_name, treasury_label, treasury_code FROM {_REQUESTS_WITH_COMMUNE}"""

SUGGESTED_COMMUNES = f"""
SELECT request_id, commune_name,
       (SELECT arg_min(c.commune_name, ord) FROM communes c
        WHERE contains({fold_case_and_accents("c.commune_name")}, {fold_case_and_accents("r.commune_name")})
          AND NOT {blank("r.commune_name")}) AS suggestion
FROM {REQUESTS} r"""

MATCHED_ADDRESSES = (
    f"SELECT request_id, {KEY}, n_matches FROM {ADDRESS_MATCHED_REQUESTS}"
)

BLOCK_LISTS = f"""
SELECT commune_code, block,
       list(struct_pack(lot, address, assessed_total) ORDER BY lot) AS comparables
FROM {CURRENT_ROLL} GROUP BY ALL"""

FLAGGED_LISTS = f"""
SELECT request_id, commune_code, block, s.lot,
       list(struct_pack(r.lot, address, assessed_total, is_subject := r.lot = s.lot)
            ORDER BY r.lot) AS comparables
FROM {REQUESTS_WITH_STATUS} s JOIN {CURRENT_ROLL} r USING (commune_code, block)
WHERE status = 'ok' GROUP BY ALL"""
