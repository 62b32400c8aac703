"""DuckDB SQL for the expected output of the request streams once all input is processed."""

from lotledger.plans.matching_sql import INCOMPLETE, REQUEST_ADDRESS
from lotledger.plans.terms_sql import REQUESTS, blank, normalize_address, to_utc_date

REQUEST_DEMAND_STREAM = f"""
SELECT {to_utc_date("requested_at")} AS request_day,
       coalesce({normalize_address("commune_name")}, '') AS commune_form, count(*) AS n_requests,
       count(*) FILTER ({INCOMPLETE}) AS n_incomplete,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM {REQUESTS} GROUP BY ALL"""

REQUEST_BURSTS_STREAM = f"""
WITH typed AS (
    SELECT *, {normalize_address("commune_name")} AS commune_form, {REQUEST_ADDRESS} AS address_form
    FROM {REQUESTS} WHERE NOT {blank("commune_name", "street", "house_number")}),
paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
        PARTITION BY commune_form, address_form ORDER BY requested_at, request_id) AS pause
    FROM typed)
SELECT arg_min(request_id, (requested_at, request_id)) AS first_request_id, commune_form,
       address_form, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS n_requests
FROM (SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (
          PARTITION BY commune_form, address_form ORDER BY requested_at, request_id) AS burst
      FROM paused)
GROUP BY commune_form, address_form, burst"""
