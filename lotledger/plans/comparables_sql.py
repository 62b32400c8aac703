"""DuckDB SQL reference queries for the comparables jobs."""

from lotledger.plans.matching_sql import REQUESTS_WITH_STATUS
from lotledger.plans.terms_sql import (
    CURRENT_ROLL,
    KEY,
    LAST_STORED_ROLL,
    LATEST_DETAILS,
    PARSED_LINES,
    PERIOD,
    HAS_VALID_KEY_AND_PERIOD,
    DEDUPLICATED_SNAPSHOTS,
    VALUED_LOTS,
    normalize_address,
)

_LOTS_WITH_STREET_NUMBER = f"""(
SELECT *, parts.street AS street, try_cast(parts.number AS BIGINT) AS street_number
FROM (SELECT *, regexp_extract(
          regexp_replace({normalize_address("address")}, '(^| )(DP|OF|LC|BX|BD) [^ ]+$', ''),
          '^(.+) ([0-9]{{1,9}})$', ['street', 'number']) AS parts
      FROM {LAST_STORED_ROLL})
WHERE parts.number <> '')"""

BLOCK_ROSTER = f"""
SELECT commune_code, block, count(*) AS n_lots,
       string_agg(property_key, ', ' ORDER BY lot) AS property_keys
FROM {CURRENT_ROLL} GROUP BY ALL"""

BLOCK_COMPARABLES = f"""
SELECT request_id, commune_code, block, r.lot, address, assessed_total, r.lot = s.lot AS is_subject,
       assessed_total - max(if(r.lot = s.lot, assessed_total, NULL)) OVER (PARTITION BY request_id)
           AS total_gap
FROM {REQUESTS_WITH_STATUS} s JOIN {CURRENT_ROLL} r USING (commune_code, block) WHERE status = 'ok'"""

NEAREST_VALUE_COMPARABLES = f"""
WITH lots AS {VALUED_LOTS}
SELECT {KEY}, (row_number() OVER (PARTITION BY {KEY} ORDER BY value_gap, peer_lot))::INT
           AS peer_rank, peer_lot, peer_total, value_gap
FROM (SELECT commune_code, block, a.lot, b.lot AS peer_lot, b.assessed_total AS peer_total,
             abs(a.assessed_total - b.assessed_total) AS value_gap
      FROM lots a JOIN lots b USING (commune_code, block, use_code) WHERE a.lot <> b.lot)
QUALIFY peer_rank <= 5"""

BLOCK_VALUE_POSITION = f"""
SELECT {KEY}, assessed_total, count(*) OVER same AS n_lots,
       rank() OVER (same ORDER BY assessed_total DESC) AS value_rank,
       median(assessed_total) OVER same AS block_median,
       assessed_total / median(assessed_total) OVER same AS ratio_to_median,
       (sum(assessed_total) OVER same - assessed_total) / nullif(count(*) OVER same - 1, 0)
           AS others_mean
FROM {VALUED_LOTS} WINDOW same AS (PARTITION BY commune_code, block)"""

STREET_COMPARABLES = f"""
WITH lots AS (SELECT * FROM {_LOTS_WITH_STREET_NUMBER} WHERE assessed_total > 0)
SELECT a.commune_code, a.block, a.lot, a.street, a.street_number, count(b.lot) AS n_neighbours,
       count(*) FILTER (a.block <> b.block) AS n_off_block, avg(b.assessed_total) AS neighbour_mean
FROM lots a LEFT JOIN lots b
  ON a.commune_code = b.commune_code AND a.street = b.street AND a.row_id <> b.row_id
 AND abs(a.street_number - b.street_number) <= 100
GROUP BY ALL"""

ASSESSMENT_OUTLIERS = f"""
SELECT *, (assessed_total - group_median) / group_mad AS score
FROM (SELECT {KEY}, use_code, assessed_total, count(*) OVER peers AS n_lots,
             median(assessed_total::DOUBLE) OVER peers AS group_median,
             mad(assessed_total::DOUBLE) OVER peers AS group_mad
      FROM {VALUED_LOTS} WHERE use_code IS NOT NULL
      WINDOW peers AS (PARTITION BY commune_code, block, use_code))
WHERE n_lots >= 8 AND group_mad > 0 AND abs(assessed_total - group_median) > 5 * group_mad"""

ADDRESS_LINKED_SITES = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT {KEY}, [commune_code, block, lot] AS id, {normalize_address("address")} AS address_form
    FROM {DEDUPLICATED_SNAPSHOTS}),
links AS (
    SELECT DISTINCT a.id AS here, b.id AS there
    FROM held a JOIN held b USING (commune_code, address_form)
    WHERE address_form <> '' AND NOT ends_with(address_form, 'S/N')),
reached AS (
    SELECT {KEY}, id AS here FROM held
    UNION SELECT {KEY}, there FROM reached JOIN links USING (here))
SELECT {KEY}, min(here)[2] AS site_block, min(here)[3] AS site_lot, count(*) AS site_size
FROM reached GROUP BY ALL"""

MARKET_VALUE_SPREAD = f"""
WITH RECURSIVE blocks AS (SELECT DISTINCT commune_code, block FROM {LAST_STORED_ROLL}),
frontages AS (
    SELECT DISTINCT commune_code, block, street, street_number // 100 AS hundred
    FROM {_LOTS_WITH_STREET_NUMBER}),
touching AS (
    SELECT DISTINCT commune_code, a.block, b.block AS other
    FROM frontages a JOIN frontages b USING (commune_code, street, hundred)),
observed AS (
    SELECT commune_code, block AS source_block, median(market_m2::DOUBLE) AS market_m2
    FROM {LATEST_DETAILS} WHERE market_m2 > 0 GROUP BY ALL),
reached (commune_code, block, hops, source_block) USING KEY (commune_code, block) AS (
    SELECT commune_code, source_block, 0, source_block FROM observed
    UNION ALL
    SELECT t.commune_code, other, min(hops) + 1, min(source_block)
    FROM reached JOIN touching t USING (commune_code, block)
    WHERE NOT EXISTS (FROM recurring.reached r
                      WHERE r.commune_code = t.commune_code AND r.block = t.other)
    GROUP BY t.commune_code, other)
SELECT commune_code, block, hops, source_block, market_m2
FROM blocks LEFT JOIN reached USING (commune_code, block)
LEFT JOIN observed USING (commune_code, source_block)"""

_LINEAGE_COLUMNS = f"{KEY}, {PERIOD}, address, assessed_total"
_COMBINED_ROLL = f"""(
SELECT *, tax_year::BIGINT * 2 + semester AS period FROM (
    SELECT {_LINEAGE_COLUMNS}, 3 AS precedence, line_id AS id FROM {PARSED_LINES}
    UNION ALL SELECT {_LINEAGE_COLUMNS}, 2, row_id FROM redrawn_rolls
    UNION ALL SELECT {_LINEAGE_COLUMNS}, 1, row_id FROM roll_snapshots)
WHERE {HAS_VALID_KEY_AND_PERIOD}
QUALIFY 1 = row_number() OVER (PARTITION BY {KEY}, {PERIOD} ORDER BY precedence DESC, id DESC))"""

LOT_LINEAGE = f"""
WITH RECURSIVE listed AS (
    SELECT {KEY}, period, {normalize_address("address")} AS form,
           regexp_extract(regexp_replace(form, '(^| )(DP|OF|LC|BX|BD) [^ ]+$', ''),
                          '^(.+) ([0-9]{{1,9}})$', ['street', 'digits']) AS site,
           site['street'] AS street, try_cast(site['digits'] AS BIGINT) AS street_number,
           greatest(coalesce(assessed_total, 0), 0) AS weight,
           period = min(period) OVER (PARTITION BY {KEY}) AS is_earliest,
           period = max(period) OVER (PARTITION BY {KEY}) AS is_latest
    FROM {_COMBINED_ROLL}),
old_lots AS (
    SELECT *, count(*) OVER (PARTITION BY commune_code, street, street_number, period) AS n_lots
    FROM listed WHERE is_latest),
new_lots AS (
    SELECT *, count(*) OVER together AS n_lots,
           weight::DOUBLE / nullif(sum(weight) OVER together, 0)::DOUBLE AS inherited_share
    FROM listed WHERE is_earliest
    WINDOW together AS (PARTITION BY commune_code, street, street_number, period)),
pairs AS (
    SELECT commune_code, o.block AS old_block, o.lot AS old_lot, o.weight AS old_weight,
           n.block AS new_block, n.lot AS new_lot, n.weight AS new_weight, inherited_share,
           o.form = n.form AS same_address,
           CASE WHEN n.n_lots > o.n_lots THEN 'subdivided'
                WHEN n.n_lots < o.n_lots THEN 'merged' ELSE 'renumbered' END AS kind
    FROM old_lots o JOIN new_lots n USING (commune_code, street, street_number)
    WHERE n.period = o.period + 1),
parents AS (
    SELECT commune_code, new_block AS block, new_lot AS lot, kind, inherited_share,
           old_block AS parent_block, old_lot AS parent_lot
    FROM pairs QUALIFY 1 = row_number() OVER (
        PARTITION BY commune_code, new_block, new_lot
        ORDER BY same_address DESC, old_weight DESC, old_block, old_lot)),
successors AS (
    SELECT commune_code, old_block AS block, old_lot AS lot,
           new_block AS successor_block, new_lot AS successor_lot
    FROM pairs QUALIFY 1 = row_number() OVER (
        PARTITION BY commune_code, old_block, old_lot
        ORDER BY same_address DESC, new_weight DESC, new_block, new_lot)),
origins AS (
    SELECT {KEY}, block AS origin_block, lot AS origin_lot
    FROM new_lots ANTI JOIN parents USING ({KEY})
    UNION ALL
    SELECT p.commune_code, p.block, p.lot, origin_block, origin_lot
    FROM origins o JOIN parents p
      ON p.commune_code = o.commune_code AND parent_block = o.block AND parent_lot = o.lot)
SELECT {KEY}, coalesce(kind, 'original') AS change_type, parent_block, parent_lot,
       origin_block, origin_lot, successor_block, successor_lot, inherited_share
FROM origins LEFT JOIN parents USING ({KEY}) LEFT JOIN successors USING ({KEY})"""
