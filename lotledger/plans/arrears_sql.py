"""DuckDB reference queries for the jobs that process captured instalments."""

from lotledger.plans.terms_sql import (
    KEY,
    LAST_STORED_ROLL,
    LATEST_CAPTURES,
    DEDUPLICATED_SNAPSHOTS,
    TODAY,
    TYPED_LEDGER,
    parse_date,
    parse_money,
    total,
    trimmed,
)

INSTALMENT_STATUS = f"""
SELECT {KEY}, row_no, due_date, currency, balance, status,
       if(status = 'overdue', {TODAY} - due_date, NULL)::INT AS days_overdue
FROM {TYPED_LEDGER}"""

FIRST_INSTALMENTS = f"""
SELECT {KEY}, row_no, (row_number() OVER (PARTITION BY {KEY} ORDER BY row_no))::INT AS shown_no,
       count(*) OVER (PARTITION BY {KEY}) AS n_rows, due_text, currency, balance_text
FROM {LATEST_CAPTURES} QUALIFY shown_no <= 100"""

NEXT_INSTALMENTS = f"""
SELECT {KEY}, row_no, due_date, currency, balance FROM {TYPED_LEDGER} WHERE status = 'upcoming'
QUALIFY 1 = row_number() OVER (PARTITION BY {KEY} ORDER BY due_date, row_no)"""

PROPERTY_ARREARS = f"""
SELECT sums.*, due_date AS next_due_date, currency AS next_currency, balance AS next_balance
FROM (SELECT {KEY}, count(*) FILTER (status = 'overdue') AS n_overdue,
             {total("if(status = 'overdue' AND currency = 'CLP', balance, 0)", 4)} AS overdue_clp,
             min(due_date) FILTER (status = 'overdue') AS oldest_due_date
      FROM {TYPED_LEDGER} GROUP BY ALL) sums
LEFT JOIN ({NEXT_INSTALMENTS}) n USING ({KEY})"""

ARREARS_AGEING = f"""
SELECT commune_code, currency,
       CASE WHEN age < 0 THEN 'not_due' WHEN age <= 90 THEN '0-90' WHEN age <= 365 THEN '91-365'
            WHEN age <= 1095 THEN '366-1095' ELSE 'over_1095' END AS age_band,
       count(*) AS n_instalments, count(DISTINCT (block, lot)) AS n_properties,
       {total("balance", 4)} AS balance, count(*) - count(balance) AS n_unreadable
FROM (SELECT *, {TODAY} - due_date AS age FROM {TYPED_LEDGER})
WHERE status IN ('overdue', 'upcoming') GROUP BY ALL"""

TOP_DEBTORS = f"""
SELECT commune_code,
       (row_number() OVER (commune ORDER BY overdue_clp DESC, block, lot))::INT AS debt_rank,
       block, lot, overdue_clp,
       overdue_clp::DOUBLE / (sum(overdue_clp) OVER commune)::DOUBLE AS commune_share,
       address, assessed_total
FROM ({PROPERTY_ARREARS}) a LEFT JOIN {LAST_STORED_ROLL} r USING ({KEY})
WHERE overdue_clp > 0 WINDOW commune AS (PARTITION BY commune_code) QUALIFY debt_rank <= 10"""

DELINQUENCY_STREAKS = f"""
WITH dates AS (
    SELECT {KEY}, due_date, bool_or(status = 'overdue') AS unpaid,
           row_number() OVER (PARTITION BY {KEY} ORDER BY due_date DESC) AS back
    FROM {TYPED_LEDGER} WHERE status <> 'incomplete' AND due_date <= {TODAY}
    GROUP BY {KEY}, due_date),
streaks AS (
    SELECT {KEY}, count(*)::INT AS n, min(due_date) AS opened, max(due_date) AS closed, paid_since
    FROM (SELECT *, back - row_number() OVER (PARTITION BY {KEY} ORDER BY back) AS paid_since
          FROM dates WHERE unpaid)
    GROUP BY ALL)
SELECT {KEY}, count(*)::INT AS n_streaks, max(n) AS longest_streak,
       arg_max(opened, (n, closed)) AS streak_from, arg_max(closed, (n, closed)) AS streak_to,
       max(if(paid_since = 0, n, 0)) AS current_streak
FROM streaks GROUP BY ALL"""

BALANCE_CHANGES = f"""
WITH pairs AS (
    SELECT *, lag(captured_at) OVER (PARTITION BY {KEY} ORDER BY captured_at) AS previous_at
    FROM (SELECT DISTINCT {KEY}, captured_at FROM movements) QUALIFY previous_at IS NOT NULL),
typed AS (
    SELECT {KEY}, captured_at AS seen_at, {parse_date("due_text")} AS due_date,
           {trimmed("currency")} AS currency, {parse_money("balance_text")} AS balance
    FROM (SELECT DISTINCT * FROM movements)),
sums AS (
    SELECT {KEY}, captured_at, due_date, currency, previous_at,
           sum(balance) FILTER (seen_at = previous_at) AS old_balance,
           sum(balance) FILTER (seen_at = captured_at) AS new_balance
    FROM pairs JOIN typed USING ({KEY})
    WHERE due_date IS NOT NULL AND currency <> '' GROUP BY ALL)
SELECT *, CASE WHEN old_balance IS NULL THEN 'appeared' WHEN new_balance IS NULL THEN 'vanished'
               WHEN new_balance = 0 THEN 'cleared' WHEN new_balance < old_balance THEN 'reduced'
               ELSE 'increased' END AS change_type
FROM sums WHERE old_balance IS DISTINCT FROM new_balance"""

ARREARS_TO_ASSESSMENT = f"""
SELECT {KEY}, row_no, due_date, balance, tax_year AS roll_year, semester AS roll_semester,
       quarterly_tax, assessed_total,
       if(quarterly_tax > 0, balance::DOUBLE / quarterly_tax, NULL) AS balance_to_tax
FROM (SELECT *, year(due_date) * 2 + if(month(due_date) <= 6, 1, 2) AS period
      FROM {TYPED_LEDGER} WHERE status = 'overdue' AND currency = 'CLP') owed
ASOF LEFT JOIN {DEDUPLICATED_SNAPSHOTS} r USING ({KEY}, period)"""
