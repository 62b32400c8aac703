"""The shared terms and intermediate tables of the jobs, stated in DuckDB SQL.

The neighbouring ``_sql`` modules build on these. They favour the plainest statement over speed,
pairing rows freely, so that they check the jobs by a different route.
"""

from lotledger.domain import AS_OF, PESOS_PER_UNIT

KEY = "commune_code, block, lot"
PERIOD = "tax_year, semester"
ATTRIBUTES = (
    "refuse_flag, address, series_code, quarterly_tax, assessed_total, assessed_exempt, "
    "exemption_end_year, location_code, use_code"
)
ROLL_FIELDS = f"{KEY}, {PERIOD}, {ATTRIBUTES}"
TODAY = f"DATE '{AS_OF}'"
SPACE = r"[\t-\r\x{85}\p{Z}]"
HAS_KEY = "commune_code IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL"
HAS_VALID_KEY_AND_PERIOD = f"{HAS_KEY} AND tax_year IS NOT NULL AND semester IN (1, 2)"
PROPERTY_KEY = (
    "coalesce(lot::VARCHAR, '<NA>') || '-' || coalesce(block::VARCHAR, '<NA>') || '-' || "
    "coalesce(commune_code::VARCHAR, '<NA>')"
)
PERIOD_LABEL = "tax_year || ' - ' || semester"


def trimmed(text: str) -> str:
    """Text without outer Unicode white space."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def blank(*texts: str) -> str:
    """Whether any of the texts is null or only white space."""
    return (
        "(" + " OR ".join(f"coalesce({trimmed(text)}, '') = ''" for text in texts) + ")"
    )


def fold_case_and_accents(text: str) -> str:
    """Text without accents, in upper case."""
    return f"upper(strip_accents({text}))"


def normalize_address(text: str) -> str:
    """Text in address form."""
    return f"trim(regexp_replace({fold_case_and_accents(text)}, '{SPACE}+', ' ', 'g'), ' ')"


def parse_integer(text: str) -> str:
    """Text read as a strict integer."""
    return f"try_cast(regexp_extract({text}, '^{SPACE}*([+-]?[0-9]+){SPACE}*$', 1) AS BIGINT)"


def split_part_as_int(text: str, position: int) -> str:
    """One ``-``-separated piece of a text, as integer."""
    return parse_integer(f"split_part({text}, '-', {position})")


def parse_money(text: str) -> str:
    """The number that money text starts with."""
    bare = f"regexp_replace({text}, '[.$]', '', 'g')"
    number = f"regexp_extract({bare}, '^{SPACE}*([+-]?[0-9]+(,[0-9]+)?)', 1)"
    return f"try_cast(replace({number}, ',', '.') AS DECIMAL(19,4))"


def parse_date(text: str) -> str:
    """Day-first text read as a date."""
    padded = f"regexp_extract({trimmed(text)}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')"
    return f"if({padded} LIKE '%-0000', NULL, try_strptime({padded}, '%d-%m-%Y')::DATE)"


def to_utc_date(instant: str) -> str:
    """The UTC day of an instant."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def total(amount: str, scale: int = 0) -> str:
    """A wide sum that is 0 for no rows."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(38,{scale})"


def _slice_field(first: int, length: int) -> str:
    return f"nullif(trim(substr(line_text, {first}, {length}), ' ' || chr(9)), '')"


SLICED_LINES = f"""(
SELECT line_id, file_name, line_text, {_slice_field(1, 5)} AS commune_code, {_slice_field(6, 4)} AS tax_year,
       {_slice_field(10, 1)} AS semester, {_slice_field(11, 1)} AS refuse_flag, {_slice_field(18, 40)} AS address,
       {_slice_field(58, 5)} AS block, {_slice_field(63, 5)} AS lot, {_slice_field(68, 1)} AS series_code,
       {_slice_field(69, 13)} AS quarterly_tax, {_slice_field(82, 15)} AS assessed_total,
       {_slice_field(97, 15)} AS assessed_exempt, {_slice_field(112, 4)} AS exemption_end_year,
       {_slice_field(116, 1)} AS location_code, {_slice_field(117, 1)} AS use_code
FROM roll_lines WHERE NOT {blank("line_text")})"""

PARSED_LINES = f"""(
SELECT *, {PROPERTY_KEY} AS property_key FROM (
    SELECT * REPLACE (
        {parse_integer("commune_code")} AS commune_code, {parse_integer("block")} AS block,
        {parse_integer("lot")} AS lot, {parse_integer("tax_year")}::INT AS tax_year,
        {parse_integer("semester")}::INT AS semester, coalesce(refuse_flag, '') AS refuse_flag,
        {parse_integer("quarterly_tax")} AS quarterly_tax, {parse_integer("assessed_total")} AS assessed_total,
        {parse_integer("assessed_exempt")} AS assessed_exempt,
        {parse_integer("exemption_end_year")}::INT AS exemption_end_year)
    FROM {SLICED_LINES}))"""

CURRENT_ROLL = f"""(
SELECT * FROM {PARSED_LINES} WHERE {HAS_VALID_KEY_AND_PERIOD}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY} ORDER BY tax_year DESC, semester DESC, line_id DESC))"""

DEDUPLICATED_LINES = f"""(
SELECT *, count(*) OVER (PARTITION BY {KEY}, {PERIOD}) AS n_lines FROM {PARSED_LINES} WHERE {HAS_VALID_KEY_AND_PERIOD}
QUALIFY line_id = max(line_id) OVER (PARTITION BY {KEY}, {PERIOD}))"""

DEDUPLICATED_SNAPSHOTS = f"""(
SELECT *, tax_year::BIGINT * 2 + semester AS period FROM roll_snapshots WHERE {HAS_VALID_KEY_AND_PERIOD}
QUALIFY row_id = max(row_id) OVER (PARTITION BY {KEY}, {PERIOD}))"""

LAST_STORED_ROLL = (
    f"(SELECT * FROM {DEDUPLICATED_SNAPSHOTS} WHERE tax_year = 2024 AND semester = 2)"
)
VALUED_LOTS = f"(SELECT * FROM {LAST_STORED_ROLL} WHERE assessed_total > 0)"
REQUESTS = "(SELECT DISTINCT * FROM report_requests)"

LAND_VALUES = f"""(
SELECT *, {parse_money("fiscal_m2_text")} AS fiscal_m2, {parse_money("market_m2_text")} AS market_m2,
       (market_m2 * {PESOS_PER_UNIT})::DECIMAL(25,4) AS market_m2_pesos
FROM property_details)"""

LATEST_DETAILS = f"""(
SELECT * FROM {LAND_VALUES}
QUALIFY 1 = row_number() OVER (PARTITION BY {KEY} ORDER BY captured_at DESC, detail_id DESC))"""

LATEST_CAPTURES = f"""(
SELECT DISTINCT * FROM movements
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY {KEY}))"""

TYPED_LEDGER = f"""(
SELECT {KEY}, row_no, {parse_date("due_text")} AS due_date, {parse_money("balance_text")} AS balance,
       nullif({trimmed("m.currency")}, '') AS currency,
       CASE WHEN {blank("due_text", "m.currency", "balance_text")} THEN 'incomplete'
            WHEN due_date IS NULL THEN 'bad_date'
            WHEN {trimmed("balance_text")} = '0' THEN 'settled'
            WHEN due_date <= {TODAY} THEN 'overdue' ELSE 'upcoming' END AS status
FROM {LATEST_CAPTURES} m)"""

DOCUMENT_TEXTS = f"""(
SELECT {KEY}, file_name, count(*)::INT AS n_pages,
       string_agg(coalesce(page_text, ''), '' ORDER BY page_no) AS text
FROM (SELECT DISTINCT * FROM certificate_pages) GROUP BY {KEY}, file_name)"""

CERTIFICATE_STATEMENTS = rf"""(
SELECT {KEY}, file_name, n_pages, try_cast(found.year AS INT) AS tax_year,
       CASE found.half WHEN 'primer' THEN 1 WHEN 'segundo' THEN 2 END AS semester,
       try_cast(regexp_replace(found.amount, '[.,]', '', 'g') AS BIGINT) AS amount,
       CASE WHEN tax_year IS NULL THEN 'no_statement'
            WHEN amount IS NULL THEN 'bad_amount' ELSE 'ok' END AS status
FROM (SELECT *, regexp_extract(text,
          'AVAL[ÚU]O TOTAL al (primer|segundo) semestre de ([0-9]{{4}})'
          || '{SPACE}*:\${SPACE}*([0-9.,]+)', ['half', 'year', 'amount']) AS found
      FROM {DOCUMENT_TEXTS}))"""

CERTIFIED_TOTALS = f"""(
SELECT {KEY}, {PERIOD}, tax_year * 2 + semester AS period, max(amount) AS amount
FROM {CERTIFICATE_STATEMENTS} WHERE amount > 0 GROUP BY ALL)"""

HISTORY_PERIODS = """(
SELECT (n // 2)::INT AS tax_year, (n % 2 + 1)::INT AS semester
FROM range(2020 * 2, 2026 * 2) t(n))"""
