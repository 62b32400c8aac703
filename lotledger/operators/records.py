"""Property records: roll, portal page and certificate data denormalised into one row per lot.

Records are independent of the as-of date and exchange rate, so they can serve requests on any day.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lotledger.domain import BLOCK_KEY, LOT_KEY
from lotledger.functions.numbers import MONEY, as_whole_pesos
from lotledger.functions.text import address_form
from lotledger.operators.addresses import match_normalised_addresses, resolve_requests
from lotledger.operators.arrears import INSTALMENT_COLUMNS, classify_instalments
from lotledger.operators.certificates import has_assessment
from lotledger.operators.comparables import collect_block_comparables
from lotledger.operators.history import (
    assessment_lists,
    in_history_window,
    series_columns,
)
from lotledger.operators.joins import build_key_prefilter
from lotledger.operators.portals import DETAIL_FIELDS, latest_usable_pages
from lotledger.operators.quality import fill_defaults
from lotledger.operators.report import ReportParts
from lotledger.operators.rows import nest_rows
from lotledger.operators.valuation import VALUATION_COLUMNS, value_properties
from lotledger.session import checkpointed
from lotledger.sources.tables import KEY_SCHEMA

OWED_COLUMNS = ("row_no", "due_date", "currency", "balance_text", "balance")
RECORD_SCHEMA = (
    f"{KEY_SCHEMA}, roll_address_form string, detail_page_id bigint, treasury_page_id bigint, "
    f"{', '.join(f'{name} string' for name in DETAIL_FIELDS)}, "
    "owed array<struct<row_no bigint, due_date date, currency string, balance_text string, "
    f"balance {MONEY}>>, "
    "assessments array<struct<tax_year int, semester int, amount bigint>>"
)


def build_property_records(
    roll: DataFrame, details: DataFrame, statements: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Build one record per lot in the roll from parsed pages and extracted certificate data.

    Page fields are null for lots without a usable page; arrays are empty rather than null. Each
    source is reduced to one row per property first, so the joins share the same partitioning.
    """

    def get_latest_pages(
        pages: DataFrame, page_id_column: str, *fields: str
    ) -> DataFrame:
        return latest_usable_pages(
            pages.withColumn(page_id_column, col("page_id")), [page_id_column, *fields]
        )

    latest_statements = get_latest_pages(statements, "treasury_page_id", "body_rows")
    # The date only separates overdue from upcoming instalments, and both are kept.
    outstanding = classify_instalments(
        latest_statements.select(*LOT_KEY, inline("body_rows")), date.max
    )
    records = roll.select(*LOT_KEY, address_form("address").alias("roll_address_form"))
    for section in (
        get_latest_pages(details, "detail_page_id", *DETAIL_FIELDS),
        latest_statements.drop("body_rows"),
        nest_rows(outstanding, LOT_KEY, ["row_no"], OWED_COLUMNS, "owed"),
        assessment_lists(certificates.filter(has_assessment())),
    ):
        records = records.join(section, LOT_KEY, "left")
    return fill_defaults(records, {"owed": [], "assessments": []}).select(
        *LOT_KEY,
        "roll_address_form",
        "detail_page_id",
        "treasury_page_id",
        *DETAIL_FIELDS,
        "owed",
        "assessments",
    )


def resolve_in_records(located_requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``status`` and the property key to each located request. Reads only keys and addresses."""
    addresses = records.select(*LOT_KEY, col("roll_address_form").alias("address_form"))
    return resolve_requests(
        located_requests, match_normalised_addresses(addresses, located_requests)
    )


def _report_sections_as_of(as_of: date) -> dict[str, Column]:
    def select_report_fields(instalments: Column) -> Column:
        return transform(
            instalments,
            lambda row: struct(*(row[n].alias(n) for n in INSTALMENT_COLUMNS)),
        )

    def to_sortable_struct(row: Column) -> Column:
        return struct(
            *(row[n].alias(n) for n in ("due_date", "row_no", "currency", "balance"))
        )

    upcoming = transform(
        F.filter("owed", lambda row: row["due_date"] > as_of), to_sortable_struct
    )
    recent = F.filter(
        "assessments", lambda point: in_history_window(as_of, year=point["tax_year"])
    )
    return {
        "overdue": select_report_fields(
            F.filter("owed", lambda row: row["due_date"] <= as_of)
        ),
        "next_due": select_report_fields(F.slice(sort_array(upcoming), 1, 1)),
        **series_columns(recent),
    }


def reports_from_records(
    resolved_requests: DataFrame, records: DataFrame, as_of: date, rate: Decimal | int
) -> DataFrame:
    """Build the report for each resolved request using only the records in its block."""
    min_block, max_block = resolved_requests.agg(F.min("block"), F.max("block")).first()
    # Unlike the prefilter, this range is pushed down to the scan. A single request covers one block.
    in_block_range = records.filter(
        col("block").between(lit(min_block), lit(max_block))
    )
    lots = checkpointed(
        build_key_prefilter(resolved_requests.select(*BLOCK_KEY))(in_block_range)
    )

    valuations = value_properties(
        lots, rate, kept=["detail_page_id", "owed", "assessments"]
    )
    valuation_columns = {
        name: when(isnotnull("detail_page_id"), col(name)) for name in VALUATION_COLUMNS
    }
    sections = valuation_columns | _report_sections_as_of(as_of)
    properties = valuations.withColumns(sections).select(*LOT_KEY, *sections)
    blocks = collect_block_comparables(
        lots.withColumn("assessed_total", as_whole_pesos("total_text"))
    )
    return ReportParts(properties, blocks).reports_for(resolved_requests)
