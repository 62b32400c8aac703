"""The property report: valuation, arrears, history and comparables joined into one row."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from lotledger.domain import BLOCK_KEY, LOT_KEY
from lotledger.functions.logic import any_of
from lotledger.operators.arrears import classify_instalments, instalment_lists
from lotledger.operators.certificates import has_assessment, extract_from_files
from lotledger.operators.comparables import (
    with_portal_values,
    collect_block_comparables,
    with_comparables,
)
from lotledger.operators.history import POINT_COLUMNS, recent_history
from lotledger.operators.joins import build_key_prefilter, lookup_by_key, lookup_skewed
from lotledger.operators.portals import (
    DETAIL_FIELDS,
    latest_usable_pages,
    parse_detail_pages,
    parse_statement_pages,
    explode_statement_rows,
)
from lotledger.operators.quality import fill_defaults
from lotledger.operators.valuation import VALUATION_COLUMNS, value_properties
from lotledger.session import checkpointed, run_concurrently
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.sources.tables import KEY_SCHEMA

RowFilter = Callable[[DataFrame], DataFrame]

_INSTALMENTS_TYPE = (
    "array<struct<due_date date, currency string, balance decimal(19,4)>>"
)
_HISTORY_TYPE = "struct<labels array<string>, values array<bigint>>"
REPORT_SCHEMA = (
    f"request_id bigint, {KEY_SCHEMA}, roll_id string, location_text string, land_use string, "
    "revaluation string, assessed_total bigint, assessed_taxable bigint, assessed_exempt bigint, "
    "area_code string, size_range string, fiscal_m2_text string, market_m2_text string, "
    "market_m2_display string, fiscal_to_market_pct decimal(19,2), "
    f"overdue {_INSTALMENTS_TYPE}, next_due {_INSTALMENTS_TYPE}, "
    f"history {_HISTORY_TYPE}, "
    "comparables array<struct<lot bigint, address string, assessed_total bigint, "
    "is_subject boolean>>"
)


@dataclass(frozen=True)
class Documents:
    """Unparsed portal pages and certificates, each with its property key.

    Parsing is the expensive part of building a report, so documents are filtered first.
    """

    detail_pages: DataFrame
    treasury_pages: DataFrame
    pdfs: DataFrame
    decode: Decoder = plain_pdf_pages

    def narrowed(self, row_filter: RowFilter) -> "Documents":
        """Apply a row filter to each document table."""
        tables = (self.detail_pages, self.treasury_pages, self.pdfs)
        return Documents(*map(row_filter, tables), self.decode)

    def landed(self, predicate: Callable[[Column], Column]) -> "Documents":
        """Return the documents whose fetch or modification time satisfies ``predicate``."""
        page_filter = predicate(col("fetched_at"))
        pdf_filter = predicate(col("modified_at"))
        pages = (
            self.detail_pages.filter(page_filter),
            self.treasury_pages.filter(page_filter),
        )
        return Documents(*pages, self.pdfs.filter(pdf_filter), self.decode)


@dataclass(frozen=True)
class ReportParts:
    """Report sections, each pre-aggregated to one row per property or block.

    Joining them to requests therefore causes no fan-out, and each array is built once regardless
    of how many requests need it.
    """

    properties: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls, roll: DataFrame, documents: Documents, as_of: date, rate: Decimal | int
    ) -> "ReportParts":
        """Build the sections for the lots in ``roll``, parsing each document once."""

        def build_details() -> DataFrame:
            return checkpointed(
                latest_usable_pages(
                    parse_detail_pages(documents.detail_pages), DETAIL_FIELDS
                )
            )

        def build_arrears() -> DataFrame:
            statements = latest_usable_pages(
                parse_statement_pages(documents.treasury_pages), ["body_rows"]
            )
            outstanding = classify_instalments(
                explode_statement_rows(statements), as_of
            )
            return checkpointed(instalment_lists(outstanding))

        def build_history() -> DataFrame:
            certificates = extract_from_files(documents.pdfs, documents.decode)
            return checkpointed(recent_history(certificates, as_of).drop("n_files"))

        details, arrears, history = run_concurrently(
            roll.sparkSession, build_details, build_arrears, build_history
        )
        valuations = value_properties(details, rate).select(
            *LOT_KEY, *VALUATION_COLUMNS
        )
        lots = roll.select(*LOT_KEY)
        properties = lots
        for section in (valuations, arrears, history):
            properties = properties.join(section, LOT_KEY, "left")
        return cls(
            properties, collect_block_comparables(with_portal_values(lots, details))
        )

    def reports_for(self, resolved_requests: DataFrame) -> DataFrame:
        """Build a nested report per resolved request. Missing sources give nulls or empty arrays."""
        joined = with_comparables(
            lookup_skewed(resolved_requests, self.properties), self.blocks
        )
        array_columns = ["overdue", "next_due", "labels", "amounts"]
        return fill_defaults(joined, dict.fromkeys(array_columns, [])).select(
            "request_id",
            *LOT_KEY,
            *VALUATION_COLUMNS,
            "overdue",
            "next_due",
            struct("labels", "amounts").cast(_HISTORY_TYPE).alias("history"),
            "comparables",
        )


def build_reports(
    resolved_requests: DataFrame,
    roll: DataFrame,
    documents: Documents,
    as_of: date,
    rate: Decimal | int,
) -> DataFrame:
    """Build the report for each resolved request, processing only the requested blocks."""
    block_filter = build_key_prefilter(resolved_requests.select(*BLOCK_KEY))
    lots = block_filter(roll)
    block_documents = documents.narrowed(block_filter)
    return ReportParts.build(lots, block_documents, as_of, rate).reports_for(
        resolved_requests
    )


def build_responses(
    resolutions: DataFrame, roll: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each request's ``status``, plus its roll attributes and report if it was resolved."""
    roll_attributes = roll.select(
        *LOT_KEY,
        col("tax_year").alias("roll_year"),
        col("semester").alias("roll_semester"),
        col("address").alias("roll_address"),
        col("assessed_total").alias("roll_total"),
    )
    requests = lookup_skewed(
        resolutions.select("request_id", "status", *LOT_KEY), roll_attributes
    )
    return lookup_by_key(requests, reports.drop(*LOT_KEY), ["request_id"])


def stale_reports(
    resolved_requests: DataFrame, roll: DataFrame, new_documents: Documents
) -> DataFrame:
    """Find requests whose reports are affected by new documents, with a flag per update type."""
    sources = {
        "new_detail": parse_detail_pages(new_documents.detail_pages, fields=()).filter(
            "is_usable"
        ),
        "new_statement": parse_statement_pages(
            new_documents.treasury_pages, cells={}
        ).filter("is_usable"),
        "new_certificate": new_documents.pdfs,
    }
    tagged = [
        df.select(*LOT_KEY, lit(flag).alias("flag")) for flag, df in sources.items()
    ]
    updated_lots = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*LOT_KEY)
        .agg(*[bool_or(col("flag") == flag).alias(flag) for flag in sources])
    )
    revalued = updated_lots.filter("new_detail").join(roll, LOT_KEY, "semi")
    blocks = revalued.groupBy(*BLOCK_KEY).agg(count("*").alias("n_revalued"))

    flagged = (
        lookup_skewed(lookup_skewed(resolved_requests, updated_lots), blocks, BLOCK_KEY)
        .fillna({**dict.fromkeys(sources, False), "n_revalued": 0})
        .withColumn("new_neighbour", col("n_revalued") > col("new_detail").cast("int"))
    )
    flags = ["new_detail", "new_neighbour", "new_statement", "new_certificate"]
    return flagged.filter(any_of(map(col, flags))).select(
        "request_id", *LOT_KEY, *flags
    )


def build_property_summaries(
    roll: DataFrame, ratios: DataFrame, arrears: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Join per-property summaries into one flat row for each property in the roll."""
    block_sizes = roll.groupBy(*BLOCK_KEY).agg(count("*").alias("block_lots"))
    certificate_stats = (
        certificates.filter(has_assessment())
        .groupBy(*LOT_KEY)
        .agg(
            count("*").alias("n_certificates"),
            F.max(struct(*POINT_COLUMNS))["amount"].alias("last_certified"),
        )
    )
    summaries = (
        roll.join(ratios, LOT_KEY, "left")
        .join(arrears, LOT_KEY, "left")
        .join(certificate_stats, LOT_KEY, "left")
        .fillna({"n_certificates": 0})
    )
    return lookup_skewed(summaries, block_sizes, BLOCK_KEY).select(
        *LOT_KEY,
        "address",
        "use_code",
        "assessed_total",
        "block_lots",
        "fiscal_to_market_pct",
        "n_overdue",
        "overdue_clp",
        "next_due_date",
        "n_certificates",
        "last_certified",
    )
