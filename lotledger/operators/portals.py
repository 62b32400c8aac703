"""Layouts, parsers and data quality metrics for saved tax portal and treasury pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exists,
    inline,
    isnotnull,
    lit,
    when,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.dates import utc_day
from lotledger.functions.text import is_blank
from lotledger.operators.quality import has_blank
from lotledger.operators.rows import latest
from lotledger.sources.pages import extract_fields, extract_table

PAGE_COLUMNS = ["page_id", *LOT_KEY, "fetched_at"]

# Tax portal detail page: the root element, and fields located by path or by label.
DETAIL_ROOT = "preview"
DETAIL_PATHS = {
    "address": "div[1]/div[5]",
    "roll_id": "div[1]/div[4]/span",
    "location_text": "div[1]/div[6]/div[1]",
    "land_use": "div[1]/div[6]/div[3]",
    "revaluation": "div[1]/div[6]/div[2]/span",
    "total_text": "div[2]/div[2]/span",
    "taxable_text": "div[2]/div[3]/span",
    "exempt_text": "div[2]/div[4]/span",
}
DETAIL_LABELS = {
    "area_code": "Código Área Homogénea",
    "size_range": "Rango Superficie Predial (en m²)",
    "fiscal_m2_text": "Valor m² de Terreno",
    "market_m2_text": "Valor comercial m² de suelo",
}
DETAIL_FIELDS = (*DETAIL_PATHS, *DETAIL_LABELS)
MANDATORY_DETAIL_FIELDS = ("roll_id", "total_text", "area_code", "market_m2_text")

# Treasury page: the instalment table, and the 1-based position of each cell in a row.
STATEMENT_TABLE = "example"
STATEMENT_CELLS = {"due_text": 5, "currency": 6, "balance_text": 7}


def _select_layout_fields(
    layout: Mapping[str, str], fields: Sequence[str]
) -> dict[str, str]:
    return {name: locator for name, locator in layout.items() if name in fields}


def parse_detail_pages(
    pages: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Parse detail pages, replacing the HTML with ``is_usable`` and the requested fields."""
    paths = _select_layout_fields(DETAIL_PATHS, fields)
    labels = _select_layout_fields(DETAIL_LABELS, fields)
    return extract_fields(pages, DETAIL_ROOT, paths, labels)


def parse_statement_pages(
    pages: DataFrame, cells: Mapping[str, int] = STATEMENT_CELLS
) -> DataFrame:
    """Parse treasury pages, replacing the HTML with ``is_usable`` and ``body_rows``."""
    return extract_table(pages, STATEMENT_TABLE, cells)


def explode_statement_rows(statements: DataFrame) -> DataFrame:
    """Explode parsed treasury pages into one row per element of ``body_rows``."""
    return statements.select("*", inline("body_rows")).drop("body_rows")


def latest_usable_pages(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each property's latest usable parsed page."""
    usable_pages = pages.filter("is_usable").select(*PAGE_COLUMNS, *columns)
    return latest(usable_pages, LOT_KEY, ["fetched_at", "page_id"]).select(
        *LOT_KEY, *columns
    )


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Return the parsed pages that are failed fetches, with a ``reason`` column."""
    return pages.filter(~col("is_usable")).select(
        *PAGE_COLUMNS, lit("unusable_page").alias("reason")
    )


def page_health(detail_pages: DataFrame, treasury_pages: DataFrame) -> DataFrame:
    """Count failed fetches, incomplete pages and unrecovered properties per portal and day.

    A property is unrecovered if it had a failed fetch that day and no successful fetch since.
    """

    def flag_blank_pages(pages: DataFrame) -> DataFrame:
        return pages.select(
            *LOT_KEY, "fetched_at", is_blank("html").alias("is_blank"), "html"
        )

    def select_status(
        pages: DataFrame, portal: str, is_incomplete: Column
    ) -> DataFrame:
        status_cols = [
            lit(portal).alias("portal"),
            is_incomplete.alias("is_incomplete"),
        ]
        return pages.select(
            *LOT_KEY, "fetched_at", "is_blank", "is_usable", *status_cols
        )

    details = parse_detail_pages(
        flag_blank_pages(detail_pages), MANDATORY_DETAIL_FIELDS
    )
    statements = parse_statement_pages(flag_blank_pages(treasury_pages), cells={})
    has_missing_cells = exists(
        "body_rows", lambda row: row["n_cells"] < max(STATEMENT_CELLS.values())
    )
    pages = select_status(
        details, "detail", has_blank(MANDATORY_DETAIL_FIELDS)
    ).unionByName(select_status(statements, "treasury", has_missing_cells))

    is_usable = col("is_usable")
    fetched_at = col("fetched_at")
    count_conditions = {
        "n_pages": lit(True),
        "n_blank": col("is_blank"),
        "n_unusable": ~is_usable & ~col("is_blank"),
        "n_incomplete": is_usable & col("is_incomplete"),
    }
    daily_stats = pages.groupBy(
        "portal", *LOT_KEY, utc_day(fetched_at).alias("fetch_day")
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.max(when(is_usable, fetched_at)).alias("succeeded_at"),
        F.max(when(~is_usable, fetched_at)).alias("failed_at"),
    )
    # Each window partition has only one row per day, regardless of the property's page count.
    last_success = F.max("succeeded_at").over(Window.partitionBy("portal", *LOT_KEY))
    is_unrecovered = isnotnull("failed_at") & coalesce(
        col("failed_at") > last_success, lit(True)
    )
    return (
        daily_stats.withColumn("is_lost", is_unrecovered)
        .groupBy("portal", "fetch_day")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            count_if("is_lost").alias("n_lost_keys"),
        )
    )
