"""Steps that parse saved HTML pages."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import portals
from lotledger.sources import pages
from lotledger.sources.tables import read_documents


def _read_page_html(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return read_documents(spark, input_dir, table_name).select("page_id", "html")


def extract_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the fields at fixed element paths from every detail page."""
    html_pages = _read_page_html(spark, input_dir, "detail_pages")
    return pages.extract_fields(html_pages, portals.DETAIL_ROOT, portals.DETAIL_PATHS)


def extract_labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the land values from every detail page by their adjacent labels."""
    html_pages = _read_page_html(spark, input_dir, "detail_pages")
    return pages.extract_labelled(
        html_pages, portals.DETAIL_ROOT, portals.DETAIL_LABELS
    )


def extract_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the instalment table from every treasury page as an array of rows."""
    html_pages = _read_page_html(spark, input_dir, "treasury_pages")
    return pages.extract_table(
        html_pages, portals.STATEMENT_TABLE, portals.STATEMENT_CELLS
    )


def extract_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the options of every dropdown on the saved search forms."""
    return pages.extract_options(_read_page_html(spark, input_dir, "menu_pages"))
