"""The landed input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.session import PARSE_TASKS

KEY_SCHEMA = "commune_code bigint, block bigint, lot bigint"
ROLL_SCHEMA = (
    f"{KEY_SCHEMA}, tax_year int, semester int, refuse_flag string, address string, "
    "series_code string, quarterly_tax bigint, assessed_total bigint, assessed_exempt bigint, "
    "exemption_end_year int, location_code string, use_code string"
)
_PAGE_SCHEMA = f"page_id bigint, request_id bigint, {KEY_SCHEMA}, fetched_at timestamp, html string"

SCHEMAS = {
    "communes": (
        "ord bigint, region_name string, commune_name string, commune_code bigint, "
        "treasury_label string"
    ),
    "roll_lines": "line_id bigint, file_name string, line_text string",
    "roll_snapshots": f"row_id bigint, {ROLL_SCHEMA}",
    "redrawn_rolls": f"row_id bigint, {ROLL_SCHEMA}",
    "index_files": "file_name string, json_text string",
    "report_requests": (
        "request_id bigint, requested_at timestamp, region_name string, commune_name string, "
        "street string, house_number string"
    ),
    "menu_pages": "page_id bigint, fetched_at timestamp, chosen string, html string",
    "detail_pages": _PAGE_SCHEMA,
    "treasury_pages": _PAGE_SCHEMA,
    "certificate_files": "file_path string, modified_at timestamp, file_bytes binary",
    "property_details": (
        f"detail_id bigint, {KEY_SCHEMA}, captured_at timestamp, roll_id string, "
        "location_text string, land_use string, revaluation string, total_text string, "
        "taxable_text string, exempt_text string, area_code string, size_range string, "
        "fiscal_m2_text string, market_m2_text string"
    ),
    "movements": (
        f"{KEY_SCHEMA}, captured_at timestamp, row_no bigint, due_text string, currency string, "
        "balance_text string"
    ),
    "certificate_pages": f"{KEY_SCHEMA}, file_name string, page_no int, page_text string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a landed table, which is a single Parquet file or a folder of them."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a landed table of lines, pages or files for parsing.

    The scan's partitioning is kept unless the session config sets ``PARSE_TASKS``. Repartitioning
    is worthwhile for tables that have fewer row groups than there are cores.
    """
    documents = read_table(spark, input_dir, name)
    n_tasks = spark.conf.get(PARSE_TASKS, None)
    return (
        documents.repartition(int(n_tasks), documents.columns[0])
        if n_tasks
        else documents
    )
