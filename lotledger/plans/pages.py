"""Jobs that parse saved portal pages into tables and monitor portal health."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import LOT_KEY
from lotledger.operators import portals
from lotledger.operators.fetching import plan_page_fetches
from lotledger.operators.places import normalise_names
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.pages import extract_fields, extract_options
from lotledger.sources.snapshots import write_snapshot
from lotledger.sources.tables import read_documents


def detail_page_fields(
    spark: SparkSession,
    input_dir: str,
    *,
    paths: Mapping[str, str] = portals.DETAIL_PATHS,
    labels: Mapping[str, str] = portals.DETAIL_LABELS,
) -> DataFrame:
    """Extract the positional and labelled fields of every saved tax-portal page."""
    pages = inputs.read_saved_pages(spark, input_dir, "detail_pages").drop("fetched_at")
    return extract_fields(pages, portals.DETAIL_ROOT, paths, labels)


def treasury_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the instalment table of each saved treasury page into rows, without type conversion."""
    pages = inputs.read_saved_pages(spark, input_dir, "treasury_pages").drop(
        "fetched_at"
    )
    rows = portals.explode_statement_rows(portals.parse_statement_pages(pages))
    return rows.select(
        "page_id", "row_no", *LOT_KEY, "n_cells", *portals.STATEMENT_CELLS
    )


def option_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the options of all saved search forms in list order, with normalised match keys."""
    pages = read_documents(spark, input_dir, "menu_pages").select("page_id", "html")
    options = extract_options(pages).drop("form_field", "value_attribute")
    return normalise_names(options, {"folded_label": "option_label"})


def page_layout_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failed fetches and missing fields by day to detect portal outages or layout changes."""
    return portals.page_health(
        inputs.read_saved_pages(spark, input_dir, "detail_pages"),
        inputs.read_saved_pages(spark, input_dir, "treasury_pages"),
    )


def page_fetch_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_attempts: int = 5,
) -> DataFrame:
    """Classify each required portal page as fresh, stale, missing, retryable or out of retries.

    A request needs its property's treasury page and the detail page of every lot in its block.
    Writes ``to_fetch``, partitioned by portal, and ``given_up`` (after ``max_attempts`` failures).
    """
    output_root = resolve_output_folder(spark, output_dir)
    roll, resolved_requests = inputs.load_roll_and_requests(spark, input_dir)
    subjects = resolved_requests.filter("status = 'ok'").select(
        *LOT_KEY, "requested_at"
    )
    pages = (
        inputs.read_saved_pages(spark, input_dir, name)
        for name in ("detail_pages", "treasury_pages")
    )
    plan = checkpointed(plan_page_fetches(subjects, roll, *pages, max_attempts))
    to_fetch = plan.filter("status NOT IN ('fresh', 'given_up')")
    run_concurrently(
        spark,
        lambda: write_snapshot(to_fetch, f"{output_root}/to_fetch", ["portal"]),
        lambda: write_snapshot(
            plan.filter("status = 'given_up'"), f"{output_root}/given_up"
        ),
    )
    return plan
