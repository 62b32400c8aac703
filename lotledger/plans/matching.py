"""Jobs that match user input to places and properties."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import LOT_KEY
from lotledger.operators import addresses, places
from lotledger.operators.requests import popular_streets
from lotledger.plans import inputs
from lotledger.session import checkpointed, resolve_output_folder
from lotledger.sources.pages import extract_options
from lotledger.sources.snapshots import write_snapshot, write_snapshots
from lotledger.sources.tables import read_documents, read_table


def place_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each request's region and commune against ``communes``, ignoring case and accents."""
    requests = inputs.read_raw_requests(spark, input_dir, "region_name", "commune_name")
    matched_requests = places.match_region_and_commune(
        requests, read_table(spark, input_dir, "communes")
    )
    return matched_requests.drop("region_name", "commune_name")


def commune_dictionary_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each request's commune by exact name in the roll and treasury dictionaries."""
    requests = inputs.read_raw_requests(spark, input_dir, "commune_name")
    communes = read_table(spark, input_dir, "communes")
    requests_with_code = places.lookup_commune_code(requests, communes)
    return places.lookup_treasury_label(requests_with_code, communes).drop(
        "commune_name"
    )


def commune_crosswalk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``dictionary`` of commune names to treasury labels from saved search forms."""
    options = extract_options(read_documents(spark, input_dir, "menu_pages"))
    crosswalk = places.build_crosswalk(
        options, read_table(spark, input_dir, "communes")
    )
    return write_snapshot(
        crosswalk, f"{resolve_output_folder(spark, output_dir)}/dictionary"
    )


def address_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve requests to a property or rejection reason. Writes ``resolved`` and ``rejected``."""
    roll = inputs.read_current_roll(spark, input_dir, ["address"])
    requests = checkpointed(inputs.read_resolved_requests(spark, input_dir, roll))
    write_snapshots(
        resolve_output_folder(spark, output_dir),
        resolved=addresses.select_subjects(requests),
        rejected=addresses.rejected_requests(requests),
    )
    return requests.select("request_id", "status", *LOT_KEY, "n_matches")


def address_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``address_index`` of normalised addresses to properties, with ambiguity counts."""
    index = addresses.index_addresses(
        inputs.read_current_roll(spark, input_dir, ["address"])
    )
    return write_snapshot(
        index, f"{resolve_output_folder(spark, output_dir)}/address_index"
    )


def fuzzy_address_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a property for each unmatched request, within a street name edit distance of two."""
    return addresses.suggest_properties(
        read_table(spark, input_dir, "report_requests"),
        read_table(spark, input_dir, "communes"),
        inputs.read_current_roll(spark, input_dir, ["address"]),
    )


def frequent_streets(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently requested streets, whose pages are worth prefetching."""
    return popular_streets(read_table(spark, input_dir, "report_requests"), min_share)
