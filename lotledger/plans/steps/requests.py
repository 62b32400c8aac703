"""Steps that resolve a user-entered request to a property and its block."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import LOT_KEY
from lotledger.operators import addresses, comparables, places, quality
from lotledger.operators.requests import REQUEST_FIELDS
from lotledger.plans import inputs
from lotledger.session import checkpointed
from lotledger.sources.tables import read_table


def require_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter to requests with all four required fields populated."""
    requests = inputs.read_raw_requests(spark, input_dir, *REQUEST_FIELDS)
    return quality.require_fields(requests, REQUEST_FIELDS)


def fold_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise each request's region and commune names into match keys."""
    key_cols = {"region_key": "region_name", "commune_key": "commune_name"}
    return places.normalise_names(
        inputs.read_raw_requests(spark, input_dir, *key_cols.values()), key_cols
    )


def lookup_commune_code(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the roll code for each request's commune by exact name match."""
    requests = inputs.read_raw_requests(spark, input_dir, "commune_name")
    return places.lookup_commune_code(
        requests, read_table(spark, input_dir, "communes")
    )


def lookup_treasury_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the treasury label for each request's commune by exact name match."""
    requests = inputs.read_raw_requests(spark, input_dir, "commune_name")
    return places.lookup_treasury_label(
        requests, read_table(spark, input_dir, "communes")
    )


def match_first_containing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each request to the first commune, in any region, whose name contains the input."""
    requests = inputs.read_raw_requests(spark, input_dir, "commune_name")
    communes = read_table(spark, input_dir, "communes").select("ord", "commune_name")
    candidates = communes.withColumnRenamed("commune_name", "suggestion")
    return places.match_first_containing(
        requests, "commune_name", candidates, "suggestion"
    )


def resolve_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each request's address against the roll for its commune, without validation."""
    requests = inputs.read_raw_requests(spark, input_dir, *REQUEST_FIELDS)
    matched_requests = places.match_region_and_commune(
        requests, read_table(spark, input_dir, "communes")
    )
    address_matches = addresses.match_raw_addresses(
        inputs.read_current_roll(spark, input_dir, ["address"])
    )
    return addresses.resolve_address(matched_requests, address_matches).select(
        "request_id", *LOT_KEY, "n_matches"
    )


def nest_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect each block's lots into an array sorted by lot."""
    roll = inputs.read_current_roll(spark, input_dir, ["address", "assessed_total"])
    return comparables.collect_block_comparables(roll)


def flag_subject(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each resolved request to its block's comparables and flag the subject lot."""
    roll = checkpointed(
        inputs.read_current_roll(spark, input_dir, ["address", "assessed_total"])
    )
    subjects = inputs.load_requested_properties(spark, input_dir, roll)
    return comparables.with_comparables(
        subjects, comparables.collect_block_comparables(roll)
    )
