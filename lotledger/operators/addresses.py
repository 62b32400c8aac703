"""Match requested addresses to roll properties, by exact match or fuzzy street name match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.logic import evaluate_once, first_matching_rule
from lotledger.functions.text import address_form
from lotledger.operators.joins import build_key_prefilter, lookup_by_key, lookup_skewed
from lotledger.operators.places import match_region_and_commune
from lotledger.operators.quality import has_blank
from lotledger.operators.requests import (
    REQUEST_FIELDS,
    deduplicate_requests,
    normalise_request_address,
)
from lotledger.session import checkpointed, get_shuffle_partitions

ADDRESS_KEY = ["commune_code", "address_form"]
MAX_EDIT_DISTANCE = 2


def _with_address_form(roll: DataFrame) -> DataFrame:
    normalised_address = evaluate_once(address_form("address"))
    return roll.filter(isnotnull("address")).withColumn(
        "address_form", normalised_address
    )


def _first_lot() -> Column:
    """Return an aggregate for the lowest block and lot, which an address search would select."""
    return F.min(struct("block", "lot")).alias("first_lot")


def match_normalised_addresses(
    lots: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return the ``first_lot`` and lot count per commune and ``address_form``.

    If ``requests`` is given, unrequested addresses are filtered out before the shuffle.
    """
    if requests is not None:
        lots = build_key_prefilter(requested_address_forms(requests))(lots)
    return lots.groupBy(*ADDRESS_KEY).agg(_first_lot(), count("*").alias("n_matches"))


def match_raw_addresses(
    roll: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Normalise the roll's raw addresses and apply ``match_normalised_addresses``."""
    return match_normalised_addresses(_with_address_form(roll), requests)


def requested_address_forms(requests: DataFrame) -> DataFrame:
    """Return each request's normalised address as ``address_form``."""
    return requests.select(
        evaluate_once(normalise_request_address()).alias("address_form")
    )


def index_addresses(roll: DataFrame) -> DataFrame:
    """Return lot, block and spelling counts and the first lot per commune and normalised address."""
    index = (
        _with_address_form(roll)
        .filter(col("address_form") != "")
        .groupBy(*ADDRESS_KEY)
        .agg(
            count("*").alias("n_lots"),
            count_distinct("block").alias("n_blocks"),
            count_distinct("address").alias("n_spellings"),
            _first_lot(),
        )
    )
    return index.select(
        *ADDRESS_KEY, "n_lots", "n_blocks", "n_spellings", "first_lot.*"
    )


def resolve_address(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``block``, ``lot`` and ``n_matches`` to requests that have a ``commune_code``."""
    joined = lookup_skewed(
        requests.withColumn("address_form", normalise_request_address()),
        matches,
        ADDRESS_KEY,
    )
    return joined.select(
        *requests.columns,
        "first_lot.*",
        coalesce("n_matches", lit(0)).alias("n_matches"),
    )


def resolve_request_communes(requests: DataFrame, communes: DataFrame) -> DataFrame:
    """Deduplicate requests and add their ``commune_code`` and a preliminary ``status``."""
    requests_with_commune = match_region_and_commune(
        deduplicate_requests(requests), communes
    )
    return requests_with_commune.select(*requests.columns, "commune_code", "status")


def _with_match_status(
    requests_with_commune: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join requests to their address matches and set ``status`` to the first failure, if any."""
    joined = resolve_address(requests_with_commune, matches)
    failure_rules = {
        "missing_field": has_blank(REQUEST_FIELDS),
        "no_property": (col("status") == "ok") & (col("n_matches") == 0),
    }
    return joined.withColumn(
        "status", coalesce(first_matching_rule(failure_rules), "status")
    )


def resolve_requests(requests_with_commune: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each request with its final ``status`` and, if that is ``ok``, its property key."""
    is_ok = col("status") == "ok"
    return _with_match_status(requests_with_commune, matches).select(
        *[name for name in requests_with_commune.columns if name != "commune_code"],
        *[when(is_ok, col(name)).alias(name) for name in LOT_KEY],
        when(is_ok, col("n_matches")).otherwise(0).alias("n_matches"),
    )


def select_subjects(resolved: DataFrame) -> DataFrame:
    """Return the ``request_id`` and property key of each successfully resolved request."""
    return resolved.filter(col("status") == "ok").select("request_id", *LOT_KEY)


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Return unresolved requests with their original fields and a rejection ``reason``."""
    rejected = resolved.filter(col("status") != "ok").drop(*LOT_KEY, "n_matches")
    return rejected.withColumnRenamed("status", "reason")


def _deletion_variant_hashes(text: Column) -> Column:
    """Hash every variant of the text with up to two characters deleted."""

    def delete_char(value: Column, position: Column) -> Column:
        # Positions past the end delete nothing.
        return overlay(value, lit(""), position, lit(1))

    end = length(text) + 1
    nested_hashes = transform(
        sequence(lit(1), end),
        lambda i: transform(
            sequence(i, end), lambda j: xxhash64(delete_char(delete_char(text, i), j))
        ),
    )
    return array_distinct(flatten(nested_hashes))


def _fuzzy_match_streets(
    requested_streets: DataFrame, known_streets: DataFrame
) -> DataFrame:
    """Return ``typed_street`` and ``street`` pairs in the same commune within edit distance two.

    Two such names become equal after deleting at most two characters from each. Joining on those
    deletion variants therefore finds every pair without comparing very dissimilar names.
    """
    max_lengths = known_streets.groupBy("commune_code").agg(
        F.max(length("street")).alias("longest")
    )
    eligible = lookup_skewed(
        requested_streets, max_lengths, ["commune_code"], "inner"
    ).filter(length("typed_street") <= col("longest") + MAX_EDIT_DISTANCE)

    def explode_variants(streets: DataFrame, column: str) -> DataFrame:
        # Each name explodes into about a hundred rows, so repartition across all tasks first.
        repartitioned = streets.repartition(
            get_shuffle_partitions(streets.sparkSession), "commune_code", column
        )
        return repartitioned.select(
            "commune_code",
            column,
            explode(_deletion_variant_hashes(col(column))).alias("cut"),
        )

    pairs = explode_variants(eligible, "typed_street").join(
        explode_variants(known_streets, "street").hint("merge"), ["commune_code", "cut"]
    )
    edit_distance = levenshtein("typed_street", "street")
    scored_pairs = pairs.drop("cut").distinct().withColumn("n_edits", edit_distance)
    return scored_pairs.filter(col("n_edits") <= MAX_EDIT_DISTANCE)


def _street_number_splits(matches: DataFrame) -> DataFrame:
    """Return every split of an address into ``street`` and ``number``; a number may be several words."""
    address = col("address_form")
    words = split(address, " ")
    streets = transform(words, lambda _, i: array_join(F.slice(words, 1, i + 1), " "))
    splits = matches.withColumn("street", explode(streets)).filter(
        col("street") != address
    )
    return splits.withColumn("number", substr(address, length("street") + 2))


def suggest_properties(
    requests: DataFrame, communes: DataFrame, roll: DataFrame
) -> DataFrame:
    """Suggest the best fuzzy street match with the same house number for each unmatched request."""
    query_key = ["commune_code", "typed_street", "number"]
    matches = checkpointed(match_raw_addresses(roll))
    requests_with_commune = resolve_request_communes(requests, communes)
    unmatched = _with_match_status(requests_with_commune, matches).filter(
        col("status") == "no_property"
    )
    unmatched = checkpointed(
        unmatched.select(
            "request_id",
            "commune_code",
            address_form("street").alias("typed_street"),
            address_form("house_number").alias("number"),
        )
    )
    numbers = unmatched.select("commune_code", "number").distinct()
    splits = lookup_skewed(
        _street_number_splits(matches), numbers, ["commune_code", "number"], "semi"
    )
    street_pairs = _fuzzy_match_streets(
        unmatched.select("commune_code", "typed_street").distinct(),
        splits.select("commune_code", "street").distinct(),
    )
    corrections = lookup_skewed(
        unmatched.select(*query_key).distinct(), street_pairs, query_key[:2], "inner"
    )
    candidates = lookup_by_key(
        corrections, splits, ["commune_code", "street", "number"], "inner"
    )
    best_matches = candidates.groupBy(*query_key).agg(
        F.min(struct("n_edits", "first_lot", "address_form")).alias("best"),
        F.sum("n_matches").alias("n_candidates"),
    )
    return lookup_skewed(unmatched, best_matches, query_key).select(
        "request_id",
        "commune_code",
        "best.first_lot.*",
        col("best.address_form").alias("matched_address"),
        "best.n_edits",
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
    )
