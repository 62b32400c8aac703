"""Compare properties with their neighbours by block, use code and street."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from lotledger.domain import BLOCK_KEY, LOT_KEY
from lotledger.functions.logic import evaluate_once
from lotledger.functions.numbers import PESO_TOTAL, as_whole_pesos, safe_divide
from lotledger.operators.groups import (
    GroupAggregator,
    dispatch_by_group_size,
    apply_per_group,
)
from lotledger.operators.joins import join_large_lists, lookup_skewed
from lotledger.operators.roll import split_addresses
from lotledger.operators.rows import top_n_rows, nest_rows

COMPARABLE_COLUMNS = ["lot", "address", "assessed_total"]
PEER_GROUP_KEY = [*BLOCK_KEY, "use_code"]
_STREET_KEY = ["commune_code", "street"]
_BUCKET_WIDTH_IN_RADII = 100


def with_portal_values(roll: DataFrame, portal_details: DataFrame) -> DataFrame:
    """Left join the roll's lots to the address and assessed total from their detail pages."""
    portal_values = portal_details.select(
        *LOT_KEY, "address", as_whole_pesos("total_text").alias("assessed_total")
    )
    return roll.select(*LOT_KEY).join(portal_values, LOT_KEY, "left")


def collect_block_comparables(lots: DataFrame) -> DataFrame:
    """Return one row per block with its ``comparables`` in lot order.

    The lot field of a roll line is five characters wide, which bounds the array size.
    """
    return nest_rows(lots, BLOCK_KEY, ["lot"], COMPARABLE_COLUMNS, "comparables")


def collect_block_property_keys(roll: DataFrame) -> DataFrame:
    """Return each block's lot count and comma-separated property keys in lot order."""
    blocks = nest_rows(roll, BLOCK_KEY, ["lot"], ["lot", "property_key"], "lots")
    return blocks.select(
        *BLOCK_KEY,
        size("lots").cast("bigint").alias("n_lots"),
        array_join("lots.property_key", ", ").alias("property_keys"),
    )


def flag_subject(rows: DataFrame) -> DataFrame:
    """Add ``is_subject`` to each element of ``comparables``, true for the row's own lot."""
    subject_lot = col("lot")
    flagged = transform(
        "comparables", lambda c: c.withField("is_subject", c["lot"] == subject_lot)
    )
    return rows.withColumn("comparables", flagged)


def with_comparables(subjects: DataFrame, comparables_by_block: DataFrame) -> DataFrame:
    """Join each request to its block's comparables and flag the requested lot."""
    return flag_subject(
        join_large_lists(subjects, comparables_by_block, BLOCK_KEY, "request_id")
    )


def block_comparables(subjects: DataFrame, lots: DataFrame) -> DataFrame:
    """Return one row per request and lot on its block, with its difference from the subject's total."""
    joined = with_comparables(subjects, collect_block_comparables(lots))
    subject_total = get(F.filter("comparables", lambda c: c["is_subject"]), 0)[
        "assessed_total"
    ]
    exploded = joined.withColumn("own_total", evaluate_once(subject_total)).select(
        "request_id", *BLOCK_KEY, inline("comparables"), "own_total"
    )
    gap = col("assessed_total") - col("own_total")
    return exploded.withColumn("total_gap", gap).drop("own_total")


def nearest_in_value(lots: DataFrame, n_peers: int) -> DataFrame:
    """Return each lot's nearest neighbours by assessed total within its block and use code.

    Among lots with the same total, only the ``n_peers + 1`` lowest-numbered can be peers, and only
    of lots at most ``n_peers`` distinct totals away. Building one short candidate list per total
    therefore avoids a self-join of the whole group.
    """
    value_key = [*PEER_GROUP_KEY, "assessed_total"]
    eligible = top_n_rows(lots, n_peers + 1, ["lot"], by=value_key)
    peers_by_value = nest_rows(
        eligible, value_key, ["lot"], ["lot", "assessed_total"], "peers"
    )

    def collect_candidates(window: WindowSpec) -> dict[str, Column]:
        nearby_peers = flatten(
            collect_list("peers").over(window.rowsBetween(-n_peers, n_peers))
        )
        return {"peers": nearby_peers}

    def with_gap(peer: Column) -> Column:
        return struct(
            F.abs(peer["assessed_total"] - col("assessed_total")).alias("value_gap"),
            peer["lot"].alias("peer_lot"),
            peer["assessed_total"].alias("peer_total"),
        )

    candidates = apply_per_group(
        peers_by_value,
        PEER_GROUP_KEY,
        lambda rows, aggregator: aggregator.sliding(
            rows, ["assessed_total"], n_peers, collect_candidates
        ),
    )
    top_candidates = F.slice(sort_array(transform("peers", with_gap)), 1, n_peers + 1)
    joined = lookup_skewed(
        lots, candidates.withColumn("peers", top_candidates), value_key, "inner"
    )
    nearest_peers = F.slice(
        F.filter("peers", lambda peer: peer["peer_lot"] != col("lot")), 1, n_peers
    )
    return joined.select(
        *LOT_KEY, posexplode(nearest_peers).alias("place", "peer")
    ).select(
        *LOT_KEY,
        (col("place") + 1).alias("peer_rank"),
        "peer.peer_lot",
        "peer.peer_total",
        "peer.value_gap",
    )


def rank_in_block(lots: DataFrame) -> DataFrame:
    """Return each lot's rank by total in its block, the block median and the mean of the other lots."""
    assessed_total = col("assessed_total")

    def add_block_stats(rows: DataFrame, aggregator: GroupAggregator) -> DataFrame:
        rows = aggregator.aggregate(
            rows, n_lots=count("*"), block_sum=F.sum(assessed_total.cast(PESO_TOTAL))
        )
        rows = aggregator.median(rows, "assessed_total", "block_median")
        return aggregator.rank(rows, "assessed_total", "value_rank", descending=True)

    return apply_per_group(lots, BLOCK_KEY, add_block_stats).select(
        *LOT_KEY,
        "assessed_total",
        "n_lots",
        "value_rank",
        "block_median",
        (assessed_total / col("block_median")).alias("ratio_to_median"),
        safe_divide(col("block_sum") - assessed_total, col("n_lots") - 1).alias(
            "others_mean"
        ),
    )


def find_outliers(lots: DataFrame, min_lots: int, max_score: float) -> DataFrame:
    """Return lots over ``max_score`` median absolute deviations from their block and use code's median."""
    deviation = col("assessed_total") - col("group_median")

    def add_group_stats(rows: DataFrame, aggregator: GroupAggregator) -> DataFrame:
        rows = aggregator.aggregate(rows, n_lots=count("*")).filter(
            col("n_lots") >= min_lots
        )
        rows = aggregator.median(rows, "assessed_total", "group_median")
        return aggregator.median(
            rows.withColumn("distance", F.abs(deviation)), "distance", "group_mad"
        )

    mad = col("group_mad")
    outliers = apply_per_group(lots, PEER_GROUP_KEY, add_group_stats).filter(
        (mad > 0) & (col("distance") > max_score * mad)
    )
    output_columns = [
        "use_code",
        "assessed_total",
        "n_lots",
        "group_median",
        "group_mad",
    ]
    return outliers.select(*LOT_KEY, *output_columns, (deviation / mad).alias("score"))


def _range_sum(column: str, partition_by: Sequence[str], reach: int) -> Column:
    """Sum the column over rows whose street number is within ``reach`` of the current row's.

    Uses the difference of two running sums, since a sliding frame is recomputed for every row.
    """
    window = Window.partitionBy(*partition_by).orderBy("street_number")
    upper_sum, lower_sum = (
        F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (reach, -reach - 1)
    )
    return upper_sum - coalesce(lower_sum, lit(0))


def _with_street_sums(rows: DataFrame, street: Sequence[str], reach: int) -> DataFrame:
    sums = {
        f"{column}_street": _range_sum(column, street, reach)
        for column in ("n", "total")
    }
    return rows.withColumns(sums)


def _with_block_counts(rows: DataFrame, street: Sequence[str], reach: int) -> DataFrame:
    return rows.withColumn("n_block", _range_sum("n", [*street, "block"], reach))


def _with_skewed_street_sums(lots: DataFrame, reach: int) -> DataFrame:
    """Add street sums and block counts for skewed streets that are too large for one task.

    Lots are pre-aggregated by street number and split into range buckets. Numbers near a bucket
    boundary are replicated to the adjacent bucket.
    """
    bucket_width = _BUCKET_WIDTH_IN_RADII * max(reach, 1)
    number = col("street_number")
    lower_bucket, own_bucket, upper_bucket = (
        floor((number + offset) / bucket_width) for offset in (-reach, 0, reach)
    )
    buckets = explode(array_distinct(array(lower_bucket, own_bucket, upper_bucket)))

    lots_with_sums = lots
    for add_sums, extra_keys in (
        (_with_street_sums, []),
        (_with_block_counts, ["block"]),
    ):
        join_key = [*_STREET_KEY, "street_number", *extra_keys]
        address_totals = lots.groupBy(*join_key).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        sums = add_sums(
            address_totals.withColumn("stretch", buckets),
            [*_STREET_KEY, "stretch"],
            reach,
        )
        own_bucket_sums = sums.filter(col("stretch") == own_bucket).drop(
            "stretch", "n", "total"
        )
        lots_with_sums = lookup_skewed(lots_with_sums, own_bucket_sums, join_key)
    return lots_with_sums


def street_neighbour_stats(lots: DataFrame, reach: int) -> DataFrame:
    """For each lot, return the count and mean total of other lots within ``reach`` street numbers."""
    street_lots = split_addresses(lots).withColumns(
        {"n": lit(1), "total": col("assessed_total").cast(PESO_TOTAL)}
    )
    lots_with_sums = dispatch_by_group_size(
        street_lots,
        _STREET_KEY,
        ordinary=lambda rows: _with_block_counts(
            _with_street_sums(rows, _STREET_KEY, reach), _STREET_KEY, reach
        ),
        hot=lambda rows: _with_skewed_street_sums(rows, reach),
    )
    n_neighbours = col("n_street") - 1
    return lots_with_sums.select(
        *LOT_KEY,
        "street",
        "street_number",
        n_neighbours.alias("n_neighbours"),
        (col("n_street") - col("n_block")).alias("n_off_block"),
        safe_divide(col("total_street") - col("total"), n_neighbours).alias(
            "neighbour_mean"
        ),
    )
