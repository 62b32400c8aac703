"""Link predecessor and successor lots when land is redrawn at the same street and number.

A *site* is a commune, street and number, ignoring the unit. A *transition* links the lots last
listed at a site in one semester to those first listed there in the next. Unlike the stricter rule
in ``lineage``, this also tracks flats that are replaced by other flats.

Each lot is joined to two aggregates: one per transition and one per address within it. This avoids
a pairwise join, and no single task has to hold a site, even with a million lots on either side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.text import split_street_and_number, strip_unit_suffix
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.lineage import (
    TRANSITION_KEY,
    lot_lifecycle_events,
    max_weight_lot,
    flatten_related_lots,
)
from lotledger.session import checkpointed


def find_site_transitions(lifecycles: DataFrame) -> DataFrame:
    """Return one row per lot on either side of a transition, with its ``relative`` on the other.

    The relative is chosen by matching address, then greatest ``weight``, then lowest block and
    lot. The weight is the assessed total, or 0 if that is null or negative. Addresses without a
    street and number are excluded.
    """
    street, number = split_street_and_number("building").values()
    events = lot_lifecycle_events(lifecycles).withColumn(
        "building", strip_unit_suffix("address")
    )
    site_events = events.withColumns(
        {
            "place": concat(street, lit(" "), number),
            "is_exact": lit(False),
            "weight": greatest("assessed_total", lit(0)),
        }
    )
    lots = checkpointed(site_events.drop("building", "assessed_total")).dropna(
        subset="place"
    )

    is_parent = col("is_parent")
    decimal_weight = col("weight").cast("decimal(38,0)")
    top_lots = struct(
        max_weight_lot(is_parent).alias("old"), max_weight_lot(~is_parent).alias("new")
    )
    transitions = lots.groupBy(*TRANSITION_KEY).agg(
        count_if(is_parent).alias("n_parents"),
        count_if(~is_parent).alias("n_children"),
        F.sum(when(~is_parent, decimal_weight)).cast("double").alias("children_weight"),
        top_lots.alias("at_site"),
    )
    complete_transitions = transitions.filter(least("n_parents", "n_children") > 0)
    addresses = lots.groupBy(*TRANSITION_KEY, "address").agg(
        top_lots.alias("at_address")
    )
    reused_addresses = addresses.filter(
        "at_address.old IS NOT NULL AND at_address.new IS NOT NULL"
    )
    transition_lots = lookup_skewed(lots, complete_transitions, TRANSITION_KEY, "inner")
    best_match = coalesce("at_address", "at_site")
    related_lot = when(is_parent, best_match["new"]).otherwise(best_match["old"])
    return (
        lookup_skewed(transition_lots, reused_addresses, [*TRANSITION_KEY, "address"])
        .withColumn(
            "relative", struct(*(related_lot[name].alias(name) for name in LOT_KEY[1:]))
        )
        .drop("at_site", "at_address")
    )


def find_root_ancestors(edges: DataFrame) -> DataFrame:
    """Resolve each property's ``origin`` (a block and lot in its commune) to its root ancestor.

    Uses pointer jumping, so each iteration doubles the depth covered. The edges must be acyclic,
    which holds for transitions because they only lead forward in time.
    """
    while True:
        join_key = struct("block", "lot").alias("origin")
        ancestors = edges.select(
            "commune_code", join_key, col("origin").alias("further")
        )
        joined = checkpointed(
            lookup_skewed(edges, ancestors, ["commune_code", "origin"])
        )
        edges = joined.select(*LOT_KEY, coalesce("further", "origin").alias("origin"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges


def describe_succession(lifecycles: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each property's change type, parent, origin, successor and inherited share.

    A new lot is ``subdivided``, ``merged`` or ``renumbered`` if its transition has more, fewer or
    as many new lots as old ones, respectively. Any other lot is ``original`` and is its own origin.
    ``inherited_share`` is a new lot's fraction of the new lots' total weight, or null if that is 0.
    """
    lot_count_change = col("n_children") - col("n_parents")
    change_type = first_matching_rule(
        {"subdivided": lot_count_change > 0, "merged": lot_count_change < 0},
        "renumbered",
    )
    children = transitions.filter(~col("is_parent"))
    parent_links = children.select(
        *LOT_KEY,
        change_type.alias("change_type"),
        col("relative").alias("parent"),
        try_divide("weight", "children_weight").alias("inherited_share"),
    )
    successors = transitions.filter("is_parent").select(
        *LOT_KEY, col("relative").alias("successor")
    )
    origins = find_root_ancestors(
        children.select(*LOT_KEY, col("relative").alias("origin"))
    )
    joined = (
        lifecycles.join(parent_links, LOT_KEY, "left")
        .join(successors, LOT_KEY, "left")
        .join(origins, LOT_KEY, "left")
    )
    return joined.withColumn(
        "origin", coalesce("origin", struct("block", "lot"))
    ).select(
        *LOT_KEY,
        coalesce("change_type", lit("original")).alias("change_type"),
        *flatten_related_lots("parent", "origin", "successor"),
        "inherited_share",
    )
