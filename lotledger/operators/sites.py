"""Use addresses to cluster lots into sites and connect blocks into a street network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from lotledger.domain import BLOCK_KEY, LOT_KEY
from lotledger.functions.text import address_form
from lotledger.operators.graphs import connected_components, nearest_sources
from lotledger.operators.groups import apply_per_group
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.roll import split_addresses
from lotledger.session import checkpointed, run_concurrently

# Placeholder used in addresses that have no street number.
NO_NUMBER = "S/N"


def is_specific_address(normalised_address: Column) -> Column:
    """Check whether a normalised address is specific enough to match lots to the same location."""
    return (normalised_address != "") & ~normalised_address.endswith(NO_NUMBER)


def assign_sites(roll_history: DataFrame) -> DataFrame:
    """Group properties into sites, linking them transitively by shared addresses from any period.

    The graph's nodes are addresses, and only properties whose address changed create edges, so the
    connected components search covers only a small fraction of the roll.
    """
    normalised_address = col("form")
    properties = checkpointed(
        roll_history.withColumn("form", address_form("address"))
        .groupBy(*LOT_KEY)
        .agg(
            collect_set(
                when(is_specific_address(normalised_address), normalised_address)
            ).alias("forms")
        )
    )
    address_edges = properties.filter(size("forms") > 1).select(
        "commune_code",
        explode("forms").alias("node"),
        concat_ws("/", "block", "lot").alias("hub"),
    )
    with_components = lookup_skewed(
        properties.select(*LOT_KEY, array_min("forms").alias("node")),
        connected_components(address_edges),
        ["commune_code", "node"],
    )
    # Normalised addresses are upper case, so this single-lot site ID cannot collide with them.
    fallback_site_id = concat_ws("/", lit("lot"), "block", "lot")
    sites = apply_per_group(
        with_components.select(
            *LOT_KEY, coalesce("component", "node", fallback_site_id).alias("site")
        ),
        ["commune_code", "site"],
        lambda rows, aggregator: aggregator.aggregate(
            rows, first=F.min(struct("block", "lot")), site_size=count("*")
        ),
    )
    site_key_cols = [
        col("first")[name].alias(f"site_{name}") for name in ("block", "lot")
    ]
    return sites.select(*LOT_KEY, *site_key_cols, "site_size")


def block_market_values(land_values: DataFrame) -> DataFrame:
    """Return the median positive ``market_m2`` per block, omitting blocks that have none."""
    positive_values = land_values.filter(col("market_m2") > 0).select(
        *BLOCK_KEY, "market_m2"
    )
    medians = apply_per_group(
        positive_values,
        BLOCK_KEY,
        lambda rows, aggregator: aggregator.median(rows, "market_m2", "median"),
    )
    return medians.groupBy(*BLOCK_KEY).agg(F.max("median").alias("market_m2"))


def propagate_market_values(roll: DataFrame, land_values: DataFrame) -> DataFrame:
    """Assign each block in the roll the market value of the nearest block that has one.

    Two blocks are adjacent if both have an address on the same street in the same range of 100
    street numbers (e.g. 200-299).
    """
    addresses, block_values = run_concurrently(
        roll.sparkSession,
        lambda: checkpointed(roll.select(*BLOCK_KEY, "address")),
        lambda: checkpointed(block_market_values(land_values)),
    )
    has_value = isnotnull("market_m2")
    street_segment = concat_ws(" ", "street", floor(col("street_number") / 100)).alias(
        "hub"
    )
    block_segments = (
        split_addresses(addresses).select(*BLOCK_KEY, street_segment).distinct()
    )
    edges = lookup_skewed(block_segments, block_values, BLOCK_KEY).select(
        "commune_code", col("block").alias("node"), "hub", has_value.alias("is_source")
    )
    nearest = nearest_sources(edges).withColumnRenamed("node", "block")

    blocks = (
        addresses.select(*BLOCK_KEY).distinct().join(block_values, BLOCK_KEY, "left")
    )
    blocks_with_source = blocks.join(nearest, BLOCK_KEY, "left").select(
        *BLOCK_KEY,
        when(has_value, 0).otherwise(col("hops")).alias("hops"),
        when(has_value, col("block")).otherwise(col("source")).alias("source_block"),
    )
    source_values = block_values.withColumnRenamed("block", "source_block")
    return lookup_skewed(
        blocks_with_source, source_values, ["commune_code", "source_block"]
    )
