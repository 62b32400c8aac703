"""Connected components and shortest paths in graphs whose edges never cross communes.

A graph is represented as membership rows of ``commune_code``, ``node`` and ``hub``: nodes that share
a hub are adjacent. A hub of a million nodes thus takes a million rows rather than a trillion pairs.

Both algorithms use iterative joins and materialise each iteration, regardless of commune size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lotledger.operators.joins import build_key_prefilter, lookup_skewed
from lotledger.session import checkpointed, new_scratch_folder, materialize

COMMUNE_COLUMN = "commune_code"
NODE_KEY = [COMMUNE_COLUMN, "node"]
HUB_KEY = [COMMUNE_COLUMN, "hub"]


def _with_min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    """Add ``lowest``: the minimum lower-valued neighbour of the node in ``node_column``."""
    min_neighbours = edges.groupBy(COMMUNE_COLUMN, col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_skewed(edges, min_neighbours, [COMMUNE_COLUMN, node_column])


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each node's ``component``, labelled by its minimum node, which itself has no row.

    Large-star and small-star steps alternate until every component is a star. The iteration count
    grows with the logarithm of the path length (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    hub_min_nodes = memberships.groupBy(*HUB_KEY).agg(F.min("node").alias("low"))
    edges = lookup_skewed(memberships, hub_min_nodes, HUB_KEY).select(
        COMMUNE_COLUMN, col("node").alias("high"), low
    )
    edges = checkpointed(edges.filter(high != low))
    while True:
        large_star = _with_min_neighbour(edges, "low").select(
            COMMUNE_COLUMN,
            high,
            coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = _with_min_neighbour(large_star, "high").select(
            COMMUNE_COLUMN,
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (col("moved") | (low != lowest)).alias("moved"),
        )
        edges = checkpointed(
            small_star.groupBy(COMMUNE_COLUMN, high, low).agg(
                F.max("moved").alias("moved")
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select(
                COMMUNE_COLUMN, high.alias("node"), low.alias("component")
            )


def _min_source_by_group(df: DataFrame, group_key: list[str]) -> DataFrame:
    return df.groupBy(*group_key).agg(F.min("source").alias("source"))


def nearest_sources(memberships: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each node that can reach one.

    Runs a breadth-first search from all ``is_source`` nodes, breaking ties by lowest source. The
    memberships are written once, and each iteration writes only newly visited nodes as one result
    partition. The graph is undirected, so any visited neighbour is in one of the last two levels.
    """
    spark = memberships.sparkSession
    memberships = materialize(memberships.select(*NODE_KEY, "hub", "is_source"))
    edges = memberships.dropna(subset="hub").drop("is_source")
    result_path = new_scratch_folder(spark)
    new_nodes = _min_source_by_group(
        memberships.filter("is_source").withColumn("source", col("node")), NODE_KEY
    )
    reader = spark.read.schema(new_nodes.schema)

    def propagate_sources(
        origins: DataFrame, join_key: list[str], target_key: list[str]
    ) -> DataFrame:
        candidate_edges = build_key_prefilter(origins.select(*join_key))(edges)
        return _min_source_by_group(
            lookup_skewed(candidate_edges, origins, join_key, "inner"), target_key
        )

    level_paths = []
    while True:
        level_paths.append(f"{result_path}/hops={len(level_paths)}")
        new_nodes.write.parquet(level_paths[-1])
        frontier = reader.parquet(level_paths[-1])
        if frontier.isEmpty():
            return reader.parquet(result_path)
        hubs = checkpointed(propagate_sources(frontier, NODE_KEY, HUB_KEY))
        new_nodes = propagate_sources(hubs, HUB_KEY, NODE_KEY).join(
            reader.parquet(*level_paths[-2:]), NODE_KEY, "anti"
        )
