"""Cluster near-duplicates into connected components without materializing every pairwise link.

Identical rows share one *node*: a struct of their minimum id and a hash, so nodes sort by id.
Each task compares two bounded blocks of nodes and emits one result row per linked node, with the
number of rows it links to and its ``hub``, the smallest node reachable within that task. This is a
spanning forest with link counts, so a clique of n nodes produces only n output rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    xxhash64,
)

from lotledger.session import materialize

NODE_TYPE = pa.struct({"first_id": pa.int64(), "tag": pa.int64()})
LINK_RESULT_SCHEMA = pa.schema(
    {"node": NODE_TYPE, "hub": NODE_TYPE, "n_links": pa.int64()}
)
_NO_ID = 2**63 - 1


def node_id_agg(id_col: str, digest_col: str) -> Column:
    """Build the aggregate expression for the node id of rows grouped by ``digest_col``."""
    first_id = coalesce(F.min(id_col), lit(_NO_ID))
    return struct(first_id.alias("first_id"), xxhash64(digest_col).alias("tag")).alias(
        "node"
    )


class LinkAccumulator:
    """Union-find and link counts over one task's nodes, each representing ``copies`` rows."""

    def __init__(self, nodes: pa.StructArray, copies: np.ndarray):
        self.nodes, self.copies = nodes, copies
        self.by_rank = np.lexsort(
            [field.to_numpy() for field in reversed(nodes.flatten())]
        )
        self.rank = np.argsort(self.by_rank)
        self.root = np.arange(len(nodes))
        self.n_links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between the nodes at the given indices. Each link must be added only once."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        endpoints = self.rank[np.stack([left, right])]
        while True:
            endpoints = self.root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            if not endpoints.size:
                return
            np.minimum.at(self.root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def outcomes(self) -> pa.RecordBatch:
        """Return one row per linked node, with its hub and link count."""
        linked_indices = np.flatnonzero(self.n_links)
        hub_indices = self.by_rank[self.root[self.rank[linked_indices]]]
        columns = [
            self.nodes.take(linked_indices),
            self.nodes.take(hub_indices),
            self.n_links[linked_indices],
        ]
        return pa.record_batch(columns, schema=LINK_RESULT_SCHEMA)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges with ``hub <= node``.

    The smallest node itself has no output row. Edges are rewritten by alternating large-star and
    small-star steps (Kiveris et al., 2014), so even a long chain converges in a logarithmic number
    of iterations. Each iteration is materialized so that the edges of a high-degree hub can be
    split across tasks.
    """
    while True:
        edges_df = materialize(
            edges_df.select("node", "hub").filter("node != hub").distinct()
        )
        endpoints_df = edges_df.unionByName(
            edges_df.select(col("hub").alias("node")), allowMissingColumns=True
        )
        unconverged_df = materialize(
            endpoints_df.groupBy("node")
            .agg(F.min("hub").alias("lowest"), count("*").alias("degree"))
            .filter("lowest IS NOT NULL AND degree > 1")
            .select(col("node").alias("hub"), "lowest")
        )
        if unconverged_df.isEmpty():
            return edges_df
        large_star_df = edges_df.join(unconverged_df, "hub", "left").select(
            "node", coalesce("lowest", "hub").alias("hub")
        )
        min_hubs_df = large_star_df.groupBy("node").agg(F.min("hub").alias("lowest"))
        edges_df = large_star_df.join(min_hubs_df, "node").select(
            explode(array("node", "hub")).alias("node"), col("lowest").alias("hub")
        )


def label_rows(
    df: DataFrame, nodes: DataFrame, link_results_df: DataFrame, id_col: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the minimum id in each row's connected component.

    ``nodes`` holds the ``node`` and ``copies`` of each ``digest``. Rows with the same digest are
    linked to each other, and rows with a null digest have no links. Linked rows also get
    ``component``, the smallest reachable node, which distinguishes components even when all of
    their row ids are null.
    """
    link_results_df = materialize(link_results_df)
    node_records_df = (
        nodes.select("node", "digest", (col("copies") - 1).alias("n_links"))
        .unionByName(
            link_results_df.select("node", "n_links"), allowMissingColumns=True
        )
        .unionByName(connected_components(link_results_df), allowMissingColumns=True)
    )
    node_summary_df = node_records_df.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.sum("n_links").alias("n_links"),
        F.min(coalesce("hub", "node")).alias("component"),
    )
    labelled_df = df.join(
        materialize(node_summary_df.filter("n_links > 0").drop("node")),
        "digest",
        "left",
    )
    return labelled_df.drop("digest").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce(nullif("component.first_id", lit(_NO_ID)), id_col),
        }
    )
