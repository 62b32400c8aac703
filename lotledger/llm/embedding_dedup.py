"""Near-duplicate embedding detection using one HNSW graph per shard.

Distinct vectors are hash-partitioned into shards of bounded size, so a large cluster of near
duplicates is spread across all of them. Each shard's graph is built once and written to shared
storage. Each task then keeps one shard in memory and loads others one at a time, querying each
graph with the other's vectors. Every vector thus queries every shard without another shuffle.

The beam width grows until two recall checks pass. At build time, a graph must retrieve its own
vectors from probes whose cosine similarity to them equals the threshold. At query time, a fixed
sample of the real queries is checked against brute force. Every link (a pair of similar vectors) is
verified in double precision.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    lpad,
    pmod,
    sequence,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.batches import Batches, run_starts
from lotledger.llm.components import (
    NODE_TYPE,
    LINK_RESULT_SCHEMA,
    LinkAccumulator,
    label_rows,
    node_id_agg,
)
from lotledger.llm.hnsw import Graph, layer_sizes
from lotledger.llm.shared_tables import SharedTable, write_shared_table
from lotledger.session import get_shuffle_partitions, materialize

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_N_PROBES = 256
# From this beam width on, scan the whole shard instead, which is exact and no slower.
_MAX_BEAM_WIDTH = 256
# Searches also traverse vectors this far below the threshold, to allow for float32 rounding error.
_SLACK = 0.01
_PARTNERS_PER_TASK = 16
_GRAPH_SCHEMA = pa.schema(
    {
        "node": NODE_TYPE,
        "copies": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "links": pa.list_(pa.int32()),
        "beam": pa.int64(),
    }
)
_SHARD_SCHEMA = pa.schema(
    [("width", pa.int32()), ("shard", pa.int32()), *_GRAPH_SCHEMA]
)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Search settings. ``threshold`` is the minimum cosine similarity, ``recall`` the target recall.

    Vectors whose id is divisible by ``audit_every`` are sampled for the recall check. A shard holds
    at most about ``shard_rows`` vectors or ``shard_numbers`` vector elements.
    """

    threshold: float = 0.95
    recall: float = 0.97
    audit_every: int = 50
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 8
    min_shards: int = 4
    shard_rows: int = 25_000
    shard_numbers: int = 1 << 22


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sort_in_graph_order(table: pa.Table) -> pa.Table:
    sort_keys = [("tag", "ascending"), ("first_id", "ascending")]
    return table.take(pc.sort_indices(table["node"], sort_keys))


def _widen_beam(beam: int, graph: Graph, meets_recall: Callable[[int], bool]) -> int:
    while beam < min(graph.size, _MAX_BEAM_WIDTH):
        if meets_recall(beam):
            return beam
        beam += (beam + 1) // 2
    return graph.size


def _calibrate_beam_width(
    graph: Graph, vectors: np.ndarray, config: CosineSearchConfig
) -> int:
    rng = np.random.default_rng(0)
    expected_nodes = rng.integers(len(vectors), size=_N_PROBES)
    base = vectors[expected_nodes]
    orthogonal = rng.normal(size=(_N_PROBES, vectors.shape[1]))
    orthogonal -= base * np.sum(orthogonal * base, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    probes = config.threshold * base + math.sqrt(1 - config.threshold**2) * orthogonal

    def meets_recall(beam: int) -> bool:
        matches = graph.within(probes, config.threshold - _SLACK, beam)
        n_found = sum(np.sum(expected_nodes[rows] == nodes) for rows, nodes in matches)
        return n_found >= config.recall * _N_PROBES

    return _widen_beam(config.first_beam, graph, meets_recall)


def _build_shard(table: pa.Table, config: CosineSearchConfig) -> pa.Table:
    """Build a shard's graph, adding ``links`` (bottom layer first) and the initial ``beam``."""
    table = _sort_in_graph_order(table)
    vectors = _unit_vectors(table)
    graph = Graph.build(vectors, config.degree, config.build_beam)
    links = [
        np.concatenate(
            [layer[node] for layer in reversed(graph.layers) if node < len(layer)]
        )
        for node in range(len(table))
    ]
    beams = np.full(len(table), _calibrate_beam_width(graph, vectors, config))
    return pa.table(
        [*table.select(_SHARD_SCHEMA.names[:-2]).columns, links, beams],
        schema=_SHARD_SCHEMA,
    )


class _Shard:
    def __init__(self, table: pa.Table, config: CosineSearchConfig):
        self.rows = _sort_in_graph_order(table)
        self.search = config
        self.vectors = _unit_vectors(self.rows)
        max_degree, layers = 2 * config.degree, []
        for level, size in enumerate(reversed(layer_sizes(len(table), config.degree))):
            adjacency = pc.list_slice(
                self.rows["links"][:size], level * max_degree, (level + 1) * max_degree
            )
            layers.insert(
                0, pc.list_flatten(adjacency).to_numpy().reshape(size, max_degree)
            )
        self.graph = Graph(self.vectors, layers)

    def _verified(self, queries: np.ndarray, beam: int) -> Pairs:
        threshold = self.search.threshold
        for rows, nodes in self.graph.within(queries, threshold - _SLACK, beam):
            is_match = (
                np.einsum("ij,ij->i", queries[rows], self.vectors[nodes]) >= threshold
            )
            yield rows[is_match], nodes[is_match]

    def answer(self, query_shard: "_Shard") -> Pairs:
        """Find matches in this shard for the vectors of ``query_shard``, which may be itself."""
        ids = pc.struct_field(query_shard.rows["node"], "first_id").to_numpy()
        sample = query_shard.vectors[ids % self.search.audit_every == 0]
        blocks = np.array_split(sample, 1 + len(sample) // 128)
        n_expected = sum(
            np.sum(block @ self.vectors.T >= self.search.threshold) for block in blocks
        )

        def meets_recall(beam: int) -> bool:
            n_found = sum(len(rows) for rows, _ in self._verified(sample, beam))
            return n_found >= self.search.recall * n_expected

        beam = _widen_beam(self.rows["beam"][0].as_py(), self.graph, meets_recall)
        return self._verified(query_shard.vectors, beam)


def _link_shards(left: _Shard, right: _Shard) -> pa.RecordBatch:
    """Return link results within one shard or between two, deduplicated across both directions."""
    combined = left.rows if left is right else pa.concat_tables([left.rows, right.rows])
    accumulator = LinkAccumulator(
        combined["node"].combine_chunks(), combined["copies"].to_numpy()
    )
    seen_bitmap = np.zeros(len(left.rows) * len(right.rows) // 8 + 1, np.uint8)

    def add_new_links(left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        pair_ids = np.sort(left_idx * len(right.rows) + right_idx)
        bits = (1 << pair_ids % 8).astype(np.uint8)
        is_new = run_starts(pair_ids) & (seen_bitmap[pair_ids // 8] & bits == 0)
        np.bitwise_or.at(seen_bitmap, pair_ids[is_new] // 8, bits[is_new])
        left_idx, right_idx = np.divmod(pair_ids[is_new], len(right.rows))
        accumulator.add(left_idx, right_idx + len(combined) - len(right.rows))

    for left_idx, right_idx in right.answer(left):
        if left is right:
            left_idx, right_idx = np.sort([left_idx, right_idx], axis=0)[
                :, left_idx != right_idx
            ]
        add_new_links(left_idx, right_idx)
    if left is not right:
        for right_idx, left_idx in left.answer(right):
            add_new_links(left_idx, right_idx)
    return accumulator.outcomes()


def _vector_digest(vector: Column) -> Column:
    """Hash a vector to 128 bits; null if it is empty, zero or has a null or non-finite element."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    hashes = (lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in (0, 1))
    return when(is_finite & exists(vector, lambda x: x != 0), unhex(concat(*hashes)))


def _shard_counts(nodes_df: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Compute ``n_shards`` for each vector dimension (``width``)."""
    required_shards = greatest(
        count("*") / config.shard_rows, F.sum("width") / config.shard_numbers
    )
    n_shards = greatest(ceil(required_shards), lit(config.min_shards)).cast("int")
    return materialize(nodes_df.groupBy("width").agg(n_shards.alias("n_shards")))


def _build_shard_graphs(
    nodes_df: DataFrame, counts_df: DataFrame, config: CosineSearchConfig
) -> SharedTable:
    shard = pmod(xxhash64("node"), "n_shards").cast("int")
    sharded_df = (
        nodes_df.join(counts_df, "width")
        .withColumn("shard", shard)
        .drop("digest", "n_shards")
    )
    # Shards are few and expensive, so partition them round-robin rather than by hash to avoid skew.
    partitioned_df = sharded_df.repartitionById(
        get_shuffle_partitions(nodes_df.sparkSession), "shard"
    )
    graphs_df = partitioned_df.groupBy("width", "shard").applyInArrow(
        lambda table: _build_shard(table, config), from_arrow_schema(_SHARD_SCHEMA)
    )
    return write_shared_table(graphs_df, "width", "shard")


def partners(shard: int, n_shards: int) -> list[int]:
    """Return the shard and the next half of the others, cyclically, so each pair occurs once."""
    n_following = (n_shards - (2 * shard >= n_shards)) // 2
    return [(shard + offset) % n_shards for offset in range(n_following + 1)]


def _search_shard_pairs(
    graphs: SharedTable, counts_df: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Search every pair of shards. Only the task list is shuffled."""

    def load_shard(width: int, shard: int) -> _Shard | None:
        table = graphs.load(_GRAPH_SCHEMA, width=width, shard=shard)
        return _Shard(table, config) if len(table) else None

    def run_task(
        width: int, n_shards: int, shard: int, n_turns: int, turn: int
    ) -> Batches:
        partner_ids = partners(shard, n_shards)[turn::n_turns]
        if partner_ids and (left := load_shard(width, shard)):
            partner_shards = (
                left if partner == shard else load_shard(width, partner)
                for partner in partner_ids
            )
            yield from (
                _link_shards(left, partner) for partner in partner_shards if partner
            )

    def search_partition(batches: Batches) -> Batches:
        return (
            result
            for batch in batches
            for task in batch.to_pylist()
            for result in run_task(**task)
        )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    tasks_per_shard = greatest(
        ceil(col("n_shards") / (2 * _PARTNERS_PER_TASK)), lit(3)
    ).cast("int")
    shards_df = counts_df.withColumn("shard", explode_range("n_shards")).withColumn(
        "n_turns", tasks_per_shard
    )
    task_id = col("turn") * col("n_shards") + col("shard")
    tasks_df = shards_df.withColumn("turn", explode_range("n_turns"))
    partitioned_df = tasks_df.repartitionById(
        get_shuffle_partitions(counts_df.sparkSession), task_id
    )
    return partitioned_df.mapInArrow(
        search_partition, from_arrow_schema(LINK_RESULT_SCHEMA)
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found to be similar, ``component_id`` is the lowest id in the
    row's connected component, and the row with that id is kept.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor
    are vectors of different dimensions. The cosine similarity threshold is inclusive. Duplicate
    rows are linked to each other and are all kept if they have the lowest id. A row with a null id
    can be linked but never supplies the component id, and is kept only if all ids in its component
    are null. Other columns are ignored, and empty input returns no rows.
    """
    vector = col("embedding").cast("array<double>")
    vectors_df = embeddings_df.select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        _vector_digest(vector).alias("digest"),
    )
    nodes_df = materialize(
        vectors_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            node_id_agg("vec_id", "digest"),
            count("*").alias("copies"),
            F.min("vector").alias("vector"),
        )
        .withColumn("width", F.size("vector"))
    )
    counts_df = _shard_counts(nodes_df, config)
    link_results_df = _search_shard_pairs(
        _build_shard_graphs(nodes_df, counts_df, config), counts_df, config
    )
    labelled_df = label_rows(
        vectors_df.drop("vector"), nodes_df, link_results_df, "vec_id"
    ).drop("component")
    return labelled_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
