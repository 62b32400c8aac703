"""Exact Jaccard similarity self-join of documents on word shingles, using set-relation skipping.

1. Compute a digest and a prefix of each text's shingle set. The prefix holds the rarest shingles,
   enough of them that similar sets must share several. Identical sets are deduplicated to one node.
2. Group sets with the same minimum hashes, mostly near duplicates, into families of bounded size.
   A family appears once per posting list, regardless of its member count.
3. Probe the posting lists with block skipping. Long lists are sliced, with one task per slice pair.
4. Re-read texts only for families with enough prefix matches or with multiple members. Their
   overlaps are derived from the overlaps of the family leaders.
5. Group families with the same partners into blocks of bounded size. Each task compares two
   blocks, so one copy of a family is reused for many pairs.

Shingle ordering, families, slices and blocks affect only performance, never which links are found.
Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lotledger.llm.batches import (
    Batches,
    Ragged,
    lengths_to_offsets,
    hash_each,
    batch_by_size,
    in_slices,
    run_starts,
    split_words,
    window_hashes,
)
from lotledger.llm.components import (
    NODE_TYPE,
    LINK_RESULT_SCHEMA,
    LinkAccumulator,
    label_rows,
    node_id_agg,
)
from lotledger.llm.set_relations import Family, block_skip_pairs, intersection_sizes
from lotledger.llm.tables import select_id_and_text
from lotledger.operators.joins import build_key_prefilter
from lotledger.session import (
    run_concurrently,
    get_shuffle_partitions,
    materialize,
    limit_arrow_batch_size,
)

Size = TypeVar("Size", int, Column)

_SKETCH_SLOTS = 1 << 22
_LIST_SAMPLE = 32
_RESULT_BATCH_SIZE = 1000
_PACKED_FAMILY_TYPE = pa.struct(
    {
        "nodes": pa.list_(NODE_TYPE),
        **dict.fromkeys(
            ("copies", "leader", "changes", "bounds"), pa.list_(pa.int64())
        ),
    }
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking sets of ``width``-word shingles with Jaccard similarity >= ``percent``.

    The other fields size the units of work and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    family_members: int = 256
    family_bytes: int = 4 << 20
    slice_entries: int = 1024
    block_families: int = 16
    block_bytes: int = 16 << 20

    def least_overlap(self, size: Size) -> Size:
        """Return the minimum number of shingles a set of this size must share to be linked."""
        return _floor_divide(size * self.percent + 99, 100)


def _floor_divide(dividend: Size, divisor: int) -> Size:
    return (
        floor(dividend / divisor)
        if isinstance(dividend, Column)
        else dividend // divisor
    )


def _min_prefix_overlap(size: Size) -> Size:
    """Return the number of shingles that the prefixes of similar sets are sized to share.

    Unrelated texts often share one by chance, and several through a quoted passage.
    """
    return 4 + _floor_divide(size, 32)


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same id but different texts."""
    return xxhash64("text").alias("row_key")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words, vocabulary = split_words(texts, lower=True)
    word_hashes = hash_each(vocabulary)[words.values]
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, length in zip(words.bounds.tolist(), words.lengths.tolist()):
        shingles = shingle_hashes[start : start + max(length - width + 1, 0)]
        if 0 < length < width:
            shingles = window_hashes(word_hashes[start : start + length], length)
        sorted_shingles = np.sort(shingles.view(np.int64))
        sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return sets


def _build_frequency_sketch(texts: DataFrame, config: JaccardJoinConfig) -> np.ndarray:
    """Build a fixed-size, log-scale sketch of how often shingles repeat within a batch of texts."""

    def count_repeats(batches: Batches) -> Batches:
        counts = np.zeros(_SKETCH_SLOTS, np.int32)
        for batch in in_slices(batches):
            shingles = np.sort(
                np.concatenate(shingle_sets(batch["text"], config.width))
            )
            np.add.at(
                counts, shingles[~run_starts(shingles)] & _SKETCH_SLOTS - 1, np.int32(1)
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots.astype(np.int32), "n": counts[slots]})

    log_count = ceil(log2(F.sum("n"))).cast("tinyint").alias("level")
    partial_counts = texts.select("text").mapInArrow(count_repeats, "slot int, n int")
    log_counts = (
        partial_counts.groupBy("slot").agg(log_count).filter("level > 0").toArrow()
    )
    sketch = np.zeros(_SKETCH_SLOTS, np.int8)
    sketch[log_counts["slot"].to_numpy()] = log_counts["level"].to_numpy()
    return sketch


def _profile_texts(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    sketch = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts, config)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            sketch.value[shingles & _SKETCH_SLOTS - 1], kind="stable"
        )
        length = (
            len(shingles)
            - config.least_overlap(len(shingles))
            + _min_prefix_overlap(len(shingles))
        )
        return shingles[rarest_first[:length]]

    def profile_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            sets = shingle_sets(batch["text"], config.width)
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_bytes": Ragged.of_bytes(batch["text"]).lengths,
                    "n_shingles": [len(hashes) for hashes in sets],
                    "digest": pa.array(digests, pa.binary()),
                    "kin": [hashes[:2].sum() for hashes in sets],
                    "prefix": pa.array(map(select_prefix, sets), pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id bigint, row_key bigint, n_bytes bigint, n_shingles bigint, digest binary, "
        "kin bigint, prefix array<bigint>",
    )


def _deduplicate_sets(profiles: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each distinct shingle set with its node, a representative row and its family.

    ``has_kin`` indicates whether the family can have other members.
    """
    sets = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "kin")
        .agg(
            node_id_agg("doc_id", "digest"),
            count("*").alias("copies"),
            F.min(struct("n_bytes", "doc_id", "row_key")).alias("example"),
        )
    )
    n_bytes = F.sum("example.n_bytes")
    load = greatest(count("*") / config.family_members, n_bytes / config.family_bytes)
    family_counts = sets.groupBy("kin").agg(
        when(count("*") > 1, ceil(load)).alias("n_families")
    )
    family_id = xxhash64("kin", pmod("node.tag", "n_families"))
    assigned_sets = sets.join(
        materialize(family_counts.dropna()), "kin", "left"
    ).select(
        "digest",
        "node",
        "copies",
        "example.*",
        family_id.alias("family"),
        col("n_families").isNotNull().alias("has_kin"),
    )
    return materialize(assigned_sets)


def _build_posting_lists(
    profiles: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Build one posting per prefix token and family, replicated per ``other`` slice of its list."""
    prefixes = profiles.select("digest", "n_shingles", "prefix").dropDuplicates(
        ["digest"]
    )
    members = prefixes.join(sets.select("digest", "family", "has_kin"), "digest")
    size = col("n_shingles")
    max_overlap = size - greatest(
        col("position") - (_min_prefix_overlap(size) - 1), lit(0)
    )
    max_match_size = floor(max_overlap * (100 + config.percent) / config.percent) - size

    def explode_postings(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "family", size, posexplode("prefix").alias("position", "token")
        )
        return exploded.select(
            "family", "token", size.alias("size"), max_match_size.alias("reach")
        )

    postings = (
        explode_postings(members.filter("has_kin").repartition("family"))
        .groupBy("family", "token")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .union(explode_postings(members.filter("NOT has_kin")))
    )
    # A sample of the families is enough to detect long posting lists.
    n_slices = floor(count_distinct("family") * _LIST_SAMPLE / config.slice_entries)
    sampled = sets.filter(pmod("family", lit(_LIST_SAMPLE)) == 0).select(
        "digest", "family"
    )
    long_lists = (
        build_key_prefilter(sampled.select("digest"))(profiles)
        .join(sampled, "digest")
        .select("family", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(n_slices.cast("int").alias("n_slices"))
        .filter("n_slices > 1")
    )
    sliced = postings.join(materialize(long_lists), "token", "left").fillna(
        {"n_slices": 1}
    )
    sliced = sliced.select(
        "*",
        pmod(F.hash("family"), "n_slices").alias("slice"),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("other"),
    )
    list_id = xxhash64("token", least("slice", "other"), greatest("slice", "other"))
    return sliced.select(
        list_id.alias("list"), "size", "reach", "family", "slice", "other"
    )


def _rebatch_by_posting_list(batches: Batches) -> Batches:
    """Rebatch sorted input so that no posting list is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        list_ids = batch["list"].to_numpy()
        last_list_start = np.searchsorted(list_ids, list_ids[-1])
        yield batch[:last_list_start]
        pending = [batch[last_list_start:]]
    yield from pending


def _probe_posting_lists(batches: Batches) -> Batches:
    for batch in _rebatch_by_posting_list(batches):
        list_ids, sizes, max_sizes, families, slices, other_slices = map(
            np.asarray, batch.columns
        )
        for smaller, larger in block_skip_pairs(list_ids, sizes, max_sizes):
            mask = slices[larger] == other_slices[smaller]
            left, right = np.sort(
                [families[smaller[mask]], families[larger[mask]]], axis=0
            )
            yield pa.record_batch(
                {"left": left, "right": right, "size": sizes[smaller[mask]]}
            )


def _find_candidate_pairs(postings: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the family pairs, with ``left`` < ``right``, that may contain a link."""
    sorted_postings = postings.repartition("list").sortWithinPartitions(
        "list", "size", desc("reach")
    )
    min_matches = least(
        config.least_overlap(F.min("size")), _min_prefix_overlap(F.min("size"))
    )
    return (
        sorted_postings.mapInArrow(
            _probe_posting_lists, "left bigint, right bigint, size bigint"
        )
        .groupBy("left", "right")
        .agg((count("*") >= min_matches).alias("often_enough"))
        .filter("often_enough AND left != right")
        .select("left", "right")
    )


def _explode_pair_families(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("family", explode(array("left", "right")))


def _pack_families(
    texts: DataFrame, members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return one row per ``family``, with its shingle sets ``packed`` as a leader plus deltas."""

    def encode_family(member_list: pa.ListScalar) -> tuple:
        nodes, copies, member_texts = member_list.values.flatten()
        leader, changes, _ = Family.of(shingle_sets(member_texts, config.width))
        return (
            nodes.to_pylist(),
            copies.to_numpy(),
            leader,
            changes.values,
            changes.bounds,
        )

    @arrow_udf(from_arrow_type(_PACKED_FAMILY_TYPE))
    def pack(families: pa.Array) -> pa.Array:
        return pa.array(map(encode_family, families), _PACKED_FAMILY_TYPE)

    prefiltered = build_key_prefilter(members.select("doc_id", "row_key"))(texts)
    join_condition = [
        prefiltered[name].eqNullSafe(members[name]) for name in ("doc_id", "row_key")
    ]
    return (
        prefiltered.join(members, join_condition)
        .groupBy("family")
        .agg(collect_set(struct("node", "copies", "text")).alias("members"))
        .select("family", pack("members").alias("packed"))
    )


def _assign_blocks(
    pairs: DataFrame, members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Assign each paired ``family`` to a ``block``, identified by ``anchor`` and ``place``.

    The anchor is the lowest id among the family's pairs. Families that share an anchor, such as a
    group of near duplicates, are spread over as many blocks as their count and size require. Since
    n blocks produce about n * n / 2 tiles, a group with a large share of all pairs also gets enough
    blocks to occupy the same share of the tasks.
    """
    combined = _explode_pair_families(pairs).unionByName(
        members, allowMissingColumns=True
    )
    family_stats = combined.groupBy("family").agg(
        F.min("left"), count("left"), F.sum("n_bytes")
    )
    anchors = materialize(
        family_stats.toDF("family", "anchor", "n_partners", "n_bytes").dropna()
    )
    load = greatest(
        count("*") / config.block_families, F.sum("n_bytes") / config.block_bytes
    )
    tasks_per_pair = get_shuffle_partitions(pairs.sparkSession) / max(pairs.count(), 1)
    min_blocks = least(floor(sqrt(F.sum("n_partners") * tasks_per_pair)), count("*"))
    block_counts = anchors.groupBy("anchor").agg(
        greatest(ceil(load), min_blocks).alias("n_blocks")
    )
    joined = anchors.join(
        materialize(block_counts.filter("n_blocks > 1")), "anchor", "left"
    )
    block = struct("anchor", zeroifnull(pmod("family", "n_blocks")).alias("place"))
    return materialize(joined.select("family", block.alias("block")))


def _build_tiles(
    pairs: DataFrame, members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return one row per ``tile`` (block pair) and ``family``, with its higher-id ``partners``.

    A group's tiles are few and expensive, so they are assigned to tasks round-robin, not by hash.
    """
    blocks = _assign_blocks(pairs, members, config)
    for side in ("left", "right"):
        pairs = pairs.join(blocks.toDF(side, f"{side}_block"), side)
    block_pair = sort_array(array("left_block", "right_block"))
    low = array_min(block_pair["place"])
    high = array_max(block_pair["place"])
    tile_index = (
        F.hash(block_pair["anchor"]) + _floor_divide(high * (high + 1), 2) + low
    )
    task_id = pmod(tile_index, lit(get_shuffle_partitions(pairs.sparkSession))).cast(
        "int"
    )
    return (
        _explode_pair_families(
            pairs.withColumns({"task": task_id, "tile": xxhash64(block_pair)})
        )
        .groupBy("task", "tile", "family")
        .agg(collect_list(nullif("right", "family")).alias("partners"))
    )


def _unpack_family(packed: pa.StructScalar) -> Family:
    leader, changes, bounds = (
        packed[n].values.to_numpy() for n in ("leader", "changes", "bounds")
    )
    return Family.from_changes(leader, Ragged(changes, bounds))


def _compare_tile(tile: list[pa.StructScalar], percent: int) -> pa.RecordBatch:
    """Compare each family in a tile with its partners and return the link results."""
    packed = [row["packed"] for row in tile]
    nodes, copies = (
        [family[name].values for family in packed] for name in ("nodes", "copies")
    )
    accumulator = LinkAccumulator(
        pa.concat_arrays(nodes), pa.concat_arrays(copies).to_numpy()
    )
    unpacked = list(
        zip(map(_unpack_family, packed), lengths_to_offsets(list(map(len, nodes))))
    )
    by_family = dict(zip((row["family"].as_py() for row in tile), unpacked))
    for row, (left, left_offset) in zip(tile, unpacked):
        for right, right_offset in map(by_family.get, row["partners"].as_py()):
            overlap = intersection_sizes(left, right)
            is_linked = 100 * overlap >= percent * (
                left.sizes()[:, None] + right.sizes() - overlap
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_linked, 1) if left is right else is_linked
            )
            accumulator.add(left_idx + left_offset, right_idx + right_offset)
    return accumulator.outcomes()


def _compute_link_results(
    packed: DataFrame, tiles: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Compute links between the families of each tile and, without a shuffle, within families."""

    def compare_tiles(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_struct_array())
        tile_groups = (
            list(tile) for _, tile in groupby(rows, lambda row: row["tile"].as_py())
        )
        results = filter(
            len, (_compare_tile(tile, config.percent) for tile in tile_groups)
        )
        return map(pa.concat_batches, batch_by_size(results, len, _RESULT_BATCH_SIZE))

    self_pair_columns = {"tile": col("family"), "partners": array("family")}
    intra_family = packed.filter("size(packed.copies) > 1").withColumns(
        self_pair_columns
    )
    replicated = tiles.join(packed.hint("merge"), "family")
    inter_family = replicated.repartitionById(
        get_shuffle_partitions(tiles.sparkSession), "task"
    )
    schema = from_arrow_schema(LINK_RESULT_SCHEMA)
    inter_family_links = inter_family.sortWithinPartitions("tile").mapInArrow(
        compare_tiles, schema
    )
    return intra_family.mapInArrow(compare_tiles, schema).union(inter_family_links)


def find_near_duplicate_groups(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles``, ``n_links`` and ``component_id``.

    Words are split on ASCII whitespace, with A to Z lowercased. ``n_links`` counts the other rows
    whose similarity to this one is at or above the threshold. ``component_id`` is the lowest id in
    the row's connected component, and ``component`` is the group key of a linked row.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated,
    and invalid UTF-8 bytes are treated as U+FFFD. Duplicate rows are linked to each other. Rows
    with a null id are compared but never supply a component id. Other columns are ignored, and
    empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, text_key())
    profiles = materialize(_profile_texts(texts, config))
    sets = _deduplicate_sets(profiles, config)
    pairs = materialize(
        _find_candidate_pairs(_build_posting_lists(profiles, sets, config), config)
    )
    candidates = (
        _explode_pair_families(pairs)
        .select("family")
        .union(sets.filter("has_kin").select("family"))
    )
    members = materialize(
        sets.join(candidates.distinct(), "family", "semi").drop("digest", "has_kin")
    )
    packed, tiles = run_concurrently(
        documents.sparkSession,
        lambda: materialize(_pack_families(texts, members, config)),
        lambda: _build_tiles(pairs, members, config),
    )
    link_results = _compute_link_results(packed, tiles, config)
    rows = profiles.select("doc_id", "row_key", "n_shingles", "digest")
    return label_rows(rows, sets, link_results, "doc_id")
