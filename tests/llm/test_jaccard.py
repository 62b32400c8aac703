"""Test that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotledger.llm.components import connected_components
from lotledger.llm.jaccard import (
    JaccardJoinConfig,
    _build_tiles,
    find_near_duplicate_groups,
)
from lotledger.llm.jobs import jaccard_groups
from lotledger.llm.set_relations import Family, block_skip_pairs, intersection_sizes
from lotledger.session import SHUFFLE_PARTITIONS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    brute_force_components,
    generate_text,
    create_test_df,
    words,
)
from tests.support import settings as session_settings

COLUMNS = ("doc_id", "n_links", "component_id", "n_shingles")
SETS = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)


def brute_force_dedup(rows, width, threshold_pct):
    def extract_shingles(text):
        tokens = words(text, lower=True)
        starts = range(max(len(tokens) - width, 0) + bool(tokens))
        return {tuple(tokens[start : start + width]) for start in starts}

    def is_linked(i, j):
        overlap = len(sets[i] & sets[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    sets = [extract_shingles(row[1]) for row in rows]
    groups = brute_force_components([row[0] for row in rows], is_linked)
    return Counter((*group, len(shingles)) for group, shingles in zip(groups, sets))


def generate_near_duplicates(n_rows):
    """Generate texts by applying small edits to earlier ones, so many pairs are near a threshold."""
    rng = random.Random(5)
    texts = [
        generate_text(n, size).split() for n, size in enumerate((3, 8, 20, 40, 70, 120))
    ]
    while len(texts) < n_rows:
        text = list(rng.choice(texts))
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text[pos : pos + rng.randint(0, 1)] = generate_text(
            rng.random(), rng.randint(0, 2)
        ).split()
        texts.append(text)
    return list(zip(rng.sample(range(n_rows), n_rows), map(" ".join, texts)))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(-2, 12)), min_size=1
    )
)
def test_block_skipping_yields_exactly_the_pairs_within_size_bounds(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    list_ids, sizes, max_sizes = np.array(entries).T
    actual = [
        pair
        for batch in block_skip_pairs(list_ids, sizes, max_sizes)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(entries)), 2)
        if list_ids[a] == list_ids[b]
        and sizes[a] <= max_sizes[b]
        and sizes[b] <= max_sizes[a]
    ]


@settings(deadline=None)
@given(SETS, SETS)
def test_intersection_sizes_are_exact(left_sets, right_sets):
    left, right = (
        Family.of([np.array(sorted(s)) for s in sets])
        for sets in (left_sets, right_sets)
    )
    assert left.sizes().tolist() == list(map(len, left_sets))
    assert intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
    self_overlaps = [[len(a & b) for b in left_sets] for a in left_sets]
    assert np.array_equal(
        np.triu(intersection_sizes(left, left), 1), np.triu(self_overlaps, 1)
    )


def test_job_matches_brute_force(spark, sample, sample_documents):
    rows = [(document["doc_id"], document["text"]) for document in sample_documents]
    assert collect_row_counts(
        jaccard_groups(spark, sample.folder), *COLUMNS
    ) == brute_force_dedup(rows, 4, 85)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 85, family_members=2, slice_entries=16),
        JaccardJoinConfig(1, 50),
    ],
    ids=["usual", "small families and sliced lists", "single words"],
)
def test_near_duplicates_and_edge_case_rows_match_brute_force(spark, join):
    long_text = generate_text(9, 30_000)
    boundary_rows = [
        (7000 + size, " ".join(f"w{i}" for i in range(size))) for size in (20, 23, 24)
    ]
    rows = [
        *generate_near_duplicates(400),
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (8000, long_text),
        (8001, f"{long_text.upper()} more"),
    ]
    rows += [(None, rows[40][1]), (None, "a row without an id")]
    result_df = find_near_duplicate_groups(
        create_test_df(spark, rows, partitions=3), join
    )
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_dedup(
        rows, join.width, join.percent
    )


def test_large_near_duplicate_group_is_compared_in_tiles(spark):
    rows = [
        (n, f"{generate_text(0, 60)} {generate_text(n, n % 12)}") for n in range(150)
    ]
    config = JaccardJoinConfig(family_members=4, block_families=3)
    result_df = find_near_duplicate_groups(create_test_df(spark, rows), config)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_dedup(
        rows, config.width, config.percent
    )


def test_fully_connected_group_assigns_one_tile_to_most_tasks(spark):
    all_pairs = list(combinations(range(40), 2))
    pairs_df = spark.createDataFrame(all_pairs, "left bigint, right bigint")
    members_df = spark.range(40).select(
        col("id").alias("family"), lit(100).alias("n_bytes")
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS: 60}):
        rows = _build_tiles(pairs_df, members_df, JaccardJoinConfig()).collect()
    assert (
        sorted((row.family, other) for row in rows for other in row.partners)
        == all_pairs
    )
    assert len({row.task for row in rows}) == len({row.tile for row in rows}) >= 50


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_test_df(spark, [])).count() == 0


def test_connected_components_maps_long_chains_to_minimum_node(spark):
    edges_df = spark.range(2, 130).select(
        col("id").alias("node"), (col("id") - 2).alias("hub")
    )
    actual = collect_row_counts(connected_components(edges_df), "node", "hub")
    assert actual == Counter((node, node % 2) for node in range(2, 130))
