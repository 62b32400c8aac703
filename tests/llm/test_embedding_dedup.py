"""Test that HNSW search has high recall and no false positives compared with brute force."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

from lotledger.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
    partners,
)
from lotledger.llm.hnsw import Graph
from lotledger.llm.jobs import embedding_groups
from tests.llm.corpus import collect_row_counts, brute_force_components, create_test_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
COLUMNS = ("vec_id", "n_links", "component_id")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(ids, vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ).tolist()
    return brute_force_components(ids, lambda i, j: adjacency[i][j])


def test_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(2000, 48)))
    graph = Graph.build(vectors, degree=8, beam=32)
    queries = normalize_vectors(vectors + rng.normal(0, 0.03, vectors.shape))[::4]
    assert [len(layer) for layer in graph.layers] == [4, 32, 250, 2000]
    narrow_hits, wide_hits, all_hits = (
        sum(len(rows) for rows, _ in graph.within(queries, 0.9, beam))
        for beam in (1, 48, 2000)
    )
    assert (
        narrow_hits < 0.9 * all_hits
        and wide_hits > 0.97 * all_hits
        and all_hits == len(queries)
    )


def test_job_matches_brute_force(spark, sample):
    rows = sample.query(f"FROM '{sample.folder}/embeddings.parquet'")
    vectors = np.array([row["embedding"] for row in rows])
    expected = brute_force_dedup([row["vec_id"] for row in rows], vectors)
    actual = collect_row_counts(
        embedding_groups(spark, sample.folder), *COLUMNS, "kept"
    )
    assert actual == Counter((*row, row[0] == row[2]) for row in expected)


def test_recall_checks_widen_beam_until_near_threshold_links_are_found(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1000, 64)))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.04, originals.shape)])
    df = create_test_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, CosineSearchConfig(degree=4, first_beam=1)
    ).orderBy("vec_id")
    n_links = result_df.toArrow()["n_links"].to_numpy()
    expected = np.array([row[1] for row in brute_force_dedup(range(2000), vectors)])
    assert 500 < expected.sum() < 1800
    assert np.all(n_links <= expected) and n_links.sum() >= 0.97 * expected.sum()


def test_handles_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[1000:] = vectors[1000] + rng.normal(0, 0.05, (500, 32))
    df = create_test_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    actual = (
        find_near_duplicate_vectors(df, CosineSearchConfig(shard_rows=300))
        .orderBy("vec_id")
        .toArrow()
    )
    assert actual["component_id"].to_pylist() == [*range(1000), *[1000] * 500]
    assert 0.99 * 500 * 499 <= actual["n_links"].to_numpy().sum() <= 500 * 499


def test_handles_edge_case_vectors(spark):
    cases = [
        ((1, None), (0, 1)),
        ((2, []), (0, 2)),
        *[((3, [0.0, -0.0]), (0, 3))] * 2,
        ((4, [1.0, None]), (0, 4)),
        ((5, [1.0, math.nan]), (0, 5)),
        ((6, [math.inf, 1.0]), (0, 6)),
        *[((8, [1.0, 0.0]), (4, 7))] * 2,
        ((7, [1e300, 1e298]), (4, 7)),
        ((9, [1e-300, 0.0]), (4, 7)),
        ((None, [2.0, 0.0]), (4, 7)),
        ((10, [1.0, 0.0, 0.0]), (0, 10)),
        ((11, [-1.0, 0.0]), (0, 11)),
        ((None, [3.0]), (0, None)),
    ]
    result_df = find_near_duplicate_vectors(
        create_test_df(spark, [row for row, _ in cases], VECTOR_SCHEMA)
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        (row[0], *expected) for row, expected in cases
    )
    assert collect_row_counts(result_df.filter("NOT kept"), "vec_id") == {
        (8,): 2,
        (9,): 1,
        (None,): 1,
    }


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 20, so its cosine similarity to the first is 19 / 20.
    rows = [
        *[(1, [1, 0, 0, 0, 0])] * 2,
        (2, [19, 6, 1, 1, 1]),
        (3, [19, -6, -1, -1, -1.000001]),
    ]
    result_df = find_near_duplicate_vectors(create_test_df(spark, rows, VECTOR_SCHEMA))
    assert collect_row_counts(result_df, *COLUMNS) == {
        (1, 2, 1): 2,
        (2, 2, 1): 1,
        (3, 0, 3): 1,
    }
    assert collect_row_counts(result_df.filter("kept"), "vec_id") == {(1,): 2, (3,): 1}


def test_each_shard_pair_is_compared_once():
    for n in range(1, 12):
        pairs = [
            tuple(sorted([shard, other]))
            for shard in range(n)
            for other in partners(shard, n)
        ]
        assert sorted(pairs) == list(combinations_with_replacement(range(n), 2))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_test_df(spark, [], VECTOR_SCHEMA)).count()
        == 0
    )
