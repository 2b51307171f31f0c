"""Tests that embedding clusters match brute force and that cosine estimates meet their error bound."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.embeddings import cluster_embeddings, estimate_cosines, quantize
from tests.llm.corpus import get_component_min_ids, table, with_conflicting_columns


def create_embeddings_df(spark, rows):
    rows = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return with_conflicting_columns(rows)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    a = normalize_rows(rng.normal(size=(2000, 50)))
    noise = rng.normal(size=(2000, 50))
    b = 0.95 * a + math.sqrt(1 - 0.95**2) * normalize_rows(
        noise - (noise * a).sum(1, keepdims=True) * a
    )
    seeds = rng.integers(0, 2**63, 2000).astype(np.uint64)
    estimates, error_bound = estimate_cosines(
        *[pa.table(quantize(x, seeds)) for x in (a, b)], at=0.95
    )
    errors = np.diag(estimates) - 0.95
    assert abs(errors.mean()) < 0.003
    assert 0.7 < (errors / error_bound.ravel()).std() < 1


@pytest.mark.parametrize("chunk_size", [1024, 40])
def test_clusters_match_brute_force(spark, chunk_size):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 48))
    small_clusters = centroids[rng.integers(1, 150, 450)] + 0.23 * rng.normal(
        size=(450, 48)
    )
    large_cluster = centroids[0] + 0.2 * rng.normal(size=(200, 48))
    vectors = np.vstack(
        [small_clusters, large_cluster, small_clusters[:30], small_clusters[:10] * 4]
    ).astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = get_component_min_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]
    result_df = cluster_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors))), chunk_size=chunk_size
    )
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (21, [1e-30, 2e-30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (24, [3.0]), (25, [5.0])]
    result_df = cluster_embeddings(
        create_embeddings_df(spark, [*enumerate(invalid_vectors), *rows])
    )
    assert result_df.orderBy("vec_id").collect() == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]


def test_handles_empty_input(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []
