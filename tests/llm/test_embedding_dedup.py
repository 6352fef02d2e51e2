"""Test LSH-based embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import HashTables, find_near_duplicate_vectors
from tests import brute_force
from tests.llm.corpus import EMBEDDINGS, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, count, seed):
    base, other = (
        l2_normalize(v) for v in np.random.default_rng(seed).normal(size=(2, count, 64))
    )
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def assert_finds_all_near_duplicates(spark, vectors, **settings):
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    )
    component_ids = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    assert_rows(
        find_near_duplicate_vectors(df, slice_rows=64, **settings),
        [
            (n, int(adjacency[n].sum()) - 1, root, n == root)
            for n, root in component_ids.items()
        ],
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("sample_rows", [0, 2048], ids=["tiles", "cliques"])
def test_counts_each_edge_once_with_skewed_buckets_and_duplicates(spark, sample_rows):
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(43, 32)), [300, 40, 2, *[1] * 40], axis=0)
    noisy = (centres + rng.normal(0, 0.05, centres.shape)) * rng.uniform(1, 9, (382, 1))
    vectors = rng.permutation(np.vstack([noisy, noisy[[0] * 100 + [-1] * 3]])).astype(
        np.float32
    )
    assert_finds_all_near_duplicates(spark, vectors, sample_rows=sample_rows)


def test_preserves_edges_between_cliques_and_to_non_members(spark):
    rng = np.random.default_rng(9)
    centres = np.repeat(np.vstack(make_pairs_with_cosine(0.88, 1, seed=3)), 250, axis=0)
    noise = rng.normal(size=centres.shape) * rng.uniform(0.005, 0.05, (500, 1))
    assert_finds_all_near_duplicates(
        spark, (centres + noise).astype(np.float32), recall=1 - 1e-8
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 500, seed=5),
            *make_pairs_with_cosine(0.8999, 500, seed=6),
        ]
    )
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    edge_counts = np.array(sorted(collect_rows(find_near_duplicate_vectors(df))))[:, 1]
    assert (
        edge_counts[:1000].mean() >= 0.97
        and edge_counts.max() == 1
        and not edge_counts[1000:].any()
    )


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**9])
def test_maintains_recall_and_bounded_bucket_size_at_scale(rows):
    tables = HashTables.draw(rows, 64, threshold=0.9, recall=0.99, seed=0)

    def find_collisions(a, b):
        return np.array(
            [tables.buckets(a, n) == tables.buckets(b, n) for n in range(len(tables))]
        )

    assert (
        find_collisions(*make_pairs_with_cosine(0.9, 2000, seed=7)).any(axis=0).mean()
        >= 0.97
    )
    assert (
        find_collisions(*make_pairs_with_cosine(0.0, 2000, seed=8)).mean() * rows
        <= 5000
    )


def test_handles_invalid_vectors_and_transitive_matches(spark):
    def make_unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan],
        [math.inf],
    ]
    chain = [
        (12, [1e-30]),
        (11, make_unit_vector(15)),
        (10, make_unit_vector(30)),
        (10, make_unit_vector(30)),
        (None, make_unit_vector(45)),
    ]
    df = with_conflicting_columns(
        make_df(spark, [*enumerate(invalid), *chain], EMBEDDINGS)
    )
    expected_cluster = [(12, 1, 10, False), (11, 3, 10, False), (None, 2, 10, False)]
    expected_cluster += [(10, 3, 10, True)] * 2
    assert_rows(
        find_near_duplicate_vectors(df),
        [*((n, 0, n, True) for n in range(8)), *expected_cluster],
    )
