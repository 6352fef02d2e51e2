"""Tests for top-k search, checked against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import top_k
from orderloom.llm.queries import nearest_vectors
from orderloom.registry import expected_sql
from tests.llm.corpus import EMBEDDINGS, run_sql, with_conflicting_columns
from tests.support import assert_rows, data_folder, make_df, collect_rows


def brute_force_top_k(rows, query_stride, k):
    vectors = [
        (n, [math.floor(64 * float(np.float32(x))) for x in vector])
        for n, vector in rows
    ]
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        )


def run_top_k_search(spark, rows, query_stride, k, **options):
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS))
    index = top_k.build_index(top_k.quantize(embeddings, 64), sample_rows=500)
    return top_k.search(
        index, index.entries.filter(f"vec_id % {query_stride} = 0"), k, **options
    )


def test_search_is_exact_with_varying_cluster_norms_and_heavily_duplicated_vector(
    spark,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 6)) * rng.uniform(0.1, 3, (12, 1))
    vectors = centroids[rng.integers(12, size=3000)] + rng.normal(0, 0.2, (3000, 6))
    vectors[rng.random(3000) < 1 / 3] = 2 * centroids[0]
    rows = [*enumerate(vectors.tolist())]
    assert_rows(
        run_top_k_search(spark, rows, 20, 7, tile_rows=64),
        brute_force_top_k(rows, 20, 7),
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [0.5]),
    ]
    valid_rows += [
        (3, [0.5]),
        (-4, [3e7, 1 / 64]),
        (5, [3e7, 3 / 64]),
        (6, [-1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (8, None),
        (10, [None, 1.0]),
        (12, [math.nan]),
        (14, [-math.inf]),
        (16, [1e30]),
    ]
    result = run_top_k_search(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], 2, 20
    )
    assert_rows(result, brute_force_top_k(valid_rows, 2, 20))


def test_score_upper_bounds_hold_and_prune_most_annuli(monkeypatch):
    rng = np.random.default_rng(3)
    vectors, queries = (
        np.rint(rng.normal(0, 100, (n, 2))).astype(int) for n in (5000, 40)
    )
    distances = np.linalg.norm(vectors, axis=1)
    scores = queries @ vectors.T
    per_vector_annuli = top_k.Annuli(np.zeros((1, 2)), distances, distances, distances)
    assert (per_vector_annuli.ceilings(queries) >= scores).all()

    products = []
    monkeypatch.setattr(
        top_k, "_inner_products", lambda a, b: products.append(a @ b.T) or a @ b.T
    )
    entries = pa.table(
        {"vec_id": range(5000), "vector": [*vectors], "distance": distances}
    )
    probes = pa.table(
        {
            "query": range(40),
            "query_id": [-1] * 40,
            "vector": [*queries],
            "floor": [-(2**63)] * 40,
        }
    )
    hits = top_k._expand_annuli(probes, entries, np.zeros(2), 3)
    assert hits[:, 2].tolist() == np.sort(scores)[:, :-4:-1].ravel().tolist()
    assert sum(block.size for block in products) < 0.2 * scores.size


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_vectors_query_matches_reference_sql(spark, scale):
    expected = run_sql(expected_sql(nearest_vectors), "embeddings", data_folder(scale))
    result = nearest_vectors(spark, data_folder(scale))
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
