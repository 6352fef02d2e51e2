"""Exact top-k search by inner product over a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot (its cell) and its distance to that pivot. Each cell is
sorted by distance and split into annuli, and the triangle inequality gives an upper bound on the
scores in each annulus. A query first searches its own cell to set a threshold: its kth best score
so far. It then probes only the cells whose upper bound meets that threshold, scanning one annulus
at a time and raising the threshold until it exceeds the next upper bound. The choice of pivots
affects performance but never the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tasks import list_array
from orderloom.llm.vectors import as_matrix, is_finite
from orderloom.operators.frames import materialize

_NO_FLOOR = -(2**63)
_LARGEST_SQUARE = 9.2e18
_ANNULUS_ROWS = 256
_PIVOT_ROUNDS = 5
_ROUNDING_SLACK = 1e-6


@dataclass(frozen=True)
class Annuli:
    """Annuli around `pivots`, with radii `inner` and `outer` and maximum vector norm `longest`."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        pivot_norms = np.linalg.norm(self.pivots, axis=1)
        pivot_scores = queries @ self.pivots.T
        pivot_distances = np.sqrt(
            np.maximum(query_norms**2 + pivot_norms**2 - 2 * pivot_scores, 0)
        )
        min_distances = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        score_bounds = (query_norms**2 + self.longest**2 - min_distances**2) / 2
        tolerance = _ROUNDING_SLACK * (query_norms + pivot_norms + self.longest) ** 2
        return (
            np.minimum(score_bounds, pivot_scores + query_norms * self.outer)
            + tolerance
        )


@dataclass(frozen=True)
class PivotIndex:
    """Index `entries` with a unique id, `cell` and `distance`, plus each cell's bounds and size."""

    entries: DataFrame
    cells: Annuli
    sizes: np.ndarray


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each `embedding` as `floor(scale * x)`.

    Drops rows with a null id, a null vector or a null or non-finite component, and vectors whose
    norm is so large that their scores could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite("embedding")
        & (squared_norm < _LARGEST_SQUARE)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1).astype(
        np.int32
    )


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, initialized from distinct sample vectors."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    distinct = np.unique(sample, axis=0)
    pivots = np.random.default_rng(0).permutation(distinct)[:num_pivots]
    for _ in range(_PIVOT_ROUNDS):
        cells = _nearest_pivot(distinct, pivots)
        pivots = np.array(
            [distinct[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the `cell` of each vector's nearest pivot and the `distance` to it."""

    @F.arrow_udf("cell int, distance double")
    def find_nearest_cell(values: pa.Array) -> pa.Array:
        matrix = as_matrix(values, pivots.shape[1])
        cells = _nearest_pivot(matrix, pivots)
        distances = np.linalg.norm(matrix - pivots[cells], axis=1)
        return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    return vectors.withColumn("key", find_nearest_cell("vector")).select(
        *vectors.columns, "key.*"
    )


def _aggregate_by_cell(
    rows: DataFrame, num_cells: int, *aggregates: Column
) -> np.ndarray:
    """Return one array of per-cell values for each aggregate, with zero for empty cells."""
    values = np.zeros((len(aggregates), num_cells))
    for cell, *cell_values in rows.groupBy("cell").agg(*aggregates).collect():
        values[:, cell] = cell_values
    return values


def build_index(
    vectors: DataFrame, max_pivots: int = 1024, sample_rows: int = 16384
) -> PivotIndex:
    """Index all rows from `quantize`, fitting the pivots on a sample of up to `sample_rows`."""
    vectors = vectors.select("vec_id", "vector")
    row_count, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = vectors.sample(min(1.0, sample_rows / max(row_count, 1)), seed=0).limit(
        sample_rows
    )
    num_pivots = min(max_pivots, math.isqrt(row_count) // 8 + 1)
    pivots = _fit_pivots(as_matrix(sample.toArrow()["vector"], dim or 1), num_pivots)

    assigned = _assign_cells(vectors, pivots)
    entries = materialize(assigned.withColumn("entry", F.monotonically_increasing_id()))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max(norm)
    sizes, *bounds = _aggregate_by_cell(entries, len(pivots), *aggregates)
    return PivotIndex(entries, Annuli(pivots, *bounds), sizes)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using much faster float64 math when it is lossless."""
    if (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * queries.shape[1]
        < 2**53
    ):
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top k (query, id, score) rows and raise its threshold to the kth score."""
    hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
    ranks = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])
    kth_hits = hits[ranks == k - 1]
    thresholds[kth_hits[:, 0]] = kth_hits[:, 2]
    return hits[ranks < k]


def _expand_annuli(
    probes: pa.Table, entries: pa.Table, pivot: np.ndarray, k: int
) -> np.ndarray:
    """Return (query, id, score) rows for each probe's top k entries at or above its threshold."""
    hits = np.empty((0, 3), np.int64)
    if not (len(probes) and len(entries)):
        return hits
    entries = entries.sort_by("distance")
    ids = entries["vec_id"].to_numpy()
    distances = entries["distance"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    thresholds = probes["floor"].to_numpy().copy()
    vectors, queries = (
        as_matrix(t["vector"], len(pivot), np.int64) for t in (entries, probes)
    )

    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    outer_radii = np.maximum.reduceat(distances, starts)
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    upper_bounds = Annuli(
        pivot[None], distances[starts], outer_radii, max_norms
    ).ceilings(queries)

    for next_annulus in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(queries)), next_annulus] >= thresholds
        if not is_active.any():
            break
        candidates = [hits]
        for annulus in np.unique(next_annulus[is_active]):
            query_rows = np.flatnonzero(is_active & (next_annulus == annulus))
            entry_rows = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = _inner_products(queries[query_rows], vectors[entry_rows])
            is_hit = (scores >= thresholds[query_rows, None]) & (
                query_ids[query_rows, None] != ids[entry_rows]
            )
            query, entry = np.nonzero(is_hit)
            candidates.append(
                np.column_stack(
                    [query_rows[query], ids[entry_rows][entry], scores[is_hit]]
                )
            )
        hits = _keep_top_k(np.concatenate(candidates), thresholds, k)
    hits[:, 0] = probes["query"].to_numpy()[hits[:, 0]]
    return hits


def _search_cells(
    index: PivotIndex, probes: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return `query`, `vec_id` and `score` for the top entries in each probe's `cell`.

    A cell's entries are hashed into shards and its probes into blocks of about `tile_rows` rows.
    Every shard is paired with every block, so skew on either side is spread across tasks.
    """
    pivots = index.cells.pivots
    (probe_counts,) = _aggregate_by_cell(probes, len(pivots), F.count("*"))
    num_shards, num_blocks = (
        F.lit(np.ceil(counts / tile_rows).astype(np.int32))[F.col("cell")]
        for counts in (index.sizes, probe_counts)
    )
    is_active = (num_shards > 0) & (num_blocks > 0)
    tiled_probes = probes.filter(is_active).withColumn(
        "block", F.pmod(F.hash("query"), num_blocks)
    )
    tiled_probes = tiled_probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    tiled_entries = index.entries.filter(is_active).withColumn(
        "shard", F.pmod(F.hash("entry"), num_shards)
    )
    tiled_entries = tiled_entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )

    def search_tile(key: tuple, probes: pa.Table, entries: pa.Table) -> pa.Table:
        hits = _expand_annuli(probes, entries, pivots[key[0].as_py()], k)
        return pa.table(list(hits.T), ["query", "vec_id", "score"])

    tile_keys = "cell", "shard", "block"
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_probes, tiled_entries)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, "query long, vec_id long, score long"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, tile_rows: int = 4096
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's k highest inner products.

    `queries` is the output of `quantize` and can be any size; it is never collected or broadcast.
    Ties go to the smaller id, and entries with the query's own id are excluded. A query with fewer
    than k candidates returns all of them. Duplicate entries are ranked separately, and duplicate
    queries each get their own results. Shorter vectors are zero-padded. An empty index or query set
    gives an empty result.
    """
    cells = index.cells
    dim = index.cells.pivots.shape[1]
    keyed_queries = queries.select(
        F.monotonically_increasing_id().alias("query"),
        F.col("vec_id").alias("query_id"),
        F.slice("vector", 1, dim).alias("vector"),
    )
    assigned = materialize(_assign_cells(keyed_queries, cells.pivots).drop("distance"))
    initial_hits = _search_cells(
        index, assigned.withColumn("floor", F.lit(_NO_FLOOR)), k, tile_rows
    )
    initial_hits = materialize(_rank_top_k(initial_hits, k))

    @F.arrow_udf("array<int>")
    def find_candidate_cells(
        vectors: pa.Array, thresholds: pa.Array, searched_cells: pa.Array
    ) -> pa.Array:
        is_candidate = (
            cells.ceilings(as_matrix(vectors, dim)) >= thresholds.to_numpy()[:, None]
        )
        is_candidate[np.arange(len(searched_cells)), searched_cells.to_numpy()] = False
        return list_array(
            is_candidate.sum(axis=1), np.nonzero(is_candidate)[1].astype(np.int32)
        )

    routed = materialize(
        assigned.join(
            initial_hits.filter(F.col("rank") == k).select("query", "score"),
            "query",
            "left",
        )
        .withColumn("floor", F.coalesce("score", F.lit(_NO_FLOOR)))
        .withColumn("cell", find_candidate_cells("vector", "floor", "cell"))
        .drop("score")
    )
    other_cell_hits = _search_cells(
        index, routed.withColumn("cell", F.explode("cell")), k, tile_rows
    )
    top_hits = _rank_top_k(initial_hits.drop("rank").unionByName(other_cell_hits), k)
    results = top_hits.join(assigned.select("query", "query_id"), "query")
    return results.select("query_id", "rank", "vec_id", "score")
