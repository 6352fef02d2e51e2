"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table projects
the unit vectors onto Gaussian directions and quantises every projection into bins. Vectors that
share all bins in a table share a bucket, and only those are compared by exact cosine similarity.

A large cluster of near-duplicates would cause bucket skew in every table. Vectors within half the
threshold angle of such a cluster's centre form a clique: by the triangle inequality they are all
linked, so their links are counted without pairwise comparison. They are still compared with vectors
outside the clique as usual.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import content_key, join_lookup
from orderloom.llm.tasks import list_array
from orderloom.llm.tiles import (
    partition_into_tiles,
    min_per_component,
    union_sets,
    rebatch_by_tile,
)
from orderloom.llm.vectors import as_matrix, is_finite
from orderloom.operators.frames import materialize, materialize_with_metrics

_BUCKET_WIDTH_IN_RADII = 4
_MIN_PROJECTIONS = 4
_EXPECTED_BUCKET_ROWS = 512
_TABLE_BITS = 16
_FIXED_POINT_SCALE = 2.0**18
_MIN_CLUSTER_SAMPLES = 4
_ROUNDING_TOLERANCE = 1e-9


def collision_probability(distance: float, bucket_width: float) -> float:
    """Return the probability that two vectors `distance` apart share a bin in one projection."""
    ratio = bucket_width / distance
    boundary_correction = (
        math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    )
    return math.erf(ratio / math.sqrt(2)) - boundary_correction


@dataclass(frozen=True)
class HashTables:
    """The random `directions` (table, component, projection) and `shifts` of all LSH tables.

    Both are integer-valued and vectors are rounded to fixed point, so bucket assignment is
    deterministic across tasks, regardless of summation order.
    """

    directions: np.ndarray
    shifts: np.ndarray
    interval: float

    @classmethod
    def draw(cls, num_rows: int, dim: int, threshold: float, recall: float, seed: int):
        """Sample enough projections to separate unrelated vectors and enough tables for `recall`."""
        radius = math.sqrt(2 - 2 * threshold)
        bucket_width = _BUCKET_WIDTH_IN_RADII * radius
        p_near, p_unrelated = (
            collision_probability(d, bucket_width) for d in (radius, math.sqrt(2))
        )
        required_projections = math.log(
            _EXPECTED_BUCKET_ROWS / max(num_rows, 1), p_unrelated
        )
        num_projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        num_tables = math.ceil(math.log(1 - recall, 1 - p_near**num_projections))

        rng = np.random.default_rng(seed)
        scaled_width = bucket_width * _FIXED_POINT_SCALE**2
        directions = np.rint(
            rng.normal(0, _FIXED_POINT_SCALE, (num_tables, dim, num_projections))
        )
        return cls(
            directions,
            np.rint(rng.uniform(0, scaled_width, (num_tables, num_projections))),
            scaled_width,
        )

    def __len__(self) -> int:
        return len(self.directions)

    def buckets(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each unit vector's bucket key in one table. The low bits hold the table index."""
        projected = (
            np.rint(unit_vectors * _FIXED_POINT_SCALE) @ self.directions[table_index]
            + self.shifts[table_index]
        )
        bins = np.floor(projected / self.interval).astype(np.int64)
        hash_multipliers = np.cumprod(np.full(bins.shape[1], 0x2545F4914F6CDD1D))
        return (bins @ hash_multipliers) << _TABLE_BITS | table_index

    def units(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalise the vectors in double precision, rescaling first to avoid overflow."""
        matrix = as_matrix(vectors, self.directions.shape[1])
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_cluster_centres(
    unit_vectors: np.ndarray, threshold: float, min_cluster_size: float
) -> np.ndarray:
    """Return unit centroids of clusters with at least `min_cluster_size` vectors, largest first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = []
    sizes = adjacency.sum(axis=1)
    while sizes.max(initial=0) >= min_cluster_size:
        members = adjacency[sizes.argmax()].copy()
        vector_sum = unit_vectors[members].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        sizes -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return np.array(centres)


def _with_cliques(
    nodes: DataFrame, centres: np.ndarray, tables: HashTables, threshold: float
) -> DataFrame:
    """Add `clique`: the index of the first centre within half the threshold angle, else null."""
    if not len(centres):
        return nodes.withColumn("clique", F.lit(None).cast("int"))
    min_similarity = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("int")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        in_clique = tables.units(vectors) @ centres.T >= min_similarity
        return pa.array(
            in_clique.argmax(axis=1), pa.int32(), mask=~in_clique.any(axis=1)
        )

    return materialize(nodes.withColumn("clique", assign_clique("vector")))


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return the links within cliques, using the output schema of `_link_tiles`.

    The sample size bounds the number of cliques, so they are safe to broadcast.
    """
    members = nodes.filter(F.isnotnull("clique"))
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    joined = members.join(F.broadcast(cliques), "clique")
    return joined.selectExpr("node AS a", "b", "size - copies AS partners")


def _new_links(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    table_index: int,
    tables: HashTables,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked row pairs, excluding those already counted in an earlier table."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    a, b = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    a, b = left[a], right[b]
    is_new = (a < b) | (sides[a] != sides[b])
    a, b = a[is_new], b[is_new]
    for earlier_table in range(table_index):
        if not len(a):
            break
        buckets = tables.buckets(unit_vectors, earlier_table)
        is_new = buckets[a] != buckets[b]
        a, b = a[is_new], b[is_new]
    return a, b


def _link_tiles(
    batches: Iterator[pa.RecordBatch], tables: HashTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile, emit every linked node `a`, its link count `partners` and its root `b`."""
    for rows, offsets in rebatch_by_tile(batches):
        nodes, copies, buckets, sides = (
            rows[name].to_numpy() for name in ("node", "copies", "bucket", "side")
        )
        unit_vectors = tables.units(rows["vector"])
        cliques = rows["clique"].fill_null(-1).to_numpy()
        roots = np.arange(len(rows))
        link_counts = np.zeros(len(rows), np.int64)
        for start, end in pairwise(offsets):
            if end - start > 1:
                table_index = buckets[start] % 2**_TABLE_BITS
                pairs = _new_links(
                    unit_vectors[start:end],
                    sides[start:end],
                    table_index,
                    tables,
                    threshold,
                )
                a, b = pairs[0] + start, pairs[1] + start
                outside_clique = (cliques[a] != cliques[b]) | (cliques[a] < 0)
                a, b = a[outside_clique], b[outside_clique]
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                union_sets(roots, a, b)
        has_links = link_counts > 0
        yield pa.record_batch(
            {
                "a": nodes[has_links],
                "b": nodes[roots[has_links]],
                "partners": link_counts[has_links],
            }
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    slice_rows: int = 1024,
    sample_rows: int = 2048,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Pairs with cosine similarity below `threshold` are never linked. A pair exactly at the threshold
    is found with probability at least `recall` for any input size, closer pairs with higher
    probability, and identical vectors always. `component_id` is the smallest id in the connected
    component, and that row is marked `kept`. Identical vectors are deduplicated before comparison,
    and skewed buckets are split into tiles of `slice_rows` by `slice_rows`. Clique centres come
    from a sample of `sample_rows` vectors. Clusters missed by the sample are compared in the tiles,
    so sampling does not affect recall.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other and get identical results.
    Rows with a null id are linked as usual but never kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    join_key = F.when(is_valid, content_key("embedding")).alias("key")
    nodes, metrics = materialize_with_metrics(
        embeddings.filter(is_valid)
        .groupBy(content_key("embedding").alias("key"))
        .agg(
            F.first("embedding").alias("vector"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        nodes=F.count("*"),
        width=F.max(F.size("vector")),
    )
    tables = HashTables.draw(
        metrics["nodes"], metrics["width"] or 1, threshold, recall, seed
    )
    sample_fraction = min(1.0, sample_rows / max(metrics["nodes"], 1))
    sampled_nodes = nodes.filter(F.xxhash64("key") / 2.0**64 + 0.5 <= sample_fraction)
    sample = sampled_nodes.orderBy("key").limit(sample_rows).select("vector").toArrow()
    min_cluster_size = max(_MIN_CLUSTER_SAMPLES, slice_rows * sample_fraction)
    centres = _find_cluster_centres(
        tables.units(sample["vector"]), threshold, min_cluster_size
    )
    nodes = _with_cliques(nodes, centres, tables, threshold)

    @F.arrow_udf("array<long>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        unit_vectors = tables.units(vectors)
        bucket_keys = np.column_stack(
            [tables.buckets(unit_vectors, i) for i in range(len(tables))]
        )
        return list_array(np.full(len(unit_vectors), len(tables)), bucket_keys.ravel())

    bucket = F.explode(assign_buckets("vector")).alias("bucket")
    bucketed_nodes = nodes.select("node", "copies", "clique", "vector", bucket)
    edges = partition_into_tiles(
        bucketed_nodes, slice_rows, clique="clique"
    ).mapInArrow(
        partial(_link_tiles, tables=tables, threshold=threshold),
        "a long, b long, partners long",
    )
    edges = materialize(edges.union(_clique_links(nodes)))

    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    linked_nodes = (
        nodes.join(degrees, "node", "left")
        .join(min_per_component(edges, nodes), "node", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
            F.coalesce("leader", "first").alias("leader"),
        )
        .filter("n_links > 0")
    )
    component_id = F.coalesce("leader", "vec_id")
    return join_lookup(
        embeddings.select("vec_id", join_key), linked_nodes, ["key"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
