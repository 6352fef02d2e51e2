"""Pairwise comparison within hash buckets using size-bounded tiles, and clustering of the matches.

Pairs are only generated inside a task. Each task outputs a spanning forest, with one row per
linked member.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import join_lookup, join_materialized_lookup, materialize_lookup
from orderloom.operators.frames import materialize, union_by_name
from orderloom.operators.graphs import connected_components

_SLICES_PER_KEY = 4


def _with_slices(
    members: DataFrame, slice_rows: int, clique: Column
) -> tuple[DataFrame, int]:
    """Assign rows to slices and return them along with the maximum slice count of any bucket.

    Adds `slices` (the bucket's slice count), `own` (the row's slice index) and `meets` (the number
    of slices it is compared with). A bucket's largest clique fills its last slices, which are only
    compared with the slices outside that clique.
    """
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("count", "clique")))
    clique_size = F.zeroifnull(largest_clique["count"])
    non_clique_slices_expr = F.ceil((F.sum("count") - clique_size) / slice_rows)
    skewed_buckets, can_broadcast = materialize_lookup(
        members.groupBy("bucket", clique.alias("clique"))
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("rows"),
            largest_clique["clique"].alias("largest"),
            non_clique_slices_expr.alias("loose"),
            (non_clique_slices_expr + F.ceil(clique_size / slice_rows)).alias("slices"),
        )
        .filter(F.col("rows") > slice_rows)
    )
    slices = F.col("slices")
    non_clique_slices = F.col("loose")
    salt = F.xxhash64("node")
    in_clique = clique == F.col("largest")
    slice_id = F.when(
        in_clique, non_clique_slices + F.pmod(salt, slices - non_clique_slices)
    ).otherwise(F.pmod(salt, non_clique_slices))
    sliced = join_materialized_lookup(
        members, skewed_buckets, can_broadcast, ["bucket"]
    ).fillna(1, ["slices", "loose"])
    sliced = sliced.withColumns(
        {
            "own": slice_id,
            "meets": F.when(in_clique, non_clique_slices).otherwise(slices),
        }
    )
    return sliced, skewed_buckets.agg(F.max("slices")).first()[0] or 1


def partition_into_tiles(
    members: DataFrame,
    slice_rows: int,
    *,
    clique: str | None = None,
    refinements: Iterable[Sequence[Column]] = (),
) -> DataFrame:
    """Partition rows with a `bucket` and a `node` so that any two in a bucket share a `tile`.

    A bucket of up to `slice_rows` distinct nodes is one tile. A larger bucket is split into slices
    of about that size, and each slice and each pair of slices becomes a tile that any task can
    process. `side` is 0 in a single-slice tile, and -1 or 1 to distinguish the slices of a pair.

    This replicates each row once per slice. Callers can reduce that cost for skewed buckets in two
    ways. `clique` names a column whose equal values mark rows that need not be compared. Each item
    in `refinements` is a list of keys, at least one of which must match for any two rows that need
    comparing; a bucket that is still oversized is split by the next list.
    """
    clique_col = F.col(clique) if clique else F.lit(None).cast("int")
    (sliced, max_slices), finalized = _with_slices(members, slice_rows, clique_col), []
    for keys in refinements:
        slice_limit = _SLICES_PER_KEY * len(keys)
        if max_slices <= slice_limit:
            break
        finalized.append(sliced.filter(F.col("slices") <= slice_limit))
        oversized = materialize(
            sliced.filter(F.col("slices") > slice_limit).select(*members.columns)
        )
        sub_bucket = F.explode(F.array(*(F.xxhash64("bucket", key) for key in keys)))
        sliced, max_slices = _with_slices(
            oversized.withColumn("bucket", sub_bucket), slice_rows, clique_col
        )

    own_slice = F.col("own")
    other_slice = F.col("other")
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_by_name([*finalized, sliced])
        .filter("meets > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .select(
            *members.columns,
            (
                F.least(own_slice, other_slice) * F.col("slices")
                + F.greatest(own_slice, other_slice)
            ).alias("tile"),
            F.signum(own_slice - other_slice).cast("byte").alias("side"),
        )
        .repartition(num_partitions, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup a tiled partition into batches of complete tiles, each with the tiles' row offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = (
            np.flatnonzero((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])) + 1
        )
        offsets = np.concatenate([[0], starts])
        if len(starts):
            yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of rows `a[i]` and `b[i]` in place; `roots` maps each row to its set's minimum."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def min_per_component(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` in edges (`a`, `b`) with `leader`, its component's minimum `first`.

    `nodes` provides one `first` value, of any orderable type, per `node`.
    """
    members = connected_components(edges).join(nodes.select("node", "first"), "node")
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(members, leaders, ["component"]).select("node", "leader")
