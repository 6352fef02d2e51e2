"""Connected components and PageRank as iterative joins, checkpointed between iterations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    with_join_hint,
    broadcast_if_small,
    in_one_wave,
    prepare_lookup_with_metrics,
    materialize,
    materialize_with_metrics,
    union_by_name,
)

_STEPS_PER_CHECKPOINT = 4
_SCORE_BYTES = 24
_DANGLING_RELAY_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with `component`, its minimum reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star. The steps halve long paths and never collect a node's full adjacency list.
    """
    high = F.greatest("a", "b").alias("high")
    low = F.least("a", "b").alias("low")
    while True:
        canonical_edges = materialize(
            in_one_wave(edges.filter("a != b").select(high, low).distinct())
        )
        nodes, metrics = materialize_with_metrics(
            canonical_edges.select(
                F.explode(F.array("high", "low")).alias("node"), "low"
            )
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.count("*").alias("degree"))
            .transform(in_one_wave),
            unsettled=F.count_if(
                (F.col("component") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")

        large_star = canonical_edges.join(nodes, F.col("low") == F.col("node")).select(
            "high", "component"
        )
        min_neighbours = in_one_wave(
            large_star.groupBy("high").agg(F.min("component").alias("b"))
        )
        edges = large_star.join(broadcast_if_small(min_neighbours), "high").select(
            F.explode(F.array("high", "component")).alias("a"), "b"
        )


def _numbered(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each `node` with a unique `id` and its total `outgoing` weight, and the node count."""
    weights = edges.select(F.col("source").alias("node"), "weight")
    indexed_nodes, metrics = prepare_lookup_with_metrics(
        weights.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", F.monotonically_increasing_id()),
        nodes=F.count("*"),
    )
    return indexed_nodes, metrics["nodes"]


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build transitions that give `target` the score of `id` times `chance`, plus a fixed `jump`.

    Dangling nodes redistribute their score to all nodes through a virtual relay node. This keeps
    the transitions as sparse as the edges and avoids a global sum per iteration; it scales all
    final scores by the same factor. Every node also gets a zero-weight self-loop, which gives each
    iteration access to the node's previous score.
    """
    relay_id = F.lit(_DANGLING_RELAY_ID).cast("long")
    node_id = F.col("id")
    zero = F.lit(0.0)
    edge_transitions = (
        edges.join(indexed_nodes.toDF("source", "outgoing", "id"), "source")
        .join(indexed_nodes.select("node", "id").toDF("target", "target_id"), "target")
        .select(
            node_id, "target_id", damping * F.col("weight") / F.col("outgoing"), zero
        )
    )
    transition_dfs = (
        edge_transitions,
        indexed_nodes.filter(F.isnull("outgoing")).select(
            node_id, relay_id, F.lit(damping), zero
        ),
        indexed_nodes.select(
            relay_id, node_id, *(F.lit(p / node_count) for p in (damping, 1 - damping))
        ),
        indexed_nodes.select(node_id, node_id, zero, zero),
        indexed_nodes.sparkSession.range(1).select(relay_id, relay_id, zero, zero),
    )
    return union_by_name(
        df.toDF("id", "target", "chance", "jump") for df in transition_dfs
    ).hint("rebalance")


def _pagerank_step(scored_transitions: DataFrame) -> DataFrame:
    """Run one iteration, returning each `id` with its new `score` and previous score `before`."""
    return scored_transitions.groupBy(F.expr("target AS id")).agg(
        F.expr("sum(score * chance + jump) AS score"),
        F.expr("max(if(id = target, score, NULL)) AS before"),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, normalized to sum to 1.

    Expects `node` values and the edges between them, with `source`, `target` and a positive
    `weight`. Dangling nodes always teleport. Iterates until the L1 change in one iteration implies
    that the scores are within `tolerance` of their limit, or until the damping factor alone
    guarantees that accuracy.
    """
    indexed_nodes, node_count = _numbered(nodes, edges)
    if not node_count:
        return indexed_nodes.select("node", F.lit(0.0).alias("score"))
    transitions = materialize(
        _build_transitions(indexed_nodes, edges, node_count, damping)
    )

    scores = _pagerank_step(
        transitions.withColumn(
            "score", F.expr(f"if(id = {_DANGLING_RELAY_ID}, 0, 1D / {node_count})")
        )
    )
    max_iterations = math.ceil(math.log(tolerance / 2, damping))
    for _ in range(0, max_iterations, _STEPS_PER_CHECKPOINT):
        for _ in range(_STEPS_PER_CHECKPOINT):
            lookup = with_join_hint(
                scores.select("id", "score"), (node_count + 1) * _SCORE_BYTES
            )
            scores = _pagerank_step(transitions.join(lookup, "id"))
        scores, metrics = materialize_with_metrics(
            scores,
            moved=F.expr("sum(abs(score - before))"),
            on_nodes=F.expr(f"sum(if(id = {_DANGLING_RELAY_ID}, 0, score))"),
        )
        if metrics["moved"] * damping / (1 - damping) < tolerance:
            break
    normalized_score = (F.col("score") / metrics["on_nodes"]).alias("score")
    return indexed_nodes.join(scores, "id").select("node", normalized_score)
