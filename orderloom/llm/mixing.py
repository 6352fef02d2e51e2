"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Each document has a deterministic sampling hash (`position`). A source contributes as many full
epochs as fit its target, plus the documents whose hash is below a threshold. The threshold comes
from a histogram of word counts by hash bucket, in which only the boundary bucket is refined. All
budgets use the same hashes, so the mix for a smaller budget is a subset of that for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import join_lookup, pack, unpack
from orderloom.operators.frames import (
    materialize,
    materialize_with_metrics,
    union_by_name,
)
from orderloom.operators.running import with_window_columns

Weights = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. Unlisted and null sources get `default_weight`."""
    weight_map = F.create_map(*map(F.lit, chain(*weights.items()))).cast(
        "map<string, double>"
    )
    weight = F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = [F.isnull("source"), F.col("source")]
        partitioned = sources.repartitionByRange(*sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned = materialize(partitioned.withColumn("one", F.lit(1)))
        numbered = with_window_columns(
            partitioned, [], sort_keys, F.col("range"), sums={"number": "one"}
        )
        weight = F.lit(list(map(float, cycle)))[
            ((F.col("number") - 1) % len(cycle)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("origin")


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize `doc_id`, `source`, `position` (hash) and `size` (word count) for planning."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    sample_hash = _sample_hash(seed).alias("position")
    return materialize(
        docs.select("doc_id", "source", sample_hash, word_count.alias("size"))
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `share` and `target`, allocating the budget by weighted water-filling with epoch caps."""
    cap = F.col("source_size") * max_epochs
    level = 0.0
    prev_num_capped = None
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = F.least(F.col("weight") * level, cap.cast("double"))
            return sources.withColumns({"share": F.lit(float(share)), "target": target})
        level = max(level, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _find_sampling_thresholds(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash `threshold` that samples about `need` words for each `origin` and `share`.

    Each level splits the unresolved hash range into buckets and finds the one where the cumulative
    word count crosses the quota. Once that bucket holds a single hash value, it is included if
    that brings the total closer to the quota.
    """
    candidates = doc_stats.filter("size > 0").select(
        _source_join_key(), "position", "size"
    )
    pending_ranges = quotas.withColumn("range", F.lit(0))
    resolved = []
    range_window = Window.partitionBy("origin", "range").orderBy("bucket")
    has_single_hash = F.col("lowest") == F.col("highest")
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucket = F.shiftright("position", shift)
        histogram = (
            candidates.groupBy("origin", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("position").alias("lowest"),
                F.max("position").alias("highest"),
            )
            .withColumn("range", F.shiftright("bucket", _BITS_PER_LEVEL))
            .withColumn("before", F.sum("words").over(range_window) - F.col("words"))
        )
        boundaries, metrics = materialize_with_metrics(
            histogram.join(pending_ranges, ["origin", "range"])
            .withColumn("need", F.col("need") - F.col("before"))
            .filter("need >= 0 AND need < words"),
            still_open=F.count_if(~has_single_hash),
        )
        threshold = F.expr("lowest + if(2 * need >= words, 1, 0) AS threshold")
        resolved.append(
            boundaries.filter(has_single_hash).select("origin", "share", threshold)
        )
        if not metrics["still_open"]:
            break
        next_range = F.col("bucket").alias("range")
        pending_ranges = boundaries.filter(~has_single_hash).select(
            "origin", "share", "need", next_range
        )
        range_keys = pending_ranges.select("origin", "range").distinct()
        candidates = join_lookup(
            candidates.withColumn("range", bucket),
            range_keys,
            ["origin", "range"],
            "inner",
        )
        candidates = materialize(candidates)
    return union_by_name(resolved)


def plan_mixes(
    doc_stats: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and `threshold` per `source` and `share`.

    Each share is a budget, expressed as a multiple of the total word count and split by weight.
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources. A source's sampled word count differs from its target by at most half a document,
    where all rows with the same `doc_id` and `text` count as one document.
    """
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(weights(sources))
    targets = union_by_name(
        _allocate_targets(sources, share, max_epochs) for share in set(shares)
    ).select(
        "*",
        _source_join_key(),
        F.expr("bigint(round(target)) div greatest(source_size, 1) AS epochs"),
        F.expr("bigint(round(target)) % greatest(source_size, 1) AS need"),
    )
    thresholds = _find_sampling_thresholds(
        doc_stats, targets.filter("need > 0").select("origin", "share", "need")
    )
    return targets.join(thresholds, ["origin", "share"], "left").selectExpr(
        "source",
        "share",
        "source_size",
        "target",
        "epochs",
        "zeroifnull(threshold) AS threshold",
    )


def _with_copies(df: DataFrame, sample_hash: Column, plan: DataFrame) -> DataFrame:
    packed = pack(df, origin=_source_join_key(), position=sample_hash)
    joined = join_lookup(
        packed, plan.withColumn("origin", _source_join_key()), ["origin"], "inner"
    )
    return joined.withColumn(
        "copies", F.expr("int(epochs) + if(position < threshold, 1, 0)")
    )


def assign_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document and `share`, adding `source_size`, `target` and `copies`."""
    result_cols = {
        name: F.col(name) for name in ("share", "source_size", "target", "copies")
    }
    return unpack(_with_copies(doc_stats, F.col("position"), plan), **result_cols)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row, with all its columns, as many times as `plan_mixes` samples it.

    Null is treated as a separate source. Null and empty texts have zero words, and a source with no
    words contributes no rows. Rows with the same `doc_id` and `text`, including nulls, share a hash
    and are sampled together. The result is deterministic regardless of partitioning, and empty
    input produces empty output.
    """
    plan = plan_mixes(measure_documents(docs, seed), weights, [share], max_epochs)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
    return unpack(
        _with_copies(docs, _sample_hash(seed), plan).select("row", exploded_copies)
    )
