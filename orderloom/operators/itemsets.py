"""Frequent itemset mining up to a maximum size, using Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth has no size limit: a single large basket repeated often enough would make it
enumerate every subset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.baskets import count_pairs
from orderloom.operators.frames import broadcast_if_small, materialize, union_by_name


def _suffixes_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group itemsets by `prefix` (all but the last item), collecting last items into `endings`."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("prefix")
    suffixes = F.collect_list(F.element_at("items", -1)).alias("endings")
    return broadcast_if_small(itemsets.groupBy(prefix).agg(suffixes))


def _prune_candidates(
    candidates: DataFrame, suffixes: DataFrame, prefix: Column
) -> DataFrame:
    """Filter each candidate's `rest` to the items that extend `prefix` to a frequent itemset."""
    return (
        candidates.withColumn("prefix", prefix)
        .join(suffixes, "prefix")
        .select(
            "stem",
            F.filter("rest", lambda item: F.array_contains("endings", item)).alias(
                "rest"
            ),
            "copies",
        )
    )


def _extend_prefixes(candidates: DataFrame, pair_suffixes: DataFrame) -> DataFrame:
    """Extend `stem` by each `rest` item, keeping later items that form a frequent pair with it."""
    extended = (
        candidates.select("*", F.posexplode("rest").alias("place", "item"))
        .filter(F.col("place") + 1 < F.size("rest"))
        .select(
            F.array_append("stem", F.col("item")).alias("stem"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "copies",
        )
    )
    pruned = _prune_candidates(extended, pair_suffixes, F.slice("stem", -1, 1))
    # Grouping merges duplicates and redistributes a large basket's rows across tasks.
    return pruned.groupBy("stem", "rest").agg(F.sum("copies").alias("copies"))


def frequent_itemsets(baskets: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    Expects `items` in ascending order and `copies`; returns `items` and the support count
    `baskets`. Beyond pairs, only itemsets that are already frequent are extended: each candidate
    row holds a frequent prefix (`stem`) and the basket's items that may extend it (`rest`).
    """
    pairs = count_pairs(baskets, min_baskets)
    levels = [
        materialize(pairs.select(F.array("low", "high").alias("items"), "baskets"))
    ]
    pair_suffixes = _suffixes_by_prefix(levels[0])

    initial_candidates = baskets.filter(F.size("items") > 2).select(
        F.array().cast("array<int>").alias("stem"),
        F.col("items").alias("rest"),
        "copies",
    )
    candidates = _extend_prefixes(initial_candidates, pair_suffixes)
    for size in range(3, max_size + 1):
        if size > 3:
            candidates = _prune_candidates(
                candidates, _suffixes_by_prefix(levels[-1]), F.col("stem")
            )
        candidates = materialize(_extend_prefixes(candidates, pair_suffixes))
        levels.append(
            candidates.withColumn("item", F.explode("rest"))
            .groupBy(F.array_append("stem", F.col("item")).alias("items"))
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
    return union_by_name(levels)
