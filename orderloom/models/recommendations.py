"""Recommend products a customer has not purchased, ranked by popularity among similar customers.

Customers are clustered into groups by a mixture of multinomials, fitted with expectation
maximization (Dempster, Laird and Rubin, 1977). The model is a table with one row per product, so
every product is a candidate, and an iteration's cost per purchase is independent of basket size.
Customers with very many products are split into chunks so that no single task holds all of them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    broadcast_if_small,
    prepare_lookup_with_metrics,
    materialize,
    materialize_with_metrics,
)
from orderloom.operators.quality import filter_not_null
from orderloom.operators.running import ranked, with_window_columns

# Pseudo-count of purchases that smooths each group towards overall product popularity.
_PRIOR_PURCHASES = 200
# Compare scores at this precision so that floating-point summation order cannot break ties.
_DECIMALS = 6
_PURCHASES_PER_TASK = 2_000_000
_CHUNK_KEYS = ["customer_id", "lot"]


def _assign_chunks(purchases: DataFrame, lot_size: int) -> DataFrame:
    """Add a `lot` struct with the chunk index (`number`) and the customer's chunk count (`of`)."""
    chunk_counts = purchases.groupBy("customer_id").agg(
        F.ceil(F.count("*") / lot_size).alias("lots")
    )
    num_chunks = F.coalesce("lots", F.lit(1))
    chunk = F.struct(
        F.pmod(F.hash("product_name"), num_chunks).alias("number"),
        num_chunks.alias("of"),
    )
    joined = purchases.join(
        broadcast_if_small(chunk_counts.filter("lots > 1")), "customer_id", "left"
    )
    return joined.select("customer_id", chunk.alias("lot"), "product_name")


def _initial_evidence(purchases: DataFrame, group_cols: list[str]) -> DataFrame:
    """Initialize each purchase's group scores by hashing its product to one group."""
    initial_group = F.pmod(F.xxhash64("product_name"), len(group_cols))
    scores = (f"if(home = {i}, 2D, 0D) AS {c}" for i, c in enumerate(group_cols))
    return purchases.withColumn("home", initial_group).selectExpr(*_CHUNK_KEYS, *scores)


def _group_log_likelihoods(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each chunk's product count, log likelihood per group and their maximum (`best`)."""
    sums = (F.expr(f"sum({c}) AS {c}") for c in group_cols)
    chunks = scores.groupBy(*_CHUNK_KEYS).agg(F.count("*").alias("products"), *sums)
    return chunks.withColumn("best", F.greatest(*group_cols))


def _fit(
    purchases: DataFrame, log_likelihoods: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Estimate each product's overall `popularity` and its log lift in each group.

    Purchases are soft-assigned to groups by likelihood. Customers with many products are
    down-weighted, since a shared account says little about any one person's preferences.
    """
    responsibilities = (
        log_likelihoods.selectExpr(
            *_CHUNK_KEYS, "products", *(f"exp({c} - best) AS {c}" for c in group_cols)
        )
        .withColumn(
            "weight",
            F.expr(f"1 / (sqrt(products * lot.of) * ({' + '.join(group_cols)}))"),
        )
        .selectExpr(*_CHUNK_KEYS, *(f"{c} * weight AS {c}" for c in group_cols))
    )
    sums = {c: F.expr(f"sum({c}) AS {c}") for c in group_cols}
    counts, totals = prepare_lookup_with_metrics(
        purchases.join(responsibilities.hint("merge"), _CHUNK_KEYS)
        .groupBy("product_name")
        .agg(F.count("*").alias("buyers"), *sums.values()),
        buyers=F.sum("buyers"),
        **sums,
    )
    log_lifts = (
        f"ln(({c} / popularity + {_PRIOR_PURCHASES}) / {totals[c] + _PRIOR_PURCHASES}D) AS {c}"
        for c in group_cols
    )
    popularity = F.col("buyers") / totals["buyers"]
    return counts.withColumn("popularity", popularity).selectExpr(
        "product_name", "popularity", *log_lifts
    )


def _train(
    purchases: DataFrame, group_cols: list[str], num_iterations: int
) -> DataFrame:
    """Fit the model with EM. Purchases keep their partitioning; only product totals are shuffled."""
    scores = _initial_evidence(purchases.persist(), group_cols)
    try:
        for _ in range(num_iterations):
            model = _fit(
                purchases, _group_log_likelihoods(scores, group_cols), group_cols
            )
            scores = purchases.join(model, "product_name")
    finally:
        purchases.unpersist()
    return model


def _assign_groups(
    purchases: DataFrame, model: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Assign each chunk the most likely `group` across all of its customer's chunks."""
    when_clauses = " ".join(
        f"WHEN {c} > best - 1E-{_DECIMALS} THEN {group}"
        for group, c in enumerate(group_cols)
    )
    log_likelihoods = _group_log_likelihoods(
        purchases.join(model, "product_name"), group_cols
    )
    customer_window = Window.partitionBy("customer_id")
    return (
        log_likelihoods.withColumns(
            {c: F.sum(c).over(customer_window) for c in group_cols}
        )
        .withColumn("best", F.greatest(*group_cols))
        .select(*_CHUNK_KEYS, F.expr(f"CASE {when_clauses} ELSE 0 END").alias("group"))
    )


def _rank_products_by_group(model: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rank products within each `group`, where `place` 1 is the group's most popular product."""
    exploded = model.select(
        "product_name",
        "popularity",
        F.posexplode(F.array(*group_cols)).alias("group", "lift"),
    )
    neg_log_prob = F.round(-F.ln("popularity") - F.col("lift"), _DECIMALS).alias(
        "rarity"
    )
    scores = materialize(exploded.select("group", "product_name", neg_log_prob))
    return ranked(scores, ["group"], "rarity", "product_name", "place").drop("rarity")


def _top_unpurchased_ranks(
    purchased_ranks: DataFrame, count: int, lot_size: int
) -> DataFrame:
    """Return the within-group ranks of each customer's top `count` unpurchased products."""
    rank_window = Window.partitionBy("customer_id", "group").orderBy("place")
    single_chunk = purchased_ranks.filter("lot.of = 1").withColumn(
        "so_far", F.row_number().over(rank_window)
    )
    multi_chunk = with_window_columns(
        purchased_ranks.filter("lot.of > 1").withColumn("one", F.lit(1)),
        keys=["customer_id"],
        order=["place"],
        slice_of=F.floor(F.col("place") / lot_size),
        sums={"so_far": "one"},
    )
    top_ranks = (
        n + F.count_if(F.col("place") - F.col("so_far") < n)
        for n in range(1, count + 1)
    )
    return (
        single_chunk.unionByName(multi_chunk.drop("one"))
        .groupBy("customer_id", "group")
        .agg(F.array(*top_ranks).alias("picks"))
        .select("customer_id", "group", F.posexplode("picks").alias("pick", "place"))
    )


def recommend_products(
    orders: DataFrame,
    count: int = 5,
    num_groups: int = 16,
    num_iterations: int = 6,
    lot_size: int = 1000,
) -> DataFrame:
    """Recommend the top `count` unpurchased products for each customer in the cleaned orders.

    A customer gets fewer recommendations only if too few unpurchased products remain.
    """
    if num_groups < 2 or num_iterations < 1:
        raise ValueError("the model needs at least two groups and one pass")
    valid_orders = filter_not_null(orders, "customer_id", "product_name")
    purchases, metrics = materialize_with_metrics(
        valid_orders.select("customer_id", "product_name").distinct(),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return purchases.select(
            "customer_id", F.lit(1).alias("rec_rank"), "product_name"
        )

    group_cols = [f"taste_{i}" for i in range(num_groups)]
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["count"] // _PURCHASES_PER_TASK)
    purchases = (
        _assign_chunks(purchases, lot_size)
        .repartition(num_partitions, *_CHUNK_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS)
    )
    model = _train(purchases, group_cols, num_iterations)

    assignments = _assign_groups(purchases, model, group_cols).hint("merge")
    rankings = broadcast_if_small(_rank_products_by_group(model, group_cols))
    purchased_ranks = purchases.join(assignments, _CHUNK_KEYS).join(
        rankings, ["group", "product_name"]
    )
    return (
        _top_unpurchased_ranks(
            materialize(purchased_ranks.drop("product_name")), count, lot_size
        )
        .join(rankings, ["group", "place"])
        .select("customer_id", (F.col("pick") + 1).alias("rec_rank"), "product_name")
    )
