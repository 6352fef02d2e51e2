"""Market basket analysis: product affinity, frequent itemsets and purchase sequence PageRank."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import HOUR, floor_timestamp
from orderloom.operators.baskets import count_pairs_by_key, build_baskets, index_items
from orderloom.operators.frames import materialize
from orderloom.operators.graphs import pagerank
from orderloom.operators.hot_keys import find_hot_keys
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.quality import filter_not_null
from orderloom.operators.running import with_window_columns

_PURCHASE_COLUMNS = ("customer_id", "order_timestamp", "product_name")


def compute_product_affinity(orders: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Compute lift for product pairs with at least `min_buyers` buyers in common.

    All customers are included, regardless of how many products they bought.
    """
    valid_orders = filter_not_null(orders, "customer_id", "product_name")
    purchases = materialize(
        valid_orders.select("customer_id", "product_name").distinct()
    )
    items = index_items(purchases, "product_name", min_rows=min_buyers)
    products = items.selectExpr(
        "item_no", "struct(product_name AS name, rows AS buyers)"
    )
    a = F.least("one", "other")
    b = F.greatest("one", "other")
    expected_buyers = (
        a["buyers"] / purchases.select("customer_id").distinct().count() * b["buyers"]
    )
    return (
        count_pairs_by_key(
            purchases.join(items, "product_name"), "customer_id", min_buyers
        )
        .join(products.toDF("low", "one"), "low")
        .join(products.toDF("high", "other"), "high")
        .select(
            a["name"].alias("product_a"),
            b["name"].alias("product_b"),
            F.col("baskets").alias("both_buyers"),
            a["buyers"].alias("buyers_a"),
            b["buyers"].alias("buyers_b"),
            (F.col("baskets") / expected_buyers).alias("lift"),
        )
    )


def find_frequent_itemsets(
    orders: DataFrame,
    max_size: int = 4,
    min_checkouts: int = 3,
    support_divisor: int = 10_000,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` products, with a basket per customer and timestamp.

    An itemset must appear in at least `min_checkouts` checkouts and have a support of at least
    `1 / support_divisor`. Products well below that threshold are pruned first, which bounds the
    number of candidates regardless of product name cardinality.
    """
    *checkout_keys, product_col = _PURCHASE_COLUMNS
    valid_orders = filter_not_null(orders, *_PURCHASE_COLUMNS)
    # The approximate count is off by a few percent, so halving it gives a safe lower bound.
    lower_bound = (
        valid_orders.agg(F.approx_count_distinct(F.xxhash64(*checkout_keys))).first()[0]
        // 2
    )
    checkouts = build_baskets(
        valid_orders,
        checkout_keys,
        product_col,
        max(min_checkouts, lower_bound // support_divisor),
    )
    min_support_count = max(min_checkouts, math.ceil(checkouts.count / support_divisor))
    baskets = materialize(
        checkouts.contents.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    return (
        frequent_itemsets(baskets, min_support_count, max_size)
        .withColumn("item_no", F.explode("items"))
        .join(checkouts.items, "item_no")
        .groupBy("items", "baskets")
        .agg(F.sort_array(F.collect_list("product_name")).alias("names"))
        .select(
            *(F.get("names", i).alias(f"product_{i + 1}") for i in range(max_size)),
            F.col("baskets").alias("checkouts"),
            (F.col("baskets") / checkouts.count).alias("support"),
        )
    )


def _with_previous_product(purchases: DataFrame) -> DataFrame:
    """Add the customer's previous product to each purchase, ordering by timestamp, then name."""
    sort_cols = ["order_timestamp", "product_name"]
    (is_hot_customer,) = find_hot_keys(purchases, ["customer_id"])
    regular_purchases = purchases.filter(~is_hot_customer).withColumn(
        "previous",
        F.lag("product_name").over(
            Window.partitionBy("customer_id").orderBy(*sort_cols)
        ),
    )
    hot_key_purchases = with_window_columns(
        purchases.filter(is_hot_customer).distinct(),
        keys=["customer_id"],
        order=sort_cols,
        slice_of=floor_timestamp("order_timestamp", HOUR),
        previous={"previous": "product_name"},
    )
    return regular_purchases.unionByName(hot_key_purchases)


def next_purchase_rank(orders: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute product PageRank over the graph linking each purchase to the customer's next one."""
    transitions = materialize(
        _with_previous_product(
            filter_not_null(orders, *_PURCHASE_COLUMNS).select(*_PURCHASE_COLUMNS)
        )
        .groupBy(
            F.col("previous").alias("source"), F.col("product_name").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(F.col("target").alias("node"))
    edges = transitions.filter(F.col("source") != F.col("target"))
    return pagerank(nodes, edges, damping).withColumnRenamed("node", "product_name")
