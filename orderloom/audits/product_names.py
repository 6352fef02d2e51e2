"""Audits for product name and price issues that the category mapping and quality rules miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.categories import (
    BUILT_IN_CATEGORIES,
    OTHER,
    Categories,
    map_category,
)
from orderloom.functions.money import order_amount
from orderloom.functions.text import ascii_lower, remove_padding, trim_padding
from orderloom.operators.edit_links import one_edit_links
from orderloom.operators.frames import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from orderloom.operators.graphs import connected_components
from orderloom.operators.quality import filter_not_null
from orderloom.operators.rule_table import categorize
from orderloom.operators.running import lower_median


def count_product_names(df: DataFrame) -> DataFrame:
    """Return each distinct non-null `product_name` with its `row_count`."""
    named_rows = filter_not_null(df, "product_name")
    return named_rows.groupBy("product_name").agg(F.count("*").alias("row_count"))


def find_unmapped_products(
    orders: DataFrame, categories: Categories = BUILT_IN_CATEGORIES
) -> DataFrame:
    """Return the products in `Other` with their order count, revenue and category revenue share.

    `near_category` is the category a name would match if case and surrounding whitespace were
    ignored.
    """
    name = F.col("product_name")
    products, metrics = materialize_with_metrics(
        orders.filter(map_category(name, categories) == OTHER)
        .groupBy("product_name")
        .agg(
            F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue")
        ),
        revenue=F.sum("revenue"),
    )
    lowercase_mapping = {
        label: [product.lower() for product in names]
        for label, names in categories.items()
    }
    return products.withColumns(
        {
            "share_of_other": F.try_divide("revenue", F.lit(metrics["revenue"])),
            "near_category": map_category(
                ascii_lower(trim_padding(name)), lowercase_mapping, None
            ),
        }
    )


def compare_category_mappings(
    orders: DataFrame,
    new_rules: DataFrame,
    categories: Categories = BUILT_IN_CATEGORIES,
) -> DataFrame:
    """Aggregate products, orders and revenue by current category and category under `new_rules`.

    Orders are pre-aggregated by product name, so the rules are applied to one row per product.
    """
    products = orders.groupBy("product_name").agg(
        F.count("*").alias("total_orders"), F.sum(order_amount()).alias("revenue")
    )
    return (
        categorize(products, new_rules)
        .groupBy(
            map_category(F.col("product_name"), categories).alias("old_category"),
            F.col("product_category").alias("new_category"),
        )
        .agg(
            F.count("product_name").alias("products"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def find_price_outliers(orders: DataFrame, factor: float = 10) -> DataFrame:
    """Return cleaned orders priced over `factor` times above or below their product's median."""
    named_orders = filter_not_null(orders, "product_name")
    medians = lower_median(named_orders, ["product_name"], "unit_price", "median_price")
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        named_orders.join(broadcast_if_small(medians), "product_name")
        .select("order_id", "product_name", price, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def cluster_spelling_variants(df: DataFrame) -> DataFrame:
    """Return each product name with its cluster's most frequent spelling and the cluster size.

    Clusters are the connected components of names within edit distance 1, ignoring case and
    whitespace. Every step after the initial count runs on distinct, untruncated names.
    """
    normalized_name = remove_padding(ascii_lower("product_name"))
    name_counts = materialize(
        count_product_names(df).withColumn("text", normalized_name)
    )
    nodes = materialize(
        name_counts.select("text")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    components = connected_components(one_edit_links(nodes))
    clustered_names = (
        name_counts.join(nodes, "text")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "product_name", "row_count", F.coalesce("component", "id").alias("group")
        )
    )
    canonical_name = F.min_by(
        "product_name", F.struct(-F.col("row_count"), "product_name")
    )
    clusters = clustered_names.groupBy("group").agg(
        canonical_name.alias("canonical_name"), F.count("*").alias("group_size")
    )
    return clustered_names.join(broadcast_if_small(clusters), "group").drop("group")
