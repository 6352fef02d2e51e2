"""Product categorization using an ordered, editable rule table instead of the built-in mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.categories import OTHER
from orderloom.functions.quoting import identifier
from orderloom.operators.frames import broadcast_if_small
from orderloom.operators.quality import filter_not_null


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the lowest `rule_id` per product name, ignoring rules with a null name or category."""
    return (
        filter_not_null(rules, "product_name", "product_category")
        .groupBy("product_name")
        .agg(
            F.min_by("product_category", "rule_id").alias("product_category"),
            F.min("rule_id").alias("rule_id"),
        )
    )


def categorize(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `product_category` and `rule_id` by exact `product_name` match, preserving the row count.

    Unmatched rows get the category `Other` and a null rule id.
    """
    lookup = broadcast_if_small(deduplicate_rules(rules))
    joined = df.drop("product_category").join(lookup, "product_name", "left")
    return joined.fillna({"product_category": OTHER})


def with_category_by_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `product_category` from `categorize` as the last column, for batch or streaming input."""
    columns = (identifier(name) for name in df.columns if name != "product_category")
    nested = df.select("product_name", F.struct(*columns).alias("row"))
    return categorize(nested, rules).select("row.*", "product_category")
