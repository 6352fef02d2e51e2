"""Impact of late-arriving, duplicate and misattributed orders on the published reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_date
from orderloom.functions.money import order_amount, sum_where
from orderloom.functions.text import ascii_lower, trim_padding
from orderloom.operators.frames import materialize, union_by_name
from orderloom.operators.quality import filter_not_null
from orderloom.operators.versions import get_latest_versions
from orderloom.sources.schemas import ORDER_FIELDS


def compute_revenue_restatements(orders: DataFrame) -> DataFrame:
    """Compute end-of-day revenue, final revenue and the restatement count per order date.

    Each later UTC day on which orders for that date arrive counts as one restatement.
    """
    is_late = F.col("arrival_date") > F.col("order_date")
    return (
        filter_not_null(orders, "order_date")
        .groupBy("order_date", utc_date("arrived_at").alias("arrival_date"))
        .agg(F.sum("total_amount").alias("revenue"))
        .groupBy("order_date")
        .agg(
            sum_where(~is_late, "revenue").alias("first_revenue"),
            F.sum("revenue").alias("final_revenue"),
            F.count_if(is_late).alias("restatements"),
            F.max(F.when(is_late, F.col("arrival_date"))).alias("last_restated_on"),
        )
    )


def compute_redelivery_impact(orders: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue under three deduplication strategies.

    `reported` counts every delivery, as the gold tables do. `distinct` counts identical deliveries
    once, and `current` counts only the latest valid version of each order id.
    """
    versions = materialize(
        orders.groupBy(*ORDER_FIELDS).agg(
            F.max("arrived_at").alias("arrived_at"), F.count("*").alias("copies")
        )
    )

    def aggregate_daily(df: DataFrame, strategy: str, weight: Column) -> DataFrame:
        return df.groupBy(utc_date("order_timestamp").alias("order_date")).agg(
            F.lit(strategy).alias("way"),
            F.sum(weight).alias("orders"),
            F.sum(weight * order_amount()).alias("revenue"),
        )

    strategies = {
        "reported": (versions, F.col("copies")),
        "distinct": (versions, F.lit(1)),
        "current": (get_latest_versions(versions), F.lit(1)),
    }
    totals = (
        F.zeroifnull(F.sum(F.when(F.col("way") == strategy, F.col(metric)))).alias(
            f"{strategy}_{metric}"
        )
        for strategy in strategies
        for metric in ("orders", "revenue")
    )
    daily_totals = union_by_name(
        aggregate_daily(df, strategy, weight)
        for strategy, (df, weight) in strategies.items()
    )
    return daily_totals.groupBy("order_date").agg(*totals)


def find_split_accounts(orders: DataFrame) -> DataFrame:
    """Find customer ids that differ only in case or padding, splitting one lifetime value.

    `account_id` is the variant with the most orders, and `account_value` is the combined lifetime
    value of all variants.
    """
    customers = materialize(
        filter_not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("lifetime_value"),
        )
        .withColumn("account", ascii_lower(trim_padding("customer_id")))
    )
    canonical_id = F.min_by(
        "customer_id", F.struct(-F.col("total_orders"), "customer_id")
    )
    accounts = customers.groupBy("account").agg(
        canonical_id.alias("account_id"),
        F.count("*").alias("spellings"),
        F.sum("lifetime_value").alias("account_value"),
    )
    return customers.join(accounts.filter(F.col("spellings") > 1), "account").drop(
        "account"
    )
