"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.revenue import ORDER_VALUE_QUANTILES
from orderloom.functions.calendar import month_start, week_start
from orderloom.operators.quality import filter_not_null
from orderloom.tables import TableSpec

CUSTOMER_SKETCHES = TableSpec(
    "gold_daily_customer_sketches",
    "Mergeable summaries of each day's customers",
    "gold",
)

# 2^14 registers: at most 16 KiB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of known customers, along with their order count."""
    # The sketch ignores empty strings, which are valid customer IDs, so hash the IDs first.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("order_date")
        .agg(F.count("*").alias("total_orders"), customer_sketch.alias("customers"))
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to count orders and estimate distinct customers by day, week and month."""
    day = F.col("order_date")
    periods = {"day": day, "week": week_start(day), "month": month_start(day)}
    return (
        sketches.withColumns(periods)
        .unpivot(["total_orders", "customers"], [*periods], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_monthly_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the order amount per month and category."""
    # The quantile sketch cannot sort NaN, so replace it with infinity and restore it by rank.
    amount = F.nanvl("total_amount", F.lit(float("inf")))
    fractions = [*ORDER_VALUE_QUANTILES.values()]
    summaries = (
        filter_not_null(orders, "order_date")
        .groupBy(month_start("order_date").alias("order_month"), "product_category")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(~F.isnan("total_amount")).alias("numbers"),
            F.percentile_approx(amount, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    quantiles = {
        name: F.when(
            fraction * F.col("total_orders") > F.col("numbers"), float("nan")
        ).otherwise(F.col("estimates")[i])
        for i, (name, fraction) in enumerate(ORDER_VALUE_QUANTILES.items())
    }
    return summaries.withColumns(quantiles).drop("numbers", "estimates")
