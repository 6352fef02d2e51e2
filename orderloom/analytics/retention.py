"""Customer retention metrics, computed from cleaned orders.

Orders are first aggregated to one row per customer and day or month. Each customer's window
partition is then bounded by the date range, even for a hot key with a third of all orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start
from orderloom.operators.quality import filter_not_null


def _order_days(orders: DataFrame) -> DataFrame:
    """Return each known customer's distinct order dates, with the following one as `next_date`."""
    order_dates = filter_not_null(orders, "customer_id", "order_date").select(
        "customer_id", "order_date"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return order_dates.distinct().withColumn(
        "next_date", F.lead("order_date").over(customer_window)
    )


def count_active_customers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct customers over trailing calendar-day windows for each day with orders.

    A customer's order date counts until it leaves the window or their next order date supersedes
    it. This avoids double counting, so each count is a running sum of entries and exits.
    """
    gap = F.least(
        F.datediff("next_date", "order_date"), F.lit(max(window_sizes))
    ).alias("gap")
    gap_counts = _order_days(orders).groupBy("order_date", gap).count()

    def build_delta(window_size: int, offset_days: Column | int, sign: int) -> Column:
        return F.struct(
            F.date_add("order_date", offset_days).alias("order_date"),
            F.lit(window_size).alias("span"),
            (F.col("count") * sign).alias("change"),
        )

    entries = [build_delta(size, 0, 1) for size in window_sizes]
    exits = [
        build_delta(size, F.least("gap", F.lit(size)), -1) for size in window_sizes
    ]
    columns = {size: f"customers_{size}d" for size in window_sizes}
    net_changes = (
        F.sum(F.when(F.col("span") == size, F.col("change"))).alias(column)
        for size, column in columns.items()
    )
    return (
        gap_counts.select(F.inline(F.array(*entries, *exits)))
        .groupBy("order_date")
        .agg(F.bool_or(F.col("change") > 0).alias("has_orders"), *net_changes)
        .withColumns(
            {c: F.sum(c).over(Window.orderBy("order_date")) for c in columns.values()}
        )
        .filter("has_orders")
        .drop("has_orders")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative value per customer by first-order month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cohort_window) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def aggregate_new_vs_returning(orders: DataFrame) -> DataFrame:
    """Aggregate daily customers, orders and revenue by type: `new`, `returning` or `unknown`."""
    first_date = F.min("order_date").over(Window.partitionBy("customer_id"))
    customer_type = (
        F.when(F.col("customer_id").isNull(), "unknown")
        .when(F.col("order_date") == first_date, "new")
        .otherwise("returning")
    )
    return (
        filter_not_null(orders, "order_date")
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"))
        .withColumn("customer_type", customer_type)
        .groupBy("order_date", "customer_type")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _days_to_second_order(orders: DataFrame) -> DataFrame:
    """Count customers and repeat buyers by days from first order to second order or end of data."""
    by_customer = _order_days(orders).groupBy("customer_id")
    repeat_intervals = by_customer.agg(
        F.datediff(F.min("next_date"), F.min("order_date")).alias("wait"),
        F.max("order_date").alias("last_date"),
    )
    single_order_date = F.when(F.col("wait").isNull(), F.col("last_date")).alias(
        "only_date"
    )
    days_observed = F.datediff(
        F.max("last_date").over(Window.partitionBy()), "only_date"
    )
    return (
        repeat_intervals.groupBy("wait", single_order_date)
        .agg(F.count("*").alias("customers"), F.max("last_date").alias("last_date"))
        .withColumn("days_since_first", F.coalesce("wait", days_observed))
        .groupBy("days_since_first")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum(F.when(F.col("wait").isNotNull(), F.col("customers"))).alias(
                "repeaters"
            ),
        )
    )


def compute_repeat_purchase_curve(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative repeat purchase rate by days since the first order.

    Customers with no repeat purchase are right-censored: they are at risk only while observed.
    """
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days_since_first")))
    survival_prob = F.product(1 - F.col("repeaters") / F.col("at_risk"))
    return (
        _days_to_second_order(orders)
        .select("days_since_first", at_risk.alias("at_risk"), "repeaters")
        .filter(F.col("repeaters") > 0)
        .withColumn(
            "repeat_share", 1 - survival_prob.over(Window.orderBy("days_since_first"))
        )
    )
