"""Revenue reports over time, computed from silver orders.

Each report first aggregates orders to a daily or coarser grain. Window functions run only on those
aggregates, so their input size is bounded by the date range rather than by order volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import local_date, month_start
from orderloom.functions.money import sum_where
from orderloom.operators.quality import filter_not_null
from orderloom.operators.reports import sales_measures
from orderloom.operators.running import percentiles

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_revenue_by_day(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute `daily_revenue` by `order_date` and any extra keys, omitting days without orders."""
    valid_orders = filter_not_null(orders, "order_date")
    return valid_orders.groupBy(*keys, "order_date").agg(
        F.sum("total_amount").alias("daily_revenue")
    )


def aggregate_by_weekday_and_hour(silver_orders: DataFrame) -> DataFrame:
    """Aggregate batch silver sales by weekday (Monday = 1) and `order_hour`."""
    weekday = (F.weekday("order_date") + 1).alias("order_weekday")
    return silver_orders.groupBy(weekday, "order_hour").agg(*sales_measures("revenue"))


def aggregate_by_local_day(orders: DataFrame, timezone: str) -> DataFrame:
    """Aggregate sales by calendar day in `timezone`, accounting for daylight saving time."""
    day = local_date("order_timestamp", timezone).alias("local_date")
    return orders.groupBy(day).agg(*sales_measures("daily_revenue"))


def rollup_by_month_and_category(orders: DataFrame) -> DataFrame:
    """Aggregate sales by month and category with all subtotals; `grain` names the grouping set.

    Distinct customers are recounted at each grain, from one row per customer, month and category.
    """
    grains = F.array(*map(F.lit, ("month_category", "month", "category", "total")))
    totals = [
        F.sum(name).alias(name)
        for name in ("total_orders", "total_units_sold", "revenue")
    ]
    rolled_up = (
        orders.groupBy(
            month_start("order_date").alias("order_month"),
            "product_category",
            "customer_id",
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("total_amount").alias("revenue"),
        )
        .cube("order_month", "product_category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *totals,
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return rolled_up.select(
        "grain", *(name for name in rolled_up.columns if name != "grain")
    )


def compute_category_trend(orders: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, month-to-date and week-ago revenue per category.

    Windows are measured in calendar days. A day without orders has no row and counts as 0.
    """
    day_window = Window.partitionBy("product_category").orderBy(
        F.unix_date("order_date")
    )
    month_window = Window.partitionBy(
        "product_category", month_start("order_date")
    ).orderBy("order_date")
    revenue = F.sum("daily_revenue")
    return aggregate_revenue_by_day(orders, "product_category").withColumns(
        {
            "revenue_7d": revenue.over(day_window.rangeBetween(-6, 0)),
            "month_to_date": revenue.over(month_window),
            "week_ago_revenue": F.coalesce(
                revenue.over(day_window.rangeBetween(-7, -7)), F.lit(0.0)
            ),
        }
    )


def detect_revenue_anomalies(
    orders: DataFrame, factor: float = 2, lookback_weeks: int = 4
) -> DataFrame:
    """Find days with revenue more than `factor` times above or below that weekday's recent median.

    Each daily total is exploded to the same weekday in the next `lookback_weeks` weeks. Days without
    orders therefore get a row and can be flagged as drops, up to the last order date.
    """
    lookbacks = range(1, lookback_weeks + 1)
    week_offset = F.col("weeks_later")
    history = F.sort_array(
        F.array(*(sum_where(week_offset == n, "earned") for n in lookbacks))
    )
    revenue = F.col("daily_revenue")
    baseline = F.col("baseline")
    is_spike = revenue > baseline * factor
    is_drop = revenue < baseline / factor
    return (
        aggregate_revenue_by_day(orders)
        .withColumnRenamed("daily_revenue", "earned")
        .withColumn("last_date", F.max("order_date").over(Window.partitionBy()))
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .withColumn("order_date", F.date_add("order_date", week_offset * 7))
        .filter(F.col("order_date") <= F.col("last_date"))
        .groupBy("order_date")
        .agg(
            sum_where(week_offset == 0, "earned").alias("daily_revenue"),
            (
                (history[(lookback_weeks - 1) // 2] + history[lookback_weeks // 2]) / 2
            ).alias("baseline"),
        )
        .withColumn("direction", F.when(is_spike, "spike").when(is_drop, "drop"))
        .filter((baseline > 0) & F.col("direction").isNotNull())
    )


def compute_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of the order amount per category."""
    category_percentiles = percentiles(
        orders, ["product_category"], "total_amount", ORDER_VALUE_QUANTILES
    )
    return category_percentiles.withColumnRenamed("n", "total_orders")
