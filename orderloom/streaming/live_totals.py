"""Gold aggregates maintained incrementally by adding new orders to the stored totals."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import HOUR, floor_timestamp, to_microseconds
from orderloom.operators.enrich import to_cleaned_silver
from orderloom.operators.quality import fails
from orderloom.session import run_concurrently
from orderloom.streaming.refresh import append_stream, merge_stream
from orderloom.tables import Layout, Namespace, TableSpec
from orderloom.tables.partitioned import utc_month_of

CUSTOMER_LTV = TableSpec(
    "gold_customer_ltv_stream", "Lifetime value per customer", "gold"
)
HOURLY_REVENUE = TableSpec(
    "gold_hourly_category_revenue", "Revenue per hour and category", "gold"
)
LATE_ORDERS = TableSpec(
    "late_orders", "Valid orders left out of hourly revenue", "silver"
)

LTV_LAYOUT = Layout(fold="""
    SELECT customer_id, sum(total_orders) AS total_orders, sum(lifetime_value) AS lifetime_value,
           min(first_order_date) AS first_order_date, max(last_order_date) AS last_order_date,
           sum(lifetime_value) / sum(total_orders) AS avg_order_value
    FROM {rows} GROUP BY customer_id""")


def as_customer_totals(deliveries: DataFrame) -> DataFrame:
    """Map each valid order to a single-order partial aggregate of customer lifetime value."""
    return to_cleaned_silver(deliveries).select(
        "customer_id",
        F.lit(1).alias("total_orders"),
        F.col("total_amount").alias("lifetime_value"),
        F.col("order_date").alias("first_order_date"),
        F.col("order_date").alias("last_order_date"),
    )


def refresh_customer_ltv(deliveries: DataFrame, namespace: Namespace) -> None:
    """Append partial totals for new valid orders; the table sums them per customer on read."""
    table = namespace.partitioned_table(CUSTOMER_LTV, LTV_LAYOUT)
    append_stream(as_customer_totals(deliveries), table)


def _as_hourly_totals(orders: DataFrame) -> DataFrame:
    return orders.select(
        floor_timestamp("order_timestamp", HOUR).alias("hour_start"),
        "product_category",
        F.lit(1).alias("total_orders"),
        F.col("quantity").alias("units_sold"),
        F.col("total_amount").alias("revenue"),
    )


def _aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("total_orders", "units_sold", "revenue")
    )
    return totals.groupBy("hour_start", "product_category").agg(*sums)


def refresh_hourly_revenue(
    deliveries: DataFrame, namespace: Namespace, max_delay: dt.timedelta = 48 * HOUR
) -> None:
    """Merge new valid orders into hourly category revenue, storing late or undated ones separately.

    Lateness is determined by each order's event time and arrival time. With a watermark, it would
    depend on which other rows happen to be in the same refresh.
    """
    orders = to_cleaned_silver(deliveries)
    cutoff_micros = F.unix_micros("arrived_at") - to_microseconds(max_delay)
    is_on_time = F.unix_micros("order_timestamp") >= cutoff_micros
    on_time_df = orders.filter(is_on_time).select(
        "order_timestamp", "product_category", "quantity", "total_amount"
    )
    hourly_table = namespace.table(HOURLY_REVENUE)
    late_table = namespace.partitioned_table(
        LATE_ORDERS, Layout(utc_month_of("arrived_at"))
    )
    run_concurrently(
        namespace.spark,
        [
            partial(
                merge_stream,
                on_time_df,
                hourly_table,
                _as_hourly_totals,
                _aggregate_hourly_totals,
            ),
            partial(append_stream, orders.filter(fails(is_on_time)), late_table),
        ],
    )
