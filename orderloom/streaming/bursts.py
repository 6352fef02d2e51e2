"""Alerts on customers who place many orders within minutes, a sign of retry storms or abuse.

Distinct counts are not additive, and a late row may push an old window over the threshold. The
stream is therefore stored in a narrow table, and each customer-day with new rows is recomputed.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import floor_timestamp, utc_date
from orderloom.operators.frames import empty_frame
from orderloom.operators.quality import filter_not_null
from orderloom.streaming.merging import read_merge_candidates
from orderloom.streaming.refresh import process_micro_batches
from orderloom.tables import Layout, Namespace, TableSpec
from orderloom.tables.partitioned import month_of

ACTIVITY = TableSpec("silver_order_activity", "Who placed which order when", "silver")
ALERTS = TableSpec(
    "gold_order_bursts", "Customers with many orders in ten minutes", "gold"
)

# Slide interval of the clock-aligned sliding windows. Each window spans two intervals.
STEP = dt.timedelta(minutes=5)
MIN_ORDERS = 5

_COLUMNS = ("customer_id", "order_id", "order_timestamp")
_WINDOW = ("customer_id", "window_start")

# A window only gains orders, so its latest alert has the highest count and widest time range.
_MAX_COUNT_LAYOUT = Layout(fold="""
    SELECT customer_id, window_start, max(distinct_orders) AS distinct_orders,
           min(first_order_at) AS first_order_at, max(last_order_at) AS last_order_at
    FROM {rows} GROUP BY customer_id, window_start""")


def _window_starts() -> list[Column]:
    latest_start = floor_timestamp("order_timestamp", STEP)
    return [
        F.timestamp_seconds(F.unix_seconds(latest_start) - STEP.seconds),
        latest_start,
    ]


def _explode_window_days(deliveries: DataFrame) -> DataFrame:
    """Emit each row once per window start date; rows just after midnight UTC have two."""
    days = F.array_distinct(F.array(*map(utc_date, _window_starts())))
    return filter_not_null(deliveries, *_COLUMNS).select(
        *_COLUMNS, F.explode(days).alias("window_day")
    )


def _detect_bursts(activity: DataFrame) -> DataFrame:
    """Compute alerts for windows that contain at least one `is_new` row."""
    return (
        activity.withColumn("window_start", F.explode(F.array(*_window_starts())))
        .filter(utc_date("window_start") == F.col("window_day"))
        .groupBy(*_WINDOW)
        .agg(
            F.count_distinct("order_id").alias("distinct_orders"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter(F.col("is_new") & (F.col("distinct_orders") >= MIN_ORDERS))
        .drop("is_new")
    )


def refresh_order_bursts(deliveries: DataFrame, namespace: Namespace) -> None:
    """Maintain one alert per customer and window with at least `MIN_ORDERS` distinct order ids."""
    stream = _explode_window_days(deliveries)
    activity = namespace.partitioned_table(ACTIVITY, Layout(month_of("window_day")))
    alerts = namespace.partitioned_table(ALERTS, _MAX_COUNT_LAYOUT)
    if alerts.current() is None:
        empty_df = empty_frame(namespace.spark, stream.schema)
        alerts.clear(_detect_bursts(empty_df.withColumn("is_new", F.lit(True))).schema)

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        existing_df = read_merge_candidates(
            activity, batch_df, ["customer_id", "window_day"]
        )
        combined_df = existing_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True)), True
        )
        # Write alerts first: appending them is idempotent, so retrying the batch is safe.
        alerts.append(_detect_bursts(combined_df))
        activity.append(batch_df, bookmark)

    process_micro_batches(stream, activity, write_batch)
