"""Sessionize each customer's orders using a 30-minute inactivity gap.

Spark's `session_window` either evicts sessions older than the watermark or rewrites all sessions on
each refresh. Here each new order starts as its own session and is merged with nearby stored ones,
so an arbitrarily late order can extend a session or merge two. A refresh appends only a changelog:
new sessions with a `change` of 1, and retractions of superseded sessions with -1.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import floor_timestamp, to_microseconds, utc_date
from orderloom.operators.enrich import to_cleaned_silver
from orderloom.operators.frames import materialize
from orderloom.operators.quality import filter_not_null
from orderloom.streaming.merging import read_merge_candidates
from orderloom.streaming.refresh import process_micro_batches
from orderloom.tables import Layout, Namespace, TableSpec
from orderloom.tables.partitioned import utc_month_of

SESSIONS = TableSpec(
    "gold_shopping_sessions", "Each customer's shopping sessions", "gold"
)

SESSION_GAP = dt.timedelta(minutes=30)

# Sentinel used as the day of sessions that span midnight and as the month of sessions that span a
# month boundary. These are rare, and every refresh checks them for merge candidates.
_CROSS_MONTH_PARTITION = "DATE '1999-12-31'"

_NET_CHANGES_LAYOUT = Layout(
    f"if({utc_month_of('session_start')} = {utc_month_of('session_end')}, "
    f"{utc_month_of('session_start')}, {_CROSS_MONTH_PARTITION})",
    hidden=[Layout.partition, "day", "change"],
    fold="""
    SELECT * FROM (
        SELECT customer_id, session_start, session_end, total_orders, max(revenue) AS revenue,
               day, sum(change) AS change
        FROM {rows} GROUP BY ALL)
    WHERE change <> 0""",
)


def _session_totals() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("revenue").alias("revenue"),
    ]


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `SESSION_GAP` apart.

    Sessions that start in the same 30-minute slot always merge, so they are pre-aggregated.
    This limits the window function's input to 48 rows per customer per day.
    """
    slot = floor_timestamp("session_start", SESSION_GAP).alias("slot")
    window = Window.partitionBy("customer_id").orderBy("slot")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.unix_micros("session_start") - F.unix_micros(
        F.max("session_end").over(preceding)
    )
    return (
        sessions.groupBy("customer_id", slot)
        .agg(*_session_totals())
        .withColumn("after_pause", gap > to_microseconds(SESSION_GAP))
        .withColumn("session_no", F.count_if("after_pause").over(window))
        .groupBy("customer_id", "session_no")
        .agg(*_session_totals())
        .drop("session_no")
    )


def _as_sessions(deliveries: DataFrame) -> DataFrame:
    return filter_not_null(
        to_cleaned_silver(deliveries), "customer_id", "order_timestamp"
    ).select(
        "customer_id",
        F.col("order_timestamp").alias("session_start"),
        F.col("order_timestamp").alias("session_end"),
        F.lit(1).cast("long").alias("total_orders"),
        F.col("total_amount").alias("revenue"),
    )


def _as_changes(sessions: DataFrame, change: int) -> DataFrame:
    start_date = utc_date("session_start")
    end_date = utc_date("session_end")
    day = F.when(start_date == end_date, start_date).otherwise(
        F.expr(_CROSS_MONTH_PARTITION)
    )
    return sessions.withColumns({"day": day, "change": F.lit(change)})


def _candidate_session_keys(orders: DataFrame) -> DataFrame:
    """Return the customer, `day` and partition keys of sessions that new orders could extend."""
    start_micros = F.unix_micros("session_start")
    gap = to_microseconds(SESSION_GAP)
    bounds = F.array(
        *(F.timestamp_micros(start_micros + offset) for offset in (-gap, gap))
    )
    day = utc_date("edge")
    month = F.expr(utc_month_of("edge"))
    sentinel = F.expr(_CROSS_MONTH_PARTITION)
    keys = (
        F.struct(day_key.alias("day"), partition_key.alias(Layout.partition))
        for day_key, partition_key in (
            (day, month),
            (sentinel, month),
            (sentinel, sentinel),
        )
    )
    exploded = orders.withColumn("edge", F.explode(bounds))
    return materialize(
        exploded.select("customer_id", F.inline(F.array(*keys))).distinct()
    )


def refresh_sessions(deliveries: DataFrame, namespace: Namespace) -> None:
    """Merge new valid orders into the stored sessions and retract superseded sessions."""
    table = namespace.partitioned_table(SESSIONS, _NET_CHANGES_LAYOUT)
    stream = _as_sessions(deliveries)

    def write_batch(orders: DataFrame, bookmark: dict) -> None:
        changes = read_merge_candidates(
            table, _candidate_session_keys(orders), ["customer_id", "day"]
        )
        existing = table.spark.sql(_NET_CHANGES_LAYOUT.fold, rows=changes).select(
            *orders.columns
        )
        merged = merge_sessions(existing.unionByName(orders))
        table.append(
            _as_changes(merged, 1).unionByName(_as_changes(existing, -1)), bookmark
        )

    process_micro_batches(
        stream, table, write_batch, columns=_as_changes(stream, 1).schema
    )
