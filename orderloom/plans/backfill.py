"""Backfill a date range of the streaming job's daily revenue from another order source."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_day_start
from orderloom.operators.enrich import to_bronze, to_cleaned_silver
from orderloom.streaming.incremental_job import GOLD, refresh_gold, silver_table
from orderloom.streaming.restatements import (
    Restatement,
    latest_range_value,
    record_restatement,
    read_restatements,
)
from orderloom.tables import Namespace


def backfill_daily_revenue(
    namespace: Namespace,
    orders: DataFrame,
    source: str,
    start_date: dt.date,
    end_date: dt.date,
) -> None:
    """Overwrite an inclusive date range in gold with totals from the valid raw `orders`.

    Dates in the range with no orders are removed. The restatement persists across restarts,
    refreshes and compaction. A late-arriving order is added to its date unless a restated order has
    the same ID. A failed backfill leaves gold unchanged.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first date {start_date} lies after the last date {end_date}"
        )
    # Filter on the stored timestamp rather than the derived date to allow predicate pushdown.
    order_ts = F.col("order_timestamp")
    in_range = (order_ts >= utc_day_start(start_date)) & (
        order_ts < utc_day_start(end_date + dt.timedelta(days=1))
    )
    silver_version = silver_table(namespace).require().number
    restatement = Restatement(
        start_date.isoformat(), end_date.isoformat(), source, silver_version
    )
    record_restatement(
        namespace, restatement, to_cleaned_silver(to_bronze(orders).filter(in_range))
    )
    refresh_gold(namespace)


def read_daily_revenue_with_source(
    namespace: Namespace, stream_source: str
) -> DataFrame:
    """Read daily revenue, adding the source of each day's orders as `source_table`."""
    restatements = read_restatements(namespace)
    source = F.coalesce(
        latest_range_value(restatements, [r.source for r in restatements]),
        F.lit(stream_source),
    )
    return namespace.read(GOLD.name).withColumn("source_table", source)
