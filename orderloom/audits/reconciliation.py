"""Reconciliation of the batch and streaming silver tables.

The two sides are unioned and aggregated instead of joined. This makes the comparison null-safe,
and duplicate rows are combined before the shuffle instead of causing join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_where
from orderloom.operators.frames import broadcast_if_small, materialize
from orderloom.sources.schemas import ORDER_FIELDS

REVENUE_TOLERANCE = 0.005


def _union_batch_and_stream(
    batch: DataFrame, stream: DataFrame, *columns: str
) -> DataFrame:
    return batch.select(*columns, F.lit(True).alias("in_batch")).union(
        stream.select(*columns, F.lit(False))
    )


def reconcile_daily_totals(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Compare daily batch and stream order counts and revenue, with a half-cent tolerance."""
    in_batch = F.col("in_batch")
    counts_match = F.col("batch_orders") == F.col("stream_orders")
    revenue_matches = (
        F.abs(F.col("batch_revenue") - F.col("stream_revenue")) < REVENUE_TOLERANCE
    )
    status = (
        F.when(F.col("stream_orders") == 0, "batch_only")
        .when(F.col("batch_orders") == 0, "stream_only")
        .when(counts_match & revenue_matches, "match")
        .otherwise("differs")
    )
    return (
        _union_batch_and_stream(batch, stream, "order_date", "total_amount")
        .groupBy("order_date")
        .agg(
            F.count_if(in_batch).alias("batch_orders"),
            F.count_if(~in_batch).alias("stream_orders"),
            sum_where(in_batch).alias("batch_revenue"),
            sum_where(~in_batch).alias("stream_revenue"),
        )
        .withColumn("status", status)
    )


def diff_orders(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return distinct order rows whose batch and stream counts differ, with the mismatch type.

    `copies`: the row exists on both sides.
    `changed`: the row is missing from one side, which has a different row with the same order id.
    `batch_only`, `stream_only`: the order id exists on only one side.
    """
    combined = _union_batch_and_stream(batch, stream, *ORDER_FIELDS)
    in_batch = F.col("in_batch")
    batch_copies = F.col("batch_copies")
    stream_copies = F.col("stream_copies")
    mismatches = materialize(
        combined.groupBy(*ORDER_FIELDS)
        .agg(
            F.count_if(in_batch).alias("batch_copies"),
            F.count_if(~in_batch).alias("stream_copies"),
        )
        .filter(batch_copies != stream_copies)
    )
    join_condition = F.col("order_id").eqNullSafe(F.col("lone_id"))
    mismatched_ids = broadcast_if_small(
        mismatches.select(F.col("order_id").alias("lone_id")).distinct()
    )
    one_sided_ids = (
        combined.join(mismatched_ids, join_condition, "left_semi")
        .groupBy(F.col("order_id").alias("lone_id"))
        .agg((F.min(in_batch) == F.max(in_batch)).alias("one_sided"))
        .filter("one_sided")
    )
    mismatch_type = (
        F.when((batch_copies > 0) & (stream_copies > 0), "copies")
        .when(F.col("one_sided").isNull(), "changed")
        .when(batch_copies > 0, "batch_only")
        .otherwise("stream_only")
    )
    return mismatches.join(
        broadcast_if_small(one_sided_ids), join_condition, "left"
    ).select(*mismatches.columns, mismatch_type.alias("difference"))
