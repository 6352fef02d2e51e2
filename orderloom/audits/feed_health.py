"""Data quality audits for the raw order feed and their impact on the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from orderloom.functions.calendar import utc_date
from orderloom.functions.money import order_amount, sum_where
from orderloom.operators.enrich import enrich_orders
from orderloom.operators.frames import union_by_name
from orderloom.operators.hot_keys import frequent_keys, find_hot_values
from orderloom.operators.quality import (
    NEGATIVE_AMOUNT,
    NOT_EMPTY,
    NULL_ORDER_ID,
    ORDER_RULES,
    Gate,
    Rules,
    failed_rules,
    gate_report,
    filter_not_null,
)
from orderloom.sources.schemas import ORDER_FIELDS

PASS = "pass"

REQUIRED_FIELDS = Gate.no_rows(
    "required_fields", " OR ".join(f"{name} IS NULL" for name in ORDER_FIELDS)
)
BATCH_GATES = (NOT_EMPTY, NULL_ORDER_ID, NEGATIVE_AMOUNT, REQUIRED_FIELDS)


def evaluate_gates_by_source(
    sources: dict[str, DataFrame], gates: Sequence[Gate] = BATCH_GATES
) -> DataFrame:
    """Evaluate the quality gates against each raw order source, in one pass per source."""
    return union_by_name(
        gate_report(enrich_orders(orders), gates).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, orders in sources.items()
    )


def _range_metric(value: Column, data_type: DataType) -> Column:
    return (F.length(value) if isinstance(data_type, StringType) else value).cast(
        "double"
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and range.

    The range uses the value for numbers, the length for strings and epoch seconds for
    timestamps. Each column is scanned and aggregated separately.
    """

    def profile_column(column: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        metric = _range_metric(value, df.schema[column].dataType)
        value_counts = df.groupBy(F.col(column).alias("value")).count()
        return value_counts.agg(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(frequency)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.zeroifnull(F.max(F.when(value.isNotNull(), frequency))).alias(
                "top_count"
            ),
            F.min(metric).alias("min_measure"),
            F.max(metric).alias("max_measure"),
        )

    return union_by_name(map(profile_column, columns))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return each column's values that occur in at least `min_share` of rows, with their counts.

    The first pass finds at most `2 / min_share` candidates per column and the second counts only
    those, so the counts are exact and memory use does not grow with key cardinality.
    """
    conditions = frequent_keys(df, [[column] for column in columns], min_share / 2)
    candidates = (
        F.when(is_candidate, F.col(column).cast("string")).alias(column)
        for column, is_candidate in zip(columns, conditions, strict=True)
    )
    total_rows = F.sum("approx_rows").over(Window.partitionBy("key_column"))
    return (
        df.select(*candidates)
        .unpivot([], columns, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("share", F.col("approx_rows") / total_rows)
        .filter(F.col("key_value").isNotNull() & (F.col("share") >= min_share))
        .drop("share")
    )


def compare_validation_policies(
    orders: DataFrame, rules: Rules = ORDER_RULES
) -> DataFrame:
    """Aggregate row count and total amount by batch gate verdict and streaming rule verdict."""
    batch_verdict = (
        F.when(F.col("order_id").isNull(), NULL_ORDER_ID.name)
        .when(F.col("total_amount") < 0, NEGATIVE_AMOUNT.name)
        .otherwise(PASS)
    )
    stream_verdict = F.coalesce(F.nullif(failed_rules(rules), F.lit("")), F.lit(PASS))
    return (
        enrich_orders(orders)
        .groupBy(
            batch_verdict.alias("batch_verdict"), stream_verdict.alias("stream_verdict")
        )
        .agg(
            F.count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
        )
    )


def _find_duplicates_with_window(deliveries: DataFrame, is_valid: Column) -> DataFrame:
    """Find duplicate orders in a single shuffle that sends all rows of an order id to one task.

    The first row of each version carries that version's row count in `copies`. The last row of
    each order id is kept as its summary.
    """
    version_window = Window.partitionBy("order_id").orderBy(*ORDER_FIELDS)
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num, first_row, last_row = (
        expr.over(version_window) for expr in (F.row_number(), F.rank(), F.count("*"))
    )
    revenue = F.sum(F.when(is_valid, order_amount() * F.col("copies"))).over(
        full_window
    )
    return (
        deliveries.withColumn("deliveries", F.count("*").over(full_window))
        .filter(F.col("deliveries") > 1)
        .withColumns(
            {
                "place": row_num,
                "copies": F.when(row_num == first_row, last_row - first_row + 1),
            }
        )
        .select(
            "order_id",
            "deliveries",
            F.dense_rank().over(version_window).cast("bigint").alias("versions"),
            F.min("arrived_at").over(full_window).alias("first_arrived_at"),
            F.max("arrived_at").over(full_window).alias("last_arrived_at"),
            F.coalesce(revenue, F.lit(0.0)).alias("counted_revenue"),
            "place",
        )
        .filter(F.col("place") == F.col("deliveries"))
        .drop("place")
    )


def _find_duplicates_with_aggregation(
    deliveries: DataFrame, is_valid: Column
) -> DataFrame:
    """Find duplicate orders with a two-stage aggregation.

    This takes two shuffles, but combines identical rows first and distributes the versions of an
    order id across tasks.
    """
    return (
        deliveries.groupBy(*ORDER_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
            sum_where(is_valid, order_amount() * F.col("copies")).alias(
                "counted_revenue"
            ),
        )
        .filter(F.col("deliveries") > 1)
    )


def find_duplicate_orders(deliveries: DataFrame) -> DataFrame:
    """Return duplicated order ids with their delivery count, version count and arrival range.

    `counted_revenue` is the total that an id's deliveries contribute to the streaming reports.
    Most ids are unique, so pre-aggregation only pays off for hot keys too large for one task.
    """
    is_valid = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    keyed_deliveries = filter_not_null(deliveries, "order_id")
    is_hot_key = F.col("order_id").isin(find_hot_values(keyed_deliveries, "order_id"))
    non_hot_duplicates = _find_duplicates_with_window(
        keyed_deliveries.filter(~is_hot_key), is_valid
    )
    return non_hot_duplicates.unionByName(
        _find_duplicates_with_aggregation(keyed_deliveries.filter(is_hot_key), is_valid)
    )


def profile_arrival_lateness(orders: DataFrame) -> DataFrame:
    """Compute count, revenue and cumulative revenue share of cleaned orders by calendar days late.

    The cumulative share needs a single-partition sort, but only over one row per `days_late`.
    """
    days_late = F.datediff(utc_date("arrived_at"), "order_date").alias("days_late")
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("revenue").over(running_window) / F.sum("revenue").over(
        full_window
    )
    return (
        filter_not_null(orders, "order_timestamp")
        .groupBy(days_late)
        .agg(F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"))
        .withColumn("cumulative_share", cumulative_share)
    )
