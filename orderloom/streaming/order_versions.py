"""Deduplicate orders across refreshes and track the latest version of each order id.

Redeliveries can arrive months later, so deduplication state can never expire. The stored table
serves as that state, so executors do not have to maintain a streaming state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.enrich import to_bronze
from orderloom.operators.quality import filter_not_null, filter_valid
from orderloom.operators.versions import PRECEDENCE
from orderloom.sources.schemas import FEED_SCHEMA, ORDER_FIELDS
from orderloom.streaming.merging import read_merge_candidates
from orderloom.streaming.refresh import append_stream, process_micro_batches
from orderloom.tables import Layout, Namespace, TableSpec
from orderloom.tables.partitioned import utc_month_of

DISTINCT_ORDERS = TableSpec(
    "silver_orders_distinct", "Valid orders without redeliveries", "silver"
)
CURRENT_ORDERS = TableSpec(
    "silver_orders_current", "The newest version of each order", "silver"
)

_LATEST_VERSION_LAYOUT = Layout(fold=f"""
    SELECT order_id, {", ".join(f"winner.{name}" for name in FEED_SCHEMA.names[1:])} FROM (
        SELECT order_id, max(struct({", ".join(PRECEDENCE)})) AS winner
        FROM {{rows}} GROUP BY order_id)""")


def refresh_distinct_orders(deliveries: DataFrame, namespace: Namespace) -> None:
    """Append valid orders that are not already stored, deduplicating on all six order columns.

    Duplicates share a timestamp, so only the months present in the batch are scanned. Grouping
    instead of joining lets partial aggregation collapse duplicates before the shuffle.
    """
    table = namespace.partitioned_table(
        DISTINCT_ORDERS, Layout(utc_month_of("order_timestamp"))
    )

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        new_df = (
            read_merge_candidates(table, batch_df, ["order_id"])
            .withColumn("seen", F.lit(True))
            .unionByName(batch_df.withColumn("seen", F.lit(False)))
            .groupBy(*ORDER_FIELDS)
            .agg(F.bool_or("seen").alias("seen"))
            .filter(~F.col("seen"))
        )
        table.append(new_df.drop("seen"), bookmark)

    process_micro_batches(
        filter_valid(deliveries).select(*ORDER_FIELDS), table, write_batch
    )


def seed_current_orders(extract: DataFrame, namespace: Namespace) -> None:
    """Merge in an extract. Its rows have no arrival time, so streamed versions take precedence."""
    versions = filter_not_null(to_bronze(extract), "order_id").select(
        *ORDER_FIELDS, F.lit(None).cast("timestamp").alias("arrived_at")
    )
    namespace.partitioned_table(CURRENT_ORDERS, _LATEST_VERSION_LAYOUT).append(versions)


def refresh_current_orders(deliveries: DataFrame, namespace: Namespace) -> None:
    """Upsert a stream of orders, keeping the latest version of each order id.

    Uses merge-on-read: a refresh appends its latest version of each id without reading existing
    rows. Reads resolve the latest version per id, and compaction removes superseded versions.
    """
    versions = filter_not_null(deliveries, "order_id").select(*FEED_SCHEMA.names)
    append_stream(
        versions, namespace.partitioned_table(CURRENT_ORDERS, _LATEST_VERSION_LAYOUT)
    )
