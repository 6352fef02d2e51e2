"""Deduplicate orders that were delivered in multiple versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.schemas import FEED_SCHEMA

# Versions are compared on these columns in order and the greatest is kept; nulls sort lowest.
PRECEDENCE = (
    "arrived_at",
    "order_timestamp",
    "quantity",
    "unit_price",
    "customer_id",
    "product_name",
)


def get_latest_versions(order_versions: DataFrame) -> DataFrame:
    """Return the latest row per order id. Any subset of the input may be deduplicated first."""
    latest = order_versions.groupBy("order_id").agg(
        F.max(F.struct(*PRECEDENCE)).alias("winner")
    )
    return latest.select("order_id", "winner.*").select(*FEED_SCHEMA.names)
