"""Recover quarantined orders by repairing them from the batch extract.

Recovered orders are stored in silver with a null `arrived_at`, as they did not come from the feed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_where
from orderloom.operators.enrich import to_bronze, to_cleaned_silver
from orderloom.operators.frames import broadcast_if_small, materialize_with_metrics
from orderloom.operators.quality import ORDER_RULES, Rules
from orderloom.operators.reports import sales_measures
from orderloom.sources.schemas import ORDER_FIELDS
from orderloom.streaming.incremental_job import silver_table
from orderloom.streaming.refresh import refresh_summary
from orderloom.streaming.rule_outcomes import quarantine_table
from orderloom.tables import Namespace, TableSpec

RECOVERED_REVENUE = TableSpec(
    "gold_daily_revenue_recovered",
    "Daily revenue and its part from recovered orders",
    "gold",
)


@dataclass(frozen=True)
class Recovery:
    """Counts from a run: orders recovered to silver, and quarantine rows cleared and remaining."""

    recovered_orders: int
    cleared_rows: int
    remaining_rows: int


def refresh_recovered_revenue(namespace: Namespace) -> None:
    """Refresh daily revenue from silver, with separate totals for recovered orders."""
    silver = silver_table(namespace)
    is_recovered = F.isnull("arrived_at")
    version = silver.sync()

    def summarize(months: set[str]) -> DataFrame:
        by_date = silver.read_partitions(months, version).groupBy("order_date")
        return by_date.agg(
            *sales_measures("daily_revenue"),
            F.count_if(is_recovered).alias("recovered_orders"),
            sum_where(is_recovered).alias("recovered_revenue"),
        )

    refresh_summary(
        namespace.table(RECOVERED_REVENUE), version.changed, summarize, silver.layout
    )


def _find_repairs(
    quarantined: DataFrame, silver: DataFrame, extract: DataFrame
) -> DataFrame:
    """Return the extract row for each quarantined ID not in silver, unless its rows conflict."""
    quarantined_ids = broadcast_if_small(quarantined.select("order_id").distinct())
    existing_ids = (
        silver.join(quarantined_ids, "order_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    order_struct = F.struct(*ORDER_FIELDS)
    return (
        to_bronze(extract)
        .join(quarantined_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.min(order_struct).alias("lowest"), F.max(order_struct).alias("highest"))
        .filter("lowest = highest")
        .join(existing_ids, "order_id", "left_anti")
        .select("lowest.*", F.lit(None).cast("timestamp").alias("arrived_at"))
    )


def recover_orders(
    extract: DataFrame, namespace: Namespace, rules: Rules = ORDER_RULES
) -> Recovery:
    """Recover to silver each quarantined order that has one valid, unambiguous extract row.

    IDs already in silver are skipped, so recovery is idempotent and the next run completes an
    interrupted one. Rows with recovered IDs are removed from the quarantine table.
    """
    silver = silver_table(namespace)
    quarantine = quarantine_table(namespace)
    repaired, metrics = materialize_with_metrics(
        to_cleaned_silver(
            _find_repairs(quarantine.read(), silver.read(), extract), rules
        ),
        orders=F.count("*"),
    )
    if metrics["orders"]:
        silver.append(repaired)

    recovered_ids = broadcast_if_small(
        silver.read().filter("arrived_at IS NULL").select("order_id")
    )
    cleared_count = (
        quarantine.read().join(recovered_ids, "order_id", "left_semi").count()
    )
    if cleared_count:
        quarantine.rewrite(lambda df: df.join(recovered_ids, "order_id", "left_anti"))
    refresh_recovered_revenue(namespace)
    return Recovery(metrics["orders"], cleared_count, quarantine.read().count())
