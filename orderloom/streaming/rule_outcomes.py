"""Load silver while recording data quality metrics or quarantining invalid rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_date
from orderloom.operators.enrich import enrich_orders
from orderloom.operators.quality import (
    ORDER_RULES,
    Rules,
    count_by_rule,
    filter_invalid,
)
from orderloom.session import run_concurrently
from orderloom.streaming.incremental_job import append_silver
from orderloom.streaming.refresh import append_stream, merge_stream
from orderloom.tables import Layout, Namespace, PartitionedTable, TableSpec
from orderloom.tables.partitioned import utc_month_of

METRICS = TableSpec(
    "silver_rule_metrics", "Rows passing and failing each rule per day", "silver"
)
QUARANTINE = TableSpec(
    "quarantined_orders", "Dropped orders and the rules they failed", "bronze"
)


def refresh_rule_metrics(
    deliveries: DataFrame, namespace: Namespace, rules: Rules = ORDER_RULES
) -> None:
    """Append valid orders to silver, and count passes and failures per arrival date and rule."""

    def count_outcomes(df: DataFrame) -> DataFrame:
        with_arrival_date = df.withColumn("arrival_date", utc_date("arrived_at"))
        return count_by_rule(with_arrival_date, ["arrival_date"], rules)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("arrival_date", "rule_name").agg(
            F.sum("passed_rows").alias("passed_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )

    metrics = namespace.table(METRICS)
    run_concurrently(
        namespace.spark,
        [
            partial(append_silver, deliveries, namespace, rules),
            partial(
                merge_stream,
                enrich_orders(deliveries),
                metrics,
                count_outcomes,
                sum_counts,
            ),
        ],
    )


def quarantine_table(namespace: Namespace) -> PartitionedTable:
    """Return the quarantine table, partitioned by arrival month."""
    return namespace.partitioned_table(QUARANTINE, Layout(utc_month_of("arrived_at")))


def refresh_quarantine(
    deliveries: DataFrame, namespace: Namespace, rules: Rules = ORDER_RULES
) -> None:
    """Append valid orders to silver and quarantine invalid ones with their `failed_rules`."""
    quarantine = quarantine_table(namespace)
    invalid = filter_invalid(enrich_orders(deliveries), rules)
    run_concurrently(
        namespace.spark,
        [
            partial(append_silver, deliveries, namespace, rules),
            partial(
                append_stream,
                invalid.select(*deliveries.columns, "failed_rules"),
                quarantine,
            ),
        ],
    )
