"""The incremental job: new files to bronze, valid orders to silver, and daily revenue in gold.

Each layer tracks its own progress, so the next run resumes a refresh interrupted at any point.
"""

import logging

from pyspark.sql import DataFrame, Observation

from orderloom.functions.categories import BUILT_IN_CATEGORIES
from orderloom.operators.enrich import (
    Categorization,
    parse_numeric_columns,
    enrich_orders,
)
from orderloom.operators.quality import (
    ORDER_RULES,
    Inspection,
    Rules,
    evaluate_gates,
    filter_valid,
    rule_gates,
)
from orderloom.operators.reports import daily_revenue
from orderloom.sources.json_orders import BAD_LINE
from orderloom.sources.landing import JsonLanding, Landing
from orderloom.sources.schemas import JSON_ORDER_NUMBERS
from orderloom.streaming.refresh import (
    process_micro_batches,
    refresh_summary,
    sink_stream,
)
from orderloom.streaming.restatements import effective_orders, read_restatements
from orderloom.tables import Namespace, PartitionedTable, TableSpec
from orderloom.tables.partitioned import BY_ORDER_MONTH

log = logging.getLogger(__name__)

# The job's tables, with their catalog comments and quality tags.
BRONZE = TableSpec("bronze_orders_stream", "Raw orders ingested from source", "bronze")
SILVER = TableSpec(
    "silver_orders_cleaned", "Cleaned orders with quality constraints", "silver"
)
GOLD = TableSpec(
    "gold_daily_revenue_stream", "Daily revenue aggregation for reporting", "gold"
)
TABLES = (BRONZE.name, SILVER.name, GOLD.name)


def silver_table(namespace: Namespace) -> PartitionedTable:
    """Return the silver table, partitioned by `order_month` so a late order affects one month."""
    return namespace.partitioned_table(SILVER, BY_ORDER_MONTH)


def refresh_bronze(
    landing: Landing, namespace: Namespace, *, full_refresh: bool = False
) -> None:
    """Append each newly landed file to bronze exactly once.

    The first refresh with data to infer from finalizes the schema, and later ones reuse it. A full
    refresh atomically switches to a new schema, checkpoint and folder, then reprocesses every
    landed file.
    """
    spark = namespace.spark
    bronze = namespace.table(BRONZE)
    version = None if full_refresh else bronze.current()
    is_schema_final = version is not None and not version.bookmark["provisional"]
    schema = version.schema if is_schema_final else landing.initial_schema(spark)
    stream = landing.stream(spark, schema)
    if version is None or (schema and not is_schema_final):
        bronze.clear(stream.schema, {"provisional": schema is None})
    sink_stream(stream, bronze)


def append_silver(
    orders: DataFrame,
    namespace: Namespace,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
    generation: int = 0,
) -> Inspection:
    """Enrich a stream of orders and append those that pass the rules to silver.

    Returns the number of new rows checked and the violation count for each rule.
    """
    silver, gates = silver_table(namespace), rule_gates(rules)
    metrics = Inspection(0, {gate.name: 0 for gate in gates})

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        nonlocal metrics
        observation = Observation()
        observed_df = batch_df.observe(observation, *Inspection.aggregates(gates))
        version = silver.append(filter_valid(observed_df, rules), bookmark)
        # Spark discards metrics observed upstream of a shuffle that produces no rows.
        any_passed = version.number in version.changed.values()
        metrics += (
            Inspection.of(observation.get)
            if any_passed
            else evaluate_gates(batch_df, gates)
        )

    process_micro_batches(
        enrich_orders(orders, categories), silver, write_batch, generation
    )
    log.info(
        "%s judged %d rows and dropped %s",
        silver.name,
        metrics.row_count,
        metrics.violations,
    )
    return metrics


def refresh_silver(
    namespace: Namespace,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
) -> Inspection:
    """Load new bronze rows into silver, rebuilding silver if bronze has been reset."""
    bronze = namespace.table(BRONZE)
    version = bronze.sync()
    bronze_df = namespace.spark.readStream.table(bronze.files_table(version)).drop(
        BAD_LINE
    )
    orders = parse_numeric_columns(bronze_df, JSON_ORDER_NUMBERS)
    return append_silver(orders, namespace, rules, categories, version.number)


def refresh_gold(namespace: Namespace) -> None:
    """Recompute daily revenue for the months that changed in silver or were backfilled."""
    silver = silver_table(namespace)
    version = silver.sync()
    restated = {
        month: i
        for i, restatement in enumerate(read_restatements(namespace))
        for month in restatement.months
    }
    month_versions = {
        m: [version.changed.get(m), restated.get(m)] for m in version.changed | restated
    }

    def summarize(months: set[str]) -> DataFrame:
        silver_df = silver.read_partitions(months, version)
        return daily_revenue(effective_orders(namespace, silver_df, months))

    refresh_summary(namespace.table(GOLD), month_versions, summarize, silver.layout)


def run_incremental_job(
    landing: Landing,
    namespace: Namespace,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
    *,
    full_refresh: bool = False,
) -> Inspection:
    """Process landed files through all three layers, then stop and return data quality metrics."""
    refresh_bronze(landing, namespace, full_refresh=full_refresh)
    metrics = refresh_silver(namespace, rules, categories)
    refresh_gold(namespace)
    return metrics


def run_inferred_job(folder: str, namespace: Namespace) -> Inspection:
    """Run the incremental job on a JSON folder, inferring column types from the first load."""
    return run_incremental_job(JsonLanding(folder, text_numbers=True), namespace)
