"""Queries that run the streaming jobs on replayed input data and return the resulting tables.

Each query uses a temporary namespace and refreshes its tables once per replay step.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.calendar import month_start
from orderloom.functions.quoting import identifier
from orderloom.operators.frames import materialize, union_by_name
from orderloom.sources.datasets import read_extract, read_feed, read_json_lines
from orderloom.sources.json_fields import (
    profile_values,
    field_values,
    schema_from_profile,
    top_level_types,
)
from orderloom.sources.landing import JsonLanding
from orderloom.sources.saved_schemas import save_schema
from orderloom.sources.schemas import JSON_ORDER_SCHEMA
from orderloom.sources.text_files import read_lines
from orderloom.streaming import (
    bursts,
    erasure,
    evolving_job,
    incremental_job,
    live_totals,
    order_versions,
    recovery,
    rule_outcomes,
    sessions,
)
from orderloom.streaming.incremental_job import BRONZE, GOLD, SILVER
from orderloom.streaming.replay import replay_feed, replay_lines
from orderloom.tables import Namespace, TableSpec
from orderloom.tables.folder import Folder
from orderloom.tables.partitioned import ORDER_MONTH

MID_2024 = dt.date(2024, 7, 1)
NEW_YEAR_2025 = dt.date(2025, 1, 1)
TWO_REFRESHES = (MID_2024,)
THREE_REFRESHES = (MID_2024, NEW_YEAR_2025)

# Fields that producers began to send after the first load.
NEWER_JSON_FIELDS = (
    "channel string, shipping struct<method: string, fee: double>, tags array<string>"
)


def _replay_and_read(
    namespace: Namespace,
    data_dir: str,
    refresh: Callable[[DataFrame, Namespace], None],
    output_spec: TableSpec,
    cutoffs: Sequence[dt.date] = TWO_REFRESHES,
) -> DataFrame:
    for landing in replay_feed(read_feed(namespace.spark, data_dir), cutoffs):
        refresh(landing.stream(namespace.spark), namespace)
    return namespace.read(output_spec.name)


def incremental_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the JSON files through bronze, silver and gold and return daily revenue."""
    namespace = Namespace.scratch(spark)
    for folder in replay_lines(read_json_lines(spark, data_dir), TWO_REFRESHES):
        incremental_job.run_incremental_job(
            JsonLanding(folder, JSON_ORDER_SCHEMA), namespace
        )
    return namespace.read(GOLD.name)


def stream_bronze_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each JSON file once and return bronze, including the raw text of corrupt records."""
    namespace = Namespace.scratch(spark)
    for folder in replay_lines(read_json_lines(spark, data_dir), TWO_REFRESHES):
        incremental_job.refresh_bronze(
            JsonLanding(folder, JSON_ORDER_SCHEMA), namespace
        )
    return namespace.read(BRONZE.name)


def stream_silver_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through bronze and return the enriched orders that pass validation."""
    namespace = Namespace.scratch(spark)
    for landing in replay_feed(read_feed(spark, data_dir), TWO_REFRESHES):
        incremental_job.refresh_bronze(landing, namespace)
        incremental_job.refresh_silver(namespace)
    return namespace.read(SILVER.name).drop(ORDER_MONTH)


def stream_gold_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily revenue snapshot per refresh, showing corrections from late orders."""
    namespace = Namespace.scratch(spark)
    snapshots = []
    for refresh_no, landing in enumerate(
        replay_feed(read_feed(spark, data_dir), THREE_REFRESHES), 1
    ):
        incremental_job.append_silver(landing.stream(spark), namespace)
        incremental_job.refresh_gold(namespace)
        snapshots.append(
            namespace.read(GOLD.name).select(F.lit(refresh_no).alias("refresh_no"), "*")
        )
    return union_by_name(snapshots)


def _stored_counts(namespace: Namespace, refresh_no: int) -> DataFrame:
    one, zero = F.lit(1), F.lit(0)
    count_columns = ("bronze_rows", "silver_rows", "gold_orders")
    layer_dfs = (
        namespace.read(BRONZE.name).select(one, zero, zero),
        namespace.read(SILVER.name).select(zero, one, zero),
        namespace.read(GOLD.name).select(zero, zero, "total_orders"),
    )
    return union_by_name(df.toDF(*count_columns) for df in layer_dfs).agg(
        F.lit(refresh_no).alias("refresh_no"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts after a refresh, a no-op restart, a bronze-only run and a final restart."""
    namespace = Namespace.scratch(spark)
    replay = replay_lines(read_json_lines(spark, data_dir), TWO_REFRESHES)
    landing = JsonLanding(next(replay), JSON_ORDER_SCHEMA)
    incremental_job.run_incremental_job(landing, namespace)
    counts = [_stored_counts(namespace, 1)]

    incremental_job.run_incremental_job(landing, namespace.reopened())
    counts.append(_stored_counts(namespace, 2))

    next(replay)
    incremental_job.refresh_bronze(landing, namespace)
    counts.append(_stored_counts(namespace, 3))

    incremental_job.run_incremental_job(landing, namespace.reopened())
    return union_by_name([*counts, _stored_counts(namespace, 4)])


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six order fields, fully refresh with a wider schema and return the new fields."""
    namespace = Namespace.scratch(spark)
    replay = replay_lines(read_json_lines(spark, data_dir), [NEW_YEAR_2025])
    incremental_job.run_incremental_job(
        JsonLanding(next(replay), JSON_ORDER_SCHEMA), namespace
    )
    extended_schema = StructType(
        [*JSON_ORDER_SCHEMA, *StructType.fromDDL(NEWER_JSON_FIELDS)]
    )
    incremental_job.run_incremental_job(
        JsonLanding(next(replay), extended_schema), namespace, full_refresh=True
    )
    return namespace.read(SILVER.name).select(
        "order_id",
        "total_amount",
        "channel",
        F.col("shipping.method").alias("shipping_method"),
        F.col("shipping.fee").alias("shipping_fee"),
        F.array_join("tags", ",").alias("tags"),
    )


def _column_history(table: DataFrame, previous_types: dict[str, str]) -> DataFrame:
    """Return each column's type, change relative to `previous_types` and non-null count."""

    def classify_change(name: str, data_type: str) -> str:
        if name not in previous_types:
            return "added"
        return "kept" if previous_types[name] == data_type else "widened"

    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(classify_change(name, data_type)).alias("change"),
            F.count(identifier(name)).alias("non_null_rows"),
            F.count("*").alias("table_rows"),
        )
        for name, data_type in table.dtypes
    )
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON with schema inference and return both tables' columns after each refresh."""
    namespace, history = Namespace.scratch(spark), []
    dtypes = {name: {} for name in evolving_job.TABLES}
    replay = replay_lines(read_json_lines(spark, data_dir), THREE_REFRESHES)
    for refresh_no, folder in enumerate(replay, 1):
        evolving_job.run_evolving_job(JsonLanding(folder), namespace)
        for name in evolving_job.TABLES:
            df = namespace.read(name)
            labels = F.lit(refresh_no).alias("refresh_no"), F.lit(name).alias(
                "table_name"
            )
            history.append(
                materialize(_column_history(df, dtypes[name]).select(*labels, "*"))
            )
            dtypes[name] = dict(df.dtypes)
    return union_by_name(history)


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save schemas for the first load and for all files, and return the field types."""
    schema_dir, type_dfs = Folder.scratch(spark), []
    replay = replay_lines(read_json_lines(spark, data_dir), TWO_REFRESHES)
    for scope, folder in zip(("first_load", "all_files"), replay, strict=True):
        values = field_values(read_lines(spark, folder))
        save_schema(
            spark,
            schema_from_profile(profile_values(values)),
            f"{schema_dir.path}/{scope}.json",
        )
        type_dfs.append(
            top_level_types(values).select(F.lit(scope).alias("inferred_from"), "*")
        )
    return union_by_name(type_dfs)


def inferred_schema_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the schema of the first JSON load, reuse it on restart and return gold."""
    namespace = Namespace.scratch(spark)
    for folder in replay_lines(read_json_lines(spark, data_dir), TWO_REFRESHES):
        incremental_job.run_inferred_job(folder, namespace.reopened())
    return namespace.read(GOLD.name)


def table_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job on the feed and return each table's comment, layer and row count."""
    namespace = Namespace.scratch(spark)
    for landing in replay_feed(read_feed(spark, data_dir), TWO_REFRESHES):
        incremental_job.run_incremental_job(landing, namespace)
    return namespace.describe(incremental_job.TABLES)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream 2024 into silver, compact it, stream the rest and return totals per order month."""
    namespace = Namespace.scratch(spark)
    silver = incremental_job.silver_table(namespace)
    cutoffs = (dt.date(2024, 5, 1), dt.date(2024, 9, 1), NEW_YEAR_2025)
    replay = replay_feed(read_feed(spark, data_dir), cutoffs)
    for cutoff, landing in zip([*cutoffs, None], replay, strict=True):
        incremental_job.append_silver(landing.stream(spark), namespace)
        if cutoff == NEW_YEAR_2025:
            silver.compact()
    by_month = (
        silver.read()
        .drop(ORDER_MONTH)
        .groupBy(month_start("order_date").alias("order_month"))
    )
    return by_month.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("total_amount").alias("revenue"),
    )


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return pass and fail counts per quality rule and arrival date."""
    refresh = rule_outcomes.refresh_rule_metrics
    return _replay_and_read(
        Namespace.scratch(spark), data_dir, refresh, rule_outcomes.METRICS
    )


def stream_quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed rows with the rules each one failed."""
    refresh = rule_outcomes.refresh_quarantine
    return _replay_and_read(
        Namespace.scratch(spark), data_dir, refresh, rule_outcomes.QUARANTINE
    )


def quarantine_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined orders from the extract and return total and recovered daily revenue."""
    namespace = Namespace.scratch(spark)
    for landing in replay_feed(read_feed(spark, data_dir), TWO_REFRESHES):
        rule_outcomes.refresh_quarantine(landing.stream(spark), namespace)
        recovery.refresh_recovered_revenue(namespace)
    recovery.recover_orders(read_extract(spark, data_dir), namespace)
    return namespace.read(recovery.RECOVERED_REVENUE.name)


def dormant_customer_erasure_job(
    spark: SparkSession, data_dir: str, retention_date: dt.date = dt.date(2024, 4, 1)
) -> DataFrame:
    """Erase dormant customers between two refreshes and summarize each layer per customer."""
    namespace = Namespace.scratch(spark)
    replay = replay_feed(read_feed(spark, data_dir), [dt.date(2025, 4, 1)])
    erasure.refresh_retained_orders(next(replay).stream(spark), namespace)
    erasure.erase_dormant_customers(namespace, retention_date)
    erasure.refresh_retained_orders(next(replay).stream(spark), namespace)

    bronze, silver, customers = (
        namespace.read(spec.name)
        for spec in (erasure.BRONZE, erasure.SILVER, erasure.CUSTOMERS)
    )
    all_layers = (
        customers.select("customer_id", "lifetime_value", "first_order_date")
        .unionByName(bronze.selectExpr("customer_id", "true AS in_bronze"), True)
        .unionByName(silver.selectExpr("customer_id", "true AS in_silver"), True)
    )
    return all_layers.groupBy("customer_id").agg(
        F.count("in_bronze").alias("bronze_rows"),
        F.count("in_silver").alias("silver_rows"),
        F.max("lifetime_value").alias("lifetime_value"),
        F.max("first_order_date").alias("first_order_date"),
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid orders, deduplicated regardless of how late a duplicate arrives."""
    refresh = order_versions.refresh_distinct_orders
    spec = order_versions.DISTINCT_ORDERS
    return _replay_and_read(Namespace.scratch(spark), data_dir, refresh, spec)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest version, seeded from the extract and upserted from the feed."""
    namespace = Namespace.scratch(spark)
    order_versions.seed_current_orders(read_extract(spark, data_dir), namespace)
    refresh = order_versions.refresh_current_orders
    spec = order_versions.CURRENT_ORDERS
    return _replay_and_read(namespace, data_dir, refresh, spec, THREE_REFRESHES)


def stream_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetime value, updated incrementally from new orders at each refresh."""
    refresh = live_totals.refresh_customer_ltv
    spec = live_totals.CUSTOMER_LTV
    return _replay_and_read(
        Namespace.scratch(spark), data_dir, refresh, spec, THREE_REFRESHES
    )


def stream_hourly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per hour and category for orders that arrive within two days."""
    refresh = live_totals.refresh_hourly_revenue
    spec = live_totals.HOURLY_REVENUE
    return _replay_and_read(Namespace.scratch(spark), data_dir, refresh, spec)


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers with five or more distinct orders in a ten-minute window."""
    refresh = bursts.refresh_order_bursts
    return _replay_and_read(Namespace.scratch(spark), data_dir, refresh, bursts.ALERTS)


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping sessions, merging any that a late order connects."""
    refresh = sessions.refresh_sessions
    return _replay_and_read(
        Namespace.scratch(spark), data_dir, refresh, sessions.SESSIONS
    )
