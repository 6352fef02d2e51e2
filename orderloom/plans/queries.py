"""Queries that run the batch jobs on a data folder in a scratch namespace and return the output."""

import datetime as dt
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_where
from orderloom.operators.enrich import to_silver
from orderloom.operators.frames import empty_frame, union_by_name
from orderloom.operators.reports import (
    CATEGORY_SUMMARY,
    CUSTOMER_LTV,
    DAILY_REVENUE,
    GOLD_REPORTS,
    Report,
    customer_ltv,
)
from orderloom.plans import batch_job
from orderloom.plans.backfill import (
    backfill_daily_revenue,
    read_daily_revenue_with_source,
)
from orderloom.plans.batch_job import BRONZE, SILVER, BatchSettings, GateError
from orderloom.plans.control_totals import control_totals
from orderloom.plans.sampling import load_customer_sample
from orderloom.sources.datasets import (
    read_category_rules,
    read_csv_lines,
    read_extract,
    read_feed,
)
from orderloom.sources.landing import ParquetLanding
from orderloom.sources.schemas import ORDER_FIELDS, ORDER_SCHEMA
from orderloom.sources.text_files import write_lines
from orderloom.streaming import incremental_job
from orderloom.streaming.replay import replay_feed
from orderloom.tables import Namespace
from orderloom.tables.folder import Folder

RUN_AT = dt.datetime(2025, 7, 8, 13, tzinfo=dt.UTC)
NEW_YEAR_2025 = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
REPORT_ONLY = BatchSettings(enforce_gates=False)
YEAR_END_2024 = (dt.date(2024, 11, 1), dt.date(2024, 12, 31))


def _read_report_or_empty(namespace: Namespace, report: Report) -> DataFrame:
    """Read a gold table, or return an empty DataFrame if a quality gate blocked its write."""
    if batch_job.gold_table(namespace, report).current():
        return namespace.read(report.table)
    return report.over(to_silver(empty_frame(namespace.spark, ORDER_SCHEMA)))


def _restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    folder = Folder.scratch(spark).path
    write_lines(read_csv_lines(spark, data_dir), folder)
    return folder


def _build_report_from_feed(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    namespace = Namespace.scratch(spark)
    namespace.table(SILVER).replace(
        to_silver(read_feed(spark, data_dir).select(*ORDER_FIELDS))
    )
    batch_job.gold_aggregations(namespace, reports=[report])
    return batch_job.read_report(namespace, report)


def batch_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the extract and return the order count and revenue of every gold row."""
    namespace = Namespace.scratch(spark)
    with suppress(GateError):
        batch_job.run_batch_job(read_extract(spark, data_dir), namespace)
    return union_by_name(
        _read_report_or_empty(namespace, report).select(
            F.lit(report.table).alias("report"),
            F.col(report.key).cast("string").alias("group_key"),
            "total_orders",
            F.col(report.revenue).alias("revenue"),
        )
        for report in GOLD_REPORTS
    )


def layer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with report-only gates and return each table's control totals."""
    namespace = Namespace.scratch(spark)
    batch_job.run_batch_job(read_extract(spark, data_dir), namespace, REPORT_ONLY)
    return control_totals(namespace)


def batch_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table after a full run, a bronze-only run and a resumed run."""
    namespace = Namespace.scratch(spark)
    extract = read_extract(spark, data_dir)

    def get_row_counts(run_no: int) -> DataFrame:
        return namespace.row_counts(batch_job.TABLES).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    pre_2025_orders = extract.filter(F.col("order_timestamp") < NEW_YEAR_2025)
    batch_job.run_batch_job(pre_2025_orders, namespace, REPORT_ONLY)
    initial_counts = get_row_counts(1)
    batch_job.ingest_bronze(extract, namespace, REPORT_ONLY)
    interrupted_counts = get_row_counts(2)
    batch_job.resume_batch_job(namespace, REPORT_ONLY)
    return union_by_name([initial_counts, interrupted_counts, get_row_counts(3)])


def environment_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue from separate prod (all orders) and dev (recent orders) namespaces."""
    extract = read_extract(spark, data_dir)
    inputs = {
        "prod": extract,
        "dev": extract.filter(F.col("order_timestamp") >= NEW_YEAR_2025),
    }
    namespaces = {name: Namespace.scratch(spark, name) for name in inputs}
    for name, orders in inputs.items():
        batch_job.run_batch_job(orders, namespaces[name], REPORT_ONLY)
    return union_by_name(
        namespace.read(DAILY_REVENUE.table).select(
            F.lit(name).alias("environment"),
            "order_date",
            "total_orders",
            "daily_revenue",
        )
        for name, namespace in namespaces.items()
    )


def bronze_orders_ingest(
    spark: SparkSession, data_dir: str, run_at: dt.datetime | None = RUN_AT
) -> DataFrame:
    """Load the extract into bronze and return the timestamped rows. Raises `GateError` on nulls."""
    namespace = Namespace.scratch(spark)
    try:
        batch_job.ingest_bronze(
            read_extract(spark, data_dir), namespace, BatchSettings(run_at)
        )
    except GateError as error:
        if not error.held_back.isEmpty():
            raise
        return error.held_back
    return namespace.read(BRONZE.name)


def silver_orders_transform(
    spark: SparkSession, data_dir: str, run_at: dt.datetime | None = RUN_AT
) -> DataFrame:
    """Enrich the extract's bronze rows and return them, even if they fail the silver gate."""
    namespace = Namespace.scratch(spark)
    report_only = BatchSettings(run_at, enforce_gates=False)
    batch_job.ingest_bronze(read_extract(spark, data_dir), namespace, report_only)
    try:
        batch_job.transform_silver(namespace, BatchSettings(run_at))
    except GateError as error:
        return error.held_back
    return namespace.read(SILVER.name)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily orders, revenue, average order value and customers for the full feed."""
    return _build_report_from_feed(spark, data_dir, DAILY_REVENUE)


def gold_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, revenue, units and average unit price per category for the full feed."""
    return _build_report_from_feed(spark, data_dir, CATEGORY_SUMMARY)


def gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, lifetime value and first and last order per customer for the full feed."""
    return _build_report_from_feed(spark, data_dir, CUSTOMER_LTV)


def csv_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into bronze and return the accepted orders."""
    namespace = Namespace.scratch(spark)
    try:
        batch_job.ingest_csv(_restore_csv_folder(spark, data_dir), namespace)
    except GateError:
        return empty_frame(spark, ORDER_SCHEMA)
    return namespace.read(BRONZE.name).select(*ORDER_FIELDS)


def csv_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the archived CSV files and return the customer report."""
    namespace = Namespace.scratch(spark)
    with suppress(GateError):
        batch_job.run_csv_job(_restore_csv_folder(spark, data_dir), namespace)
    return _read_report_or_empty(namespace, CUSTOMER_LTV)


def _stream_to_gold(landing: ParquetLanding, namespace: Namespace) -> None:
    incremental_job.append_silver(landing.stream(namespace.spark), namespace)
    incremental_job.refresh_gold(namespace)


def daily_revenue_backfill(
    spark: SparkSession, data_dir: str, days: tuple[dt.date, dt.date] = YEAR_END_2024
) -> DataFrame:
    """Stream the feed into daily revenue, then backfill a date range from the extract."""
    namespace = Namespace.scratch(spark)
    _stream_to_gold(next(replay_feed(read_feed(spark, data_dir), [])), namespace)
    backfill_daily_revenue(
        namespace, read_extract(spark, data_dir), "order_extract", *days
    )
    return read_daily_revenue_with_source(namespace, "order_feed").select(
        "order_date",
        "source_table",
        "total_orders",
        "daily_revenue",
        "unique_customers",
    )


def backfill_then_refresh(
    spark: SparkSession, data_dir: str, days: tuple[dt.date, dt.date] = YEAR_END_2024
) -> DataFrame:
    """Snapshot streaming daily revenue after a refresh, backfill, compaction and final refresh."""
    namespace = Namespace.scratch(spark)
    gold_name = incremental_job.GOLD.name
    replay = replay_feed(read_feed(spark, data_dir), [dt.date(2024, 12, 1)])
    _stream_to_gold(landing := next(replay), namespace)
    snapshots = [namespace.read(gold_name)]

    backfill_daily_revenue(
        namespace, read_extract(spark, data_dir), "order_extract", *days
    )
    snapshots.append(namespace.read(gold_name))

    incremental_job.silver_table(namespace).compact()
    _stream_to_gold(landing, namespace.reopened())
    snapshots.append(namespace.read(gold_name))

    _stream_to_gold(next(replay), namespace)
    snapshots.append(namespace.read(gold_name))
    return union_by_name(
        df.select(F.lit(n).alias("step_no"), "*") for n, df in enumerate(snapshots, 1)
    )


def shared_category_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch and streaming with shared category rules and compare silver totals per product."""
    namespace = Namespace.scratch(spark)
    rules = read_category_rules(spark, data_dir)
    settings = replace(REPORT_ONLY, categories=rules)
    batch_job.run_batch_job(read_extract(spark, data_dir), namespace, settings)
    for landing in replay_feed(read_feed(spark, data_dir), [NEW_YEAR_2025.date()]):
        incremental_job.run_incremental_job(landing, namespace, categories=rules)

    product_cols = ("product_name", "product_category")
    in_batch = F.col("in_batch")
    combined_df = union_by_name(
        namespace.read(spec.name)
        .select(*product_cols, "total_amount")
        .withColumn("in_batch", batch_flag)
        for spec, batch_flag in (
            (SILVER, F.lit(True)),
            (incremental_job.SILVER, F.lit(False)),
        )
    )
    return combined_df.groupBy(*product_cols).agg(
        F.count_if(in_batch).alias("batch_orders"),
        F.count_if(~in_batch).alias("stream_orders"),
        sum_where(in_batch).alias("batch_revenue"),
        sum_where(~in_batch).alias("stream_revenue"),
    )


def dev_customer_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Load a deterministic customer sample into dev and return order counts and lifetime value."""
    dev_namespace = Namespace.scratch(spark, "dev")
    load_customer_sample(
        read_extract(spark, data_dir), dev_namespace, fraction, seed, REPORT_ONLY
    )
    customers = customer_ltv(to_silver(dev_namespace.read(BRONZE.name)))
    return customers.select("customer_id", "total_orders", "lifetime_value")
