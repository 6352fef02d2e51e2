"""Named queries that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import (
    feed_health,
    landed_files,
    product_names,
    reconciliation,
    report_trust,
)
from orderloom.operators.enrich import to_silver
from orderloom.sources.csv_orders import rejected_lines
from orderloom.sources.datasets import (
    read_category_rules,
    read_csv_lines,
    read_extract,
    read_feed,
    read_json_lines,
    read_orders,
)


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch gate violations in the extract and the feed without enforcing the gates."""
    return feed_health.evaluate_gates_by_source(
        {
            "order_extract": read_extract(spark, data_dir),
            "order_feed": read_feed(spark, data_dir),
        }
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file, line number, reason and field of CSV lines that violate the order schema."""
    return rejected_lines(read_csv_lines(spark, data_dir)).drop("raw_line")


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and value types received each month, flagging new ones."""
    return landed_files.detect_schema_drift(read_json_lines(spark, data_dir))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze and silver rows per landed JSON file to find files with dropped orders."""
    return landed_files.summarize_file_ingestion(read_json_lines(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and range of each order column in the feed."""
    return feed_health.profile_columns(read_feed(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids and product names that occur in at least 0.2% of feed rows."""
    return feed_health.find_heavy_hitters(
        read_feed(spark, data_dir), ["customer_id", "product_name"]
    )


def gate_rule_policy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch gate and streaming rule verdicts by row count and total amount."""
    return feed_health.compare_validation_policies(read_feed(spark, data_dir))


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that the reports overcount due to redeliveries or updated versions."""
    return feed_health.find_duplicate_orders(read_feed(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order arrival delay in days to show how soon daily revenue stabilizes."""
    return feed_health.profile_arrival_lateness(read_orders(spark, data_dir))


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much and how often late-arriving orders restated each day's revenue."""
    return report_trust.compute_revenue_restatements(read_orders(spark, data_dir))


def redelivery_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue as reported, deduplicated, and using only the latest order versions."""
    return report_trust.compute_redelivery_impact(read_orders(spark, data_dir))


def split_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose lifetime value is split across ids differing only in case or padding."""
    return report_trust.find_split_accounts(read_orders(spark, data_dir))


def unmapped_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product names in `Other`, with any category they match ignoring case and padding."""
    return product_names.find_unmapped_products(read_orders(spark, data_dir))


def release_category_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the category changes from replacing the built-in mapping with the rule table."""
    extract = read_extract(spark, data_dir)
    rules = read_category_rules(spark, data_dir)
    return product_names.compare_category_mappings(extract, rules)


def price_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid orders priced more than ten times above or below their product's median."""
    return product_names.find_price_outliers(read_orders(spark, data_dir))


def product_name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's product names under their most frequent spelling."""
    return product_names.cluster_spelling_variants(read_feed(spark, data_dir))


def batch_stream_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily order counts and revenue between the batch and streaming pipelines."""
    batch = to_silver(read_extract(spark, data_dir))
    stream = read_orders(spark, data_dir)
    return reconciliation.reconcile_daily_totals(batch, stream)


def batch_stream_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order rows that differ between the batch and streaming silver tables."""
    batch = to_silver(read_extract(spark, data_dir))
    stream = read_orders(spark, data_dir)
    return reconciliation.diff_orders(batch, stream)
