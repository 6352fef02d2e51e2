"""Report queries over a data directory. Each uses the valid feed rows unless noted otherwise."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    bought_together,
    customer_value,
    products,
    retention,
    revenue,
    sketches,
)
from orderloom.operators.enrich import to_silver
from orderloom.operators.rule_table import categorize
from orderloom.sources.datasets import (
    read_category_rules,
    read_extract,
    read_feed,
    read_orders,
)
from orderloom.tables import Namespace


def categorize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-table category and matching rule ID for every feed row."""
    categorized = categorize(
        read_feed(spark, data_dir), read_category_rules(spark, data_dir)
    )
    return categorized.select("order_id", "product_name", "product_category", "rule_id")


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers in the full extract by UTC weekday and hour."""
    return revenue.aggregate_by_weekday_and_hour(
        to_silver(read_extract(spark, data_dir))
    )


def daily_revenue_local_time(
    spark: SparkSession, data_dir: str, timezone: str = "America/Los_Angeles"
) -> DataFrame:
    """Aggregate revenue by calendar day in the business's local time zone."""
    return revenue.aggregate_by_local_day(read_orders(spark, data_dir), timezone)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and category, with all subtotals and exact distinct customers."""
    return revenue.rollup_by_month_and_category(read_orders(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 7-day, month-to-date and week-ago revenue per category."""
    return revenue.compute_category_trend(read_orders(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with revenue over twice or under half the recent median for that weekday."""
    return revenue.detect_revenue_anomalies(read_orders(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 order values per category."""
    return revenue.compute_order_value_percentiles(read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month and category."""
    return sketches.estimate_monthly_order_value_quantiles(read_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct customers per day, week and month from them."""
    table = Namespace.scratch(spark).table(sketches.CUSTOMER_SKETCHES)
    table.replace(sketches.build_daily_customer_sketches(read_orders(spark, data_dir)))
    return sketches.estimate_customers_per_period(table.read())


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value, with the cumulative revenue share at each rank."""
    return customer_value.rank_by_lifetime_value(read_orders(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 7, 1)
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customer_value.compute_rfm_scores(read_orders(spark, data_dir), as_of)


def customer_running_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's running order count, running spend and previous order time to orders."""
    return customer_value.add_running_totals(read_orders(spark, data_dir))


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend per category and their top category by spend."""
    return customer_value.pivot_category_spend(read_orders(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct customer counts over rolling 1-, 7- and 30-day windows."""
    return retention.count_active_customers(read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per customer for each monthly cohort."""
    return retention.compute_cohort_retention(read_orders(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders and revenue for new, returning and unknown customers."""
    return retention.aggregate_new_vs_returning(read_orders(spark, data_dir))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative repeat purchase rate by days since the first order."""
    return retention.compute_repeat_purchase_curve(read_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each month and rule-table category."""
    return products.get_top_products(
        read_orders(spark, data_dir), read_category_rules(spark, data_dir)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from the prices on its orders."""
    return products.build_price_history(read_orders(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into price, volume, new and lost product effects."""
    return products.compute_price_volume_bridge(read_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from weekly sales."""
    return products.estimate_price_elasticity(read_orders(spark, data_dir))


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for product pairs with at least five buyers in common."""
    return bought_together.compute_product_affinity(read_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought in the same checkout."""
    return bought_together.find_frequent_itemsets(read_orders(spark, data_dir))


def next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the graph of customers' consecutive purchases."""
    return bought_together.next_purchase_rank(read_orders(spark, data_dir))
