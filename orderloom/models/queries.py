"""Queries that train and apply each model on the datasets in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_day_start
from orderloom.models import customer_outlook
from orderloom.models.category_suggestions import suggest_categories
from orderloom.models.recommendations import recommend_products
from orderloom.models.revenue_forecast import category_forecast
from orderloom.models.segments import segment_customers
from orderloom.models.suspicious_orders import score_orders
from orderloom.sources.datasets import read_category_rules, read_feed, read_orders

SECOND_QUARTER_2025 = dt.date(2025, 4, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 7, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and lifetime value."""
    return segment_customers(read_orders(spark, data_dir), as_of)


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date = SECOND_QUARTER_2025
) -> DataFrame:
    """Predict each customer's probability of placing no order in the quarter after the cutoff."""
    return customer_outlook.churn_scores(read_orders(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = SECOND_QUARTER_2025
) -> DataFrame:
    """Forecast each customer's spend in the quarter after the cutoff."""
    return customer_outlook.value_forecast(read_orders(spark, data_dir), cutoff)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 6, 3)
) -> DataFrame:
    """Forecast daily revenue per category four weeks ahead, with actuals for comparison."""
    return category_forecast(read_orders(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = SECOND_QUARTER_2025
) -> DataFrame:
    """Recommend five products per customer that they had not purchased before the cutoff."""
    history = read_orders(spark, data_dir).filter(
        F.col("order_timestamp") < utc_day_start(cutoff)
    )
    return recommend_products(history)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product name in the feed, training on the category rules."""
    return suggest_categories(
        read_feed(spark, data_dir), read_category_rules(spark, data_dir)
    )


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid order for anomalies in price, quantity, time of day and order velocity."""
    return score_orders(read_orders(spark, data_dir))
