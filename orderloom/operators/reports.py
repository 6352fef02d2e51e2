"""The three gold reports built from silver orders.

Each is a single grouped aggregation. Spark partially aggregates before the shuffle, so a skewed
customer, day or category costs no more than any other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aggregate for monetary columns: `F.sum`, or `exact_sum` for bit-for-bit reproducible totals.
SumFunction = Callable[[str], Column]


def _mean(total: SumFunction, column: str) -> Column:
    return F.try_divide(total(column), F.count(column))


def sales_measures(revenue_alias: str, total: SumFunction = F.sum) -> list[Column]:
    """Return aggregates: non-null order id count, revenue, mean amount and exact customer count."""
    return [
        F.count("order_id").alias("total_orders"),
        total("total_amount").alias(revenue_alias),
        _mean(total, "total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def daily_revenue(silver: DataFrame, total: SumFunction = F.sum) -> DataFrame:
    """Aggregate order count, revenue, average order value and distinct customers by order date."""
    return silver.groupBy("order_date").agg(*sales_measures("daily_revenue", total))


def category_summary(silver: DataFrame, total: SumFunction = F.sum) -> DataFrame:
    """Aggregate order count, revenue, units sold and unweighted mean unit price by category."""
    return silver.groupBy("product_category").agg(
        F.count("order_id").alias("total_orders"),
        total("total_amount").alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
        _mean(total, "unit_price").alias("avg_unit_price"),
    )


def customer_ltv(silver: DataFrame, total: SumFunction = F.sum) -> DataFrame:
    """Aggregate order count, lifetime value, order date range and average order value by customer.

    The average divides by the number of non-null order ids, so it can differ from the mean amount
    when ids or amounts are null.
    """
    order_count = F.count("order_id")
    lifetime_value = total("total_amount")
    return silver.groupBy("customer_id").agg(
        order_count.alias("total_orders"),
        lifetime_value.alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.try_divide(lifetime_value, order_count).alias("avg_order_value"),
    )


@dataclass(frozen=True)
class Report:
    """A gold table definition: name, aggregation, key and revenue columns, and sort order."""

    table: str
    summarize: Callable[[DataFrame, SumFunction], DataFrame]
    key: str
    revenue: str
    ranked: bool = True

    def order(self) -> list[Column]:
        """Return the sort order: revenue descending if `ranked`, then key ascending."""
        revenue_order = [F.desc(self.revenue)] if self.ranked else []
        return [*revenue_order, F.asc(self.key)]

    def over(self, silver: DataFrame, total: SumFunction = F.sum) -> DataFrame:
        """Build the sorted report without writing it."""
        return self.summarize(silver, total).orderBy(*self.order())


DAILY_REVENUE = Report(
    "gold_daily_revenue", daily_revenue, "order_date", "daily_revenue", ranked=False
)
CATEGORY_SUMMARY = Report(
    "gold_category_summary", category_summary, "product_category", "total_revenue"
)
CUSTOMER_LTV = Report(
    "gold_customer_ltv", customer_ltv, "customer_id", "lifetime_value"
)
GOLD_REPORTS = (DAILY_REVENUE, CATEGORY_SUMMARY, CUSTOMER_LTV)
