"""Customer value metrics and rankings, computed from cleaned orders.

Rankings avoid sorting all customers, or all orders of a high-volume account, in a single task.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import HOUR, floor_timestamp
from orderloom.functions.categories import BUILT_IN_CATEGORIES, OTHER, Categories
from orderloom.functions.money import round_money, sum_where
from orderloom.operators.frames import materialize
from orderloom.operators.hot_keys import find_hot_keys, join_salted
from orderloom.operators.quality import filter_not_null
from orderloom.operators.running import log_bucket, with_window_columns, values_at_ranks

SCORE_LEVELS = 5

_CHECKOUT_KEYS = ("customer_id", "order_timestamp")


def build_customer_profiles(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute recency in days at `as_of`, order count and lifetime value per known customer."""
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("lifetime_value"),
        )
    )


def rank_by_lifetime_value(orders: DataFrame) -> DataFrame:
    """Rank customers by lifetime value and add the cumulative revenue share, including ties."""
    value = F.col("lifetime_value")
    customers = materialize(
        filter_not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(round_money(F.sum("total_amount")).alias("lifetime_value"))
    )
    ties = customers.groupBy(value).agg(
        F.count("*").alias("tied"), F.sum(value).alias("worth")
    )
    ranks = with_window_columns(
        ties,
        keys=[],
        order=[value],
        slice_of=log_bucket(value),
        sums={"customers_up_to": "tied", "worth_up_to": "worth"},
        totals={"customers": "tied", "total": "worth"},
    )
    lower_ranked_revenue = F.col("worth_up_to") - F.col("worth")
    return customers.join(ranks, "lifetime_value").select(
        "customer_id",
        value,
        (F.col("customers") - F.col("customers_up_to") + 1).alias("value_rank"),
        F.try_divide(F.col("total") - lower_ranked_revenue, "total").alias(
            "cumulative_share"
        ),
    )


def compute_rfm_scores(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Score customers from 1 to 5 by recency, frequency and monetary (RFM) quintile.

    Each metric has four exact quintile cutoffs. The score increases by one for each cutoff that a
    customer strictly exceeds, so equal values get the same score.
    """
    customers = materialize(
        build_customer_profiles(orders, as_of).withColumn(
            "lifetime_value", round_money("lifetime_value")
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("lifetime_value"),
    }
    cutoff_ranks = {
        f"cut_{level}": lambda n, level=level: F.ceil(n * level / SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], [*metrics], "score", "merit"
    )
    cutoffs = {name: [] for name in metrics}
    for row in values_at_ranks(
        metric_values, ["score"], "merit", cutoff_ranks
    ).collect():
        cutoffs[row["score"]] = [row[name] for name in cutoff_ranks]

    def score_metric(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name]), F.lit(1)
        )

    return customers.withColumns({name: score_metric(name) for name in metrics})


def _running_totals_single_window(orders: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("micros")
    preceding_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    return orders.withColumn("micros", F.unix_micros("order_timestamp")).select(
        *orders.columns,
        F.count("*").over(customer_window).alias("orders_so_far"),
        F.sum("total_amount").over(customer_window).alias("value_so_far"),
        F.max("order_timestamp").over(preceding_window).alias("previous_order_at"),
    )


def _running_totals_bucketed_by_hour(
    orders: DataFrame, is_hot_checkout: Column
) -> DataFrame:
    checkouts = orders.groupBy(*_CHECKOUT_KEYS).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("value")
    )
    running_totals = with_window_columns(
        checkouts,
        keys=["customer_id"],
        order=["order_timestamp"],
        slice_of=floor_timestamp("order_timestamp", HOUR),
        sums={"orders_so_far": "orders", "value_so_far": "value"},
        previous={"previous_order_at": "order_timestamp"},
    )
    return join_salted(
        orders, running_totals.drop("orders", "value"), _CHECKOUT_KEYS, is_hot_checkout
    )


def add_running_totals(orders: DataFrame) -> DataFrame:
    """Add the customer's running order count, running spend and previous order time to each order.

    Most customers use a single window. Hot keys are bucketed by hour instead to avoid skew. That
    takes several passes, so their orders are materialized first.
    """
    columns = ["order_id", "customer_id", "order_timestamp", "total_amount"]
    valid_orders = filter_not_null(orders, "customer_id", "order_timestamp").select(
        *columns
    )
    is_hot_customer, is_hot_checkout = find_hot_keys(
        valid_orders, ["customer_id"], _CHECKOUT_KEYS
    )
    hot_key_orders = materialize(valid_orders.filter(is_hot_customer))
    return (
        _running_totals_single_window(valid_orders.filter(~is_hot_customer))
        .unionByName(_running_totals_bucketed_by_hour(hot_key_orders, is_hot_checkout))
        .select(*columns, "orders_so_far", "value_so_far", "previous_order_at")
    )


def pivot_category_spend(
    orders: DataFrame, categories: Categories = BUILT_IN_CATEGORIES
) -> DataFrame:
    """Pivot each customer's spend into one column per category and add their top category."""
    columns = {label: f"{label.lower()}_spend" for label in (*categories, OTHER)}
    spend = orders.groupBy("customer_id").agg(
        *(
            sum_where(F.col("product_category") == label).alias(c)
            for label, c in columns.items()
        )
    )
    candidates = (
        F.struct(
            round_money(columns[label]).alias("spend"),
            F.lit(-i).alias("earlier"),
            F.lit(label).alias("label"),
        )
        for i, label in enumerate(sorted(columns))
    )
    return spend.withColumn("top_category", F.array_max(F.array(*candidates))["label"])
