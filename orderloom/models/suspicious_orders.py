"""Compute anomaly scores to prioritize orders for manual review.

Each of four signals measures, roughly in standard deviations, how far an order deviates from other
orders for the same product or customer. Baselines are leave-one-out, so a single wrong price on a
rare product cannot mask itself by shifting the mean.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import floor_timestamp, utc_hour
from orderloom.functions.money import finite_or_null
from orderloom.operators.frames import broadcast_if_small
from orderloom.operators.hot_keys import find_hot_keys, join_salted
from orderloom.operators.quality import filter_not_null
from orderloom.sources.schemas import ORDER_FIELDS

SIGNALS = ("price", "quantity", "hour", "pace")

_SLOT_DURATION = dt.timedelta(minutes=10)
_DAY_PARTS = 6

# Prior standard deviation per signal on a log scale, and the prior's weight in orders.
_PRIOR_STDDEV = {"price": 0.15, "quantity": 0.5, "pace": 0.4}
_PRIOR_ORDERS = 5


def _moments(value: Column, prefix: str) -> dict[str, Column]:
    """Build the count, sum and sum of squares needed for a leave-one-out mean and variance."""
    return {
        f"{prefix}_count": F.count(value),
        f"{prefix}_sum": F.sum(value),
        f"{prefix}_squares": F.sum(value * value),
    }


def _leave_one_out_z_score(value: Column, prefix: str, signal: str) -> Column:
    """Return a value's z-score against the rest of its group, or null if it is the only value."""
    count, total, sum_squares = (
        F.col(f"{prefix}_{stat}") for stat in ("count", "sum", "squares")
    )
    count = count.cast("double")
    prior_weight = float(_PRIOR_ORDERS)
    residual = (count * value - total) / F.sqrt(count * (count - 1))
    squared_deviations = F.greatest(
        sum_squares - total * total / count - F.pow(residual, 2), F.lit(0.0)
    )
    variance = (squared_deviations + prior_weight * _PRIOR_STDDEV[signal] ** 2) / (
        count + (prior_weight - 1)
    )
    return F.when(count > 1, residual / F.sqrt(variance))


def _aliased(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _product_baselines(orders: DataFrame) -> DataFrame:
    """Compute each product's price and quantity moments and its share of orders per day part."""
    smoothed_total = F.count("day_part") + _DAY_PARTS
    shares = (
        (F.count_if(F.col("day_part") == part) + 1) / smoothed_total
        for part in range(_DAY_PARTS)
    )
    aggregates = {
        **_moments(F.col("log_price"), "product_price"),
        **_moments(F.col("log_quantity"), "product_quantity"),
        "product_shares": F.array(*shares),
    }
    return (
        filter_not_null(orders, "product_name")
        .groupBy("product_name")
        .agg(*_aliased(aggregates))
    )


def _customer_baselines(orders: DataFrame) -> DataFrame:
    """Compute baselines per customer and ten-minute slot.

    Aggregating by slot first bounds each window partition by the time range, not by order volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_part")
    full_window = customer_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_part_window = customer_window.rangeBetween(Window.currentRow, Window.currentRow)
    quantity_moments = _moments(F.col("log_quantity"), "customer_quantity")
    totals = {name: F.sum(name) for name in quantity_moments} | _moments(
        F.col("log_pace"), "pace"
    )
    return (
        filter_not_null(orders, "customer_id", "slot")
        .groupBy("customer_id", "slot", "day_part")
        .agg(*_aliased(quantity_moments), F.ln(F.count("*")).alias("log_pace"))
        .withColumns(
            {name: total.over(full_window) for name, total in totals.items()}
            | {"slots_in_part": F.count("*").over(day_part_window)}
        )
        .select(
            "customer_id",
            "slot",
            *quantity_moments,
            _leave_one_out_z_score(F.col("log_pace"), "pace", "pace").alias("odd_pace"),
            (F.col("pace_count") - 1).alias("other_slots"),
            (F.col("slots_in_part") - 1).alias("others_in_part"),
        )
    )


def _hour_signal() -> Column:
    """Score how rare this day part is for the customer, in bits relative to a uniform distribution.

    The product's day-part distribution is the prior and dominates for customers with few orders.
    """
    prior_share = F.coalesce(F.get("product_shares", "day_part"), F.lit(1 / _DAY_PARTS))
    smoothed_count = F.zeroifnull("others_in_part") + _PRIOR_ORDERS * prior_share
    return -F.log2(
        _DAY_PARTS * smoothed_count / (F.zeroifnull("other_slots") + _PRIOR_ORDERS)
    )


def _signals() -> dict[str, Column]:
    price = F.col("log_price")
    quantity = F.col("log_quantity")
    return {
        "price": F.abs(_leave_one_out_z_score(price, "product_price", "price")),
        # A large quantity is not anomalous if it is typical for either the product or the customer.
        "quantity": F.least(
            _leave_one_out_z_score(quantity, "product_quantity", "quantity"),
            _leave_one_out_z_score(quantity, "customer_quantity", "quantity"),
        ),
        "hour": _hour_signal(),
        "pace": F.col("odd_pace"),
    }


def score_orders(orders: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Return each cleaned order with its four signal scores, combined score and strongest signal.

    Signal scores start at 0 (normal or unknown) and have no upper bound. `suspicion_score` is their
    Euclidean norm. `needs_review` is true when it reaches `review_threshold` or the order has an
    `unusable_price` (NaN or infinity), which no signal can score.
    """
    features_df = orders.select(
        *ORDER_FIELDS,
        F.ln(finite_or_null("unit_price")).alias("log_price"),
        F.ln("quantity").alias("log_quantity"),
        floor_timestamp("order_timestamp", _SLOT_DURATION).alias("slot"),
        (utc_hour("order_timestamp") * _DAY_PARTS / 24).cast("int").alias("day_part"),
    )
    clipped_scores = (
        F.greatest(z, F.lit(0.0)).alias(f"{name}_score")
        for name, z in _signals().items()
    )
    join_keys = ["customer_id", "slot"]
    (hot_keys,) = find_hot_keys(features_df, join_keys)
    signals = (
        join_salted(
            features_df, _customer_baselines(features_df), join_keys, hot_keys, "left"
        )
        .join(
            broadcast_if_small(_product_baselines(features_df)), "product_name", "left"
        )
        .select(
            *ORDER_FIELDS,
            *clipped_scores,
            F.isnull("log_price").alias("unusable_price"),
        )
    )
    scores = {name: F.col(f"{name}_score") for name in SIGNALS}
    combined_score = F.sqrt(sum(score * score for score in scores.values()))
    max_score = F.greatest(*scores.values())
    main_signal = F.coalesce(
        *(F.when(score == max_score, name) for name, score in scores.items())
    )
    return signals.withColumns(
        {
            "suspicion_score": combined_score,
            "main_signal": F.when(max_score > 0, main_signal),
            "needs_review": (combined_score >= review_threshold)
            | F.col("unusable_price"),
        }
    )
