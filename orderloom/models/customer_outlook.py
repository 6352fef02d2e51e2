"""Predict each customer's churn probability and spend for the quarter after a cutoff.

Both models train on snapshots taken at every earlier quarter, plus shorter-horizon snapshots from
the weeks before the cutoff. All label windows end before the cutoff, so later orders cannot leak
into features or training. The full history is used, with exponentially decaying weights.
"""

import datetime as dt
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import finite_or_null, sum_where
from orderloom.operators.frames import (
    materialize_with_metrics,
    with_columns_evaluated_once,
)
from orderloom.operators.quality import filter_not_null

QUARTER_DAYS = 91
HALF_LIFE_DAYS = 364

_SHORT_HORIZONS = [14, 28, 56]
_REG_PARAM = 1e-4
# Prior weight, in order days, for shrinking a customer's daily spend towards the typical spend.
_PRIOR_ORDER_DAYS = 3


def _decay_weight(age: Column, half_life_days: float) -> Column:
    return F.pow(0.5, age / half_life_days)


def _build_snapshots(
    orders: DataFrame, cutoff: dt.date, half_life_days: float
) -> DataFrame:
    """Build customer features and outcomes as of the cutoff and each `days_back` before it."""
    age, days_back = F.col("age"), F.col("days_back")
    spend_weight = F.when(
        (age > 0) & finite_or_null("spend").isNotNull(),
        _decay_weight(age, half_life_days),
    )
    customers = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", F.datediff(F.lit(cutoff), "order_date").alias("age"))
        .agg(F.sum("total_amount").alias("spend"))
        .groupBy("customer_id")
        .agg(
            sum_where(age.between(1, QUARTER_DAYS), "spend").alias("previous_value"),
            sum_where(age.between(1 - QUARTER_DAYS, 0), "spend").alias("actual_value"),
            F.try_divide(
                F.sum(spend_weight * F.col("spend")), F.sum(spend_weight)
            ).alias("spend"),
            F.sort_array(F.collect_list(age)).alias("ages"),
            F.max(age).alias("oldest"),
        )
        .filter("oldest > 0")
    )
    quarter_offsets = F.sequence(F.lit(0), "oldest", F.lit(QUARTER_DAYS))
    snapshots = customers.withColumn(
        "days_back", F.explode(F.concat(quarter_offsets, F.lit(_SHORT_HORIZONS)))
    )
    past_ages = F.transform(
        F.filter("ages", lambda day: day > days_back), lambda day: day - days_back
    )
    horizon = F.when(days_back.between(1, QUARTER_DAYS), days_back).otherwise(
        QUARTER_DAYS
    )
    decayed_count = F.aggregate(
        "known", F.lit(0.0), lambda acc, day: acc + _decay_weight(day, half_life_days)
    )
    label_days = F.filter(
        "ages", lambda day: (day <= days_back) & (day > days_back - horizon)
    )
    return with_columns_evaluated_once(
        snapshots.filter("days_back < oldest"), known=past_ages
    ).select(
        "customer_id",
        "previous_value",
        "actual_value",
        "spend",
        "days_back",
        horizon.alias("horizon_days"),
        F.array_min("known").alias("recency_days"),
        F.array_max("known").alias("tenure_days"),
        decayed_count.alias("order_days"),
        F.size(F.filter("known", lambda day: day <= QUARTER_DAYS)).alias(
            "days_last_quarter"
        ),
        F.size(label_days).alias("days_following"),
    )


def _predict(
    orders: DataFrame, cutoff: dt.date, half_life_days: float, family: str
) -> DataFrame:
    """Return customers at the cutoff with a `prediction` of order days or probability of ordering.

    The GLM uses the baseline implied by each customer's order rate as an offset. The baselines also
    act as pseudo-labels with a total weight of one example, so predictions fall back to them when
    the history is too short to provide any training examples.
    """
    at_cutoff = F.col("days_back") == 0
    snapshots, metrics = materialize_with_metrics(
        _build_snapshots(orders, cutoff, half_life_days),
        customers=F.count_if(at_cutoff),
        typical_spend=F.exp(F.avg(F.when(at_cutoff, F.ln("spend")))),
    )
    tenure, recency = (
        (1 - _decay_weight(F.col(col_name), half_life_days))
        * half_life_days
        / math.log(2)
        for col_name in ("tenure_days", "recency_days")
    )
    daily_rate = (F.col("order_days") + 0.5) / (tenure + 30)
    features = F.array(
        F.log1p(recency),
        recency / QUARTER_DAYS,
        F.log1p(tenure),
        F.log1p("order_days"),
        F.log1p("days_last_quarter"),
        F.log1p(recency * daily_rate),
    )
    baseline = daily_rate * F.col("horizon_days")
    observed = F.col("days_following")
    label = F.when(at_cutoff, baseline).otherwise(observed)
    if family == "binomial":
        label = F.when(at_cutoff, baseline / (1 + baseline)).otherwise(
            F.signum(observed)
        )
    weight = (
        _decay_weight(F.col("days_back"), half_life_days)
        * F.col("horizon_days")
        / QUARTER_DAYS
    )
    examples = snapshots.withColumns(
        {
            "features": array_to_vector(features),
            "label": label,
            "offset": F.ln(baseline),
            "weight": F.when(at_cutoff, 1 / max(metrics["customers"], 1)).otherwise(
                weight
            ),
            "typical_spend": F.lit(metrics["typical_spend"] or 0.0),
        }
    )
    if not metrics["customers"]:
        return examples.withColumnRenamed("label", "prediction")
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", weightCol="weight", regParam=_REG_PARAM
    )
    return regression.fit(examples).transform(examples.filter(at_cutoff))


def churn_scores(
    orders: DataFrame, cutoff: dt.date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each customer's probability of not ordering in the quarter, with the actual outcome.

    Uses logistic regression on recency, tenure and frequency.
    """
    return _predict(orders, cutoff, half_life_days, "binomial").selectExpr(
        "customer_id",
        "recency_days",
        "days_following = 0 AS churned",
        "1 - prediction AS churn_probability",
    )


def value_forecast(
    orders: DataFrame, cutoff: dt.date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each customer's predicted, actual and previous quarterly spend.

    A Poisson regression predicts the number of order days. This is multiplied by the customer's
    spend per order day, shrunk towards the typical spend for customers with little history.
    """
    order_days = F.col("order_days")
    typical_spend = F.col("typical_spend")
    customer_spend = F.coalesce("spend", typical_spend) * order_days
    spend_per_day = (customer_spend + typical_spend * _PRIOR_ORDER_DAYS) / (
        order_days + _PRIOR_ORDER_DAYS
    )
    predicted = F.least("prediction", F.lit(QUARTER_DAYS)) * spend_per_day
    return _predict(orders, cutoff, half_life_days, "poisson").select(
        "customer_id",
        "previous_value",
        "actual_value",
        predicted.alias("predicted_value"),
    )
