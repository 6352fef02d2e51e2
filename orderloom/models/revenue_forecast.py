"""Forecast daily revenue per category as its recent level times a day-of-week seasonal factor.

Both components are recency-weighted medians over the full history, so the forecast is robust to
outliers such as a closure, a promotion or a mistyped price. The first aggregation reduces the data
to one row per category and day.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import finite_or_null
from orderloom.operators.frames import materialize
from orderloom.operators.quality import filter_not_null


def _daily_series(orders: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Sum revenue by category and `day` offset from the cutoff, filling missing days with 0."""
    totals = materialize(
        filter_not_null(orders, "order_date")
        .groupBy(
            "product_category", F.datediff("order_date", F.lit(cutoff)).alias("day")
        )
        .agg(
            F.sum("total_amount").alias("actual"),
            F.sum(finite_or_null("total_amount")).alias("usable"),
        )
    )
    day_offsets = F.sequence("first_day", F.lit(horizon_days - 1))
    return materialize(
        totals.groupBy("product_category")
        .agg(F.min("day").alias("first_day"))
        .filter(F.col("first_day") < 0)
        .select("product_category", F.explode(day_offsets).alias("day"))
        .join(totals, ["product_category", "day"], "left")
        .withColumns(
            {
                "weekday": F.pmod("day", 7),
                "actual": F.zeroifnull("actual"),
                "usable": F.zeroifnull("usable"),
            }
        )
    )


def _decay_weighted_median(
    series: DataFrame, key: str, value: Column, half_life_days: float
) -> DataFrame:
    """Compute the `median` of `value` per key over past days, with exponential decay weights."""
    weight = F.pow(0.5, -F.col("day") / half_life_days)
    window = Window.partitionBy(key)
    reaches_median = 2 * F.sum(weight).over(window.orderBy("value")) >= F.sum(
        weight
    ).over(window)
    return (
        filter_not_null(series.withColumn("value", value), "value")
        .select(key, F.when(reaches_median, F.col("value")).alias("value"))
        .groupBy(key)
        .agg(F.min("value").alias("median"))
    )


def category_forecast(
    orders: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 28,
    level_half_life_days: float = 28,
    seasonal_half_life_days: float = 364,
) -> DataFrame:
    """Return forecast and actual daily revenue per category, starting at `cutoff`.

    Only orders before the cutoff are used for training. Day-of-week seasonality is pooled across
    categories, which is far less noisy than estimating it per category.
    """
    series = _daily_series(orders, cutoff, horizon_days)
    daily_totals = (
        series.filter("day < 0")
        .groupBy("day", "weekday")
        .agg(F.sum("usable").alias("usable"))
    )
    week_mean = F.avg("usable").over(Window.partitionBy(F.floor(F.col("day") / 7)))
    seasonal_ratio = F.try_divide("usable", week_mean)
    seasonality = _decay_weighted_median(
        daily_totals, "weekday", seasonal_ratio, seasonal_half_life_days
    )
    with_factors = series.join(
        seasonality.toDF("weekday", "factor"), "weekday", "left"
    ).fillna({"factor": 1.0})
    deseasonalized = F.try_divide("usable", "factor")
    levels = _decay_weighted_median(
        with_factors.filter("day < 0"),
        "product_category",
        deseasonalized,
        level_half_life_days,
    )
    return (
        with_factors.filter("day >= 0")
        .join(levels, "product_category", "left")
        .select(
            "product_category",
            F.date_add(F.lit(cutoff), "day").alias("order_date"),
            F.col("actual").alias("actual_revenue"),
            F.zeroifnull(F.col("median") * F.col("factor")).alias("forecast_revenue"),
        )
    )
