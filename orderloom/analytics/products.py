"""Product sales and pricing reports, computed from cleaned orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start, week_start
from orderloom.functions.money import round_money, sum_where
from orderloom.operators.frames import materialize
from orderloom.operators.quality import filter_not_null
from orderloom.operators.rule_table import categorize
from orderloom.operators.running import lower_median


def _monthly_sales(orders: DataFrame) -> DataFrame:
    return (
        filter_not_null(orders, "product_name", "order_date")
        .groupBy("product_name", month_start("order_date").alias("order_month"))
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def get_top_products(orders: DataFrame, rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each month and rule-table category."""
    group_keys = ["order_month", "product_category"]
    sales = materialize(categorize(_monthly_sales(orders), rules))
    totals = sales.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    # Use this window only for ranking so Spark can apply the per-group limit before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        round_money("revenue").desc(), "product_name"
    )
    return (
        sales.withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "product_rank",
            "product_name",
            "units_sold",
            "revenue",
            (F.col("revenue") / F.col("total")).alias("revenue_share"),
        )
    )


def build_price_history(orders: DataFrame) -> DataFrame:
    """Build each product's price periods from consecutive selling days with the same modal price.

    Each period is valid until the next one starts. The latest period has a null `valid_to`.
    """
    product_window = Window.partitionBy("product_name").orderBy("order_date")
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    modal_price = F.max(F.struct("count", "unit_price"))["unit_price"]
    period_starts = (
        filter_not_null(orders, "product_name", "order_date")
        .groupBy("product_name", "order_date", "unit_price")
        .count()
        .groupBy("product_name", "order_date")
        .agg(modal_price.alias("unit_price"))
        .withColumns(
            {
                "day_no": F.row_number().over(product_window),
                "days": F.count("*").over(full_window),
                "price_before": F.lag("unit_price").over(product_window),
            }
        )
        .filter(~F.col("unit_price").eqNullSafe(F.col("price_before")))
    )
    next_day_no = F.coalesce(F.lead("day_no").over(product_window), F.col("days") + 1)
    return period_starts.select(
        "product_name",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(product_window).alias("valid_to"),
        "unit_price",
        (next_day_no - F.col("day_no")).alias("selling_days"),
    )


def compute_price_volume_bridge(orders: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into price, volume, new and lost product effects.

    A month is included only if the preceding month also has orders.
    """
    is_current_month = F.col("months_later") == 0
    month_over_month = (
        _monthly_sales(orders)
        .withColumn("months_later", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "product_name",
            F.add_months("order_month", "months_later").alias("order_month"),
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("units_sold"))).alias("units"),
            F.sum(F.when(is_current_month, F.col("revenue"))).alias("earned"),
            F.sum(F.when(~is_current_month, F.col("units_sold"))).alias("units_before"),
            F.sum(F.when(~is_current_month, F.col("revenue"))).alias("earned_before"),
        )
    )
    units = F.col("units")
    prev_units = F.col("units_before")
    price = F.col("earned") / units
    prev_price = F.col("earned_before") / prev_units
    sold_in_both_months = units.isNotNull() & prev_units.isNotNull()
    monthly_effects = month_over_month.groupBy("order_month").agg(
        F.sum("earned_before").alias("previous_revenue"),
        sum_where(sold_in_both_months, (price - prev_price) * units).alias(
            "price_effect"
        ),
        sum_where(sold_in_both_months, (units - prev_units) * prev_price).alias(
            "volume_effect"
        ),
        sum_where(prev_units.isNull(), "earned").alias("new_revenue"),
        sum_where(units.isNull(), "earned_before").alias("lost_revenue"),
        F.sum("earned").alias("revenue"),
    )
    return filter_not_null(monthly_effects, "previous_revenue", "revenue")


def estimate_price_elasticity(
    orders: DataFrame, min_weeks: int = 10, min_price_ratio: float = 1.01
) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log weekly median price per product.

    For the fit to be meaningful, a product needs at least `min_weeks` weeks with sales and a
    max-to-min weekly price ratio above `min_price_ratio`. Other products are excluded.
    """
    group_keys = ["product_name", "week"]
    sales_by_price = materialize(
        filter_not_null(orders, "product_name", "order_date")
        .groupBy("product_name", week_start("order_date").alias("week"), "unit_price")
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    )
    median_prices = lower_median(
        sales_by_price, group_keys, "unit_price", "price", copies=F.col("orders")
    )
    weekly_sales = (
        sales_by_price.groupBy(*group_keys)
        .agg(F.sum("units").alias("units"))
        .join(median_prices, group_keys)
    )
    return (
        weekly_sales.groupBy("product_name")
        .agg(
            F.count("*").alias("weeks_sold"),
            F.regr_slope(F.ln("units"), F.ln("price")).alias("elasticity"),
            F.regr_intercept(F.ln("units"), F.ln("price")).alias("intercept"),
            (F.max("price") > min_price_ratio * F.min("price")).alias("price_moved"),
        )
        .filter((F.col("weeks_sold") >= min_weeks) & F.col("price_moved"))
        .drop("price_moved")
    )
