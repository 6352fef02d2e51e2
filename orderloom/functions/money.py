"""Column expressions and aggregates for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4


def order_amount() -> Column:
    """Return quantity times unit price, unrounded, or null if either is null."""
    return F.col("quantity") * F.col("unit_price")


def round_money(total: Column | str) -> Column:
    """Round off floating-point summation error so that equal totals tie when ranked."""
    return F.round(total, MONEY_DECIMALS)


def sum_where(condition: Column, amount: Column | str = "total_amount") -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))


def exact_sum(amount: str) -> Column:
    """Sum `amount` deterministically, regardless of how the rows are partitioned.

    Amounts are summed as decimals with scale 4. Values that cannot be cast (NaN, infinities,
    magnitudes of 10^14 or more) are summed as doubles, so they propagate as in a regular sum.
    """
    as_decimal = F.col(amount).try_cast(f"decimal(18, {MONEY_DECIMALS})")
    decimal_sum = F.sum(as_decimal).cast("double")
    fallback_sum = F.sum(F.when(as_decimal.isNull(), F.col(amount)))
    return F.coalesce(decimal_sum + fallback_sum, decimal_sum, fallback_sum)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null, since a single non-finite value would corrupt a model."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)
