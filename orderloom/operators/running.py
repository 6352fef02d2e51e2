"""Running totals and order statistics over groups of any size.

A window function sorts each group in a single task. Here each group is split into range buckets
that are sorted independently, and only one summary row per bucket enters the group-level window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_slice"
_BUCKETS_PER_LOG_UNIT = 1024
_BUCKETS_PER_TIE = 64


def log_bucket(value: Column | str) -> Column:
    """Bucket numbers on a log scale: values within about 0.1% share a bucket; NaN sorts last."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_of: Column,
    *,
    sums: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group window columns. Each mapping is from output column to source column.

    sums: the running sum over the group, including the current row.
    totals: the sum over the whole group.
    previous: the value in the previous row (lag), null for the first row.

    `order` is ascending and must be unique within a group, so aggregate ties first. The bucket
    expression `slice_of` must be non-decreasing in that order. Referenced columns must be non-null.
    """
    sums, totals, previous = sums or {}, totals or {}, previous or {}
    bucket_keys = [*keys, _BUCKET]
    bucketed = rows.withColumn(_BUCKET, slice_of)

    summaries = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(source).alias(name) for name, source in {**sums, **totals}.items()),
        *(
            F.max_by(source, F.struct(*order)).alias(name)
            for name, source in previous.items()
        ),
    )
    group_window = Window.partitionBy(*keys).orderBy(_BUCKET)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_state = summaries.select(
        F.struct(*bucket_keys).alias("_place"),
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(name) for name in totals),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    )

    bucket_window = Window.partitionBy("_place").orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.withColumn("_place", F.struct(*bucket_keys))
        .join(bucket_state, "_place")
        .withColumns(
            {
                name: F.col(name) + F.sum(source).over(running_window)
                for name, source in sums.items()
            }
            | {
                name: F.coalesce(F.lag(source).over(bucket_window), name)
                for name, source in previous.items()
            }
        )
        .drop("_place", _BUCKET)
    )


def ranked(
    rows: DataFrame, keys: Sequence[str], value_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Rank each group's distinct items by ascending value, starting at 1.

    Ties are broken in an arbitrary but deterministic order by salting on the item's hash, so even
    a tie covering most items is spread across many buckets.
    """
    salted = rows.withColumn("_lot", F.pmod(F.xxhash64(item_col), _BUCKETS_PER_TIE))
    bucket_keys = [*keys, value_col, "_lot"]
    sizes = salted.groupBy(*bucket_keys).agg(F.count("*").alias("_size"))
    end_ranks = with_window_columns(
        sizes, keys, [value_col, "_lot"], log_bucket(value_col), sums={"_end": "_size"}
    )
    offset = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(item_col)) - 1
    return salted.join(end_ranks, bucket_keys).select(
        *rows.columns, (F.col("_end") - offset).alias(output_col)
    )


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    copies: Column | int = 1,
) -> DataFrame:
    """Return each group's size `n` and the exact values at the given ranks in ascending order.

    Each rank is a 1-based function of `n`, and rows are weighted by `copies`. Equal values are
    aggregated first, so the work after the first shuffle depends only on the distinct values.
    """
    counts = rows.groupBy(*keys, value_col).agg(F.sum(F.lit(copies)).alias("copies"))
    cumulative_counts = with_window_columns(
        counts,
        keys,
        [value_col],
        log_bucket(value_col),
        sums={"reached": "copies"},
        totals={"n": "copies"},
    )
    return cumulative_counts.groupBy(*keys, "n").agg(
        *(
            F.min(
                F.when(F.col("reached") >= rank_fn(F.col("n")), F.col(value_col))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        )
    )


def lower_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    copies: Column | int = 1,
) -> DataFrame:
    """Return each group's median, using the lower middle value when the count is even."""
    return values_at_ranks(
        rows, keys, value_col, {output_col: lambda n: F.ceil(n / 2)}, copies
    ).drop("n")


def percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's size `n` and exact percentiles, using linear interpolation.

    Matches Spark's `percentile` without holding a group's distinct values in memory.
    """
    rank_fns, percentile_cols = {}, []
    for name, quantile in quantiles.items():
        rank_fns[f"{name}_low"] = lambda n, p=quantile: F.floor(p * (n - 1)) + 1
        rank_fns[f"{name}_high"] = lambda n, p=quantile: F.ceil(p * (n - 1)) + 1
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        interpolated = low + (high - low) * ((quantile * (F.col("n") - 1)) % 1)
        percentile_cols.append(
            F.when(low == high, low).otherwise(interpolated).alias(name)
        )
    return values_at_ranks(rows, keys, value_col, rank_fns).select(
        *keys, "n", *percentile_cols
    )
