"""Hot key detection and salted joins for mitigating data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quoting import identifier
from orderloom.operators.frames import in_one_wave

MIN_HOT_KEY_SHARE = 1e-4

# Keeps the sketch's error below half of a hot value's row count, so no hot value is missed.
_COUNTERS_PER_HOT_VALUE = 6


def frequent_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], min_share: float
) -> list[Column]:
    """Return a predicate per key that matches all values with more than `min_share` of the rows.

    Each predicate matches at most `1 / min_share` value hashes. They are found in a single pass
    with that many counters per task (Misra and Gries, 1982).
    """
    hash_exprs = [f"xxhash64({', '.join(map(identifier, key))})" for key in keys]
    hashed = df.selectExpr(
        *(f"{hash_expr} AS key_{i}" for i, hash_expr in enumerate(hash_exprs))
    )
    candidates = hashed.freqItems(hashed.columns, min_share).first()
    return [
        F.expr(f"{hash_expr} IN ({', '.join(map(str, hashes))})" if hashes else "false")
        for hash_expr, hashes in zip(hash_exprs, candidates, strict=True)
    ]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(df: DataFrame) -> float:
    return max(0.25 / _shuffle_partitions(df), MIN_HOT_KEY_SHARE)


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[Column]:
    """Return a predicate per key matching the values that may have too many rows for one task.

    No unmatched value exceeds a quarter of an average shuffle partition or `MIN_HOT_KEY_SHARE` of
    the rows, whichever is larger.
    """
    return frequent_keys(df, keys, _hot_key_threshold(df))


def find_hot_values(df: DataFrame, column: str) -> list:
    """Return a column's non-null values that exceed the `find_hot_keys` threshold.

    `find_hot_keys` allows false positives. This function estimates counts, so a uniformly
    distributed column returns no values and needs no follow-up scan.
    """
    threshold = _hot_key_threshold(df)
    k = math.ceil(1 / threshold)
    sketch = f"approx_top_k({identifier(column)}, {k}, {k * _COUNTERS_PER_HOT_VALUE})"
    row_count, top_k = in_one_wave(df).selectExpr("count(*)", sketch).first()
    return [
        value
        for value, count in top_k
        if value is not None and count > threshold * row_count
    ]


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join with a lookup that is too large to broadcast.

    Rows matching `is_hot` are salted by source partition id, which spreads even identical rows.
    The lookup rows for each hot key are replicated once per salt value.
    """
    num_salts = min(_shuffle_partitions(df), round(1 / MIN_HOT_KEY_SHARE))
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", all_salts)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
