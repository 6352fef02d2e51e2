"""Join helpers that handle column name collisions, null or duplicate IDs, and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    in_one_wave,
    prepare_lookup_with_metrics,
    materialize_with_metrics,
    estimate_total_bytes,
)
from orderloom.operators.hot_keys import find_hot_keys, join_salted
from orderloom.session import broadcast_limit


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add temporary columns without name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack` and append results, replacing any with the same name."""
    input_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    flattened = packed.select(
        *(F.col("row")[name] for name in input_names), *result_cols.values()
    )
    return flattened.toDF(*input_names, *result_cols)


def content_key(*columns: Column | str) -> Column:
    """Return a 128-bit content hash to distinguish rows with null or duplicate IDs."""
    parts = [part for column in columns for part in (F.isnull(column), column)]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup table and whether it is small enough to broadcast."""
    materialized, metrics = materialize_with_metrics(
        in_one_wave(lookup), size=estimate_total_bytes(lookup.schema)
    )
    return materialized, metrics["size"] <= broadcast_limit(lookup.sparkSession)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on possibly skewed keys, broadcasting the lookup if it is small and salting otherwise."""
    return join_materialized_lookup(df, *materialize_lookup(lookup), join_keys, how)


def join_materialized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    can_broadcast: bool,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like `join_lookup`, using a table already returned by `materialize_lookup`."""
    if can_broadcast:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    (hot_keys,) = find_hot_keys(df, join_keys)
    return join_salted(df, lookup.hint("merge"), join_keys, hot_keys, how)


def drop_duplicates_by_key(
    df: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Drop rows whose key is in `duplicate_keys`, keeping one per key where `spare_one` is true.

    The input is not shuffled if the duplicate keys are small enough to broadcast. Otherwise it is
    shuffled once by key, and adaptive query execution splits any partition skewed by a heavily
    duplicated row.
    """
    lookup = in_one_wave(duplicate_keys.distinct())
    lookup, metrics = prepare_lookup_with_metrics(
        lookup, spared=F.count_if("spare_one")
    )
    flagged = pack(df, key=key).join(lookup, "key", "left")
    deduplicated = unpack(flagged.filter(F.isnull("spare_one")))
    if metrics["spared"]:
        deduplicated = deduplicated.union(
            unpack(flagged.filter("spare_one").dropDuplicates(["key"]))
        )
    return deduplicated
