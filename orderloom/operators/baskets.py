"""Basket encoding and exact co-occurrence counts for item pairs."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    with_columns_evaluated_once,
)
from orderloom.operators.running import ranked

TILE_WIDTH = 1024

_MIN_ENTRIES_PER_SHARD = 25_000
_MAX_ENTRIES_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class Baskets:
    """Baskets encoded as arrays of item indices.

    items: the item column and `item_no`, a zero-based index in descending order of frequency.
    contents: the basket's key columns and `items`, its distinct item indices in ascending order.
    count: the number of baskets.
    """

    items: DataFrame
    contents: DataFrame
    count: int


def index_items(df: DataFrame, item_col: str, min_rows: int = 1) -> DataFrame:
    """Index the items that have at least `min_rows` rows by descending frequency.

    Returns each item with its zero-based index `item_no` and its row count `rows`.
    """
    item_counts = df.groupBy(item_col).agg((-F.count("*")).alias("rarity"))
    frequent_items = materialize(item_counts.filter(F.col("rarity") <= -min_rows))
    ranks = ranked(frequent_items, [], "rarity", item_col, "rank")
    return broadcast_if_small(
        ranks.selectExpr(item_col, "int(rank - 1) AS item_no", "-rarity AS rows")
    )


def build_baskets(
    df: DataFrame, keys: Sequence[str], item_col: str, min_rows: int = 1
) -> Baskets:
    """Collect the distinct items per key, excluding items with fewer than `min_rows` rows.

    Each basket is a single row, so set `min_rows` to a fraction of the row count to bound its size.
    """
    items = index_items(df, item_col, min_rows).drop("rows")
    contents, metrics = materialize_with_metrics(
        df.join(items, item_col, "left")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("item_no")).alias("items")),
        baskets=F.count("*"),
    )
    return Baskets(items, contents, metrics["baskets"])


def _block_index(item_no: Column, width: int) -> Column:
    return (item_no / width).cast("int")


def _assign_shards(tiles: DataFrame, width: int) -> DataFrame:
    """Add each row's `tile`, that tile's shard count `shards`, and the row's `shard` index."""
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_entries = F.sum(F.size("highs"))
    num_shards = F.greatest(
        F.ceil(num_entries / _MAX_ENTRIES_PER_SHARD),
        F.least(F.ceil(num_entries / _MIN_ENTRIES_PER_SHARD), F.lit(parallelism)),
    )
    blocks = (_block_index(F.col(name)[0], width) for name in ("lows", "highs"))
    keyed_tiles = tiles.withColumn("tile", F.array(*blocks))
    shard_counts = broadcast_if_small(
        keyed_tiles.groupBy("tile").agg(num_shards.alias("shards"))
    )
    return keyed_tiles.join(shard_counts, "tile").withColumn(
        "shard", F.pmod("lot", "shards")
    )


def _count_tiles(tiles: DataFrame, min_baskets: int, width: int) -> DataFrame:
    """Count frequent pairs from rows holding a basket's items in two blocks, `lows` and `highs`.

    The counts are the product of the basket-by-item matrix with its transpose, computed in square
    tiles. Tiles of popular items are sharded across tasks by the basket hash `lot`. Tasks emit
    compressed partial counts that are then summed, so only frequent pairs are expanded into rows.
    """

    def count_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        (low_block, high_block), num_shards, _ = (part.as_py() for part in key)
        lows = table["lows"].combine_chunks()
        highs = table["highs"].combine_chunks()
        basket_weights = table["copies"].to_numpy()
        min_support = min_baskets if num_shards == 1 else 1
        columns = highs.flatten().to_numpy() % width
        rows_by_column = highs.value_parent_indices().to_numpy()[np.argsort(columns)]
        end_offsets = np.cumsum(sizes := np.bincount(columns, minlength=width))
        support = np.bincount(np.sort(columns), basket_weights[rows_by_column], width)

        counts = np.zeros((width, width), np.int64)
        for column in np.flatnonzero(support >= min_support):
            row_indices = rows_by_column[
                end_offsets[column] - sizes[column] : end_offsets[column]
            ]
            paired_items = lows.take(row_indices)
            weights = np.repeat(
                basket_weights[row_indices], paired_items.value_lengths().to_numpy()
            )
            counts[column] = np.bincount(
                paired_items.flatten().to_numpy() % width, weights, width
            )
        compressed = zlib.compress(counts, 1) if support.max() >= min_support else None
        tile = pa.array([[low_block, high_block]], pa.list_(pa.int32()))
        return pa.table({"tile": tile, "counters": pa.array([compressed], pa.binary())})

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (low_block, high_block), total = key[0].as_py(), np.zeros(
            (width, width), np.int64
        )
        for compressed in chain.from_iterable(batch["counters"] for batch in batches):
            total += np.frombuffer(
                zlib.decompress(compressed.as_py()), np.int64
            ).reshape(total.shape)
        if low_block == high_block:
            total = np.tril(total, -1)
        high, low = np.nonzero(total >= min_baskets)
        yield pa.record_batch(
            {
                "low": (low + low_block * width).astype(np.int32),
                "high": (high + high_block * width).astype(np.int32),
                "baskets": total[high, low],
            }
        )

    return (
        _assign_shards(tiles.select("lot", "lows", "highs", "copies"), width)
        .drop("lot")
        .groupBy("tile", "shards", "shard")
        .applyInArrow(count_shard, "tile array<int>, counters binary")
        .filter("counters IS NOT NULL")
        .groupBy("tile")
        .applyInArrow(merge_shard_counts, "low int, high int, baskets bigint")
    )


def count_pairs(
    baskets: DataFrame, min_baskets: int = 1, width: int = TILE_WIDTH
) -> DataFrame:
    """Count the item pairs that co-occur in at least `min_baskets` baskets.

    Expects `items` in ascending order and `copies`, the number of occurrences of that basket.
    Returns each pair as `low` < `high`, with its count in `baskets`.
    """

    def get_block(item_no: Column) -> Column:
        return _block_index(item_no, width)

    def get_block_items(block: Column) -> Column:
        return F.filter("items", lambda item_no: get_block(item_no) == block)

    baskets = baskets.filter(F.size("items") > 1)
    item_blocks = F.transform(
        F.array_distinct(F.transform("items", get_block)), get_block_items
    )
    tiles = (
        with_columns_evaluated_once(
            baskets, parts=item_blocks, lot=F.xxhash64(*baskets.columns)
        )
        .select("parts", "lot", "copies", F.posexplode("parts").alias("place", "highs"))
        .withColumn("lows", F.explode(F.slice("parts", 1, F.col("place") + 1)))
    )
    return _count_tiles(tiles, min_baskets, width)


def count_pairs_by_key(
    basket_items: DataFrame, key: str, min_baskets: int = 1, width: int = TILE_WIDTH
) -> DataFrame:
    """Like `count_pairs`, but for baskets of any size, given as distinct (`key`, `item_no`) rows.

    Baskets are split into blocks of items instead of being collected into a single row, and each
    pair of blocks is processed separately.
    """
    item_blocks = materialize(
        basket_items.groupBy(
            key, _block_index(F.col("item_no"), width).alias("block")
        ).agg(F.collect_list("item_no").alias("items"))
    )
    low_block = F.explode(F.slice("blocks", 1, F.col("place") + 1)).alias("low_block")
    tiles = (
        item_blocks.groupBy(key)
        .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
        .select("*", F.posexplode("blocks").alias("place", "high_block"))
        .select(key, low_block, "high_block")
        .join(item_blocks.toDF(key, "low_block", "lows"), [key, "low_block"])
        .join(item_blocks.toDF(key, "high_block", "highs"), [key, "high_block"])
        .select(F.xxhash64(key).alias("lot"), "lows", "highs", F.lit(1).alias("copies"))
    )
    return _count_tiles(materialize(tiles), min_baskets, width)
