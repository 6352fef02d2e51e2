"""Near-duplicate document detection with SimHash (Charikar, 2002) and pivot distance tables.

Each fingerprint gets a row of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the difference between two rows in any coordinate is a lower bound on the
distance between their fingerprints (Micó, Oncina and Vidal, 1994), so the table prunes most
pairs and only the remaining candidates are verified. A single table for the whole corpus would need
an all-pairs comparison, so it is sharded by blocks of bits such that any two near-duplicate
fingerprints share at least one shard. Shards skewed by a large group of near duplicates are
resharded using different blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import content_key, drop_duplicates_by_key, join_lookup
from orderloom.llm.tasks import map_texts
from orderloom.llm.tiles import (
    partition_into_tiles,
    min_per_component,
    union_sets,
    rebatch_by_tile,
)
from orderloom.operators.frames import materialize, materialize_with_metrics

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_EXPECTED_SHARD_ROWS = 64
_MAX_RESHARD_ROUNDS = 4


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings. `pivots` and `slice_rows` only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    pivots: int = 32
    slice_rows: int = 1024


def _fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(settings.shingle_words, len(words))))
    )
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed)
    )
    hashes = np.fromiter(hash_iter, "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than a
    shingle is treated as one shingle; a null text or one without words has fingerprint zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array([_fingerprint(text, settings) for text in texts], pa.int64())

    return map_texts(text, compute_fingerprints, "long")


def shard_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return bit masks such that two fingerprints within `max_distance` match under at least one.

    The differing bits affect at most `max_distance` blocks, so each combination of the remaining
    blocks forms a mask. Larger inputs get more and wider masks to keep the shards small.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    for num_blocks in range(max_distance + 1, _BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(i, _BITS, num_blocks))
            for i in range(num_blocks)
        ]
        masks = [
            sum(selected)
            for selected in combinations(blocks, num_blocks - max_distance)
        ]
        if fingerprint_count >> min(map(int.bit_count, masks)) <= _EXPECTED_SHARD_ROWS:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refinement_masks(settings: SimHashSettings) -> Iterator[list[int]]:
    """Yield masks like `shard_masks` for each resharding round, using new random bit blocks."""
    rng = np.random.default_rng(settings.seed)
    bits = 1 << np.arange(_BITS, dtype=np.int64)
    for _ in range(_MAX_RESHARD_ROUNDS):
        blocks = np.array_split(rng.permutation(bits), settings.max_distance + 1)
        yield [int(np.bitwise_or.reduce(block)) for block in blocks]


def _shard_keys(masks: list[int]) -> list[Column]:
    mask_cols = [F.lit(mask).cast("long") for mask in masks]
    return [F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in mask_cols]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over each tile's near-duplicate fingerprints.

    Rows are sorted by distance to the first pivot. Step n compares every row with the row n
    positions later, across all tiles in a batch, until that distance alone rules out the rest.
    """
    max_distance = settings.max_distance
    pivots = np.random.default_rng(settings.seed).integers(
        0, 2**_BITS, settings.pivots, np.uint64
    )
    for batch, offsets in rebatch_by_tile(batches):
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = batch["node"].to_numpy().view(np.uint64)
        nodes = nodes[np.lexsort((np.bitwise_count(nodes ^ pivots[0]), tile_ends))]
        distances = np.bitwise_count(nodes[:, None] ^ pivots).astype(np.int8)

        roots = np.arange(len(nodes))
        active = np.arange(len(nodes))
        for step in count(1):
            active = active[active + step < tile_ends[active]]
            active = active[
                distances[active + step, 0] - distances[active, 0] <= max_distance
            ]
            if not len(active):
                break
            unmerged = active[roots[active] != roots[active + step]]
            candidates = unmerged[
                np.abs(distances[unmerged] - distances[unmerged + step]).max(axis=1)
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(nodes[candidates] ^ nodes[candidates + step])
                <= max_distance
            ]
            union_sets(roots, matches, matches + step)

        has_parent = roots != np.arange(len(nodes))
        signed_nodes = nodes.view(np.int64)
        yield pa.record_batch(
            {"a": signed_nodes[has_parent], "b": signed_nodes[roots[has_parent]]}
        )


def partition_fingerprints(
    nodes: DataFrame, node_count: int, settings: SimHashSettings
) -> DataFrame:
    """Partition the distinct fingerprints in `node` so that any two near duplicates share a tile."""
    shard_keys = F.array(*_shard_keys(shard_masks(node_count, settings.max_distance)))
    sharded = nodes.select("node", F.explode(shard_keys).alias("bucket"))
    refinement_keys = map(_shard_keys, _refinement_masks(settings))
    return partition_into_tiles(
        sharded, settings.slice_rows, refinements=refinement_keys
    )


def group_fingerprints(
    members: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster rows by `fingerprint` and add `leader`, each connected component's minimum `member`.

    Fingerprints are deduplicated first, so exact duplicates are compared only once.
    """
    nodes, metrics = materialize_with_metrics(
        members.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("member").alias("first"), F.count("*").alias("copies")
        ),
        nodes=F.count("*"),
    )
    edges = partition_fingerprints(nodes, metrics["nodes"], settings).mapInArrow(
        partial(_link_tiles, settings=settings), "a long, b long"
    )
    leader_lookup = (
        nodes.join(min_per_component(edges, nodes), "node", "left")
        .filter("copies > 1 OR leader IS NOT NULL")
        .select(
            F.col("node").alias("fingerprint"),
            F.coalesce("leader", "first").alias("leader"),
        )
    )
    grouped = join_lookup(members, leader_lookup, ["fingerprint"])
    return grouped.withColumn("leader", F.coalesce("leader", "member"))


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    No pair within `max_distance` is missed. Texts without words share a fingerprint and so form one
    group. Duplicate rows are preserved. Null ids are skipped when labeling a group, so
    `component_id` is null only if all ids in the group are null. Columns other than `doc_id` and
    `text` are ignored, and empty input gives an empty result.
    """
    members = docs.select(
        F.col("doc_id").alias("member"),
        fingerprint("text", settings).alias("fingerprint"),
    )
    grouped = group_fingerprints(materialize(members), settings)
    return grouped.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept (nulls last); ties are broken by a hash of the text.
    """
    key = content_key("doc_id", "text")
    member = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key.alias("key"))
    fingerprint_col = fingerprint("text", settings).alias("fingerprint")
    members = materialize(docs.select(member.alias("member"), fingerprint_col))
    is_leader = F.col("member") == F.col("leader")
    duplicate_keys = (
        group_fingerprints(members, settings)
        .groupBy(F.col("member.key").alias("key"), is_leader.alias("spare_one"))
        .count()
        .filter("NOT spare_one OR count > 1")
    )
    return drop_duplicates_by_key(docs, key, duplicate_keys.drop("count"))
