"""Tests for SimHash grouping, checked against brute-force pairwise fingerprint comparison."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderloom.llm import simhash
from orderloom.llm.queries import simhash_groups
from orderloom.llm.simhash import SimHashSettings
from tests import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, make_df, collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return brute_force.components(range(len(values)), edges.tolist())


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_groups_match_brute_force_for_chains_and_skewed_shards(
    spark, draw, max_distance
):
    def flip_random_bits(value, count, bit_width=64):
        return value ^ sum(1 << bit for bit in draw.sample(range(bit_width), count))

    values = [draw.getrandbits(64) for _ in range(200)]
    values += [
        flip_random_bits(values[0], draw.randint(0, 7), bit_width=28)
        for _ in range(500)
    ]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], draw.choice([1, 2, 3, 3, 3, 4, 6])))
    members = enumerate(np.array(values, np.uint64).view(np.int64).tolist())
    members_df = make_df(spark, members, "member long, fingerprint long")
    groups = simhash.group_fingerprints(
        members_df, SimHashSettings(max_distance=max_distance, slice_rows=32)
    )
    assert_rows(
        groups.select("member", "leader"),
        brute_force_components(values, max_distance).items(),
    )


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10, 4), (10**8, 10), (3 * 10**10, 20)]
)
def test_any_three_differing_bits_are_excluded_by_at_least_one_mask(
    fingerprints, masks
):
    actual_masks = simhash.shard_masks(fingerprints, 3)
    assert len(actual_masks) == masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in actual_masks)


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    expected = [(n, reference_fingerprint(text)) for n, text in edge_case_rows()]
    assert_rows(groups, [(n, f - (f >> 63 << 64), n if f else 0) for n, f in expected])


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_exactly_one_row_per_group(spark, draw):
    first, second, third = (generate_text(draw, 3000) for _ in range(3))
    unique_rows = [(2, first), (2, second), (None, third), (5, None)]
    duplicate_rows = [
        (None, first),
        (9, f"{first.upper()} end"),
        (None, third),
        (6, ""),
    ]
    duplicate_rows += [(2, first)] * 5
    docs = with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    result = simhash.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(
        result, collect_rows(with_conflicting_columns(documents(spark, unique_rows)))
    )


def test_simhash_groups_query_matches_brute_force(spark):
    rows = sorted(read_shared_rows("documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = brute_force_components(fingerprints)
    assert_rows(
        simhash_groups(spark, data_folder("sf0.01")),
        [
            (rows[n][0], f"{fingerprints[n]:016x}", rows[leader][0])
            for n, leader in components.items()
        ],
    )


def test_resharding_many_near_duplicates_preserves_groups(spark, draw):
    variable_bits = [1 << bit for bit in range(63) if bit % 4]
    values = sorted(
        {sum(draw.sample(variable_bits, draw.randint(3, 5))) for _ in range(900)}
    )
    members_df = make_df(spark, enumerate(values), "member long, fingerprint long")
    groups = simhash.group_fingerprints(members_df, SimHashSettings(slice_rows=16))
    assert_rows(
        groups.select("member", "leader"), brute_force_components(values).items()
    )


def test_skewed_shard_is_not_replicated_per_slice(spark):
    n_rows = 20_000
    first_mask, *_ = simhash.shard_masks(n_rows, 3)
    nodes = spark.range(n_rows).selectExpr(f"xxhash64(id) & {~first_mask} AS node")
    assert (
        simhash.partition_fingerprints(
            nodes, n_rows, SimHashSettings(slice_rows=16)
        ).count()
        < 20 * n_rows
    )
