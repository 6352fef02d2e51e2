"""Tests for pair coverage and row replication when a bucket is partitioned into tiles."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.llm.tiles import partition_into_tiles
from tests.support import collect_rows


def make_single_bucket_df(spark, n_rows, clique_expr):
    return spark.range(n_rows).selectExpr(
        "id AS node", "7L AS bucket", f"int({clique_expr}) AS clique"
    )


@pytest.mark.usefixtures("either_join")
def test_all_pairs_outside_largest_clique_are_covered_exactly_once(spark):
    members = make_single_bucket_df(
        spark, 90, "CASE WHEN id < 50 THEN 1 WHEN id < 60 THEN 0 END"
    )
    tiles = defaultdict(list)
    tiled_df = partition_into_tiles(members, 16, clique="clique").select(
        "tile", "node", "side"
    )
    for tile, node, side in sorted(collect_rows(tiled_df)):
        tiles[tile].append((node, side))
    pair_counts = Counter(
        (a, b)
        for rows in tiles.values()
        for (a, side_a), (b, side_b) in combinations(rows, 2)
        if side_a == -side_b
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(90), 2) if b >= 50
    )


@pytest.mark.parametrize("loose", [0, 16])
def test_row_count_is_linear_in_size_of_large_clique(spark, loose):
    members = make_single_bucket_df(spark, 20_000, f"if(id < {loose}, NULL, 0)")
    tile_sizes = (
        partition_into_tiles(members, 16, clique="clique").groupBy("tile").count()
    )
    total_rows, max_tile_rows = (
        tile_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    assert total_rows <= 40_000 and max_tile_rows <= 64
