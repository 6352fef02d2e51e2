"""Operators that replace windows, self-joins and loops, checked against brute-force results."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.baskets import count_pairs, count_pairs_by_key, build_baskets
from orderloom.operators.edit_links import one_edit_links
from orderloom.operators.graphs import connected_components, pagerank
from orderloom.operators.hot_keys import find_hot_keys, join_salted
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.running import (
    lower_median,
    log_bucket,
    percentiles,
    ranked,
    with_window_columns,
)
from tests import brute_force
from tests.support import assert_rows, make_df, collect_rows, session_settings

BASKET_SCHEMA = "items array<int>, copies bigint"


@pytest.fixture
def draw():
    return random.Random(11)


def test_running_totals_match_native_window(spark, draw):
    extremes = [0.0, 1e-300, -1e300, float("inf"), float("-inf"), float("nan")]
    values = {*extremes, *(draw.uniform(-5, 5) for _ in range(2000))}
    rows = [
        (draw.choice(["a", "a", "b", None]), value, draw.randint(1, 9))
        for value in values
    ]
    df = make_df(spark, rows, "key string, value double, n bigint")
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.select(
        "*",
        F.sum("n").over(window),
        F.sum("n").over(Window.partitionBy("key")),
        F.lag("n").over(window),
    )
    column_specs = {
        "sums": {"so_far": "n"},
        "totals": {"all": "n"},
        "previous": {"last": "n"},
    }
    assert_rows(
        with_window_columns(
            df, ["key"], ["value"], log_bucket("value"), **column_specs
        ),
        collect_rows(expected_df),
    )


def test_ranks_are_consecutive_and_independent_of_input_order(spark, draw):
    rows = [
        (item % 2, item, draw.choice([1, 1, 1, 2, 5000, 5001])) for item in range(400)
    ]
    forward_result, reversed_result = (
        sorted(
            collect_rows(
                ranked(
                    make_df(spark, r, "k int, item int, v int"), ["k"], "v", "item", "n"
                )
            )
        )
        for r in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    ranks, values = zip(
        *sorted((n, value) for key, _, value, n in forward_result if key), strict=True
    )
    assert ranks == tuple(range(1, 201))
    assert list(values) == sorted(values)


def test_percentiles_and_medians_are_exact(spark, draw):
    groups = {
        n: [round(draw.gauss(0, 50)) / 4 for _ in range(n)] for n in (1, 2, 10, 999)
    }
    df = make_df(
        spark, [(n, value) for n in groups for value in groups[n]], "k int, v double"
    )
    quantiles = {"least": 0.0, "p50": 0.5, "p99": 0.99, "most": 1.0}
    assert_rows(
        percentiles(df, ["k"], "v", quantiles),
        [
            (n, n, *np.quantile(values, [*quantiles.values()]))
            for n, values in groups.items()
        ],
    )
    assert_rows(
        lower_median(df, ["k"], "v", "median"),
        [(n, sorted(values)[(n - 1) // 2]) for n, values in groups.items()],
    )


def test_detects_hot_key_with_few_false_positives(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    hot_df = df.filter(*find_hot_keys(df, ["key"]))
    assert hot_df.filter("key = -1").count() == 1000
    assert hot_df.count() < 1100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_identical_rows_and_matches_plain_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(key_expr)
    lookup_df = (
        spark.range(2000).selectExpr("id AS key", "id * 2 AS value").hint("merge")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_salted(
            skewed_df, lookup_df, ["key"], *find_hot_keys(skewed_df, ["key"]), how
        )
        key_partition_counts = Counter(
            collect_rows(joined_df.select("key", F.spark_partition_id()))
        )
    assert max(key_partition_counts.values()) < 1000
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


def test_baskets_index_items_by_frequency_and_drop_rare_items(spark):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "y"), ("b", "x"), ("c", "rare")]
    baskets = build_baskets(
        make_df(spark, rows, "who string, what string"), ["who"], "what", 2
    )
    assert baskets.count == 3
    assert_rows(baskets.items, [("y", 0), ("x", 1)])
    assert_rows(baskets.contents, [("a", [0, 1]), ("b", [0, 1]), ("c", [])])


@pytest.mark.parametrize(("width", "basket_count"), [(4, 200), (64, 20_000)])
def test_pair_counts_are_exact_across_tiles_and_shards(
    spark, draw, width, basket_count
):
    sizes = [30, *(draw.randint(0, 6) for _ in range(basket_count))]
    baskets = [
        (sorted(draw.sample(range(30), size)), draw.randint(1, 3)) for size in sizes
    ]
    min_support = basket_count // 45
    pairs = collect_rows(
        count_pairs(make_df(spark, baskets, BASKET_SCHEMA), min_support, width)
    )
    assert {(a, b): n for a, b, n in pairs} == brute_force.frequent_sets(
        baskets, min_support, 2
    )


def test_pair_counts_include_very_large_basket(spark):
    items_df = spark.range(50_000).selectExpr("int(id) AS item_no")
    replicated_df = items_df.selectExpr("item_no", "explode(sequence(0, 3)) AS copy")
    basket_items_df = replicated_df.selectExpr(
        "item_no", "item_no div 2 * 4 + copy AS basket"
    )
    basket_items_df = basket_items_df.union(items_df.selectExpr("item_no", "-1"))
    pairs_df = count_pairs_by_key(basket_items_df, "basket", min_baskets=5)
    assert_rows(pairs_df, [(item, item + 1, 5) for item in range(0, 50_000, 2)])


def test_frequent_itemsets_are_exact_up_to_max_size(spark, draw):
    baskets = [
        (sorted(draw.sample(range(14), draw.randint(1, 7))), 1) for _ in range(150)
    ]
    baskets.append(([*range(5, 17)], 4))
    itemsets = collect_rows(
        frequent_itemsets(make_df(spark, baskets, BASKET_SCHEMA), 5, 5)
    )
    assert {tuple(items): n for items, n in itemsets} == brute_force.frequent_sets(
        baskets, 5, 5
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, draw):
    chain = draw.sample(range(300), 300)
    star_edges = [(500, leaf) for leaf in range(400, 700)]
    random_edges = [
        (draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = [*pairwise(chain), *star_edges, *random_edges, *star_edges[:5]]
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert_rows(components_df, brute_force.components(nodes, edges).items())


def test_one_edit_links_are_valid_and_match_brute_force_components(spark, draw):
    short_texts = [
        "".join(chars) for n in range(7) for chars in product("a:\U0001f5b1", repeat=n)
    ]
    texts = {"", "a", *draw.sample(short_texts, 150)}
    for length, position in product((63, 64, 65, 128, 200), (0, 62, 63, 64, 127, 199)):
        for replacement, delete_count in (
            ("x", 0),
            ("x", 1),
            ("", 1),
            ("xy", 1),
            ("", 2),
        ):
            text = "".join(draw.choices("abc", k=length))
            texts |= {
                text,
                text[:position] + replacement + text[position + delete_count :],
            }
    texts = sorted(texts)
    id_pairs = collect_rows(
        one_edit_links(make_df(spark, enumerate(texts), "id bigint, text string"))
    )
    edges = [(texts[a], texts[b]) for a, b in id_pairs]
    expected_pairs = brute_force.one_edit_pairs(texts)
    assert {*map(frozenset, edges)} <= {*map(frozenset, expected_pairs)}
    assert brute_force.components(texts, edges) == brute_force.components(
        texts, expected_pairs
    )


def test_pagerank_handles_dangling_nodes_isolated_nodes_and_cycles(spark, draw):
    nodes = [*range(30)]
    weights = Counter((draw.randrange(10), draw.randrange(10, 20)) for _ in range(60))
    weights.update({(20, 21): 1, (21, 20): 1, (0, 20): 3})
    edges_df = make_df(
        spark, [(*edge, n) for edge, n in weights.items()], "s int, t int, w bigint"
    )
    nodes_df = make_df(spark, [(node,) for node in nodes], "node int")
    scores = dict(
        collect_rows(pagerank(nodes_df, edges_df.toDF("source", "target", "weight")))
    )
    assert scores == pytest.approx(brute_force.pagerank(nodes, weights), rel=1e-8)
