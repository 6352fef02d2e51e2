"""Duplicate order ids are reported consistently for both hot and non-hot keys."""

import math

import pytest

from orderloom.audits.feed_health import find_duplicate_orders
from orderloom.operators.hot_keys import find_hot_values
from tests.support import assert_rows, parse_utc, make_df, order, collect_rows

ARRIVAL_TIME = parse_utc("2025-02-01 10:00")

# Synthetic feed rows covering updated versions, nulls, NaN, signed zeros and null order ids.
DELIVERIES = [
    order(1, arrived="2025-02-03"),
    order(1),
    order(1, quantity=2),
    order(1, quantity=-1, arrived="2025-01-31"),
    *[order(2, None, None, None, None, None)] * 2,
    *[order(3, price=price) for price in (math.nan, -math.nan)],
    *[order(4, price=price) for price in (0.0, -0.0)],
    order(4, price=-0.0, placed="2025-02-02"),
    *[
        order(5, *fields)
        for fields in (("x", None), (None, "x"), ("", "x"), ("X", None))
    ],
    *[order(None)] * 2,
]
EXPECTED_DUPLICATES = [
    (1, 4, 3, parse_utc("2025-01-31"), parse_utc("2025-02-03"), 40.0),
    (2, 2, 1, ARRIVAL_TIME, ARRIVAL_TIME, 0.0),
    (3, 2, 1, ARRIVAL_TIME, ARRIVAL_TIME, math.nan),
    (4, 3, 2, ARRIVAL_TIME, ARRIVAL_TIME, 0.0),
    (5, 4, 4, ARRIVAL_TIME, ARRIVAL_TIME, 40.0),
]


@pytest.mark.parametrize(
    ("singles", "hot"), [(1, [1, 2, 3, 4, 5]), (35, [1, 5]), (500, [])]
)
def test_duplicate_edge_cases_match_for_hot_and_non_hot_keys(spark, singles, hot):
    feed_df = make_df(spark, [*DELIVERIES, *(order(100 + n) for n in range(singles))])
    assert sorted(find_hot_values(feed_df, "order_id")) == hot
    assert_rows(find_duplicate_orders(feed_df), EXPECTED_DUPLICATES)


def test_duplicate_revenue_does_not_accumulate_rounding_error(spark):
    feed_df = make_df(
        spark, [*[order(price=0.1)] * 10, *(order(100 + n) for n in range(500))]
    )
    assert collect_rows(find_duplicate_orders(feed_df).select("counted_revenue")) == [
        (1.0,)
    ]


@pytest.mark.parametrize("deliveries", [[], [order(1)], [order(None)] * 2])
def test_returns_no_rows_without_duplicate_ids(spark, deliveries):
    assert_rows(find_duplicate_orders(make_df(spark, deliveries)), [])


def test_detects_hot_key_when_cardinality_exceeds_counter_capacity(spark):
    ids_df = spark.range(200_000).selectExpr("if(id % 15 = 0, -1, id) AS order_id")
    assert find_hot_values(ids_df, "order_id") == [-1]
