"""Enrichment and the three gold reports, checked against hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderloom.functions.categories import map_category
from orderloom.functions.money import exact_sum
from orderloom.operators.enrich import (
    to_bronze,
    to_cleaned_silver,
    to_silver,
    enrich_orders,
)
from orderloom.operators.reports import CATEGORY_SUMMARY, CUSTOMER_LTV, DAILY_REVENUE
from orderloom.sources.datasets import read_orders
from orderloom.sources.schemas import JSON_ORDER_SCHEMA, ORDER_FIELDS
from tests.sample_orders import EDGE_CASES, SAMPLE
from tests.support import (
    assert_rows,
    parse_utc,
    data_folder,
    parse_date,
    make_df,
    order,
    collect_rows,
)


def make_silver_df(spark, orders):
    return to_silver(to_bronze(make_df(spark, orders)))


def test_silver_adds_amount_date_hour_and_category(spark):
    silver_df = make_silver_df(spark, SAMPLE)
    derived_columns = ["total_amount", "order_date", "order_hour", "product_category"]
    assert silver_df.columns == [
        *ORDER_FIELDS,
        *derived_columns,
        "processing_timestamp",
    ]
    assert_rows(
        silver_df.filter("order_id IN (1, 2, 4, 10)").select(*derived_columns),
        [
            (999.99, parse_date("2025-01-15"), 10, "Computing"),
            (76.50, parse_date("2025-01-15"), 11, "Accessories"),
            (900.00, parse_date("2025-01-16"), 14, "Peripherals"),
            (89.97, parse_date("2025-01-19"), 15, "Other"),
        ],
    )


def test_daily_revenue_is_sorted_by_date(spark):
    assert_rows(
        DAILY_REVENUE.over(make_silver_df(spark, SAMPLE)),
        [
            (parse_date("2025-01-15"), 2, 1076.49, 538.245, 2),
            (parse_date("2025-01-16"), 2, 975.00, 487.50, 2),
            (parse_date("2025-01-17"), 2, 190.00, 95.00, 2),
            (parse_date("2025-01-18"), 2, 1189.98, 594.99, 2),
            (parse_date("2025-01-19"), 2, 689.96, 344.98, 2),
        ],
        ordered=True,
    )


def test_category_summary_is_sorted_by_revenue(spark):
    assert_rows(
        CATEGORY_SUMMARY.over(make_silver_df(spark, SAMPLE)),
        [
            ("Computing", 3, 2699.97, 3, 899.99),
            ("Peripherals", 2, 989.99, 3, 269.995),
            ("Accessories", 3, 271.50, 5, 73.50),
            ("Other", 2, 159.97, 5, 32.495),
        ],
        ordered=True,
    )


def test_customers_are_sorted_by_lifetime_value(spark):
    assert_rows(
        CUSTOMER_LTV.over(make_silver_df(spark, SAMPLE)),
        [
            (
                "C003",
                2,
                1999.99,
                parse_date("2025-01-16"),
                parse_date("2025-01-18"),
                999.995,
            ),
            (
                "C001",
                2,
                1074.99,
                parse_date("2025-01-15"),
                parse_date("2025-01-16"),
                537.495,
            ),
            (
                "C006",
                1,
                599.99,
                parse_date("2025-01-19"),
                parse_date("2025-01-19"),
                599.99,
            ),
            (
                "C004",
                2,
                209.97,
                parse_date("2025-01-17"),
                parse_date("2025-01-19"),
                104.985,
            ),
            (
                "C002",
                2,
                146.50,
                parse_date("2025-01-15"),
                parse_date("2025-01-17"),
                73.25,
            ),
            (
                "C005",
                1,
                89.99,
                parse_date("2025-01-18"),
                parse_date("2025-01-18"),
                89.99,
            ),
        ],
        ordered=True,
    )


def test_sort_breaks_ties_by_key_with_nulls_last(spark):
    orders = [order(customer="B"), order(customer="0", price=None), order(customer="A")]
    ltv_df = CUSTOMER_LTV.over(make_silver_df(spark, orders))
    assert [row[0] for row in collect_rows(ltv_df)] == ["A", "B", "0"]


def test_batch_silver_includes_rows_dropped_by_cleaned_silver(spark):
    null_date_row = (None, 1, 10.0, 10.0, 1)
    batch_df = DAILY_REVENUE.over(make_silver_df(spark, EDGE_CASES))
    cleaned_df = DAILY_REVENUE.over(to_cleaned_silver(make_df(spark, EDGE_CASES)))
    assert_rows(
        batch_df,
        [null_date_row, (parse_date("2025-02-01"), 8, 60.0, 7.5, 3)],
        ordered=True,
    )
    assert_rows(
        cleaned_df,
        [null_date_row, (parse_date("2025-02-01"), 3, 50.0, 50 / 3, 1)],
        ordered=True,
    )


def test_average_order_value_divides_by_non_null_order_id_count(spark):
    ltv_df = CUSTOMER_LTV.over(make_silver_df(spark, EDGE_CASES)).filter(
        "customer_id IN ('C1', 'C3')"
    )
    metrics_df = ltv_df.drop("first_order_date", "last_order_date")
    assert_rows(metrics_df, [("C1", 0, 10.0, None), ("C3", 4, 40.0, 10.0)])


def test_audit_timestamps_default_to_same_current_time_for_all_rows(spark):
    start_time = dt.datetime.now(dt.UTC)
    bronze_df = to_bronze(make_df(spark, SAMPLE).repartition(3))
    ((ingested_at,),) = collect_rows(bronze_df.select("ingestion_timestamp").distinct())
    ((processed_at,),) = collect_rows(
        to_silver(bronze_df).select("processing_timestamp").distinct()
    )
    assert start_time <= ingested_at <= processed_at <= dt.datetime.now(dt.UTC)


def test_bronze_casts_strings_and_nulls_invalid_values(spark):
    string_schema = ", ".join(f"{name} string" for name in ORDER_FIELDS)
    raw_df = make_df(
        spark,
        [("7", "C1", "Mouse", "two", "2.5", "2025-02-01T09:00:00Z")],
        string_schema,
    )
    assert_rows(
        to_bronze(raw_df, parse_utc("2025-07-08")),
        [
            (
                7,
                "C1",
                "Mouse",
                None,
                2.5,
                parse_utc("2025-02-01 09:00"),
                parse_utc("2025-07-08"),
            )
        ],
    )
    with pytest.raises(ValueError, match="quantity, unit_price"):
        to_bronze(raw_df.drop("quantity", "unit_price"))


def test_order_date_from_string_timestamp_ignores_utc_offset(spark):
    expected_dates = {
        "2024-03-01T23:30:00-08:00": parse_date("2024-03-01"),
        "2024-03-01T00:30:00.123+05:00": parse_date("2024-03-01"),
        "2024-02-29": parse_date("2024-02-29"),
        "2023-02-29T10:00:00": None,
        "2024-03-011": None,
        "1717171717": None,
        None: None,
    }
    orders_df = make_df(
        spark,
        [(1, "C1", "Mouse", 1, 1.0, ts) for ts in expected_dates],
        JSON_ORDER_SCHEMA,
    )
    assert_rows(
        enrich_orders(orders_df).select("order_timestamp", "order_date"),
        expected_dates.items(),
    )


def test_map_category_uses_first_match(spark):
    names_df = make_df(spark, [("Pen",), ("Ink",), ("pen",), (None,)], "name string")
    category = map_category(
        F.col("name"), {"Office": ["Pen"], "Art": ["Pen", "Ink"]}, "None"
    )
    expected = [("Office",), ("Art",), ("None",), ("None",)]
    assert_rows(names_df.select(category), expected, ordered=True)


def test_exact_sum_is_independent_of_partitioning(spark):
    orders_df = read_orders(spark, data_folder("sf0.01"))
    first_df, second_df = (
        CATEGORY_SUMMARY.over(orders_df.repartition(n), exact_sum) for n in (2, 7)
    )
    assert collect_rows(first_df) == collect_rows(second_df)
    assert_rows(CATEGORY_SUMMARY.over(orders_df), collect_rows(first_df))


def test_exact_sum_handles_nan_null_and_decimal_overflow(spark):
    nan = float("nan")
    rows = [("nan", nan), ("nan", 1.0), ("huge", 1e20), ("huge", 1e13), ("none", None)]
    totals_df = (
        make_df(spark, rows, "key string, amount double")
        .groupBy("key")
        .agg(exact_sum("amount"))
    )
    assert_rows(totals_df, [("nan", nan), ("huge", 1e20 + 1e13), ("none", None)])
