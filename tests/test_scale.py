"""Cluster requirements: efficient query plans, size-checked broadcasts and shared scratch storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.customer_value import add_running_totals
from orderloom.operators.enrich import to_bronze, to_silver
from orderloom.operators.frames import broadcast_if_small, materialize
from orderloom.operators.reports import category_summary, customer_ltv, daily_revenue
from orderloom.registry import named_queries
from orderloom.session import (
    BROADCAST_LIMIT_SETTING,
    SHARED_FOLDER_SETTING,
    shared_folder,
)
from orderloom.sources.csv_orders import accepted_records
from orderloom.sources.datasets import (
    read_csv_lines,
    read_extract,
    read_json_lines,
    read_orders,
)
from orderloom.sources.json_orders import parse_json_lines
from orderloom.streaming.incremental_job import SILVER, append_silver
from orderloom.tables.folder import Folder
from tests.support import (
    assert_rows,
    data_folder,
    order,
    collect_rows,
    session_settings,
)

NARROW_OPERATORS = {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_parsing_and_enrichment_avoid_shuffles_and_python_udfs(spark, plan_of):
    folder = data_folder("sf0.001")
    for df in (
        to_silver(to_bronze(read_extract(spark, folder))),
        read_orders(spark, folder),
        accepted_records(read_csv_lines(spark, folder)),
        parse_json_lines(read_json_lines(spark, folder)),
    ):
        assert {"Scan"} < {*parse_plan_operators(plan_of(df))} <= NARROW_OPERATORS


def test_filter_on_parsed_fields_does_not_reparse_json(spark, plan_of):
    parsed_df = parse_json_lines(read_json_lines(spark, data_folder("sf0.001")))
    filtered_df = parsed_df.filter(
        "quantity > 0 AND unit_price > 0 AND customer_id <> ''"
    )
    assert re.findall(r"from_json\((\w+)", plan_of(filtered_df)) == [
        "StructField",
        "MapType",
    ]


def test_date_or_month_filter_prunes_silver_partitions(namespace, deliver, plan_of):
    deliver(
        append_silver, [order(placed=f"2024-{month:02}-05") for month in range(1, 7)]
    )
    for predicate in (
        "order_date = DATE '2024-03-05'",
        "order_month = DATE '2024-03-01'",
    ):
        df = namespace.read(SILVER.name).filter(predicate)
        assert re.search(
            r"PartitionFilters: .*order_month#\d+ = 2024-03-01", plan_of(df)
        )
        assert df.count() == 1


@pytest.mark.parametrize(
    ("report", "shuffles", "unread"),
    [
        (daily_revenue, 2, "product_name"),
        (category_summary, 1, "customer_id"),
        (customer_ltv, 1, "product_name"),
    ],
)
def test_reports_use_pushdown_column_pruning_and_partial_aggregation(
    spark, plan_of, report, shuffles, unread
):
    plan = plan_of(report(read_orders(spark, data_folder("sf0.001"))))
    assert parse_plan_operators(plan).count("Exchange") == shuffles
    assert parse_plan_operators(plan).index("HashAggregate") < parse_plan_operators(
        plan
    ).index("Exchange")
    assert re.search(r"PushedFilters:.*GreaterThan\(quantity,0\)", plan)
    assert unread not in plan


def test_running_totals_skew_handling_adds_no_extra_scans(spark, plan_of):
    plan = plan_of(add_running_totals(read_orders(spark, data_folder("sf0.001"))))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


def test_duplicate_order_audit_uses_one_shuffle_and_no_broadcast(spark, plan_of):
    operators = parse_plan_operators(
        plan_of(named_queries()["duplicate_order_audit"](spark, data_folder("sf0.001")))
    )
    assert [
        operators.count(op) for op in ("Scan", "Exchange", "BroadcastExchange")
    ] == [1, 1, 0]


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, plan_of):
    def get_join_operators(text_length):
        lookup_df = spark.range(10).withColumn(
            "texts", F.array(F.repeat(F.lit("x"), text_length))
        )
        return parse_plan_operators(
            plan_of(spark.range(10**9).join(broadcast_if_small(lookup_df), "id"))
        )

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert "BroadcastHashJoin" in get_join_operators(10)
        assert "SortMergeJoin" in get_join_operators(1000)


@pytest.mark.parametrize(
    "name",
    [
        "approx_heavy_keys",
        "batch_stream_order_diff",
        "categorize_by_rules",
        "customer_running_value",
        "frequent_product_sets",
        "next_purchase_rank",
        "product_name_variant_groups",
        "product_recommendations",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, folders, name):
    query = named_queries()[name]
    expected = collect_rows(query(spark, folders["odd"]))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows(query(spark, folders["odd"]), expected)


def test_intermediate_data_is_written_to_configured_shared_folder(spark):
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING)
    assert Folder.scratch(spark).path.startswith(shared_path)
    checkpointed_df = materialize(spark.range(3))
    assert shared_path in spark.sparkContext.getCheckpointDir()
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
