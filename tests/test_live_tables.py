"""Streaming table merges, including late, out-of-order and duplicate orders."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators.reports import daily_revenue
from orderloom.session import BROADCAST_LIMIT_SETTING, run_concurrently
from orderloom.sources.datasets import read_feed, read_orders
from orderloom.sources.landing import ParquetLanding
from orderloom.streaming import (
    bursts,
    live_totals,
    order_versions,
    rule_outcomes,
    sessions,
)
from orderloom.streaming.incremental_job import (
    GOLD,
    SILVER,
    append_silver,
    refresh_gold,
)
from orderloom.streaming.merging import read_merge_candidates
from orderloom.streaming.refresh import MissingProgressError
from orderloom.streaming.replay import replay_feed
from orderloom.tables import Layout, Namespace, PartitionedTable, TableSpec
from tests.sample_orders import EDGE_CASES
from tests.support import (
    assert_rows,
    parse_utc,
    data_folder,
    parse_date,
    make_df,
    order,
    collect_rows,
    session_settings,
)

# Maps each query name to its refresh function and target table.
LIVE_TABLES = {
    "stream_dedup_orders": (
        order_versions.refresh_distinct_orders,
        order_versions.DISTINCT_ORDERS,
    ),
    "stream_order_upsert": (
        order_versions.refresh_current_orders,
        order_versions.CURRENT_ORDERS,
    ),
    "stream_customer_ltv": (live_totals.refresh_customer_ltv, live_totals.CUSTOMER_LTV),
    "stream_order_bursts": (bursts.refresh_order_bursts, bursts.ALERTS),
    "stream_shopping_sessions": (sessions.refresh_sessions, sessions.SESSIONS),
}


@pytest.fixture(params=["1000000", "0"], ids=["small_load", "large_load"])
def either_load_size(spark, request):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: request.param}):
        yield


def refresh_daily_revenue(deliveries, namespace):
    append_silver(deliveries, namespace)
    refresh_gold(namespace)


def make_out_of_order_batches(spark, folder):
    """Split the feed into unevenly sized batches in random order, ignoring arrival time."""
    rows = collect_rows(read_feed(spark, folder))
    random.Random(5).shuffle(rows)
    return rows[:900], rows[900:903], [], rows[903:]


def test_incremental_daily_revenue_matches_batch(spark, namespace, deliver, folders):
    deliver(
        refresh_daily_revenue, *make_out_of_order_batches(spark, folders["extreme"])
    )
    expected_df = daily_revenue(read_orders(spark, folders["extreme"]))
    assert_rows(namespace.read(GOLD.name), collect_rows(expected_df))


@pytest.mark.usefixtures("either_load_size")
def test_dedup_drops_duplicates_and_keeps_distinct_versions(namespace, deliver):
    first_batch = [order(1), order(2, customer=None, placed=None), order(3)]
    second_batch = [
        order(1, arrived="2030-01-01"),
        first_batch[1],
        order(3, quantity=2),
        order(3, quantity=2),
    ]
    deliver(order_versions.refresh_distinct_orders, first_batch, second_batch)
    deduplicated_df = namespace.read(order_versions.DISTINCT_ORDERS.name)
    assert_rows(deduplicated_df, [row[:6] for row in [*first_batch, second_batch[2]]])


@pytest.mark.usefixtures("either_load_size")
def test_upsert_keeps_latest_version(spark, namespace, deliver):
    large_id = 2**35
    extract = [order(1), order(2), order(2, quantity=5), order(large_id)]
    order_versions.seed_current_orders(make_df(spark, extract), namespace)
    latest = order(1, customer=None, quantity=0, arrived="2025-03-01")
    deliver(
        order_versions.refresh_current_orders,
        [latest, order(None)],
        [order(1), order(3)],
    )
    assert_rows(
        namespace.read(order_versions.CURRENT_ORDERS.name),
        [
            latest,
            order(2, quantity=5, arrived=None),
            order(3),
            order(large_id, arrived=None),
        ],
    )


@pytest.mark.usefixtures("either_load_size")
def test_late_order_merges_sessions_across_month_boundary(namespace, deliver):
    times = ["2025-01-31 23:20", "2025-02-01 00:20", "2025-02-01 00:50:00.000001"]
    first_batch = [
        *(order(placed=time) for time in times),
        order(customer="C2", placed=times[0]),
    ]
    deliver(sessions.refresh_sessions, first_batch, [order(placed="2025-01-31 23:50")])
    assert_rows(
        namespace.read(sessions.SESSIONS.name),
        [
            ("C1", parse_utc(times[0]), parse_utc(times[1]), 3, 30.0),
            ("C1", parse_utc(times[2]), parse_utc(times[2]), 1, 10.0),
            ("C2", parse_utc(times[0]), parse_utc(times[0]), 1, 10.0),
        ],
    )


def test_ltv_accumulates_after_source_files_are_deleted(namespace, deliver, tmp_path):
    deliver(
        live_totals.refresh_customer_ltv, [order(), order(customer=None, placed=None)]
    )
    for file in tmp_path.glob("*.parquet"):
        file.unlink()
    deliver(live_totals.refresh_customer_ltv, [order(quantity=3, placed="2020-05-05")])
    assert_rows(
        namespace.read(live_totals.CUSTOMER_LTV.name),
        [
            ("C1", 2, 40.0, parse_date("2020-05-05"), parse_date("2025-02-01"), 20.0),
            (None, 1, 10.0, None, None, 10.0),
        ],
    )


def test_refresh_with_stale_catalog_entry_does_not_lose_data(
    spark, namespace, deliver, tmp_path
):
    table = namespace.partitioned_table(
        live_totals.CUSTOMER_LTV, live_totals.LTV_LAYOUT
    )
    deliver(live_totals.refresh_customer_ltv, [order()])
    stale_snapshot = table.require()
    deliver(live_totals.refresh_customer_ltv, [order()])
    table.register(stale_snapshot)

    make_df(spark, [order()]).write.mode("append").parquet(str(tmp_path))
    live_totals.refresh_customer_ltv(
        ParquetLanding(str(tmp_path)).stream(spark), namespace
    )
    assert_rows(table.read().select("total_orders"), [(3,)])


def test_cleared_table_raises_checkpoint_mismatch(namespace, deliver):
    deliver(live_totals.refresh_customer_ltv, [order()])
    table = namespace.partitioned_table(
        live_totals.CUSTOMER_LTV, live_totals.LTV_LAYOUT
    )
    table.clear(table.require().schema, bookmark={})
    with pytest.raises(MissingProgressError):
        deliver(live_totals.refresh_customer_ltv, [order()])


def test_orders_over_two_days_late_go_to_late_orders_table(namespace, deliver):
    deliver(
        live_totals.refresh_hourly_revenue,
        [order(1), order(2, placed=None)],
        [
            order(3, arrived="2025-02-03 09:00"),
            order(4, arrived="2025-02-03 09:00:00.000001"),
        ],
    )
    hourly_df = namespace.read(live_totals.HOURLY_REVENUE.name)
    assert_rows(hourly_df, [(parse_utc("2025-02-01 09:00"), "Accessories", 2, 2, 20.0)])
    assert_rows(
        namespace.read(live_totals.LATE_ORDERS.name).select("order_id"), [(2,), (4,)]
    )


@pytest.mark.usefixtures("either_load_size")
def test_burst_alerts_count_late_orders_and_ignore_duplicates(namespace, deliver):
    burst_orders = [
        order(minute, placed=f"2025-02-01 00:0{minute}") for minute in range(4)
    ]
    deliver(bursts.refresh_order_bursts, [*burst_orders, burst_orders[0]])
    assert namespace.read(bursts.ALERTS.name).isEmpty()
    deliver(
        bursts.refresh_order_bursts, [order(9, quantity=0, placed="2025-01-31 23:55")]
    )
    window_start = parse_utc("2025-01-31 23:55")
    expected_alert = (
        "C1",
        window_start,
        5,
        window_start,
        parse_utc("2025-02-01 00:03"),
    )
    assert_rows(namespace.read(bursts.ALERTS.name), [expected_alert])


def test_failure_between_alert_and_activity_writes_does_not_double_count(
    namespace, deliver, monkeypatch
):
    def fail_append(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "append", fail_append)
        deliver(bursts.refresh_order_bursts, [order(order_id) for order_id in range(5)])
    deliver(bursts.refresh_order_bursts, [order(5)])
    assert_rows(
        namespace.read(bursts.ALERTS.name).select("distinct_orders"), [(6,), (6,)]
    )


def test_merge_candidates_include_only_matching_keys_from_old_partitions(
    spark, namespace
):
    table = namespace.partitioned_table(
        TableSpec("ids", "", "gold"), Layout("id div 100")
    )
    table.append(spark.range(300))
    batch_df = spark.range(200, 250).union(spark.range(7, 8))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        candidates_df = read_merge_candidates(table, batch_df, ["id"])
    assert_rows(candidates_df, [(n,) for n in (7, *range(200, 300))])


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_daily_refresh_write_volume_does_not_grow_with_history(spark, name):
    def count_rows_written(history_start):
        feed_df = read_feed(spark, data_folder("sf0.01"))
        feed_df = feed_df.filter(
            feed_df.arrived_at.between(
                parse_utc(history_start), parse_utc("2025-06-25")
            )
        )
        namespace = Namespace.scratch(spark)
        for landing in replay_feed(feed_df, [parse_date("2025-06-24")]):
            existing_files = {*Path(namespace.root).rglob("*.parquet")}
            LIVE_TABLES[name][0](landing.stream(spark), namespace)
        new_files = {*Path(namespace.root).rglob("*.parquet")} - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    start_dates = ("2025-06-22", "2024-01-01")
    short_count, long_count = run_concurrently(
        spark, (partial(count_rows_written, start) for start in start_dates)
    )
    assert 0 < long_count <= 1.2 * short_count


def test_each_row_is_routed_to_silver_or_quarantine(spark, namespace, deliver):
    deliver(rule_outcomes.refresh_quarantine, EDGE_CASES[:5], EDGE_CASES[5:])
    columns = make_df(spark, []).columns
    silver_df, quarantine_df = map(
        namespace.read, (SILVER.name, rule_outcomes.QUARANTINE.name)
    )
    assert silver_df.count() == 4
    assert_rows(
        silver_df.select(columns).union(quarantine_df.select(columns)), EDGE_CASES
    )


def test_rule_metrics_match_silver_row_count(namespace, deliver):
    deliver(rule_outcomes.refresh_rule_metrics, EDGE_CASES[:7], EDGE_CASES[7:])
    metrics_df = namespace.read(rule_outcomes.METRICS.name).filter(
        "rule_name = 'all_rules'"
    )
    assert_rows(
        metrics_df,
        [
            (
                parse_date("2025-02-01"),
                "all_rules",
                namespace.read(SILVER.name).count(),
                6,
            )
        ],
    )
