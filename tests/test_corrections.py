"""Tests for the jobs that correct streaming tables: backfill, recovery and erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from orderloom.plans.backfill import (
    backfill_daily_revenue,
    read_daily_revenue_with_source,
)
from orderloom.streaming import erasure
from orderloom.streaming.erasure import (
    Erasure,
    erase_dormant_customers,
    refresh_retained_orders,
)
from orderloom.streaming.incremental_job import (
    GOLD,
    append_silver,
    refresh_gold,
    silver_table,
)
from orderloom.streaming.recovery import RECOVERED_REVENUE, Recovery, recover_orders
from orderloom.streaming.rule_outcomes import QUARANTINE, refresh_quarantine
from orderloom.tables import PartitionedTable
from tests.support import assert_rows, parse_date, make_df, order, collect_rows


def stream_to_gold(deliveries, namespace):
    append_silver(deliveries, namespace)
    refresh_gold(namespace)


def revenue_by_day(namespace):
    return read_daily_revenue_with_source(namespace, "feed").select(
        F.day("order_date"), "source_table", "daily_revenue"
    )


@pytest.fixture
def backfill(spark, namespace, deliver):
    """Seed gold with 10.0 on each of February 1, 2, 3 and 5; return a February backfill helper."""
    timestamps = ["2025-02-01", "2025-02-02", "2025-02-03", "2025-02-05", None]
    deliver(stream_to_gold, [order(placed=timestamp) for timestamp in timestamps])

    def run_backfill(orders, start_day, end_day, source="fix"):
        df = make_df(spark, orders) if isinstance(orders, list) else orders
        date_bounds = (parse_date(f"2025-02-{day:02}") for day in (start_day, end_day))
        backfill_daily_revenue(namespace, df, source, *date_bounds)

    return run_backfill


def test_backfill_is_idempotent_and_overwrites_only_its_date_range(namespace, backfill):
    timestamps = [
        "2025-02-01 23:59:59",
        "2025-02-02",
        "2025-02-04 23:59:59",
        "2025-02-05",
    ]
    for _ in range(2):
        backfill(
            [order(quantity=2, placed=timestamp) for timestamp in timestamps], 2, 4
        )
    unchanged_rows = [(None, "feed", 10.0), (1, "feed", 10.0), (2, "fix", 20.0)]
    assert_rows(
        revenue_by_day(namespace),
        [*unchanged_rows, (4, "fix", 20.0), (5, "feed", 10.0)],
    )
    backfill([], 4, 5, "newer")
    assert_rows(revenue_by_day(namespace), unchanged_rows)


def test_failed_backfill_leaves_gold_unchanged(spark, namespace, backfill):
    rows_before = collect_rows(revenue_by_day(namespace))
    error_expr = F.raise_error("made-up failure").cast("int")
    failing_df = (
        make_df(spark, [order()]).repartition(2).withColumn("quantity", error_expr)
    )
    with pytest.raises(PySparkException):
        backfill(failing_df, 1, 5)
    with pytest.raises(ValueError, match="lies after"):
        backfill(failing_df, 5, 1)
    refresh_gold(namespace)
    assert_rows(revenue_by_day(namespace), rows_before)


def test_backfilled_day_survives_compaction_and_adds_only_unseen_late_orders(
    namespace, deliver, backfill
):
    backfill([order(7, price=500.0, placed="2025-02-02")], 2, 2)
    deliver(stream_to_gold, [order(placed="2025-02-03")])
    version = namespace.table(GOLD).require()
    assert silver_table(namespace).compact().files_after == 2
    deliver(stream_to_gold, [])
    assert namespace.table(GOLD).require() == version
    assert (2, "fix", 500.0) in collect_rows(revenue_by_day(namespace))

    deliver(
        stream_to_gold, [order(7, placed="2025-02-02"), order(8, placed="2025-02-02")]
    )
    assert {(2, "fix", 510.0), (3, "feed", 20.0)} < {
        *collect_rows(revenue_by_day(namespace))
    }


def test_recovers_only_missing_unambiguous_orders_exactly_once(
    spark, namespace, deliver
):
    invalid_orders = [
        order(order_id, quantity=0) for order_id in (1, 1, 2, 3, 4, 5, None)
    ]
    deliver(refresh_quarantine, [*invalid_orders, order(2)])
    repairs = [
        order(1, quantity=3),
        order(1, quantity=3),
        order(2),
        order(3),
        order(3, price=9.0),
    ]
    extract = make_df(spark, [*repairs, order(4, price=0.0), order(6)])
    assert recover_orders(extract, namespace) == Recovery(1, 2, 5)
    deliver(refresh_quarantine, [order(9), order(10, price=None)])
    assert recover_orders(extract, namespace) == Recovery(0, 0, 6)
    assert namespace.read(QUARANTINE.name).filter("order_id = 1").isEmpty()
    gold = namespace.read(RECOVERED_REVENUE.name)
    assert_rows(gold, [(parse_date("2025-02-01"), 3, 50.0, 50 / 3, 1, 1, 30.0)])


def test_erasure_removes_id_from_all_files_and_resets_customer_history(
    namespace, deliver
):
    old = [
        order(customer=name, arrived="2024-03-31 23:59:59")
        for name in ("gone", "", "C1", None)
    ]
    deliver(refresh_retained_orders, old, [order(quantity=0, arrived="2024-04-01")])
    assert erase_dormant_customers(namespace, parse_date("2024-04-01")) == Erasure(
        2, 2, []
    )
    assert erase_dormant_customers(namespace, parse_date("2024-04-01")) == Erasure(
        0, 0, []
    )
    for file in Path(namespace.root).rglob("*.parquet"):
        assert {*pq.ParquetFile(file).read()["customer_id"].to_pylist()} <= {"C1", None}

    deliver(refresh_retained_orders, [order(customer="gone", quantity=2)])
    customer_ltv = namespace.read(erasure.CUSTOMERS.name).select(
        "customer_id", "lifetime_value"
    )
    assert_rows(customer_ltv, [(None, 30.0), ("C1", 10.0), ("gone", 20.0)])


def test_erasure_fails_until_interrupted_refresh_completes(
    namespace, deliver, monkeypatch
):
    def fail_silver_append(table, *args, original_append=PartitionedTable.append):
        if table.spec == erasure.SILVER:
            raise OSError("made-up failure")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "append", fail_silver_append)
        deliver(refresh_retained_orders, [order()])
    with pytest.raises(erasure.UnfinishedRefreshError):
        erase_dormant_customers(namespace, parse_date("2026-01-01"))
    deliver(refresh_retained_orders, [order()])
    assert erase_dormant_customers(namespace, parse_date("2026-01-01")).rows == 2
    customers = namespace.read(erasure.CUSTOMERS.name)
    assert_rows(customers.select("customer_id", "total_orders"), [(None, 2)])
