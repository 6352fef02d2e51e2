"""Tests for the batch job: quality gates, reruns, CSV ingestion and customer sampling."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators.reports import CUSTOMER_LTV, DAILY_REVENUE
from orderloom.plans import batch_job
from orderloom.plans.batch_job import (
    BatchSettings,
    GateError,
    resume_batch_job,
    run_batch_job,
)
from orderloom.plans.control_totals import control_totals
from orderloom.plans.queries import dev_customer_sample
from orderloom.plans.sampling import sample_customers
from orderloom.sources.datasets import read_extract
from orderloom.tables import SchemaChangeError
from tests.sample_orders import SAMPLE
from tests.support import assert_rows, data_folder, make_df, order, collect_rows, select

SAMPLE_COUNTS = {
    "bronze_orders": 10,
    "silver_orders": 10,
    "gold_daily_revenue": 5,
    "gold_category_summary": 4,
    "gold_customer_ltv": 6,
}


def get_row_counts(namespace):
    return dict(collect_rows(namespace.row_counts(batch_job.TABLES)))


@pytest.fixture
def loaded(spark, namespace):
    run_batch_job(make_df(spark, SAMPLE), namespace)
    return namespace


def test_rerun_overwrites_all_tables_and_reports_row_counts(spark, loaded):
    reports = run_batch_job(
        make_df(spark, SAMPLE), loaded, BatchSettings(exact_money=True)
    )
    assert [report.status for report in reports] == ["passed"] * 3
    row_counts = {
        table: count for report in reports for table, count in report.row_counts.items()
    }
    assert row_counts == get_row_counts(loaded) == SAMPLE_COUNTS
    assert_rows(
        control_totals(loaded), [(table, 10, 4121.43, True) for table in SAMPLE_COUNTS]
    )


@pytest.mark.parametrize(
    ("orders", "message"),
    [
        ([], r"not_empty \(1\)"),
        ([order(None), order(None), order(3)], r"null_order_id \(2\)"),
        ([order(product=None)], r"null_product_name \(1\)"),
    ],
)
def test_bronze_gate_failure_aborts_before_any_write(spark, namespace, orders, message):
    with pytest.raises(GateError, match=message) as excinfo:
        run_batch_job(make_df(spark, orders), namespace)
    assert [report.status for report in excinfo.value.reports] == [
        "failed",
        "skipped",
        "skipped",
    ]
    assert excinfo.value.held_back.count() == len(orders)
    assert not namespace.stored_tables()


def test_negative_amount_leaves_silver_and_gold_unchanged(spark, loaded):
    with pytest.raises(GateError, match=r"negative_amount \(1\)") as excinfo:
        run_batch_job(make_df(spark, [order(quantity=-1), order(quantity=0)]), loaded)
    assert [report.status for report in excinfo.value.reports] == [
        "passed",
        "failed",
        "skipped",
    ]
    assert get_row_counts(loaded) == SAMPLE_COUNTS | {"bronze_orders": 2}
    assert_rows(
        control_totals(loaded).filter("balanced").select("table_name"),
        [("bronze_orders",)],
    )


def test_unenforced_gates_report_failures_without_aborting(spark, namespace):
    settings = BatchSettings(require_fields=False, enforce_gates=False)
    reports = run_batch_job(
        make_df(spark, [order(customer=None, quantity=-1)]), namespace, settings
    )
    assert [report.status for report in reports] == ["passed", "failed", "passed"]
    assert set(get_row_counts(namespace).values()) == {1}


def test_resume_runs_only_stale_tasks(spark, loaded):
    def resume_tasks():
        return [report.task for report in resume_batch_job(loaded.reopened())]

    assert resume_tasks() == []
    batch_job.ingest_bronze(make_df(spark, [order()]), loaded)
    assert resume_tasks() == ["transform_silver", "gold_aggregations"]
    batch_job.transform_silver(loaded)
    assert resume_tasks() == ["gold_aggregations"]
    assert set(get_row_counts(loaded).values()) == {1}


def test_no_gold_table_is_published_if_one_fails_schema_validation(spark, loaded):
    batch_job.gold_table(loaded, CUSTOMER_LTV).replace(spark.range(1))
    with pytest.raises(SchemaChangeError, match="lifetime_value"):
        run_batch_job(make_df(spark, [order()]), loaded)
    assert loaded.read(DAILY_REVENUE.table).count() == 5


def test_csv_lines_are_accepted_rejected_or_skipped(namespace, tmp_path):
    header = "order_id,customer_id,product_name,quantity,unit_price,order_timestamp"
    good = '1,C1,"Cable, 2"" wide",2,2.50,2025-02-01 09:00:00'
    # Deliberately invalid line with a non-numeric quantity.
    bad = "2,C1,Mouse,two,2.50,2025-02-01 09:00:00"
    (tmp_path / "a.csv").write_text(f"{header}\r\n{good}\r\n\r\n{good}")
    (tmp_path / "b.csv").write_text(f"\ufeff{header}\n{bad}\n")

    ingest_report, _, gold_report = batch_job.run_csv_job(str(tmp_path), namespace)
    assert ingest_report.row_counts == {"bronze_orders": 2, "bronze_orders_rejects": 1}
    assert ingest_report.skipped_lines == 3
    assert gold_report.row_counts["gold_customer_ltv"] == 1
    assert_rows(
        namespace.read("bronze_orders_rejects"),
        [("b.csv", bad, "bad_value", "quantity")],
    )
    assert_rows(
        namespace.read("silver_orders").select("product_name"),
        [('Cable, 2" wide',)] * 2,
    )


def test_fractional_value_in_integer_column_fails_its_null_check(spark, namespace):
    orders = make_df(spark, [order(7), order(8)]).withColumn(
        "order_id", F.expr("double(order_id)")
    )
    orders = orders.withColumn("quantity", F.expr("if(order_id = 7, 2.9D, 2D)"))
    with pytest.raises(GateError, match=r"gates: null_quantity \(1\)") as excinfo:
        run_batch_job(orders, namespace)
    assert_rows(
        excinfo.value.held_back.select("order_id", "quantity"), [(7, None), (8, 2)]
    )


def test_sample_keeps_all_orders_for_ten_percent_of_customers(spark):
    data_dir = data_folder("sf0.01")
    totals_sql = (
        "customer_id, count(*), sum(total_amount) FROM enriched_extract GROUP BY ALL"
    )
    customers = {row[0]: row for row in select(totals_sql, data_dir)}
    sample = dev_customer_sample(spark, data_dir)
    sampled_ids = [row[0] for row in collect_rows(sample)]
    assert (
        abs(len(sampled_ids) - len(customers) / 10) <= 1.5 * len(customers) ** 0.5 + 1
    )
    assert_rows(sample, [customers[customer_id] for customer_id in sampled_ids])


def test_larger_sample_is_superset_only_with_same_seed(spark):
    orders = read_extract(spark, data_folder("sf0.01"))

    def sample(fraction, seed):
        return set(
            collect_rows(sample_customers(orders, fraction, seed).select("customer_id"))
        )

    assert (
        set()
        == sample(0, 1)
        < sample(0.1, 1)
        < sample(0.3, 1)
        < sample(1, 1)
        == sample(1, 2)
    )
    assert not sample(0.1, 2) < sample(0.3, 1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_customers(orders, 10, 1)
