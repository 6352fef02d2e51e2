"""Tests for the CLI, run in-process against the test Spark session."""

import json

import pytest

from orderloom.cli import main
from orderloom.registry import named_queries
from tests.sample_orders import SAMPLE
from tests.support import assert_rows, data_folder, parse_date, make_df, order


@pytest.fixture
def run(namespace, capsys):
    """Run a command in the test namespace, check its exit status and return its output."""

    def run_command(*args, status=0):
        namespace_args = ["--schema", namespace.schema, "--root", namespace.root]
        assert main([*map(str, args), *namespace_args]) == status
        return capsys.readouterr()

    return run_command


@pytest.fixture
def store(spark, tmp_path):
    def write_parquet(name, orders):
        make_df(spark, orders).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{name}"
        )
        return tmp_path / name

    return write_parquet


def parse_statuses(output):
    return [json.loads(line)["status"] for line in output.out.splitlines()]


def test_gate_failure_sets_exit_status_and_shows_in_control_totals(run, store):
    assert parse_statuses(run("batch", store("good", SAMPLE))) == ["passed"] * 3
    assert "false" not in run("totals").out
    output = run("batch", store("bad", [order(quantity=-1)]), status=1)
    assert parse_statuses(output) == ["passed", "failed", "skipped"]
    assert "negative_amount (1)" in output.err
    assert run("totals").out.count("false") == 4
    assert len(run("unused").out.splitlines()) == 2


def test_tasks_run_individually_from_table_source(spark, run):
    assert "has not been written" in run("transform", status=1).err
    make_df(spark, SAMPLE).createOrReplaceTempView("todays_orders")
    run("ingest", "todays_orders", "--format", "table", "--run-at", "2025-07-08T13:00")
    run("transform")
    run("aggregate", "--exact-money")
    assert parse_statuses(run("resume")) == []
    run("sample", "todays_orders", "--format", "table", "--fraction", 1)
    assert parse_statuses(run("resume")) == ["passed"] * 2
    assert "Order totals by customer_id" in run("tables").out


def test_schema_file_cannot_change_order_field_to_string(run, namespace, tmp_path):
    landing = tmp_path / "landing"
    schema_file = f"{tmp_path}/schema.json"
    landing.mkdir()
    records = [
        {"order_id": 1, "quantity": n, "unit_price": 2, "via": "web"}
        for n in (3, "two")
    ]
    (landing / "1.json").write_text("\n".join(map(json.dumps, records)))
    assert main(["infer-schema", str(landing), schema_file]) == 0
    output = run("refresh", landing, "--schema-file", schema_file)
    assert json.loads(output.out.splitlines()[-1])["violations"]["valid_quantity"] == 1
    assert_rows(
        namespace.read("silver_orders_cleaned").select("quantity", "via"), [(3, "web")]
    )
    run("evolve", landing)
    assert namespace.read("bronze_orders_evolving").count() == 2


def test_streaming_tables_can_be_compacted_and_backfilled(run, store, namespace):
    for _ in range(2):
        run("refresh", store("landing", [order()]), "--parquet")
    compaction = {"table": "silver_orders_cleaned", "files_before": 2, "files_after": 1}
    assert json.loads(run("compact").out) == compaction
    run(
        "backfill",
        store("extract", SAMPLE),
        "--first",
        "2025-01-16",
        "--last",
        "2025-01-16",
    )
    assert_rows(
        namespace.read("gold_daily_revenue_stream").select(
            "order_date", "daily_revenue"
        ),
        [(parse_date("2025-01-16"), 975.0), (parse_date("2025-02-01"), 20.0)],
    )


def test_live_table_is_seeded_then_upserted_from_stream(run, store, namespace):
    run("seed", store("extract", [order(1), order(2)]))
    run("follow", store("landing", [order(2, quantity=4)]), "--table", "current-orders")
    current_orders = namespace.read("silver_orders_current").select(
        "order_id", "quantity"
    )
    assert_rows(current_orders, [(1, 1), (2, 4)])


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    output = f"{tmp_path}/report"
    assert (
        main(
            ["query", "quality_gate_report", data_folder("sf0.001"), "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 8


def test_csv_rejects_include_line_numbers(spark, tmp_path):
    # The second line is deliberately truncated.
    (tmp_path / "a.csv").write_text("1,C1,Mouse,1,2.50,2025-02-01 09:00:00\n2,C1\n")
    output = f"{tmp_path}/rejects"
    assert main(["csv-rejects", f"{tmp_path}/a.csv", "--output", output]) == 0
    assert_rows(spark.read.parquet(output), [("a.csv", 2, "2,C1", "field_count", None)])
