"""Tests that incremental jobs process each input line exactly once across failures and restarts."""

import json
import os
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.sources.landing import JsonLanding
from orderloom.streaming import evolving_job, incremental_job
from orderloom.streaming.evolving_job import run_evolving_job
from orderloom.streaming.incremental_job import (
    BRONZE,
    GOLD,
    SILVER,
    run_incremental_job,
)
from orderloom.streaming.refresh import MissingProgressError, checkpoint_folder
from orderloom.tables import PartitionedTable
from tests.support import assert_rows, parse_date, get_input_files, collect_rows


def line(order_id=1, placed="2025-02-01", **overrides):
    defaults = {
        "customer_id": "C1",
        "product_name": "Mouse",
        "quantity": 1,
        "unit_price": 10,
    }
    return json.dumps(
        {"order_id": order_id, "order_timestamp": placed} | defaults | overrides
    )


@pytest.fixture
def land(tmp_path):
    """Write lines to a new file in the landing directory and return the landing source."""
    file_numbers = count()

    def add_file(*lines):
        (tmp_path / f"{next(file_numbers)}.json").write_text("\n".join(lines))
        return JsonLanding(str(tmp_path))

    return add_file


def get_row_counts(namespace):
    counts = dict(collect_rows(namespace.row_counts(incremental_job.TABLES)))
    return [counts[table] for table in incremental_job.TABLES]


def get_checkpoint_path(namespace, spec):
    return Path(urlparse(checkpoint_folder(namespace.table(spec), 1).path).path)


def test_malformed_lines_stay_in_bronze_and_are_counted_per_rule(namespace, land):
    # Deliberately malformed input: a truncated line and a non-numeric quantity.
    malformed_lines = [line(2)[:20], line(3, quantity="two")]
    metrics = run_incremental_job(land(line(1), "", *malformed_lines), namespace)
    violations = {
        "valid_order_id": 1,
        "valid_quantity": 2,
        "valid_price": 1,
        "all_rules": 2,
    }
    assert (metrics.row_count, metrics.violations) == (3, violations)
    assert_rows(
        namespace.read(BRONZE.name).select("order_id", "quantity", "bad_line"),
        [(1, 1, None), (None, None, malformed_lines[0]), (3, None, malformed_lines[1])],
    )
    assert_rows(
        namespace.read(GOLD.name), [(parse_date("2025-02-01"), 1, 10.0, 10.0, 1)]
    )


def test_restart_without_new_data_is_noop(namespace, land):
    landing = land(line(1), line(1))
    run_incremental_job(landing, namespace)
    versions = [table.require() for table in namespace.stored_tables()]
    assert run_incremental_job(landing, namespace.reopened()).row_count == 0
    assert [table.require() for table in namespace.stored_tables()] == versions
    assert get_row_counts(namespace) == [2, 2, 1]


def test_job_starts_with_empty_landing_directory(namespace, land, tmp_path):
    run_incremental_job(JsonLanding(str(tmp_path)), namespace)
    assert get_row_counts(namespace) == [0, 0, 0]
    run_incremental_job(land(line(quantity=0)), namespace)
    assert get_row_counts(namespace) == [1, 0, 0]
    run_incremental_job(land(line()), namespace)
    assert get_row_counts(namespace) == [2, 1, 1]


def test_late_order_updates_gold_reading_only_its_month_partition(
    namespace, land, tmp_path
):
    run_incremental_job(land(line(1, "2024-03-05"), line(2, "2025-02-01")), namespace)
    # Corrupt February's file so that the next refresh fails if it reads it.
    (february_file,) = get_input_files(
        namespace.read(SILVER.name).filter("order_id = 2")
    )
    Path(urlparse(february_file).path).write_text("made-up damage")
    landing = land(line(3, "2024-03-05", quantity=3))
    os.utime(tmp_path / "1.json", (1e9, 1e9))
    run_incremental_job(landing, namespace)
    assert_rows(
        namespace.read(GOLD.name),
        [
            (parse_date("2024-03-05"), 2, 40.0, 20.0, 1),
            (parse_date("2025-02-01"), 1, 10.0, 10.0, 1),
        ],
    )


def test_backlog_is_processed_in_multiple_micro_batches(namespace, land, tmp_path):
    for order_id in range(3):
        land(line(order_id))
    assert (
        run_incremental_job(
            JsonLanding(str(tmp_path), max_files=1), namespace
        ).row_count
        == 3
    )
    assert (
        len([*(get_checkpoint_path(namespace, BRONZE) / "commits").glob("[0-9]")]) == 3
    )
    assert get_row_counts(namespace) == [3, 3, 1]


def test_replayed_micro_batch_does_not_create_duplicates(namespace, land):
    run_incremental_job(land(line(1)), namespace)
    for spec in (BRONZE, SILVER):
        for commit in (get_checkpoint_path(namespace, spec) / "commits").iterdir():
            commit.unlink()
    run_incremental_job(land(line(2)), namespace.reopened())
    assert get_row_counts(namespace) == [2, 2, 1]


def test_next_refresh_recovers_from_failure_before_commit(namespace, land, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up failure")

    run_incremental_job(land(line(1)), namespace)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "_commit", fail_commit)
        run_incremental_job(land(line(2)), namespace)
    assert get_row_counts(namespace) == [2, 1, 1]
    run_incremental_job(land(line(3)), namespace.reopened())
    assert_rows(namespace.read(SILVER.name).select("order_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("spec", [BRONZE, SILVER], ids=lambda spec: spec.quality)
def test_missing_checkpoint_requires_full_refresh(namespace, land, spec):
    run_incremental_job(land(line(1)), namespace)
    checkpoint = get_checkpoint_path(namespace, spec)
    checkpoint.rename(checkpoint.with_name("lost"))
    landing = land(line(2))
    with pytest.raises(MissingProgressError, match=spec.name):
        run_incremental_job(landing, namespace)
    run_incremental_job(landing, namespace, full_refresh=True)
    assert get_row_counts(namespace) == [2, 2, 1]


def test_schema_is_fixed_until_full_refresh(namespace, land):
    run_incremental_job(land(line(1, channel="web")), namespace)
    landing = land(line(2, shipping={"fee": 2.5}))
    run_incremental_job(landing, namespace)
    assert {"channel", "shipping"} & {*namespace.read(SILVER.name).columns} == {
        "channel"
    }

    run_incremental_job(landing, namespace, full_refresh=True)
    assert run_incremental_job(land(line(3)), namespace).row_count == 1
    assert_rows(
        namespace.read(SILVER.name).select("order_id", "channel", "shipping.fee"),
        [(1, "web", None), (2, None, 2.5), (3, None, None)],
    )
    assert_rows(namespace.read(GOLD.name).select("total_orders"), [(3,)])


def test_full_refresh_with_stricter_rules_removes_days_from_gold(namespace, land):
    landing = land(line(1, "2024-03-05"), line(2, quantity=5))
    run_incremental_job(landing, namespace)
    run_incremental_job(
        landing, namespace, {"large": "total_amount > 20"}, full_refresh=True
    )
    assert_rows(
        namespace.read(GOLD.name), [(parse_date("2025-02-01"), 1, 50.0, 50.0, 1)]
    )


def test_silver_streamed_from_bronze_rejects_different_source(spark, namespace, land):
    landing = land(line())
    run_incremental_job(landing, namespace)
    other_source = landing.stream(spark, landing.initial_schema(spark))
    with pytest.raises(MissingProgressError):
        incremental_job.append_silver(other_source, namespace)
    assert get_row_counts(namespace) == [1, 1, 1]


def test_schema_evolution_widens_tables_without_rewriting_files(namespace, land):
    run_evolving_job(land(line(1, shipping={"fee": 2})), namespace)
    old_files = {
        name: get_input_files(namespace.read(name)) for name in evolving_job.TABLES
    }
    run_evolving_job(
        land(line(2, quantity=1.5, shipping={"by": "air", "fee": 0.5})), namespace
    )
    landing = land(line(3, quantity="2", tags=["gift"]), line(4, quantity="two"))
    for _ in range(2):
        run_evolving_job(landing, namespace.reopened())

    bronze, silver = map(namespace.read, evolving_job.TABLES)
    assert_rows(bronze.select("quantity"), [("1",), ("1.5",), ("2",), ("two",)])
    assert_rows(
        silver.select(
            "order_id", "total_amount", "shipping.by", "shipping.fee", "tags"
        ),
        [
            (1, 10.0, None, 2.0, None),
            (2, 15.0, "air", 0.5, None),
            (3, 20.0, None, None, ["gift"]),
        ],
    )
    assert all(
        files < get_input_files(namespace.read(name))
        for name, files in old_files.items()
    )


def test_schema_evolution_handles_special_field_names_and_type_changes(namespace, land):
    field_name = "a.b `c`, d"
    run_evolving_job(land(line(1, box={"n": 1}, **{field_name: [1]})), namespace)
    run_evolving_job(land(line(2, box="none", Box=7, **{field_name: [2.5]})), namespace)
    assert_rows(
        namespace.read(evolving_job.SILVER.name).select("box", "`a.b ``c``, d`"),
        [('{"n":1}', [1.0]), ("none", [2.5])],
    )


@pytest.mark.parametrize("lines_per_refresh", [1, 6])
def test_type_widening_keeps_precision_and_rejects_invalid_rows(
    namespace, land, lines_per_refresh
):
    # Every line from the third onward is deliberately invalid.
    ids = [5000000001, 2**53 + 1, 7.5, "n/a"]
    lines = [*map(line, ids), line(8, quantity="NaN"), line(9, unit_price="1d")]
    for start in range(0, len(lines), lines_per_refresh):
        run_evolving_job(land(*lines[start : start + lines_per_refresh]), namespace)
        bronze_ids = namespace.read(evolving_job.BRONZE.name).selectExpr(
            "string(order_id)"
        )
        assert_rows(
            bronze_ids, [(str(n),) for n in [*ids, 8, 9][: start + lines_per_refresh]]
        )
    silver = namespace.read(evolving_job.SILVER.name)
    assert_rows(silver.select("order_id", "total_amount"), [(n, 10.0) for n in ids[:2]])


@pytest.mark.parametrize(
    "job", [incremental_job, evolving_job], ids=["fixed", "evolving"]
)
def test_colliding_fields_are_rescued_with_custom_category_mapping(
    namespace, land, job
):
    run_job = run_evolving_job if job is evolving_job else run_incremental_job
    landing = land(
        line(1, Channel="shop", channel="web", total_amount=1.5), line(2, Channel="app")
    )
    run_job(landing, namespace, categories={"Rodents": ["Mouse"]})
    columns = (
        "Channel",
        "rescued_fields.channel",
        "rescued_fields.total_amount",
        "product_category",
    )
    assert_rows(
        namespace.read(job.SILVER.name).select(*columns).toDF(*"abcd"),
        [("shop", "web", "1.5", "Rodents"), ("app", None, None, "Rodents")],
    )


@pytest.mark.parametrize(("first", "quantities"), [("2", [1, 2, 3]), (2.5, [1])])
def test_quoted_numbers_are_accepted_only_if_field_was_inferred_as_string(
    namespace, land, first, quantities
):
    # The first load is deliberately malformed, so no schema can be inferred from it.
    quoted_lines = [line(quantity=text) for text in ("3", "4.0", "x")]
    for lines in (["{cut"], [line(), line(quantity=first)], quoted_lines):
        incremental_job.run_inferred_job(land(*lines).folder, namespace.reopened())
    assert namespace.read(BRONZE.name).count() == 6
    assert_rows(
        namespace.read(SILVER.name).select("quantity"), [(n,) for n in quantities]
    )
