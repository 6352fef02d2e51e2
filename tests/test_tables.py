"""Tests for atomic table writes and recovery of tables from their stored files."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.tables import (
    Layout,
    MissingTableError,
    Namespace,
    SchemaChangeError,
    TableSpec,
    partitioned,
)
from orderloom.tables.folder import unique_name
from tests.support import assert_rows, get_input_files, make_df

SPEC = TableSpec("numbers", "It's a \\ test", "gold")


def make_numbers_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "n bigint")


def make_failing_df(spark):
    """Return a DataFrame that raises an error in one partition when evaluated."""
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(100, numPartitions=4).select(failing_col.alias("n"))


def make_partitioned_table(namespace):
    return namespace.partitioned_table(SPEC, Layout("n div 10"))


def test_replace_overwrites_rows_and_schema_without_affecting_earlier_reads(
    spark, namespace
):
    table = namespace.table(SPEC)
    assert table.replace(make_numbers_df(spark, 1, 2)) == 2
    snapshot_df = table.read()
    assert table.replace(make_df(spark, [("a", 1.5)], "name string, n double")) == 1
    assert_rows(namespace.read("numbers"), [("a", 1.5)])
    assert_rows(snapshot_df, [(1,), (2,)])


def test_failed_replace_leaves_table_unchanged(spark, namespace):
    table = namespace.table(SPEC)
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert_rows(namespace.reopened().read("numbers"), [(1,)])


def test_keep_schema_rejects_schema_changes_and_reports_differences(spark, namespace):
    table = namespace.table(SPEC)
    table.replace(make_df(spark, [(1, "x", 2)], "a int, b string, c int"))
    with pytest.raises(SchemaChangeError) as exc_info:
        table.replace(
            make_df(spark, [("1", 2, 3)], "a string, c int, d int"), keep_schema=True
        )
    changes = {"a": "int -> string", "b": "string -> absent", "d": "absent -> int"}
    assert exc_info.value.differences == changes
    assert_rows(table.read(), [(1, "x", 2)])

    table.replace(
        make_df(spark, [(4, "y", 3)], "c int, b string, a int"), keep_schema=True
    )
    assert_rows(table.read(), [(3, "y", 4)])


def test_second_concurrent_writer_is_rejected(spark, namespace):
    table = namespace.table(SPEC)
    first = table.stage(make_numbers_df(spark, 1))
    second = table.stage(make_numbers_df(spark, 2))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert_rows(table.read(), [(1,)])
    assert [Path(folder).name for folder in table.unused_folders()] == [second.folder]


def test_table_is_readable_after_old_version_files_are_deleted(spark, tmp_path):
    namespace = Namespace(spark, "spark_catalog", unique_name("old"), str(tmp_path))
    table = namespace.table(SPEC)
    for value in range(12):
        table.replace(make_numbers_df(spark, value))
    for version_file in sorted(tmp_path.rglob("*.json"))[:3]:
        version_file.unlink()
    assert_rows(namespace.reopened().read("numbers"), [(11,)])


def test_replace_does_not_overwrite_existing_managed_table(spark, namespace):
    name = namespace.qualified("numbers")
    make_numbers_df(spark, 7).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        namespace.table(SPEC).replace(make_df(spark, [("a",)], "name string"))
    spark.catalog.refreshTable(name)
    assert_rows(spark.table(name), [(7,)])
    assert not namespace.stored_tables()


def test_table_metadata_persists_across_writes_and_catalog_loss(spark, namespace):
    unpartitioned = namespace.table(TableSpec("whole", "Replaced", "bronze"))
    for value in (1, 2):
        unpartitioned.replace(make_numbers_df(spark, value))
        make_partitioned_table(namespace).append(make_numbers_df(spark, value))
    assert_rows(
        namespace.reopened().describe(["whole", "numbers"]),
        [("whole", "Replaced", "bronze", 1), ("numbers", SPEC.comment, "gold", 2)],
    )


@pytest.mark.parametrize("folder", ["plain", "with space", "a=b,c%20"])
def test_schemas_sharing_a_root_use_separate_directories(spark, tmp_path, folder):
    root = tmp_path / folder
    prod, dev = (
        Namespace(spark, "spark_catalog", unique_name(n), str(root)) for n in ("p", "d")
    )
    for namespace, value in ((prod, 1), (dev, 2)):
        namespace.table(TableSpec("whole", "", "gold")).replace(
            make_numbers_df(spark, value)
        )
        make_partitioned_table(namespace).append(
            make_numbers_df(spark, value, value + 10)
        )
    assert_rows(prod.read("whole").union(prod.read("numbers")), [(1,), (1,), (11,)])
    assert {path.name for path in (root / "spark_catalog").iterdir()} == {
        prod.schema,
        dev.schema,
    }


def test_catalogs_with_same_schema_name_are_isolated(spark, tmp_path):
    schema = unique_name("orders")
    prod, dev = (
        Namespace(spark, catalog, schema, str(tmp_path)) for catalog in ("prod", "dev")
    )
    prod.table(SPEC).replace(make_numbers_df(spark, 1))
    dev.table(SPEC).replace(make_numbers_df(spark, 2))
    assert_rows(spark.table(f"prod__{schema}.numbers"), [(1,)])
    assert_rows(dev.reopened().read("numbers"), [(2,)])


def test_tables_default_to_schema_location_without_root(spark):
    namespace = Namespace(spark, "spark_catalog", unique_name("own"))
    namespace.table(SPEC).replace(make_numbers_df(spark, 1))
    (file,) = namespace.reopened().read("numbers").inputFiles()
    assert f"{namespace.schema}.db/numbers/" in file


@pytest.mark.parametrize("schema", ["../up", "a.b", "x`; DROP", ""])
def test_unsafe_schema_names_are_rejected(spark, schema):
    with pytest.raises(ValueError, match="not a valid name"):
        Namespace(spark, "spark_catalog", schema)


def test_require_raises_for_missing_table(namespace):
    with pytest.raises(MissingTableError, match="numbers"):
        namespace.table(SPEC).require()


def test_append_preserves_files_and_marks_only_affected_partitions_changed(
    spark, namespace
):
    table = make_partitioned_table(namespace)
    table.append(make_numbers_df(spark, 1, 11, 21))
    snapshot_df = table.read()
    table.append(make_numbers_df(spark, 12, 31))
    assert get_input_files(snapshot_df) < get_input_files(table.read())
    table.compact()
    assert table.require().changed == {"0": 1, "1": 2, "2": 1, "3": 2}
    assert_rows(snapshot_df, [(1,), (11,), (21,)])
    assert len(table.unused_folders()) == 2


def test_overwrite_unregisters_old_files_without_recreating_views(
    spark, namespace, monkeypatch
):
    table = make_partitioned_table(namespace)
    unpartitioned = namespace.table(TableSpec("whole", "", "gold"))
    table.append(make_numbers_df(spark, 1, 11))
    unpartitioned.replace(make_numbers_df(spark, 1))
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or run_sql(query)
    )
    for column in "abc":
        table.rewrite(lambda df: df.withColumn("n", F.col("n") + 1))
        unpartitioned.replace(make_numbers_df(spark, 1).toDF(column))
    assert_rows(table.read(), [(4,), (14,)])
    assert not [
        s for s in statements if re.match("DROP VIEW|CREATE .*VIEW|SHOW PARTITIONS", s)
    ]
    assert run_sql(f"SHOW PARTITIONS {table.files_table(table.require())}").count() == 2
    assert run_sql(f"SHOW TABLES IN {namespace.name}").count() == 6


def test_aggregate_table_returns_totals_and_auto_compacts(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(partitioned, "_WRITES_BETWEEN_FOLDS", 3)
    table = namespace.partitioned_table(
        SPEC, Layout(fold="SELECT sum(n) AS n FROM {rows}")
    )
    stored_row_counts = []
    for append_count in range(1, 6):
        table.append(make_numbers_df(spark, 1, 2))
        assert_rows(table.read(), [(3 * append_count,)])
        stored_row_counts.append(table.read_partitions(["0"]).count())
    assert stored_row_counts == [1, 2, 3, 1, 2]


def test_cleanup_removes_only_unused_folders_from_current_run(spark, namespace):
    table = namespace.table(SPEC)
    for value in (1, 2):
        table.replace(make_numbers_df(spark, value))
    other_run_folder = (table.folder / "data_of_another_run").create()
    assert table.remove_own_unused_folders() == [other_run_folder.path]
    assert_rows(table.read(), [(2,)])


def test_failed_append_leaves_rows_and_bookmark_unchanged(spark, namespace):
    table = make_partitioned_table(namespace)
    table.append(make_numbers_df(spark, 1), {"batch": 0})
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), {"batch": 1})
    assert_rows(table.read(), [(1,)])
    assert table.bookmark() == {"batch": 0}


def test_compaction_preserves_rows_partitions_and_bookmark(spark, namespace):
    for batch in range(3):
        make_partitioned_table(namespace).append(
            make_numbers_df(spark, 1, 11), {"batch": batch}
        )
    (table,) = namespace.stored_tables()
    compaction = table.compact()
    assert (compaction.files_before, compaction.files_after) == (6, 2)
    assert_rows(table.read_partitions(["1"]).select("n"), [(11,)] * 3)
    assert table.read().count() == 6
    assert table.bookmark() == {"batch": 2}

    version = table.require()
    table.compact()
    assert table.require() == version


def test_compaction_skips_large_files(spark, namespace):
    table = namespace.partitioned_table(SPEC, Layout())
    table.append(spark.range(50_000, numPartitions=1).toDF("n"))
    large_files = get_input_files(table.read())
    for value in (1, 2):
        table.append(make_numbers_df(spark, value))
    assert table.compact(small_file_bytes=10_000).files_after == 2
    assert large_files < get_input_files(table.read())
    assert table.read().count() == 50_002


def test_existing_rows_are_read_with_evolved_schema(spark, namespace):
    old_schema = "n bigint, size string, box string"
    make_partitioned_table(namespace).append(
        make_df(spark, [(1, "5", '{"b": 2}')], old_schema)
    )
    casts = {"size": "double(size)", "box": "from_json(box, 'a string, b double')"}
    table = namespace.partitioned_table(SPEC, Layout("n div 10", casts=casts))
    new_schema = f"{old_schema}, note string"
    table.append(
        make_df(spark, [(2, "0.5", '{"a": "x", "b": 2.5}', "new")], new_schema)
    )
    expected = [
        (1, 5.0, {"a": None, "b": 2.0}, None),
        (2, 0.5, {"a": "x", "b": 2.5}, "new"),
    ]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(namespace.reopened().read("numbers"), expected)
