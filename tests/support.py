"""Helpers for building small order tables and comparing results to expected rows or DuckDB SQL."""

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.registry import Query, expected_sql, with_input_ctes
from orderloom.session import run_concurrently
from orderloom.sources.schemas import FEED_SCHEMA

RAW_TABLES = (
    "order_feed",
    "order_extract",
    "order_json_lines",
    "order_csv_lines",
    "category_rules",
)


def data_folder(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def parse_utc(text: str | None) -> dt.datetime | None:
    """Parse an ISO string as a UTC timestamp."""
    return text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def parse_date(text: str) -> dt.date:
    """Parse an ISO string as a date."""
    return dt.date.fromisoformat(text)


def order(
    order_id=1,
    customer="C1",
    product="Mouse",
    quantity=1,
    price=10.0,
    placed="2025-02-01 09:00",
    arrived="2025-02-01 10:00",
) -> tuple:
    """Build an order feed row with valid defaults."""
    placed, arrived = (
        parse_utc(t) if isinstance(t, str) else t for t in (placed, arrived)
    )
    return (order_id, customer, product, quantity, price, placed, arrived)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, ignoring values beyond the schema's columns."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str = FEED_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples, using the order feed schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples with timezone-aware timestamps, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_input_files(df: DataFrame) -> set[str]:
    """Return the files that the DataFrame's rows are read from."""
    return {file for (file,) in collect_rows(df.selectExpr("input_file_name()"))}


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [
        repr(value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    float_values = [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
    return exact_values, [
        (is_nan, 0 if is_nan else value) for is_nan, value in float_values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that the result has exactly the expected rows, within floating-point tolerance."""
    actual, expected = collect_rows(result), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def select(query_body: str, data_dir: str) -> list[tuple]:
    """Return the rows of `SELECT <query_body>`, which may use shared CTEs like `valid_orders`."""
    return collect_rows(run_sql(with_input_ctes(f"SELECT {query_body}"), data_dir))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's column names, types and rows match the SQL output."""
    expected = run_sql(sql, data_dir)
    actual_fields = [
        (field.name, field.type) for field in to_arrow_schema(result.schema)
    ]
    expected_fields = [(field.name, field.type) for field in expected.schema]
    assert actual_fields == expected_fields, f"{actual_fields} != {expected_fields}"
    assert_rows(result, collect_rows(expected))


def for_each_folder(
    spark: SparkSession, folders: Mapping[str, str], check: Callable[[str], None]
) -> None:
    """Run a check on each data folder concurrently, adding the dataset name to any failure."""

    def run_check(name: str) -> None:
        try:
            check(folders[name])
        except Exception as error:
            error.add_note(f"on the {name} tables")
            raise

    run_concurrently(spark, (partial(run_check, name) for name in folders))


def assert_query_matches_sql(
    spark: SparkSession, query: Query, folders: Mapping[str, str]
) -> None:
    """Assert that a query matches its reference SQL on each data folder."""

    def check(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir)

    for_each_folder(spark, folders, check)
