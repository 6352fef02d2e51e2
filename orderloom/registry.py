"""Registry of built-in queries and the DuckDB reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom import sources
from orderloom.analytics import queries as analytics
from orderloom.audits import queries as audits
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, audits, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _sql_folder(obj: object) -> Path:
    return Path(inspect.getfile(obj)).parent / "sql"


def with_input_ctes(sql: str) -> str:
    """Prepend a CTE for each shared input in `sources/sql` that the statement references."""
    ctes = [
        f"{sql_path.stem} AS (\n{with_input_ctes(sql_path.read_text('utf-8'))})"
        for sql_path in sorted(_sql_folder(sources).glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {sql_path.stem}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def expected_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL over the raw tables, or None if it has none."""
    sql_path = _sql_folder(query) / f"{query.__name__}.sql"
    return with_input_ctes(sql_path.read_text("utf-8")) if sql_path.exists() else None
