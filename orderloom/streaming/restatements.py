"""Track date ranges whose revenue was restated by a backfill, and resolve their effective orders.

Restated orders are stored alongside silver, so gold can be recomputed at any time without
reverting them. The effective orders for a restated date are the restated orders plus any orders
streamed afterwards whose IDs do not match a restated order.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_by_name
from orderloom.tables import Namespace, PartitionedTable, TableSpec
from orderloom.tables.partitioned import (
    ADDED,
    BY_ORDER_MONTH,
    ORDER_MONTH,
    months_between,
)

RESTATED = TableSpec(
    "silver_orders_restated", "Orders that backfills brought in", "silver"
)

_COLUMNS = ("order_id", "customer_id", "total_amount", "order_date")


@dataclass(frozen=True)
class Restatement:
    """An inclusive range of restated ISO dates, its source and the silver version at the time."""

    first: str
    last: str
    source: str
    silver_version: int

    @property
    def months(self) -> set[str]:
        """The month partitions that overlap the date range."""
        return months_between(self.first, self.last)


def _table(namespace: Namespace) -> PartitionedTable:
    return namespace.partitioned_table(RESTATED, BY_ORDER_MONTH)


def read_restatements(namespace: Namespace) -> list[Restatement]:
    """Return all recorded restatements, oldest first."""
    return [
        Restatement(**entry) for entry in _table(namespace).bookmark().get("ranges", ())
    ]


def record_restatement(
    namespace: Namespace, restatement: Restatement, orders: DataFrame
) -> None:
    """Atomically commit a restatement and its cleaned orders."""
    existing = read_restatements(namespace)
    restated = orders.select(*_COLUMNS, F.lit(len(existing)).alias("restatement"))
    _table(namespace).append(
        restated, {"ranges": [*map(asdict, [*existing, restatement])]}
    )


def latest_range_value(ranges: Sequence[Restatement], values: Sequence) -> Column:
    """Return the value for the latest range containing `order_date`, or null if none matches."""
    date = F.col("order_date")
    cases = [
        F.when(date.between(r.first, r.last), v)
        for r, v in zip(ranges, values, strict=True)
    ]
    return F.coalesce(*reversed(cases), F.lit(None))


def effective_orders(
    namespace: Namespace, streamed: DataFrame, months: Collection[str]
) -> DataFrame:
    """Apply restatements to `streamed`, which holds the silver rows for `months`."""
    ranges = read_restatements(namespace)
    restated_months = set().union(
        *(r.months for r in ranges if not r.months.isdisjoint(months))
    )
    if not restated_months:
        return streamed
    latest_index = latest_range_value(ranges, range(len(ranges)))
    restated = (
        _table(namespace)
        .read_partitions(restated_months)
        .filter(F.col("restatement") == latest_index)
    )
    later_orders = streamed.filter(F.col(ORDER_MONTH).isin(restated_months)).filter(
        F.col(ADDED) > latest_range_value(ranges, [r.silver_version for r in ranges])
    )
    order_dfs = (
        streamed.filter(latest_index.isNull()),
        restated.filter(F.col(ORDER_MONTH).isin(*months)),
        later_orders.join(
            restated.select("order_id").distinct(), "order_id", "left_anti"
        ),
    )
    return union_by_name(df.select(*_COLUMNS) for df in order_dfs)
