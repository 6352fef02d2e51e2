"""Control totals that reconcile order counts and revenue across the batch job's layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import order_amount
from orderloom.operators.frames import union_by_name
from orderloom.operators.reports import GOLD_REPORTS
from orderloom.plans.batch_job import BRONZE, SILVER
from orderloom.tables import Namespace

# Relative tolerance, since floating-point sums depend on the order of addition.
_ROUNDING_TOLERANCE = 1e-9


def control_totals(namespace: Namespace) -> DataFrame:
    """Return each table's order count and revenue, and whether they reconcile with bronze.

    A table is not `balanced` if an interrupted run left it with totals from an earlier load.
    """

    def compute_totals(
        table_name: str, order_count: Column, revenue: Column | str
    ) -> DataFrame:
        return namespace.read(table_name).agg(
            F.lit(table_name).alias("table_name"),
            F.zeroifnull(order_count).alias("total_orders"),
            F.zeroifnull(F.sum(revenue)).alias("revenue"),
        )

    def bronze_total(total: Column) -> Column:
        return F.max(F.when(F.col("table_name") == BRONZE.name, total)).over(
            Window.partitionBy()
        )

    layer_totals = [
        compute_totals(BRONZE.name, F.count("order_id"), order_amount()),
        compute_totals(SILVER.name, F.count("order_id"), "total_amount"),
        *(
            compute_totals(report.table, F.sum("total_orders"), report.revenue)
            for report in GOLD_REPORTS
        ),
    ]
    order_count = F.col("total_orders")
    revenue = F.col("revenue")
    relative_diff = F.try_divide(
        F.abs(revenue - bronze_total(revenue)), F.abs(bronze_total(revenue))
    )
    revenue_matches = (revenue == bronze_total(revenue)) | (
        relative_diff <= _ROUNDING_TOLERANCE
    ).eqNullSafe(True)
    return union_by_name(layer_totals).withColumn(
        "balanced", (order_count == bronze_total(order_count)) & revenue_matches
    )
