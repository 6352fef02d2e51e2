"""Customer id retention: load three layers from a stream and erase dormant customers' ids.

Affected rows are kept with a null `customer_id`, so totals are unchanged.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_day_start
from orderloom.operators.enrich import to_cleaned_silver
from orderloom.operators.frames import prepare_lookup_with_metrics
from orderloom.operators.quality import filter_not_null
from orderloom.streaming.live_totals import LTV_LAYOUT, as_customer_totals
from orderloom.streaming.refresh import Transform, append_to_all
from orderloom.tables import Layout, Namespace, PartitionedTable, TableSpec
from orderloom.tables.partitioned import BY_ORDER_MONTH, utc_month_of

BRONZE = TableSpec(
    "bronze_orders_retained", "Raw orders under a retention period", "bronze"
)
SILVER = TableSpec(
    "silver_orders_retained", "Cleaned orders under a retention period", "silver"
)
CUSTOMERS = TableSpec(
    "gold_customer_ltv_retained", "Lifetime value of retained customers", "gold"
)


class UnfinishedRefreshError(RuntimeError):
    """The layers are out of sync; resuming the refresh later would reintroduce erased ids."""


@dataclass(frozen=True)
class Erasure:
    """Counts of erased customers and bronze rows, plus the obsolete folders pending deletion.

    The library only deletes folders written by the current run. Those from earlier runs are listed.
    """

    customers: int
    rows: int
    folders_to_delete: list[str]


def _layer_transforms(namespace: Namespace) -> dict[PartitionedTable, Transform]:
    return {
        namespace.partitioned_table(CUSTOMERS, LTV_LAYOUT): as_customer_totals,
        namespace.partitioned_table(SILVER, BY_ORDER_MONTH): to_cleaned_silver,
        namespace.partitioned_table(
            BRONZE, Layout(utc_month_of("arrived_at"))
        ): lambda df: df,
    }


def refresh_retained_orders(deliveries: DataFrame, namespace: Namespace) -> None:
    """Append a stream's new deliveries to bronze, silver and lifetime value exactly once."""
    append_to_all(deliveries, _layer_transforms(namespace))


def erase_dormant_customers(namespace: Namespace, cutoff_date: dt.date) -> Erasure:
    """Null out, in all layers, customer ids whose last delivery arrived before `cutoff_date` (UTC).

    Dormancy is derived from bronze, which is rewritten last so a rerun completes an interrupted
    run. Streaming progress is unaffected, and a returning customer is treated as a new one.
    """
    *_, bronze = tables = [*_layer_transforms(namespace)]
    if len({table.require().bookmark.get("batch") for table in tables}) > 1:
        raise UnfinishedRefreshError(
            "finish the stopped refresh before erasing customers"
        )
    dormant_df, metrics = prepare_lookup_with_metrics(
        filter_not_null(bronze.read(), "customer_id")
        .groupBy("customer_id")
        .agg(F.max("arrived_at").alias("last_seen"), F.count("*").alias("erased_rows"))
        .filter(F.col("last_seen") < utc_day_start(cutoff_date)),
        customers=F.count("*"),
        erased_rows=F.zeroifnull(F.sum("erased_rows")),
    )

    def erase_ids(df: DataFrame) -> DataFrame:
        retained_id = F.when(F.isnull("erased_rows"), F.col("customer_id"))
        return df.join(dormant_df, "customer_id", "left").withColumn(
            "customer_id", retained_id
        )

    if metrics["customers"]:
        for table in tables:
            table.rewrite(erase_ids)
    folders_to_delete = [
        folder for table in tables for folder in table.remove_own_unused_folders()
    ]
    return Erasure(metrics["customers"], metrics["erased_rows"], folders_to_delete)
