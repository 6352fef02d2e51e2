"""Transform raw orders to bronze and silver using projections and an optional rule lookup."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from orderloom.functions.calendar import utc_date, utc_hour, parse_date_prefix
from orderloom.functions.categories import BUILT_IN_CATEGORIES, Categories, map_category
from orderloom.functions.money import order_amount
from orderloom.functions.numbers import parse_number
from orderloom.operators.quality import ORDER_RULES, Rules, filter_valid
from orderloom.operators.rule_table import with_category_by_rules
from orderloom.sources.schemas import ORDER_SCHEMA

# Source of product categories: a mapping or a table of ordered rules.
Categorization = Categories | DataFrame


def run_timestamp(run_at: dt.datetime | None) -> Column:
    """Return the run's audit timestamp: `run_at` if given, otherwise the current timestamp."""
    return F.current_timestamp() if run_at is None else F.lit(run_at)


def _order_date(orders: DataFrame) -> Column:
    if isinstance(orders.schema["order_timestamp"].dataType, TimestampType):
        return utc_date("order_timestamp")
    return parse_date_prefix(F.col("order_timestamp").cast("string"))


def _lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value, returning null if it does not fit. A plain cast would truncate fractions."""
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return value.try_cast(target_type)


def _with_category(orders: DataFrame, categories: Categorization) -> DataFrame:
    if isinstance(categories, DataFrame):
        return with_category_by_rules(orders, categories)
    return orders.withColumn(
        "product_category", map_category(F.col("product_name"), categories)
    )


def parse_numeric_columns(
    orders: DataFrame, types: Mapping[str, NumericType]
) -> DataFrame:
    """Parse any string columns named in `types` as numbers; malformed values become null."""
    string_cols = [
        name for name in types if isinstance(orders.schema[name].dataType, StringType)
    ]
    parsed = {
        name: parse_number(F.col(name), types[name], exponent=True)
        for name in string_cols
    }
    return orders.withColumns(parsed) if parsed else orders


def to_bronze(
    orders: DataFrame,
    run_at: dt.datetime | None = None,
    schema: StructType = ORDER_SCHEMA,
) -> DataFrame:
    """Conform orders to `schema` and add `ingestion_timestamp` (`run_at` or the current time).

    Values that do not fit their type become null, so the required-field gates catch them.
    """
    missing = [name for name in schema.names if name not in orders.columns]
    if missing:
        raise ValueError(f"the orders lack the required columns {', '.join(missing)}")
    source_types = {field.name: field.dataType for field in orders.schema}
    return orders.select(
        *(
            _lossless_cast(F.col(f.name), source_types[f.name], f.dataType).alias(
                f.name
            )
            for f in schema
        ),
        run_timestamp(run_at).alias("ingestion_timestamp"),
    )


def to_silver(
    bronze: DataFrame,
    run_at: dt.datetime | None = None,
    categories: Categorization = BUILT_IN_CATEGORIES,
) -> DataFrame:
    """Build batch silver, keeping all rows.

    Adds the amount, UTC date and hour, category and processing timestamp.
    """
    enriched = bronze.drop("ingestion_timestamp").withColumns(
        {
            "total_amount": order_amount(),
            "order_date": utc_date("order_timestamp"),
            "order_hour": utc_hour("order_timestamp"),
        }
    )
    return _with_category(enriched, categories).withColumn(
        "processing_timestamp", run_timestamp(run_at)
    )


def enrich_orders(
    orders: DataFrame, categories: Categorization = BUILT_IN_CATEGORIES
) -> DataFrame:
    """Add `total_amount`, `order_date` and `product_category` to batch or streaming orders.

    `order_timestamp` may be a timestamp, whose UTC date is used, or a string (as read from JSON),
    whose date is used as written.
    """
    enriched = orders.withColumns(
        {"total_amount": order_amount(), "order_date": _order_date(orders)}
    )
    return _with_category(enriched, categories)


def to_cleaned_silver(
    orders: DataFrame,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
) -> DataFrame:
    """Enrich orders and keep those that pass `rules`, which may reference the derived columns."""
    return filter_valid(enrich_orders(orders, categories), rules)
