"""Ingestion with schema evolution: bronze and silver widen as producers change their JSON.

Each field is stored as raw text in its own column, and the table's view casts it to the narrowest
type that fits all values seen so far. A new field adds a column, while a type change only updates
the view. No files are rewritten, no values are rounded during ingestion, and the result does not
depend on how the input was split across refreshes.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderloom.functions.categories import BUILT_IN_CATEGORIES
from orderloom.functions.quoting import identifier, literal
from orderloom.operators.enrich import (
    Categorization,
    to_cleaned_silver,
    parse_numeric_columns,
)
from orderloom.operators.quality import ORDER_RULES, Rules
from orderloom.sources.json_fields import (
    TypeProfile,
    schema_from_profile,
    to_storable_schema,
    profile_lines,
)
from orderloom.sources.json_orders import BAD_LINE, RESCUED, parse_json_lines
from orderloom.sources.landing import RESERVED_FIELD_NAMES, JsonLanding
from orderloom.sources.schemas import JSON_ORDER_SCHEMA, ORDER_FIELDS
from orderloom.streaming.refresh import process_micro_batches
from orderloom.tables import Layout, Namespace, PartitionedTable, TableSpec
from orderloom.tables.partitioned import ADDED, BY_ORDER_MONTH

BRONZE = TableSpec(
    "bronze_orders_evolving", "Raw orders with inferred columns", "bronze"
)
SILVER = TableSpec(
    "silver_orders_evolving", "Cleaned orders with inferred columns", "silver"
)
TABLES = (BRONZE.name, SILVER.name)

# The quality rules require these columns to be numeric in silver, regardless of their bronze type.
_SILVER_NUMBERS = {
    "order_id": LongType(),
    "quantity": DoubleType(),
    "unit_price": DoubleType(),
}

# Seed the profile with the order fields so their columns exist before any type has been inferred.
_NO_VALUES_YET: TypeProfile = frozenset(((name,), "json_null") for name in ORDER_FIELDS)


def _bronze_table(namespace: Namespace, casts: dict[str, str]) -> PartitionedTable:
    return namespace.partitioned_table(BRONZE, Layout(f"{ADDED} div 100", casts=casts))


def _sql_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_sql_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{identifier(field.name)}: {_sql_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return data_type.simpleString()


def _parse_field_sql(field: StructField) -> str:
    column = identifier(field.name)
    target_type = _sql_type(field.dataType)
    if isinstance(field.dataType, AtomicType):
        return f"CAST({column} AS {target_type})"
    return f"from_json({column}, {literal(target_type)})"


def _decode(
    lines: DataFrame, census: TypeProfile, known: StructType
) -> tuple[DataFrame, dict]:
    """Return the fields parsed as strings, and the SQL that casts each to its profiled type."""
    typed_schema = to_storable_schema(
        schema_from_profile(census), known, RESERVED_FIELD_NAMES
    )
    casts = {
        field.name: _parse_field_sql(field)
        for field in typed_schema
        if field.name != RESCUED
    }
    storage_fields = [
        StructField(f.name, StringType()) if f.name in casts else f
        for f in typed_schema
    ]
    return parse_json_lines(lines, StructType(storage_fields)), casts


def refresh_bronze(landing: JsonLanding, namespace: Namespace) -> None:
    """Append newly landed lines to bronze, evolving its schema to include all their fields."""
    bronze = _bronze_table(namespace, {})
    lines = landing.lines(namespace.spark)

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        version = bronze.require()
        saved_profile = {
            (tuple(path), kind) for path, kind in version.bookmark.get("census", ())
        }
        profile = profile_lines(batch_df, _NO_VALUES_YET | saved_profile)
        parsed_df, casts = _decode(batch_df, profile, version.schema)
        _bronze_table(namespace, casts).append(
            parsed_df, bookmark | {"census": sorted(profile, key=str)}
        )

    initial_df, _ = _decode(lines, _NO_VALUES_YET, JSON_ORDER_SCHEMA)
    process_micro_batches(lines, bronze, write_batch, columns=initial_df.schema)


def refresh_silver(
    namespace: Namespace,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
) -> None:
    """Append valid orders from unprocessed bronze rows to silver, propagating bronze's columns.

    Id, quantity and price have fixed types. Values must be numeric literals of that type, quoted
    or not; `NaN`, `1d` and fractional ids fail validation.
    """
    bronze = _bronze_table(namespace, {})
    version = bronze.sync()
    casts = {
        name: cast
        for name, cast in version.layout.casts.items()
        if name not in ORDER_FIELDS
    }
    silver = namespace.partitioned_table(SILVER, replace(BY_ORDER_MONTH, casts=casts))
    last_processed = silver.bookmark().get(BRONZE.name, 0)
    if last_processed < version.number:
        changed_partitions = [
            partition
            for partition, number in version.changed.items()
            if number > last_processed
        ]
        new_df = bronze.read_partitions(changed_partitions, version).filter(
            F.col(ADDED) > last_processed
        )
        orders = parse_numeric_columns(
            new_df.drop(BAD_LINE, ADDED, Layout.partition), _SILVER_NUMBERS
        )
        silver.append(
            to_cleaned_silver(orders, rules, categories), {BRONZE.name: version.number}
        )


def run_evolving_job(
    landing: JsonLanding,
    namespace: Namespace,
    rules: Rules = ORDER_RULES,
    categories: Categorization = BUILT_IN_CATEGORIES,
) -> None:
    """Process newly landed files through bronze and silver, then stop."""
    refresh_bronze(landing, namespace)
    refresh_silver(namespace, rules, categories)
