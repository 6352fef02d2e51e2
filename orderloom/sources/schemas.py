"""Schema definitions for the order data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_SCHEMA = _schema(
    order_id=LongType(),
    customer_id=StringType(),
    product_name=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    order_timestamp=TimestampType(),
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)

# One row per delivery of an order record.
FEED_SCHEMA = StructType([*ORDER_SCHEMA, StructField("arrived_at", TimestampType())])

# JSON representation of an order: all integers are longs and the timestamp is a string.
JSON_ORDER_SCHEMA = _schema(
    order_id=LongType(),
    customer_id=StringType(),
    product_name=StringType(),
    quantity=LongType(),
    unit_price=DoubleType(),
    order_timestamp=StringType(),
)
JSON_ORDER_NUMBERS = {
    f.name: f.dataType for f in JSON_ORDER_SCHEMA if f.dataType != StringType()
}

# Archived text files, one row per line.
CSV_LINES_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)
JSON_LINES_SCHEMA = StructType(
    [*CSV_LINES_SCHEMA, StructField("landed_at", TimestampType())]
)

CATEGORY_RULES_SCHEMA = _schema(
    rule_id=LongType(), product_name=StringType(), product_category=StringType()
)
