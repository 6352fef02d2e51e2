"""Strict parsing of CSV lines against a declared schema, with a reason for every rejected line.

Spark's CSV reader is permissive: it tolerates unclosed quotes, accepts `NaN` or `1e3` as a price
and does not report which field was invalid. Silently coerced orders cannot be sent back upstream
for correction, so lines are validated with built-in expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from orderloom.functions.numbers import parse_number
from orderloom.operators.frames import with_columns_evaluated_once
from orderloom.sources.schemas import ORDER_SCHEMA

# A leading quote starts a quoted field, in which quotes are escaped by doubling. An unquoted field
# ends at the next comma and treats quotes as literal characters, as in `27" Monitor`.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _split_fields(line: Column) -> Column:
    """Split a line into field strings, or return null if a quoted field is malformed."""
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), F.transform(tokens, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if its format is invalid."""
    match data_type:
        case StringType():
            return text
        case IntegralType() | DoubleType():
            return parse_number(text, data_type)
        case TimestampType():
            utc_text = F.concat(text, F.lit("Z"))
            return F.when(text.rlike(_DATE_AND_TIME), utc_text.try_cast(data_type))
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")


def is_record(schema: StructType = ORDER_SCHEMA) -> Column:
    """Return whether `raw_line` is a data line, meaning neither empty nor a header."""
    return ~F.col("raw_line").isin("", ",".join(schema.names))


def parse_csv_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Parse lines that pass `is_record`, adding the schema's fields, `reason` and `field_name`.

    `reason` is null for an accepted line. Otherwise it is the first of `field_count`,
    `missing_value` and `bad_value` that applies, and `field_name` is the leftmost field it
    applies to. Whitespace is not trimmed, and timestamps are parsed as UTC.
    """
    raw_fields = F.col("_fields")
    field_names = F.array(*map(F.lit, schema.names))
    split_df = with_columns_evaluated_once(
        lines.filter(is_record(schema)), _fields=_split_fields(F.col("raw_line"))
    )
    typed_df = with_columns_evaluated_once(
        split_df,
        **{
            f.name: _parse_field(F.get(raw_fields, i), f.dataType)
            for i, f in enumerate(schema)
        },
    )

    is_malformed = ~F.array_size(raw_fields).eqNullSafe(len(schema))
    missing_field = F.get(
        field_names, (F.array_position(raw_fields, "") - 1).cast("int")
    )
    invalid_field = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in schema.names)
    )
    reason = (
        F.when(is_malformed, "field_count")
        .when(F.array_contains(raw_fields, ""), "missing_value")
        .when(invalid_field.isNotNull(), "bad_value")
    )
    field_name = F.when(~is_malformed, F.coalesce(missing_field, invalid_field))
    return typed_df.withColumns({"reason": reason, "field_name": field_name}).drop(
        "_fields"
    )


def accepted_records(lines: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Return a typed record for each line that conforms to the schema."""
    return (
        parse_csv_lines(lines, schema)
        .filter(F.col("reason").isNull())
        .select(*schema.names)
    )


def rejected_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Return the raw lines that violate the schema, with `reason` and `field_name`."""
    rejected_df = parse_csv_lines(lines, schema).filter(F.col("reason").isNotNull())
    return rejected_df.select(*lines.columns, "reason", "field_name")
