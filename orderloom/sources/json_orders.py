"""Strict, lossless parsing of JSON lines: malformed records are preserved as raw text."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.operators.frames import with_columns_evaluated_once
from orderloom.sources.schemas import JSON_ORDER_SCHEMA

BAD_LINE = "bad_line"
# Optional map column that captures fields missing from the schema, with their values as text.
RESCUED = "rescued_fields"

# Spark accepts single quotes and unquoted NaN by default, but neither is valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_MARK = "s"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_MARKED_VALUE = rf'"(?:n([^"]*+)"|{STRING_MARK}({_STRING_BODY})("))'
# Matches the start of a stringified value in which Spark may have reformatted a number.
_MAYBE_REWRITTEN = r'\A(?:-?(?:\d++\.|0\z|Infinity)|["\[{])'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return line.rlike(r"(?U)\A\s*+\z")


def is_single_json_value(line: Column) -> Column:
    """Check whether a line contains exactly one well-formed JSON value and nothing else.

    `from_json` stops after the first value, so it would accept two orders with a missing newline
    as one valid record. Wrapping the line in an array exposes trailing content. A `]` in the line
    could close that array early, so such lines are also checked with a second element appended.
    """

    def wrapped_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix)))

    return wrapped_length("]").eqNullSafe(1) & (
        ~line.contains("]") | wrapped_length(",0]").eqNullSafe(2)
    )


def mark_strings(line: Column) -> Column:
    """Prefix every JSON string in a line, including keys, with `STRING_MARK`."""
    return F.regexp_replace(line, f'"({_STRING_BODY})"', f'"{STRING_MARK}$1"')


def _marked_members(line: Column) -> Column:
    """Return the object's `key`/`value` entries in reverse order, with strings and numbers marked.

    Numbers are converted to strings prefixed with `n` so the parser preserves their formatting.
    """
    marked = F.regexp_replace(mark_strings(line), _NEXT_NUMBER, '$1"n$2"')
    return F.reverse(
        F.map_entries(F.from_json(marked, "map<string, string>", STRICT_JSON))
    )


def _unmark_value(value: Column) -> Column:
    is_marked = F.left(value, F.lit(1)).isin(STRING_MARK, "n")
    unmarked_json = F.regexp_replace(value, _MARKED_VALUE, "$1$3$2$3")
    return F.when(is_marked, F.substr(value, F.lit(2))).otherwise(unmarked_json)


def _member_text(members: Column, name: str) -> Column:
    position = F.array_position(members["key"], STRING_MARK + name).cast("int")
    return _unmark_value(F.get(members, position - 1)["value"])


def _other_members(members: Column, known_names: Sequence[str]) -> Column:
    def should_rescue(member: Column, index: Column) -> Column:
        is_last_occurrence = (
            F.array_position(members["key"], member["key"]) == index + 1
        )
        return is_last_occurrence & ~member["key"].isin(
            [STRING_MARK + name for name in known_names]
        )

    def unmark_member(member: Column) -> Column:
        return F.struct(_unmark_value(member["key"]), _unmark_value(member["value"]))

    rescued = F.transform(F.filter(members, should_rescue), unmark_member)
    return F.when(F.size(rescued) > 0, F.map_from_entries(rescued))


def parse_json_lines(
    lines: DataFrame, schema: StructType = JSON_ORDER_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank `raw_line`, returning the `keep` columns, schema fields and `bad_line`.

    A type mismatch nulls only the affected field; a line that is not a single JSON object nulls
    all fields. In both cases `bad_line` holds the raw line. String fields accept any value and
    preserve number formatting. Unknown fields go to the `RESCUED` column, if the schema has one.
    Supports batch and streaming input; a flat record that matches the schema is parsed only once.
    """
    line = F.col("raw_line")
    record = F.col("_record")
    members = F.col("_members")
    fields = [field for field in schema if field.name != RESCUED]
    parsed = F.from_json(
        line,
        StructType([*fields, StructField(BAD_LINE, StringType())]),
        STRICT_JSON | {"columnNameOfCorruptRecord": BAD_LINE},
    )
    ends_at_first_brace = line.startswith("{") & (F.instr(line, "}") == F.length(line))
    is_well_formed = (
        ends_at_first_brace & record[BAD_LINE].isNull()
    ) | is_single_json_value(line)
    string_columns = [field.name for field in fields if field.dataType == StringType()]
    maybe_reformatted = (
        record[name].rlike(_MAYBE_REWRITTEN) for name in string_columns
    )
    needs_reparse = reduce(or_, maybe_reformatted, F.lit(RESCUED in schema.names))

    def extract_field(name: str) -> Column:
        if name == RESCUED:
            return _other_members(members, [field.name for field in fields])
        if name in string_columns:
            return F.when(members.isNull(), record[name]).otherwise(
                _member_text(members, name)
            )
        return record[name]

    parsed_df = with_columns_evaluated_once(
        lines.filter(~is_blank(line)), _record=parsed
    )
    reparsed = F.when(needs_reparse, _marked_members(line))
    return with_columns_evaluated_once(
        parsed_df, _whole=is_well_formed & record.isNotNull(), _members=reparsed
    ).select(
        *keep,
        *(
            F.when(F.col("_whole"), extract_field(name)).alias(name)
            for name in schema.names
        ),
        F.when(~F.col("_whole") | record[BAD_LINE].isNotNull(), line).alias(BAD_LINE),
    )
