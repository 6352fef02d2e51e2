"""Streaming sources that ingest each order file in a landing folder exactly once."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from orderloom.sources.json_fields import (
    schema_from_profile,
    to_storable_schema,
    profile_lines,
)
from orderloom.sources.json_orders import BAD_LINE, parse_json_lines
from orderloom.sources.schemas import FEED_SCHEMA, JSON_ORDER_SCHEMA
from orderloom.sources.text_files import LINE_OPTIONS, raw_line, read_lines
from orderloom.tables.partitioned import RESERVED_COLUMNS

# Columns added by the jobs. A JSON field with a conflicting name is rescued, not overwritten.
RESERVED_FIELD_NAMES = (
    BAD_LINE,
    "total_amount",
    "order_date",
    "product_category",
    *RESERVED_COLUMNS,
)


def bronze_schema(inferred: StructType, *, text_numbers: bool = False) -> StructType:
    """Build a table-compatible schema with the order fields first, then all other inferred fields.

    Order fields keep their declared types, so a single quoted quantity does not widen the whole
    column to string. With `text_numbers`, fields inferred as strings remain strings instead.
    """
    string_fields = [
        field for field in inferred if text_numbers and field.dataType == StringType()
    ]
    fields = {
        field.name: field for field in [*inferred, *JSON_ORDER_SCHEMA, *string_fields]
    }
    return to_storable_schema(
        StructType([*fields.values()]), JSON_ORDER_SCHEMA, RESERVED_FIELD_NAMES
    )


def _file_stream(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen, which
    # would drop late-arriving files copied in with their original modification time.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup="true")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


@dataclass(frozen=True)
class JsonLanding:
    """A landing folder of JSON Lines files.

    `max_files` splits a large backlog into separately committed micro-batches of that many files.
    A refresh still processes the entire backlog. With `text_numbers`, an id, quantity or price
    inferred as a string is stored as a string, and its quoted numbers are parsed in silver.
    """

    folder: str
    schema: StructType | None = None
    max_files: int | None = None
    text_numbers: bool = False

    def initial_schema(self, spark: SparkSession) -> StructType | None:
        """Return the declared schema, or infer one from all landed files (None if no fields)."""
        if self.schema is not None:
            return self.schema
        inferred = schema_from_profile(profile_lines(read_lines(spark, self.folder)))
        return (
            bronze_schema(inferred, text_numbers=self.text_numbers)
            if inferred
            else None
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return a stream of `raw_line` values."""
        reader = _file_stream(spark, self.max_files).options(**LINE_OPTIONS)
        return reader.text(self.folder).select(raw_line())

    def stream(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Return a stream of parsed rows; `bad_line` holds lines that do not match the schema."""
        fields = [
            field for field in schema or JSON_ORDER_SCHEMA if field.name != BAD_LINE
        ]
        return parse_json_lines(self.lines(spark), StructType(fields))


@dataclass(frozen=True)
class ParquetLanding:
    """A landing folder of Parquet files containing already parsed orders."""

    folder: str
    schema: StructType = field(default_factory=lambda: FEED_SCHEMA)
    max_files: int | None = None

    def initial_schema(self, spark: SparkSession) -> StructType:
        """Return the declared schema."""
        return self.schema

    def stream(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        reader = _file_stream(spark, self.max_files)
        return reader.schema(schema or self.schema).parquet(self.folder)


Landing = JsonLanding | ParquetLanding
