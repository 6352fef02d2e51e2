"""Readers for the five raw tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.enrich import to_cleaned_silver
from orderloom.sources import schemas


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `order_feed`, which has one row per received order record, with its arrival time."""
    return _read(spark, data_dir, "order_feed", schemas.FEED_SCHEMA)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's valid orders, enriched as in cleaned silver."""
    return to_cleaned_silver(read_feed(spark, data_dir))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `order_extract`, the full typed extract that the batch job loads."""
    return _read(spark, data_dir, "order_extract", schemas.ORDER_SCHEMA)


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `order_json_lines`, the archived JSON landing folder, with one row per line."""
    return _read(spark, data_dir, "order_json_lines", schemas.JSON_LINES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `order_csv_lines`, the archived CSV folder, with one row per line."""
    return _read(spark, data_dir, "order_csv_lines", schemas.CSV_LINES_SCHEMA)


def read_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `category_rules`, the manually maintained, ordered product name to category mapping."""
    return _read(spark, data_dir, "category_rules", schemas.CATEGORY_RULES_SCHEMA)
