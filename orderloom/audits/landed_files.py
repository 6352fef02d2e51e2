"""Schema drift and ingestion audits for the JSON landing folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start, utc_date
from orderloom.functions.money import sum_where
from orderloom.operators.enrich import enrich_orders
from orderloom.operators.quality import ORDER_RULES, Rules, passes_rules
from orderloom.sources.json_fields import normalize_json_values, top_level_fields
from orderloom.sources.json_orders import BAD_LINE, parse_json_lines


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines by landing month, JSON field and value type, flagging new field/type pairs."""
    month = month_start(utc_date("landed_at")).alias("landing_month")
    first_month = F.min("landing_month").over(
        Window.partitionBy("field_name", "value_kind")
    )
    shape_counts = lines.groupBy(
        month, normalize_json_values("raw_line").alias("raw_line")
    ).count()
    return (
        top_level_fields(shape_counts)
        .groupBy("landing_month", "field_name", "value_kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("is_new", F.col("landing_month") == first_month)
    )


def summarize_file_ingestion(lines: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return bronze, malformed, silver and undated row counts and silver revenue per file.

    Files that contain only blank lines are omitted.
    """
    is_valid = passes_rules(rules)
    return (
        enrich_orders(parse_json_lines(lines, keep=["file_name"]))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count(BAD_LINE).alias("bad_lines"),
            F.count_if(is_valid).alias("silver_rows"),
            F.count_if(is_valid & F.isnull("order_date")).alias("undated_rows"),
            sum_where(is_valid).alias("revenue"),
        )
    )
