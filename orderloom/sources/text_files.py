"""Read and write folders of text files as `raw_line` rows.

Lines end with LF or CRLF. A carriage return anywhere else is treated as part of the line's
content.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def raw_line() -> Column:
    """Return a text source's `value` column with one trailing carriage return removed, if any."""
    line = F.col("value")
    stripped = F.left(line, F.length(line) - 1)
    return F.when(line.endswith("\r"), stripped).otherwise(line).alias("raw_line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning `file_name` and `raw_line` for each line."""
    text_df = spark.read.options(**LINE_OPTIONS).text(folder)
    return text_df.select("_metadata.file_name", raw_line())


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning `file_name`, 1-based `line_no` and `raw_line`.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the preceding splits' line counts from a first pass, so no single task has to read a whole file.
    """
    lines = (
        spark.read.options(**LINE_OPTIONS)
        .text(folder)
        .select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
            raw_line(),
        )
    )
    split_key = ["file_path", "file_block_start"]
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_key, (running_count - F.col("last_position")).alias("shift"))
    )
    line_no = F.col("position") + F.col("shift")
    return lines.join(offsets, split_key).select(
        "file_name", line_no.alias("line_no"), "raw_line"
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append `raw_line` values to a folder so that they round-trip exactly through `read_lines`."""
    line = F.col("raw_line")
    escaped = F.when(line.endswith("\r"), F.concat(line, F.lit("\r"))).otherwise(line)
    lines.select(escaped).write.mode("append").text(folder)
