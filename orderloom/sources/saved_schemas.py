"""Save and load schema files so inferred schemas can be reviewed and reused in later runs."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.json_fields import schema_from_profile, profile_lines
from orderloom.sources.text_files import read_lines
from orderloom.tables.folder import Folder


def _locate(spark: SparkSession, schema_file: str) -> tuple[Folder, str]:
    folder, _, name = schema_file.rpartition("/")
    return Folder(spark, folder or "."), name


def save_schema(spark: SparkSession, schema: StructType, schema_file: str) -> None:
    """Save a schema to a new JSON file."""
    target, name = _locate(spark, schema_file)
    target.write_text(name, json.dumps(schema.jsonValue(), indent=2))


def infer_and_save_schema(
    spark: SparkSession, folder: str, schema_file: str
) -> StructType:
    """Infer a schema from every JSON line in a folder and save it to a new file."""
    schema = schema_from_profile(profile_lines(read_lines(spark, folder)))
    save_schema(spark, schema, schema_file)
    return schema


def load_schema(spark: SparkSession, schema_file: str) -> StructType:
    """Read a saved schema."""
    source, name = _locate(spark, schema_file)
    return StructType.fromJson(json.loads(source.read_text(name)))
