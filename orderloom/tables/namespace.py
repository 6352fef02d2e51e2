"""Isolate each environment's tables in a dedicated catalog schema and storage folder."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.quoting import identifier, literal
from orderloom.operators.frames import union_by_name
from orderloom.tables.folder import Folder, unique_name
from orderloom.tables.partitioned import PartitionedTable
from orderloom.tables.table import Table
from orderloom.tables.versions import Layout, TableSpec, VersionedTable, read_version

SESSION_CATALOG = "spark_catalog"


def _normalize_name(name: str) -> str:
    """Validate that a name is path-safe and lowercase it, since catalogs are case-insensitive."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name.lower()


def _schema_name(spark: SparkSession, catalog: str, schema: str) -> str:
    if catalog == SESSION_CATALOG or spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        return identifier(catalog, schema)
    return identifier(SESSION_CATALOG, f"{catalog}__{schema}")


class Namespace:
    """The tables under `catalog.schema`.

    Opening a namespace creates the schema if it is missing and registers the tables stored in
    its folder, so jobs can resume in a new session even if the catalog entries were lost. The
    folder is `<root>/<catalog>/<schema>`, or the schema's location if `root` is not set.

    By default, Spark has only the session catalog. Tables in an unconfigured catalog are therefore
    registered there, under the schema `<catalog>__<schema>`.
    """

    def __init__(
        self, spark: SparkSession, catalog: str, schema: str, root: str | None = None
    ):
        self.spark = spark
        self.catalog = _normalize_name(catalog)
        self.schema = _normalize_name(schema)
        self.root = root
        self.name = _schema_name(spark, self.catalog, self.schema)
        create_sql = f"CREATE SCHEMA IF NOT EXISTS {self.name}"
        if root is None:
            spark.sql(create_sql)
            self.folder = Folder(
                spark, spark.catalog.getDatabase(self.name).locationUri
            )
        else:
            self.folder = Folder(
                spark, f"{root}/{self.catalog}/{self.schema}"
            ).absolute()
            spark.sql(f"{create_sql} LOCATION {literal(self.folder.path)}")
        for table in self.stored_tables():
            table.sync()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "scratch") -> "Namespace":
        """Create an empty temporary namespace whose files are deleted on application exit."""
        return cls(
            spark, SESSION_CATALOG, unique_name(prefix), Folder.scratch(spark).path
        )

    def reopened(self) -> "Namespace":
        """Simulate a restart by unregistering the tables and reopening the namespace from files."""
        for table in self.stored_tables():
            table.unregister()
        return Namespace(self.spark, self.catalog, self.schema, self.root)

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name."""
        return f"{self.name}.{identifier(_normalize_name(table))}"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table that is replaced in full. It need not exist yet."""
        return Table(self.name, spec, self.folder / _normalize_name(spec.name))

    def partitioned_table(self, spec: TableSpec, layout: Layout) -> PartitionedTable:
        """Return a handle to a partitioned table that supports appends. It need not exist yet."""
        return PartitionedTable(
            self.name, spec, self.folder / _normalize_name(spec.name), layout
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the catalog by name."""
        return self.spark.table(self.qualified(table))

    def stored_tables(self) -> list[VersionedTable]:
        """Discover this namespace's tables from storage, without querying the catalog."""
        versions = filter(
            None, (read_version(self.folder / name) for name in self.folder.names())
        )
        return [
            self.partitioned_table(v.spec, v.layout) if v.layout else self.table(v.spec)
            for v in versions
        ]

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return the `table_name` and current `row_count` of each table."""
        return union_by_name(
            self.read(table).agg(
                F.lit(table).alias("table_name"), F.count("*").alias("row_count")
            )
            for table in tables
        )

    def describe(self, tables: Iterable[str]) -> DataFrame:
        """Return each table's comment and quality layer from the catalog, plus its row count."""
        return union_by_name(self._describe(table) for table in tables)

    def _describe(self, table: str) -> DataFrame:
        qualified_name = self.qualified(table)
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        )
        comment = self.spark.catalog.getTable(qualified_name).description
        return self.row_counts([table]).select(
            "table_name",
            F.lit(comment).cast("string").alias("table_comment"),
            F.lit(properties.get("quality")).cast("string").alias("quality"),
            "row_count",
        )
