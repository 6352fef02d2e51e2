"""Versioning shared by all tables: a manifest and a view over an external Parquet table."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.functions.quoting import identifier, literal
from orderloom.tables.folder import Folder, unique_name

_VERSIONS_FOLDER = "_versions"
_PUBLISHED_VERSION_PROPERTY = "orderloom.shows"

# Data folders created by this run, which it is therefore allowed to delete.
_OWNED_FOLDERS: set[str] = set()


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""


@dataclass(frozen=True)
class TableSpec:
    """A table's unqualified name, comment and medallion layer (bronze, silver or gold)."""

    name: str
    comment: str
    quality: str


@dataclass(frozen=True)
class Layout:
    """The storage layout and view definition of an append-based table.

    partition_by: SQL for a row's partition; a date or integer from a bounded set, never null.
    partition: the partition column name. Visible to readers unless listed in `hidden`.
    fold: merge-on-read SQL that reduces any subset of the stored `{rows}` to fewer rows with the
        same columns. The view applies it to all rows, so updates can be written as appends.
    casts: SQL expressions for columns whose type in the view differs from their stored type.
    """

    partition_by: str = "0"
    partition: str = "_part"
    hidden: list[str] = field(default_factory=lambda: ["_part"])
    fold: str | None = None
    casts: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """The manifest for one snapshot of a table.

    files_tables: the external table over `folders`, plus the previous one for in-flight readers.
    bookmark: a writer-defined checkpoint of the input processed as of this version.
    changed: for each partition, the `number` of the last version that changed its rows.
    """

    number: int
    spec: TableSpec
    columns: dict
    folders: list[str]
    files_tables: list[str]
    bookmark: dict
    layout: Layout | None = None
    changed: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The schema of the stored data."""
        return StructType.fromJson(self.columns)


def read_version(table_folder: Folder) -> Version | None:
    """Return the latest version, or None if never written. Older manifests are not needed."""
    versions_folder = table_folder / _VERSIONS_FOLDER
    latest_file = versions_folder.last_name("*.json")
    if latest_file is None:
        return None
    manifest = json.loads(versions_folder.read_text(latest_file))
    layout = manifest["layout"] and Layout(**manifest["layout"])
    return Version(
        **manifest | {"spec": TableSpec(**manifest["spec"]), "layout": layout}
    )


class VersionedTable(ABC):
    """A table exposed through a catalog view that tracks its latest version."""

    DATA_PREFIX = "data"

    def __init__(
        self,
        schema_name: str,
        spec: TableSpec,
        folder: Folder,
        layout: Layout | None = None,
    ):
        self.spark = folder.spark
        self.schema_name = schema_name
        self.name = self._qualified(spec.name)
        self.spec = spec
        self.folder = folder
        self.layout = layout

    @abstractmethod
    def clear(self, schema: StructType, bookmark: dict | None = None) -> Version:
        """Truncate the table and set its schema, creating the table if needed."""

    @abstractmethod
    def _register_files(self, version: Version, folders: Sequence[str]) -> str:
        """Create the `files_table` if needed, register `folders` and return the view's query."""

    def current(self) -> Version | None:
        """Return the latest version, or None if the table was never written."""
        return read_version(self.folder)

    def require(self) -> Version:
        """Return the latest version, raising `MissingTableError` if there is none."""
        version = self.current()
        if version is None:
            raise MissingTableError(f"{self.name} has not been written yet")
        return version

    def bookmark(self) -> dict:
        """Return the latest version's bookmark, or an empty dict if the table was never written."""
        version = self.current()
        return version.bookmark if version else {}

    def sync(self) -> Version:
        """Point the catalog at the latest version, which another session may have written."""
        version = self.require()
        self.register(version)
        return version

    def read(self) -> DataFrame:
        """Read the latest version through the catalog. Later writes do not affect the DataFrame."""
        self.sync()
        return self.spark.table(self.name)

    def files_table(self, version: Version) -> str:
        """Return the qualified name of the external table backing the view."""
        return self._qualified(version.files_tables[0])

    def register(self, version: Version) -> None:
        """Point the view at a version. It is altered in place, so it stays available to readers."""
        external_table = version.files_tables[0]
        published_marker = ""
        if exists := self.spark.catalog.tableExists(self.name):
            published_marker = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name} ('{_PUBLISHED_VERSION_PROPERTY}')"
            ).first()["value"]
        if published_marker == (
            target_marker := f"{external_table} {len(version.folders)}"
        ):
            return
        registered_count = (
            int(published_marker.split()[1])
            if published_marker.startswith(external_table)
            else 0
        )
        query = self._register_files(version, version.folders[registered_count:])
        properties = f"('{_PUBLISHED_VERSION_PROPERTY}' = '{target_marker}', quality = {literal(version.spec.quality)})"
        if exists:
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            self.spark.sql(f"ALTER VIEW {self.name} SET TBLPROPERTIES {properties}")
        else:
            clauses = (
                f"COMMENT {literal(version.spec.comment)} TBLPROPERTIES {properties}"
            )
            self.spark.sql(f"CREATE VIEW {self.name} {clauses} AS {query}")

    def unregister(self) -> None:
        """Drop the view and its external tables from the catalog, leaving the files intact."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self._drop_files_tables(self.require().files_tables)

    def unused_folders(self) -> list[str]:
        """List data folders from older versions and failed writes for a retention job to expire."""
        version = self.current()
        referenced = (
            {folder.partition("/")[0] for folder in version.folders}
            if version
            else set()
        )
        data_folders = self.folder.names(f"{self.DATA_PREFIX}_*")
        return [
            f"{self.folder.path}/{name}"
            for name in data_folders
            if name not in referenced
        ]

    def remove_own_unused_folders(self) -> list[str]:
        """Delete unused folders created by this run and return those left by other runs."""
        for path in _OWNED_FOLDERS.intersection(self.unused_folders()):
            Folder(self.spark, path).remove()
        self._drop_files_tables(self.require().files_tables[1:])
        return self.unused_folders()

    def _qualified(self, name: str) -> str:
        return f"{self.schema_name}.{identifier(name)}"

    def _drop_files_tables(self, names: Sequence[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def _refuse_foreign_table(self) -> None:
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(self.name).tableType
            if catalog.tableExists(self.name)
            else "VIEW"
        )
        if table_type != "VIEW":
            raise ValueError(
                f"{self.name} is a {table_type.lower()} table; use a schema without it"
            )

    def _new_data_folder(self) -> str:
        name = unique_name(self.DATA_PREFIX)
        _OWNED_FOLDERS.add(f"{self.folder.path}/{name}")
        return name

    def _commit(
        self,
        base: Version | None,
        schema: StructType,
        folders: list[str],
        bookmark: dict | None,
        partition_versions: dict[str, int] | None = None,
    ) -> Version:
        """Commit the version after `base`, failing if a concurrent writer already committed it.

        Anything but an append creates a new external table, so replaced files leave the catalog.
        """
        if base is None:
            self._refuse_foreign_table()
            base = Version(0, self.spec, {}, [], [], {})
        columns = schema.toNullable().jsonValue()
        table_names = base.files_tables
        is_append = base.folders == folders[: len(base.folders)]
        if not (is_append and base.columns == columns and base.layout == self.layout):
            table_names = [unique_name(f"{self.spec.name}_files"), *table_names]
        bookmark = base.bookmark if bookmark is None else bookmark
        state = (
            columns,
            folders,
            table_names[:2],
            bookmark,
            self.layout,
            partition_versions or {},
        )
        version = Version(base.number + 1, self.spec, *state)
        manifest = json.dumps(asdict(version))
        (self.folder / _VERSIONS_FOLDER).write_text(
            f"{version.number:010d}.json", manifest
        )
        self.register(version)
        self._drop_files_tables(table_names[2:])
        return version
