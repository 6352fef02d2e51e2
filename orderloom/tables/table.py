"""A table stored in a single folder and fully replaced on each write."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType

from orderloom.functions.quoting import identifier, literal
from orderloom.operators.quality import Gate, Inspection, fails, evaluate_gates
from orderloom.tables.folder import Folder
from orderloom.tables.versions import Version, VersionedTable

log = logging.getLogger(__name__)


class SchemaChangeError(ValueError):
    """Raised when a write would add, remove or retype columns while the schema is enforced."""

    def __init__(self, table: str, differences: dict[str, str]):
        details = "; ".join(
            f"{column}: {change}" for column, change in differences.items()
        )
        super().__init__(f"refused to change the columns of {table}: {details}")
        self.differences = differences


def schema_differences(existing: StructType, incoming: StructType) -> dict[str, str]:
    """Return name and type differences by column, ignoring column order and nullability."""
    old, new = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (existing, incoming)
    )
    return {
        name: f"{old.get(name, 'absent')} -> {new.get(name, 'absent')}"
        for name in old | new
        if old.get(name) != new.get(name)
    }


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written and quality-checked but is not yet visible to readers."""

    base: Version | None
    folder: str
    schema: StructType
    inspection: Inspection


class Table(VersionedTable):
    """A single-folder Parquet table. Each write points the table at a new folder."""

    def stage(
        self, df: DataFrame, gates: Sequence[Gate] = (), *, keep_schema: bool = False
    ) -> StagedWrite:
        """Write rows to a new folder, counting them and evaluating quality gates in one pass."""
        base = self.current()
        if keep_schema and base:
            df = self._in_stored_schema(df, base)
        folder = self._new_data_folder()
        observation = Observation()
        observed_df = df.observe(observation, *Inspection.aggregates(gates))
        observed_df.write.parquet(f"{self.folder.path}/{folder}")
        return StagedWrite(
            base, folder, df.schema.toNullable(), Inspection.of(observation.get)
        )

    def stage_where(
        self,
        df: DataFrame,
        flag_column: str,
        columns: Sequence[str],
        gates: Sequence[Gate],
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage `columns` of the rows where `flag_column` is true; also return the rejected rows.

        Both sets are written in one pass to avoid recomputing an expensive input.
        """
        base = self.current()
        folder = self._new_data_folder()
        df.write.partitionBy(flag_column).parquet(f"{self.folder.path}/{folder}")
        reader = self.spark.read.schema(df.drop(flag_column).schema)
        accepted_df, rejected_df = (
            reader.parquet(
                (self.folder / f"{folder}/{flag_column}={value}").create().path
            )
            for value in ("true", "false")
        )
        accepted_df = accepted_df.select(*columns)
        return (
            StagedWrite(
                base,
                f"{folder}/{flag_column}=true",
                accepted_df.schema,
                evaluate_gates(accepted_df, gates),
            ),
            rejected_df,
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows, for example to debug a failed quality gate."""
        return self.spark.read.schema(staged.schema).parquet(
            f"{self.folder.path}/{staged.folder}"
        )

    def publish(self, staged: StagedWrite, bookmark: dict | None = None) -> int:
        """Commit a staged write as the current version and return its row count."""
        self._commit(staged.base, staged.schema, [staged.folder], bookmark)
        log.info("%s now holds %d rows", self.name, staged.inspection.row_count)
        return staged.inspection.row_count

    def replace(
        self, df: DataFrame, bookmark: dict | None = None, *, keep_schema: bool = False
    ) -> int:
        """Overwrite the table, including its schema unless `keep_schema`; return the row count."""
        return self.publish(self.stage(df, keep_schema=keep_schema), bookmark)

    def replace_where(
        self, condition: Column, df: DataFrame, bookmark: dict | None = None
    ) -> int:
        """Replace the rows matching `condition` with `df` and return the new row count."""
        base = self.current()
        if base:
            retained_df = self.read().filter(fails(condition))
            df = retained_df.union(self._in_stored_schema(df, base))
        return self.replace(df, bookmark)

    def clear(self, schema: StructType, bookmark: dict | None = None) -> Version:
        folder = self._new_data_folder()
        (self.folder / folder).create()
        return self._commit(self.current(), schema, [folder], bookmark)

    def data_folder(self, version: Version) -> Folder:
        """Return the folder containing a version's data files."""
        (folder,) = version.folders
        return self.folder / folder

    def _register_files(self, version: Version, folders: Sequence[str]) -> str:
        table = self.files_table(version)
        location = literal(self.data_folder(version).path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({version.schema.toDDL()}) "
            f"USING parquet LOCATION {location} COMMENT 'Read {self.spec.name} instead'"
        )
        return f"SELECT * FROM {table}"

    def _in_stored_schema(self, df: DataFrame, version: Version) -> DataFrame:
        differences = schema_differences(version.schema, df.schema)
        if differences:
            raise SchemaChangeError(self.name, differences)
        return df.select(*map(identifier, version.schema.names))
