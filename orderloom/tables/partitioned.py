"""An append-based table with periodic compaction, for data too large to rewrite on each update.

The files form a standard partitioned Parquet table. Its first partition column is the write ID,
and the view filters to committed writes, so altering the view publishes a write atomically.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.quoting import identifier, literal
from orderloom.operators.frames import empty_frame
from orderloom.tables.versions import Layout, Version, VersionedTable

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20

ORDER_MONTH = "order_month"
# The version number that added the row. Only present in tables without a `Layout.fold` query.
ADDED = "_added"
_WRITE = "_write"
RESERVED_COLUMNS = (_WRITE, ADDED, Layout.partition, ORDER_MONTH)

_WRITES_BETWEEN_FOLDS = 32
_UNDATED = "1970-01-01"


def month_of(day: str) -> str:
    """Return SQL that truncates a date to its month, or 1970-01-01 if null or outside 2000-2099.

    This caps a table at 1,201 partitions, regardless of clock errors in the source.
    """
    return f"if(year({day}) div 100 = 20, trunc({day}, 'month'), DATE '{_UNDATED}')"


def months_between(first: str, last: str) -> set[str]:
    """Return the `month_of` partition values covering an inclusive range of ISO dates."""
    months = (
        f"{year}-{month:02}-01" for year in range(2000, 2100) for month in range(1, 13)
    )
    in_range = {month for month in months if first[:7] <= month[:7] <= last[:7]}
    return in_range if first[:2] == last[:2] == "20" else in_range | {_UNDATED}


def utc_month_of(timestamp: str) -> str:
    """Return SQL that applies `month_of` to a timestamp's UTC date."""
    return month_of(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
    )


BY_ORDER_MONTH = Layout(month_of("order_date"), ORDER_MONTH)


@dataclass(frozen=True)
class Compaction:
    """A table's data file counts before and after compaction."""

    table: str
    files_before: int
    files_after: int


def _in_predicate(column: str, values: Collection[str]) -> str:
    return f"{column} IN ({', '.join(map(literal, values))})" if values else "false"


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _next_version_number(base: Version | None) -> int:
    return base.number + 1 if base else 1


class PartitionedTable(VersionedTable):
    """A Parquet table stored under `_write=<name>/<partition>=<value>` according to a `Layout`."""

    DATA_PREFIX = f"{_WRITE}=data"

    def read_partitions(
        self, values: Collection[str], version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions without merging or casting. Only their files are listed."""
        version = version or self.sync()
        return self._stored(version, version.folders).filter(
            _in_predicate(self.layout.partition, values)
        )

    def append(self, rows: DataFrame, bookmark: dict | None = None) -> Version:
        """Append rows. New columns are allowed and read as null for existing rows."""
        base = self.current()
        version = self._write(base, self._numbered(rows, base), (), bookmark)
        if self.layout.fold and len(version.folders) > _WRITES_BETWEEN_FOLDS:
            self.compact()
        return version

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Overwrite all stored rows with the result of `transform`, preserving the bookmark."""
        base = self.sync()
        df = transform(self._stored(base, base.folders))
        return self._write(
            base, df.select(*map(identifier, base.schema.names)), base.folders
        )

    def clear(self, schema: StructType, bookmark: dict | None = None) -> Version:
        base = self.current()
        empty_df = self._as_stored(
            self._numbered(empty_frame(self.spark, schema), base)
        )
        return self._commit(base, empty_df.schema, [], bookmark)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> Compaction:
        """Compact writes with small files into one, applying the layout's `fold` query if set.

        Query results are unaffected, and no partition is marked as changed.
        """
        before = after = self.sync()
        if to_compact := self._worth_merging(before, small_file_bytes):
            after = self._write(
                before, self._stored(before, to_compact), to_compact, is_change=False
            )
        file_counts = [
            sum(map(self._file_count, version.folders)) for version in (before, after)
        ]
        log.info("%s went from %d files to %d", self.name, *file_counts)
        return Compaction(self.spec.name, *file_counts)

    def _register_files(self, version: Version, folders: Sequence[str]) -> str:
        table = self.files_table(version)
        layout = version.layout
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({version.schema.toDDL()}, {_WRITE} string) "
            f"USING parquet PARTITIONED BY ({_WRITE}, {layout.partition}) "
            f"LOCATION {literal(self.folder.path)} COMMENT 'Read {self.spec.name} instead'"
        )
        partition_specs = " ".join(
            f"PARTITION ({_WRITE} = '{_partition_value(folder)}', {layout.partition} = '{value}')"
            for folder in folders
            for value in self._partitions_in(folder)
        )
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")

        predicate = _in_predicate(_WRITE, [*map(_partition_value, version.folders)])
        if layout.partition not in layout.hidden:
            # Always true, but lets Spark prune partitions when a query filters on a single day.
            predicate += f" AND {layout.partition} = {layout.partition_by}"
        subquery = f"(SELECT * FROM {table} WHERE {predicate})"
        select_exprs = (
            f"{layout.casts.get(name, identifier(name))} AS {identifier(name)}"
            for name in version.schema.names
            if name not in (ADDED, *layout.hidden)
        )
        return f"SELECT {', '.join(select_exprs)} FROM ({(layout.fold or '{rows}').format(rows=subquery)})"

    def _stored(self, version: Version, folders: Collection[str]) -> DataFrame:
        df = self.spark.table(self.files_table(version))
        return df.filter(_in_predicate(_WRITE, [*map(_partition_value, folders)])).drop(
            _WRITE
        )

    def _numbered(self, rows: DataFrame, base: Version | None) -> DataFrame:
        return (
            rows
            if self.layout.fold
            else rows.withColumn(ADDED, F.lit(_next_version_number(base)))
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        if self.layout.fold:
            rows = rows.sparkSession.sql(self.layout.fold, rows=rows)
        return rows.withColumn(self.layout.partition, F.expr(self.layout.partition_by))

    def _write(
        self,
        base: Version | None,
        rows: DataFrame,
        replaced_folders: Collection[str],
        bookmark: dict | None = None,
        *,
        is_change: bool = True,
    ) -> Version:
        """Write rows to a new folder and commit it in place of `replaced_folders`.

        The rebalance coalesces sparse late-arriving rows into one file per partition, and splits
        large partitions across multiple tasks.
        """
        rows = self._as_stored(rows)
        new_folder = self._new_data_folder()
        if self.layout.partition_by != Layout.partition_by or not self.layout.fold:
            rows = rows.hint("rebalance", self.layout.partition)
        rows.write.partitionBy(self.layout.partition).parquet(
            (self.folder / new_folder).path
        )

        folders, partition_versions = (base.folders, base.changed) if base else ([], {})
        written = self._partitions_in(new_folder)
        folders = [folder for folder in folders if folder not in replaced_folders] + [
            new_folder
        ] * bool(written)
        if is_change:
            affected = [*written, *partition_versions] if replaced_folders else written
            partition_versions = partition_versions | dict.fromkeys(
                affected, _next_version_number(base)
            )
        return self._commit(base, rows.schema, folders, bookmark, partition_versions)

    def _partitions_in(self, folder: str) -> list[str]:
        return [*map(_partition_value, (self.folder / folder).names("*=*"))]

    def _file_count(self, folder: str) -> int:
        return self.folder.count(f"{folder}/*/*.parquet")

    def _worth_merging(self, version: Version, small_file_bytes: int) -> list[str]:
        """Select writes with small files and, if `fold` is set, any up to half the table's size."""
        sizes = {folder: (self.folder / folder).size() for folder in version.folders}
        excess_files = {
            f: self._file_count(f) - size / small_file_bytes
            for f, size in sizes.items()
        }
        max_merge_bytes = sum(sizes.values()) / 2 if self.layout.fold else 0
        candidates = [
            folder
            for folder, size in sizes.items()
            if excess_files[folder] > 0 or size <= max_merge_bytes
        ]
        if len(candidates) == 1 and excess_files[candidates[0]] <= len(
            self._partitions_in(candidates[0])
        ):
            return []
        return candidates
