"""Incremental refresh strategies: append, merge, or recompute changed partitions.

Each table consumes its stream with its own checkpoint. Spark retries uncommitted micro-batches, so
the table commits the batch ID atomically with the rows and skips batches it has already written.
No watermark is set, so late-arriving orders are never dropped.
"""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import empty_frame
from orderloom.tables import Layout, PartitionedTable, Table
from orderloom.tables.folder import Folder
from orderloom.tables.versions import VersionedTable

Transform = Callable[[DataFrame], DataFrame]

# PySpark sets up its callbacks on the first `foreachBatch` call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


class MissingProgressError(RuntimeError):
    """Raised when a table is out of sync with its streaming checkpoint.

    Continuing would skip new orders or duplicate existing ones.
    """

    def __init__(self, table: VersionedTable):
        super().__init__(
            f"the data and the saved progress of {table.name} do not match; "
            "restore the missing one, or rebuild the table from all landed files"
        )


def checkpoint_folder(table: VersionedTable, generation: int = 0) -> Folder:
    """Return the checkpoint folder of the stream that writes to `table`."""
    return table.folder / f"_progress/{generation}"


def _has_batches(log_dir: Folder) -> bool:
    return log_dir.count("[0-9]*") > 0


def _validated_checkpoint_path(
    table: VersionedTable, generation: int, *, has_data: bool
) -> str:
    """Return the checkpoint path, raising if the checkpoint or data exists without the other."""
    checkpoint = checkpoint_folder(table, generation)
    has_offsets, has_commits = (
        _has_batches(checkpoint / log) for log in ("offsets", "commits")
    )
    if (has_data and not has_offsets) or (has_commits and not has_data):
        raise MissingProgressError(table)
    return checkpoint.path


def process_micro_batches(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, dict], object],
    generation: int = 0,
    columns: StructType | None = None,
) -> None:
    """Call `write_batch(batch_df, bookmark)` for each unprocessed micro-batch, then stop.

    `write_batch` must commit the bookmark with the rows. `generation` counts source rebuilds: when
    it increases, the table is truncated and a new checkpoint is used. An empty table uses `columns`
    as its schema, defaulting to the stream's schema.
    """
    version = table.current()
    if version is None or version.bookmark.get("generation", 0) < generation:
        version = table.clear(columns or stream.schema, {"generation": generation})
    if version.bookmark.get("generation", 0) != generation:
        raise MissingProgressError(table)
    checkpoint = _validated_checkpoint_path(
        table, generation, has_data="batch" in version.bookmark
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_batch_id = table.bookmark().get("batch", -1) + 1
        if batch_id == expected_batch_id:
            write_batch(batch_df, {"generation": generation, "batch": batch_id})
        elif batch_id != expected_batch_id - 1:
            raise MissingProgressError(table)

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def sink_stream(stream: DataFrame, table: Table) -> None:
    """Append new rows to an existing table that downstream queries can read as a stream.

    Uses Spark's built-in file sink, so readers see only committed files.
    """
    version = table.sync()
    has_data = _has_batches(table.data_folder(version) / "_spark_metadata")
    checkpoint = _validated_checkpoint_path(table, version.number, has_data=has_data)
    writer = stream.writeStream.format("parquet").trigger(availableNow=True)
    writer.toTable(
        table.files_table(version), checkpointLocation=checkpoint
    ).awaitTermination()
    table.spark.catalog.refreshTable(table.files_table(version))


def append_stream(
    stream: DataFrame, table: PartitionedTable, generation: int = 0
) -> None:
    """Append new rows to a table with exactly-once semantics."""
    process_micro_batches(stream, table, table.append, generation)


def append_to_all(
    stream: DataFrame, tables: Mapping[PartitionedTable, Transform]
) -> None:
    """Append new rows to multiple tables, applying each table's transform.

    All tables share the last one's checkpoint. A retried batch skips tables that committed it.
    """
    *other_tables, last_table = tables

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        for table, transform in tables.items():
            last_batch_id = table.bookmark().get("batch", -1)
            if last_batch_id == bookmark["batch"] - 1:
                table.append(transform(batch_df), bookmark)
            elif last_batch_id != bookmark["batch"]:
                raise MissingProgressError(table)

    for table in other_tables:
        if table.current() is None:
            table.clear(tables[table](stream).schema)
    process_micro_batches(
        stream, last_table, write_batch, columns=tables[last_table](stream).schema
    )


def merge_stream(
    stream: DataFrame, table: Table, prepare: Transform, combine: Transform
) -> None:
    """Merge new rows into a small summary table without reprocessing earlier input.

    `prepare` converts new rows to the table's schema, and `combine` reduces the union of existing
    and new rows to the updated state.
    """

    def write_batch(batch_df: DataFrame, bookmark: dict) -> None:
        merged = combine(table.read().unionByName(prepare(batch_df)))
        table.replace(merged, bookmark, keep_schema=True)

    if table.current() is None:
        table.clear(combine(prepare(empty_frame(table.spark, stream.schema))).schema)
    process_micro_batches(stream, table, write_batch)


def refresh_summary(
    summary: Table,
    versions: dict,
    summarize: Callable[[set[str]], DataFrame],
    layout: Layout,
) -> None:
    """Refresh the summary of a partitioned source, recomputing only the changed partitions.

    `versions` maps each partition to a value that changes whenever its rows do, and `summarize`
    aggregates the given partitions. `layout` must map each summary row to its source partition.
    """
    previous = summary.bookmark()
    changed = {
        key for key in versions | previous if versions.get(key) != previous.get(key)
    }
    if changed or summary.current() is None:
        is_stale = F.expr(layout.partition_by).isin(changed)
        summary.replace_where(is_stale, summarize(changed), versions)
