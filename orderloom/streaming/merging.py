"""Find the existing rows that a batch can affect without shuffling the entire table.

A batch typically has most of its rows in one or two partitions and a long tail of late rows across
many others. The tail's keys are broadcast in a semi join, so only matching rows are shuffled.
Partitions that the batch cannot affect are pruned.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import estimate_total_bytes
from orderloom.session import broadcast_limit
from orderloom.tables import PartitionedTable
from orderloom.tables.partitioned import ADDED


def read_merge_candidates(
    table: PartitionedTable, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that match the batch on partition and non-null keys.

    Uses the batch's partition column if present, and otherwise derives it from the table layout.
    Keys are broadcast for the partitions with the fewest new rows, up to the broadcast limit. The
    remaining affected partitions are returned in full.
    """
    version = table.sync()
    partition_col = table.layout.partition
    partition = F.expr(
        partition_col
        if partition_col in batch_df.columns
        else table.layout.partition_by
    ).cast("string")
    sizes = dict(
        batch_df.groupBy(partition)
        .agg(estimate_total_bytes(batch_df.select(*join_keys).schema))
        .collect()
    )
    by_size = sorted(sizes.keys() & version.changed, key=sizes.get)
    limit = broadcast_limit(table.spark)
    broadcast_count = sum(
        total <= limit for total in accumulate(map(sizes.get, by_size))
    )
    broadcast_partitions = by_size[:broadcast_count]
    full_partitions = by_size[broadcast_count:]

    keys_df = F.broadcast(
        batch_df.filter(partition.isin(broadcast_partitions)).select(*join_keys)
    )
    matched_df = table.read_partitions(broadcast_partitions, version).join(
        keys_df, [*join_keys], "left_semi"
    )
    return (
        table.read_partitions(full_partitions, version)
        .unionByName(matched_df)
        .drop(partition_col, ADDED)
    )
