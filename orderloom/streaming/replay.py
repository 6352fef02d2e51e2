"""Replay archived deliveries into a new landing folder in their original arrival order.

Each replay step lands the rows that arrived before the next cutoff, and the last step lands
the rest. Running a job after every step reproduces its history.
"""

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_day_start
from orderloom.session import run_concurrently
from orderloom.sources.landing import ParquetLanding
from orderloom.sources.text_files import write_lines
from orderloom.tables.folder import Folder

# Landed files are scanned once, in full. Small row groups let Spark split each file across tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def _split_by_cutoffs(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[dt.date]
) -> Iterator[DataFrame]:
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = (
            df.filter(F.col(arrival_col) >= utc_day_start(start)) if start else df
        )
        yield (
            batch_df.filter(F.col(arrival_col) < utc_day_start(end))
            if end
            else batch_df
        )


def _land_in_steps(
    batches: Sequence[DataFrame], write: Callable[[DataFrame, str], None]
) -> Iterator[str]:
    """Stage all batches concurrently in folders that Spark ignores, then publish one at a time."""
    landing = Folder.scratch(batches[0].sparkSession)
    writes = (
        partial(write, df, f"{landing.path}/_load_{i}") for i, df in enumerate(batches)
    )
    run_concurrently(landing.spark, writes)
    for i in range(len(batches)):
        landing.reveal(f"_load_{i}")
        yield landing.path


def _write_deliveries(deliveries: DataFrame, folder: str) -> None:
    deliveries.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)


def replay_feed(
    feed: DataFrame, cutoffs: Sequence[dt.date]
) -> Iterator[ParquetLanding]:
    """Replay decoded deliveries by `arrived_at`, yielding the landing source after each step."""
    for folder in _land_in_steps(
        [*_split_by_cutoffs(feed, "arrived_at", cutoffs)], _write_deliveries
    ):
        yield ParquetLanding(folder, feed.schema)


def replay_lines(lines: DataFrame, cutoffs: Sequence[dt.date]) -> Iterator[str]:
    """Replay `raw_line` values as text files by `landed_at`, yielding the folder at each step."""
    return _land_in_steps(
        [*_split_by_cutoffs(lines, "landed_at", cutoffs)], write_lines
    )
