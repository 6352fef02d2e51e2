"""The nightly batch job: orders to bronze, bronze to silver, silver to three gold reports.

Tasks communicate only through stored tables, so each can run independently. Quality gates are
evaluated while a layer is staged, so data that fails an enforced gate is never published.
"""

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.categories import BUILT_IN_CATEGORIES
from orderloom.functions.money import exact_sum
from orderloom.operators.enrich import (
    Categorization,
    run_timestamp,
    to_bronze,
    to_silver,
)
from orderloom.operators.quality import NEGATIVE_AMOUNT, NOT_EMPTY, Gate
from orderloom.operators.reports import GOLD_REPORTS, Report
from orderloom.session import run_concurrently
from orderloom.sources.csv_orders import is_record, parse_csv_lines
from orderloom.sources.schemas import ORDER_FIELDS
from orderloom.sources.text_files import read_lines
from orderloom.tables import Namespace, Table, TableSpec
from orderloom.tables.table import StagedWrite

log = logging.getLogger(__name__)

BRONZE = TableSpec("bronze_orders", "Typed orders of the latest load", "bronze")
REJECTS = TableSpec(
    "bronze_orders_rejects", "CSV lines that break the order schema", "bronze"
)
SILVER = TableSpec(
    "silver_orders", "Orders with amount, date, hour and category", "silver"
)
TABLES = (BRONZE.name, SILVER.name, *(report.table for report in GOLD_REPORTS))

INGEST = "ingest_bronze"
TRANSFORM = "transform_silver"
AGGREGATE = "gold_aggregations"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class BatchSettings:
    """Configuration for a batch run.

    run_at: the run timestamp written to bronze and silver; the current time if None.
    require_fields: whether a null in any order field fails the load, or only a null ID.
    enforce_gates: whether a failed quality gate stops the run, or is only reported.
    exact_money: whether gold uses deterministic, exact sums, at four decimal places per amount.
    categories: the mapping from product name to category, or a table of category rules.
    """

    run_at: dt.datetime | None = None
    require_fields: bool = True
    enforce_gates: bool = True
    exact_money: bool = False
    categories: Categorization = field(default_factory=lambda: BUILT_IN_CATEGORIES)


DEFAULTS = BatchSettings()


@dataclass(frozen=True)
class TaskReport:
    """A task's result, with published row counts per table and violation counts per gate."""

    task: str
    status: str
    row_counts: Mapping[str, int] = field(default_factory=dict)
    violations: Mapping[str, int] = field(default_factory=dict)
    skipped_lines: int = 0


class GateError(RuntimeError):
    """Raised when a failed quality gate stops the run.

    `reports` covers every task in the run, and `held_back` contains the unpublished rows.
    """

    def __init__(self, report: TaskReport, unpublished_df: DataFrame):
        failures = ", ".join(
            f"{gate} ({n})" for gate, n in report.violations.items() if n
        )
        super().__init__(f"{report.task} failed its gates: {failures}")
        self.reports = [report]
        self.held_back = unpublished_df


def gold_table(namespace: Namespace, report: Report) -> Table:
    """Return the table that stores a gold report."""
    return namespace.table(
        TableSpec(report.table, f"Order totals by {report.key}", "gold")
    )


def read_report(namespace: Namespace, report: Report) -> DataFrame:
    """Read a gold report in its defined sort order."""
    return namespace.read(report.table).orderBy(*report.order())


def ingest_bronze(
    orders: DataFrame, namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> TaskReport:
    """Overwrite bronze with typed, timestamped orders, subject to non-empty and not-null gates."""
    bronze = namespace.table(BRONZE)
    staged = bronze.stage(to_bronze(orders, settings.run_at), _bronze_gates(settings))
    return _publish_if_passed(TaskReport(INGEST, PASSED), bronze, staged, settings)


def ingest_csv(
    folder: str, namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> TaskReport:
    """Overwrite bronze with the orders from a folder of CSV files.

    Lines that violate the order schema overwrite the rejects table, even if a gate then fails.
    Empty lines and headers are skipped and counted. The files are read and parsed once.
    """
    bronze = namespace.table(BRONZE)
    rejects = namespace.table(REJECTS)
    lines = read_lines(namespace.spark, folder)
    skip_metrics = Observation()
    parsed_df = parse_csv_lines(
        lines.observe(skip_metrics, F.count_if(~is_record()).alias("lines"))
    )
    is_accepted = F.isnull("reason")
    flagged_df = parsed_df.select(
        *ORDER_FIELDS,
        run_timestamp(settings.run_at).alias("ingestion_timestamp"),
        F.when(~is_accepted, F.struct(*lines.columns, "reason", "field_name")).alias(
            "reject"
        ),
        is_accepted.alias("accepted"),
    )
    columns = [*ORDER_FIELDS, "ingestion_timestamp"]
    staged, rejected_df = bronze.stage_where(
        flagged_df, "accepted", columns, _bronze_gates(settings)
    )
    rejected_count = rejects.replace(rejected_df.select("reject.*"))
    report = TaskReport(
        INGEST, PASSED, {REJECTS.name: rejected_count}, {}, skip_metrics.get["lines"]
    )
    return _publish_if_passed(report, bronze, staged, settings)


def transform_silver(
    namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> TaskReport:
    """Overwrite silver with enriched bronze rows, subject to the negative-amount gate."""
    bronze = namespace.table(BRONZE)
    silver = namespace.table(SILVER)
    source_versions = _source_versions(bronze)
    silver_df = to_silver(bronze.read(), settings.run_at, settings.categories)
    staged = silver.stage(silver_df, [NEGATIVE_AMOUNT])
    return _publish_if_passed(
        TaskReport(TRANSFORM, PASSED), silver, staged, settings, source_versions
    )


def gold_aggregations(
    namespace: Namespace,
    settings: BatchSettings = DEFAULTS,
    reports: Sequence[Report] = GOLD_REPORTS,
) -> TaskReport:
    """Overwrite the gold tables with aggregates from silver, preserving their schemas.

    The reports are computed concurrently, and none is published until all are staged.
    """
    silver = namespace.table(SILVER)
    source_versions = _source_versions(silver)
    orders = silver.read()
    sum_fn = exact_sum if settings.exact_money else F.sum

    def stage_report(report: Report) -> tuple[Table, StagedWrite]:
        table = gold_table(namespace, report)
        report_df = report.summarize(orders, sum_fn).sortWithinPartitions(
            *report.order()
        )
        return table, table.stage(report_df, keep_schema=True)

    staged_writes = run_concurrently(
        namespace.spark, (partial(stage_report, report) for report in reports)
    )
    row_counts = {
        table.spec.name: table.publish(staged, source_versions)
        for table, staged in staged_writes
    }
    return TaskReport(AGGREGATE, PASSED, row_counts)


def run_batch_job(
    orders: DataFrame, namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> list[TaskReport]:
    """Run all three tasks on typed orders. Raises `GateError` if an enforced gate fails."""
    ingest = partial(ingest_bronze, orders, namespace, settings)
    return _run_tasks({INGEST: ingest} | _downstream_tasks(namespace, settings))


def run_csv_job(
    folder: str, namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> list[TaskReport]:
    """Run all three tasks on a folder of CSV files. Raises `GateError` like `run_batch_job`."""
    ingest = partial(ingest_csv, folder, namespace, settings)
    return _run_tasks({INGEST: ingest} | _downstream_tasks(namespace, settings))


def resume_batch_job(
    namespace: Namespace, settings: BatchSettings = DEFAULTS
) -> list[TaskReport]:
    """Resume an interrupted run from the first stale layer, using only stored tables."""
    bronze = namespace.table(BRONZE)
    silver = namespace.table(SILVER)
    tasks = _downstream_tasks(namespace, settings)
    if silver.bookmark() == _source_versions(bronze):
        del tasks[TRANSFORM]
        gold_tables = (gold_table(namespace, report) for report in GOLD_REPORTS)
        if all(table.bookmark() == _source_versions(silver) for table in gold_tables):
            del tasks[AGGREGATE]
    return _run_tasks(tasks)


def _source_versions(source: Table) -> dict:
    return {source.spec.name: source.require().number}


def _bronze_gates(settings: BatchSettings) -> list[Gate]:
    required_fields = ORDER_FIELDS if settings.require_fields else ("order_id",)
    return [NOT_EMPTY, *map(Gate.no_nulls, required_fields)]


def _publish_if_passed(
    report: TaskReport,
    table: Table,
    staged: StagedWrite,
    settings: BatchSettings,
    bookmark: dict | None = None,
) -> TaskReport:
    report = replace(report, violations=staged.inspection.violations)
    if staged.inspection.failures:
        report = replace(report, status=FAILED)
        log.warning("%s failed its gates: %s", report.task, staged.inspection.failures)
        if settings.enforce_gates:
            raise GateError(report, table.read_staged(staged))
    published_counts = {table.spec.name: table.publish(staged, bookmark)}
    return replace(report, row_counts={**published_counts, **report.row_counts})


def _downstream_tasks(
    namespace: Namespace, settings: BatchSettings
) -> dict[str, Callable]:
    return {
        TRANSFORM: partial(transform_silver, namespace, settings),
        AGGREGATE: partial(gold_aggregations, namespace, settings),
    }


def _run_tasks(tasks: Mapping[str, Callable[[], TaskReport]]) -> list[TaskReport]:
    reports = []
    try:
        for task in tasks.values():
            reports.append(task())
    except GateError as error:
        reports += error.reports
        error.reports = reports + [
            TaskReport(name, SKIPPED) for name in [*tasks][len(reports) :]
        ]
        raise
    return reports
