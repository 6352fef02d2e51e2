"""Run the order jobs and reports on Spark."""

import datetime as dt
import json
import logging
import sys
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.categories import BUILT_IN_CATEGORIES
from orderloom.operators.enrich import Categorization
from orderloom.plans import batch_job
from orderloom.plans.backfill import backfill_daily_revenue
from orderloom.plans.batch_job import BatchSettings, GateError
from orderloom.plans.control_totals import control_totals
from orderloom.plans.sampling import load_customer_sample
from orderloom.registry import named_queries
from orderloom.session import build_session
from orderloom.sources.csv_orders import rejected_lines
from orderloom.sources.landing import JsonLanding, ParquetLanding, bronze_schema
from orderloom.sources.saved_schemas import infer_and_save_schema, load_schema
from orderloom.sources.text_files import read_numbered_lines
from orderloom.streaming import (
    bursts,
    live_totals,
    order_versions,
    rule_outcomes,
    sessions,
)
from orderloom.streaming.erasure import (
    UnfinishedRefreshError,
    erase_dormant_customers,
    refresh_retained_orders,
)
from orderloom.streaming.evolving_job import run_evolving_job
from orderloom.streaming.incremental_job import GOLD, run_incremental_job
from orderloom.streaming.recovery import recover_orders
from orderloom.streaming.refresh import MissingProgressError
from orderloom.tables import (
    MissingTableError,
    Namespace,
    PartitionedTable,
    SchemaChangeError,
)
from orderloom.tables.namespace import SESSION_CATALOG

LIVE_TABLES = {
    "distinct-orders": order_versions.refresh_distinct_orders,
    "current-orders": order_versions.refresh_current_orders,
    "customer-ltv": live_totals.refresh_customer_ltv,
    "hourly-revenue": live_totals.refresh_hourly_revenue,
    "bursts": bursts.refresh_order_bursts,
    "sessions": sessions.refresh_sessions,
    "rule-metrics": rule_outcomes.refresh_rule_metrics,
    "quarantine": rule_outcomes.refresh_quarantine,
    "retained-orders": refresh_retained_orders,
}

_HANDLED_ERRORS = (
    GateError,
    MissingProgressError,
    MissingTableError,
    SchemaChangeError,
    UnfinishedRefreshError,
)


def _get_spark(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _build_namespace(args: Arguments) -> Namespace:
    return Namespace(_get_spark(args), args.catalog, args.schema, args.root)


def _read_orders(args: Arguments) -> DataFrame:
    reader = _get_spark(args).read
    return (
        reader.table(args.source)
        if args.format == "table"
        else reader.parquet(args.source)
    )


def _load_categories(args: Arguments) -> Categorization:
    rules = args.category_rules
    return _get_spark(args).read.parquet(rules) if rules else BUILT_IN_CATEGORIES


def _build_batch_settings(args: Arguments) -> BatchSettings:
    return BatchSettings(
        run_at=args.run_at,
        require_fields=not args.allow_nulls,
        enforce_gates=not args.report_only,
        exact_money=args.exact_money,
        categories=_load_categories(args),
    )


def _print_reports(reports: Iterable) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _batch(args: Arguments) -> None:
    """Run the batch job: bronze, silver and the three gold reports."""
    if args.format == "csv":
        _print_reports(
            batch_job.run_csv_job(
                args.source, _build_namespace(args), _build_batch_settings(args)
            )
        )
    else:
        _print_reports(
            batch_job.run_batch_job(
                _read_orders(args), _build_namespace(args), _build_batch_settings(args)
            )
        )


def _ingest(args: Arguments) -> None:
    """Run the first batch task alone: replace bronze."""
    if args.format == "csv":
        _print_reports(
            [
                batch_job.ingest_csv(
                    args.source, _build_namespace(args), _build_batch_settings(args)
                )
            ]
        )
    else:
        _print_reports(
            [
                batch_job.ingest_bronze(
                    _read_orders(args),
                    _build_namespace(args),
                    _build_batch_settings(args),
                )
            ]
        )


def _transform(args: Arguments) -> None:
    """Run the second batch task alone: replace silver from stored bronze."""
    _print_reports(
        [
            batch_job.transform_silver(
                _build_namespace(args), _build_batch_settings(args)
            )
        ]
    )


def _aggregate(args: Arguments) -> None:
    """Run the third batch task alone: replace gold from stored silver."""
    _print_reports(
        [
            batch_job.gold_aggregations(
                _build_namespace(args), _build_batch_settings(args)
            )
        ]
    )


def _resume(args: Arguments) -> None:
    """Finish a stopped batch run from the stored tables."""
    _print_reports(
        batch_job.resume_batch_job(_build_namespace(args), _build_batch_settings(args))
    )


def _sample(args: Arguments) -> None:
    """Load a repeatable share of the customers, with all their orders, as bronze."""
    orders = _read_orders(args)
    namespace = _build_namespace(args)
    settings = _build_batch_settings(args)
    _print_reports(
        [load_customer_sample(orders, namespace, args.fraction, args.seed, settings)]
    )


def _totals(args: Arguments) -> None:
    """Show the orders and revenue that each batch table accounts for."""
    _write_or_show(control_totals(_build_namespace(args)), args)


def _refresh(args: Arguments) -> None:
    """Take newly landed files through bronze, cleaned silver and daily revenue."""
    if args.parquet:
        landing = ParquetLanding(args.landing, max_files=args.max_files)
    else:
        schema = args.schema_file and bronze_schema(
            load_schema(_get_spark(args), args.schema_file)
        )
        landing = JsonLanding(args.landing, schema, args.max_files, args.text_numbers)
    options = {"categories": _load_categories(args), "full_refresh": args.full_refresh}
    _print_reports([run_incremental_job(landing, _build_namespace(args), **options)])


def _evolve(args: Arguments) -> None:
    """Ingest newly landed JSON files, widening bronze and silver to fit them."""
    landing = JsonLanding(args.landing, max_files=args.max_files)
    run_evolving_job(landing, _build_namespace(args), categories=_load_categories(args))


def _seed(args: Arguments) -> None:
    """Merge an extract into the table of current orders."""
    order_versions.seed_current_orders(_read_orders(args), _build_namespace(args))


def _follow(args: Arguments) -> None:
    """Bring a live table up to date with a landing folder of Parquet deliveries."""
    deliveries = ParquetLanding(args.landing, max_files=args.max_files).stream(
        _get_spark(args)
    )
    LIVE_TABLES[args.table](deliveries, _build_namespace(args))


def _backfill(args: Arguments) -> None:
    """Restate a range of days of the stream-fed daily revenue from other orders."""
    namespace = _build_namespace(args)
    backfill_daily_revenue(
        namespace, _read_orders(args), args.source, args.first, args.last
    )
    print(json.dumps({GOLD.name: namespace.read(GOLD.name).count()}))


def _recover(args: Arguments) -> None:
    """Repair quarantined orders from an extract and release them to silver."""
    _print_reports([recover_orders(_read_orders(args), _build_namespace(args))])


def _erase(args: Arguments) -> None:
    """Erase from the retained orders the ids of customers with no delivery since a date."""
    _print_reports(
        [erase_dormant_customers(_build_namespace(args), args.retention_date)]
    )


def _compact(args: Arguments) -> None:
    """Rewrite the small files that refreshes have left in the growing tables."""
    tables = _build_namespace(args).stored_tables()
    _print_reports(
        table.compact() for table in tables if isinstance(table, PartitionedTable)
    )


def _tables(args: Arguments) -> None:
    """List the stored tables with their comments, layers and row counts."""
    namespace = _build_namespace(args)
    names = [table.spec.name for table in namespace.stored_tables()]
    if names:
        _write_or_show(namespace.describe(names), args)


def _unused(args: Arguments) -> None:
    """List the folders of old versions and failed writes, which no table needs any more."""
    for table in _build_namespace(args).stored_tables():
        for folder in table.unused_folders():
            print(folder)


def _infer_schema(args: Arguments) -> None:
    """Infer a schema from every line of a JSON folder and save it for `refresh`."""
    print(
        infer_and_save_schema(
            _get_spark(args), args.folder, args.schema_file
        ).treeString()
    )


def _csv_rejects(args: Arguments) -> None:
    """List the lines of a CSV folder that break the order schema."""
    _write_or_show(
        rejected_lines(read_numbered_lines(_get_spark(args), args.folder)), args
    )


def _queries(args: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:35}{query.__doc__}")


def _query(args: Arguments) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(named_queries()[args.name](_get_spark(args), args.data_dir), args)


def _instant(text: str) -> dt.datetime:
    instant = dt.datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.UTC)


def _namespace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", default=SESSION_CATALOG, help="default: %(default)s"
    )
    parser.add_argument(
        "--schema", required=True, help="the environment; created if missing"
    )
    parser.add_argument(
        "--root", help="where tables are stored; default: the schema's location"
    )


def _source_options(parser: ArgumentParser, *more_formats: str) -> None:
    parser.add_argument("source", help="the path or table name of the orders")
    parser.add_argument(
        "--format", choices=["parquet", "table", *more_formats], default="parquet"
    )


def _category_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--category-rules", help="Parquet rules to replace the built-in mapping"
    )


def _batch_options(parser: ArgumentParser) -> None:
    _category_options(parser)
    parser.add_argument(
        "--run-at", type=_instant, help="ISO instant to stamp rows with"
    )
    parser.add_argument(
        "--allow-nulls", action="store_true", help="require only order_id"
    )
    parser.add_argument(
        "--report-only", action="store_true", help="go on after a failed gate"
    )
    parser.add_argument(
        "--exact-money", action="store_true", help="add amounts as decimals"
    )


def _landing_options(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which files arrive")
    parser.add_argument("--max-files", type=int, help="commit after this many files")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def build_parser() -> ArgumentParser:
    """One subcommand per job, named and described by the function that runs it."""
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument(
            "--master", help="default: the one that spark-submit names"
        )
        for add_options in option_groups:
            add_options(options)
        return options

    for run in (_batch, _ingest):
        _source_options(command(run, _namespace_options, _batch_options), "csv")
    for run in (_transform, _aggregate, _resume):
        command(run, _namespace_options, _batch_options)
    sample = command(_sample, _source_options, _namespace_options, _batch_options)
    sample.add_argument(
        "--fraction", type=float, default=0.1, help="default: %(default)s"
    )
    sample.add_argument("--seed", type=int, default=1, help="default: %(default)s")
    command(_totals, _namespace_options, _output_options)

    refresh = command(_refresh, _landing_options, _namespace_options, _category_options)
    decoding = refresh.add_mutually_exclusive_group()
    decoding.add_argument(
        "--parquet", action="store_true", help="the files are Parquet, not JSON"
    )
    decoding.add_argument(
        "--schema-file", help="a saved schema, for a first or full refresh"
    )
    decoding.add_argument(
        "--text-numbers", action="store_true", help="infer order fields too"
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all files"
    )
    command(_evolve, _landing_options, _namespace_options, _category_options)
    command(_seed, _source_options, _namespace_options)
    follow = command(_follow, _landing_options, _namespace_options)
    follow.add_argument("--table", choices=LIVE_TABLES, required=True)

    backfill = command(_backfill, _source_options, _namespace_options)
    for end in ("--first", "--last"):
        backfill.add_argument(
            end, type=dt.date.fromisoformat, required=True, help="inclusive"
        )
    command(_recover, _source_options, _namespace_options)
    erase = command(_erase, _namespace_options)
    erase.add_argument("--retention-date", type=dt.date.fromisoformat, required=True)
    command(_compact, _namespace_options)
    command(_tables, _namespace_options, _output_options)
    command(_unused, _namespace_options)

    infer_schema = command(_infer_schema)
    infer_schema.add_argument("folder")
    infer_schema.add_argument("schema_file", help="a new file")
    command(_csv_rejects, _output_options).add_argument("folder")
    command(_queries)
    query = command(_query, _output_options)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see `queries`"
    )
    query.add_argument("data_dir", help="the folder of the raw tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data or the stored tables made it stop."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.run(args)
    except _HANDLED_ERRORS as error:
        if isinstance(error, GateError):
            _print_reports(error.reports)
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0
