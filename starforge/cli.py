"""Command-line interface with one subcommand per scheduled or manually run job."""

import inspect
import logging
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import utc_now
from starforge.plans import (
    aggregate_loads,
    dimension_loads,
    exports,
    fact_loads,
    maintenance,
    nightly,
    price_loads,
    repairs,
    views,
)
from starforge.plans.line_records import quarantined_lines
from starforge.plans.warehouse import FACTS, Warehouse
from starforge.quality import reconciliation
from starforge.session import build_session
from starforge.sources.corrections import correct_rows
from starforge.sources.edits import as_of
from starforge.sources.extracts import Sources, check_extracts, open_extracts
from starforge.sources.landing import LandingZone, land_extracts
from starforge.sources.manual import (
    append_text_rows,
    create_text_rows,
    rejected_rows_table,
)
from starforge.sources.schemas import RENTAL, SALES, SCHEMAS
from starforge.sources.text import import_text
from starforge.star.aggregates import (
    DEFAULT_RULES,
    Aggregate,
    SnapshotRules,
    get_aggregate_tables,
)
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar
from starforge.star.dimensions import DIMENSIONS, PRODUCTS
from starforge.streaming import facts, intake, masters, totals
from starforge.streaming.feeds import Feed

DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}

WAREHOUSE_STREAMS = {
    "facts": facts.RevenueFacts,
    "facts-and-edits": facts.LiveWarehouse,
}
TABLE_STREAMS = {
    "category-revenue": totals.CategoryRevenue,
    "daily-snapshot": totals.DailySnapshot,
    "expensive-transactions": totals.ExpensiveTransactions,
    "headers": intake.HeaderIngestion,
    "hourly-intake": intake.HourlyIngestionMetrics,
    "matched-lines": intake.LineMatcher,
    "current-customers": masters.CurrentCustomers,
    "product-history": masters.ProductHistory,
}

QUERIES = {
    name: function
    for package in ("sources", "star", "plans", "quality", "reports", "models")
    for name, function in inspect.getmembers(
        import_module(f"starforge.{package}.queries"), inspect.isfunction
    )
    if "source_dir" in inspect.signature(function).parameters
    and not name.startswith("_")
}

# Argument definitions for all subcommands.
ARGUMENTS = {
    "--source": dict(required=True, help="folder of <table>.parquet extracts"),
    "--landed": dict(action="store_true", help="the source is a landing zone instead"),
    "--landing": dict(required=True, help="folder of the landing zone"),
    "--staging": dict(required=True, help="folder of the staging layer"),
    "--warehouse": dict(required=True, help="folder of the published layer"),
    "--output": dict(
        help="new folder for the result as Parquet; without it, rows are shown"
    ),
    "--run-time": dict(
        type=datetime.fromisoformat, help="in UTC, without a zone (default: now)"
    ),
    "--lookback-days": dict(type=int, default=fact_loads.LOOKBACK_DAYS),
    "--calendar-start": dict(
        type=date.fromisoformat, default=DEFAULT_CALENDAR.first_day
    ),
    "--calendar-days": dict(type=int, default=DEFAULT_CALENDAR.days),
    "--no-facts": dict(
        action="store_true", help="load only the calendar, dimensions and prices"
    ),
    "--rental-units": dict(
        type=int, help="units that a rental counts (default: as first loaded)"
    ),
    "--only": dict(choices=(SALES, RENTAL), help="load one side of the business"),
    "--new-only": dict(
        action="store_true", help="add new members, but no new versions"
    ),
    "--catch-up": dict(
        action="store_true", help="run every night since the last logged one"
    ),
    "--dimensions": dict(
        nargs="+", choices=DIMENSIONS_BY_NAME, default=[PRODUCTS.name]
    ),
    "--aggregates": dict(
        nargs="*", choices=get_aggregate_tables(), default=list(get_aggregate_tables())
    ),
    "--rebuild": dict(
        action="store_true", help="start over, as is needed when the rules change"
    ),
    "--featured-category": dict(default=DEFAULT_RULES.featured_category),
    "--expensive-over": dict(type=Decimal, default=DEFAULT_RULES.expensive_over),
    "--zip-prefix-length": dict(type=int, default=DEFAULT_RULES.zip_prefix_length),
    "--inbox": dict(
        required=True, help="folder in which <table>/*.parquet files arrive"
    ),
    "--checkpoint": dict(required=True, help="folder for the stream's progress"),
    "--interval": dict(
        help="keep running, with a batch this often, such as '5 minutes'"
    ),
    "--read-again": dict(
        action="store_true", help="let a new checkpoint take a used inbox"
    ),
    "--tables": dict(required=True, help="folder for the tables that the stream keeps"),
    "--text": dict(required=True, help="folder of one table's comma-separated files"),
    "--export": dict(required=True, help="folder for the plain Parquet tables"),
    "--where": dict(required=True, help="SQL predicate for the rows to correct"),
    "--set": dict(
        required=True, nargs=2, action="append", metavar=("COLUMN", "SQL_VALUE")
    ),
    "--row": dict(
        required=True, nargs="+", action="append", help="values in column order"
    ),
    "table": dict(choices=SCHEMAS),
    "last_day": dict(type=date.fromisoformat),
    "month": dict(help="yyyyMM"),
    "statement": dict(help="Spark SQL over views named after the published tables"),
    "query": dict(choices=sorted(QUERIES), metavar="query", help="one of %(choices)s"),
    "warehouse_stream": dict(choices=WAREHOUSE_STREAMS),
    "table_stream": dict(choices=TABLE_STREAMS),
}
SOURCE_ARGS = ("--source", "--landed")
WAREHOUSE_ARGS = ("--staging", "--warehouse")
LOAD_ARGS = (*SOURCE_ARGS, *WAREHOUSE_ARGS, "--run-time", "--rental-units")
AGGREGATE_ARGS = (
    "--aggregates",
    "--featured-category",
    "--expensive-over",
    "--zip-prefix-length",
)
FEED_ARGS = ("--inbox", "--checkpoint", "--interval", "--read-again")

Job = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write or display its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, run_time=utc_now(), rental_units=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = (job, arguments)
        return job

    return register


@_register_command("land", "--source", "--landing", "--output")
def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest extracts into the landing zone as typed tables, quarantining incomplete rows."""
    return land_extracts(args.source, LandingZone(spark, args.landing))


@_register_command("import-text", "table", "--text", "--landing")
def _import_text(spark: SparkSession, args: Namespace) -> None:
    """Ingest one table from CSV into the landing zone, quarantining malformed records."""
    import_text(args.text, LandingZone(spark, args.landing), args.table)


@_register_command("correct", "table", "--landing", "--where", "--set", "--output")
def _correct_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update landing table rows that match a predicate and list their previous values."""
    assignments = {column: F.expr(value) for column, value in args.set}
    return correct_rows(
        LandingZone(spark, args.landing), args.table, F.expr(args.where), assignments
    )


@_register_command("enter", "table", "--landing", "--row", "--output")
def _insert_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append manually entered rows to a landing table and list any rejected rows."""
    zone = LandingZone(spark, args.landing)
    batch_id = uuid.uuid4().hex
    df = create_text_rows(spark, SCHEMAS[args.table].names, args.row)
    append_text_rows(df, zone, args.table, batch_id)
    return rejected_rows_table(zone, args.table).read(batches=[batch_id])


@_register_command(
    "load", *LOAD_ARGS, "--calendar-start", "--calendar-days", "--no-facts"
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Build and publish the full star schema from the sources, without applying edits."""
    if not args.landed:
        check_extracts(spark, args.source)
    calendar = Calendar(args.calendar_start, args.calendar_days)
    warehouse = Warehouse(
        spark, args.staging, args.warehouse, calendar, args.rental_units
    )
    non_fact_loads = [dimension_loads.load_dimensions, price_loads.load_prices]
    for load in non_fact_loads if args.no_facts else [fact_loads.load_warehouse]:
        load(_open_sources(spark, args), warehouse, args.run_time)


@_register_command(
    "nightly",
    *LOAD_ARGS,
    "--lookback-days",
    "--dimensions",
    *AGGREGATE_ARGS,
    "--catch-up",
    "--output",
)
def _nightly(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Refresh dimensions and prices, load new facts, and refresh the aggregates."""
    nightly_job = partial(
        nightly.run_night,
        lookback_days=args.lookback_days,
        dimensions=[DIMENSIONS_BY_NAME[name] for name in args.dimensions],
        aggregates=_select_aggregates(args),
    )
    catch_up_job = partial(
        nightly.catch_up, job=nightly_job, lookback_days=args.lookback_days
    )
    job = catch_up_job if args.catch_up else nightly_job
    return job(_open_sources(spark, args), _open_warehouse(spark, args), args.run_time)


@_register_command("refresh-facts", *LOAD_ARGS, "--lookback-days", "--only")
def _refresh_facts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load transactions past the high-water mark."""
    sources = _open_edited_sources(spark, args)
    sources = sources.only(args.only) if args.only else sources
    fact_loads.refresh_facts(
        sources, _open_warehouse(spark, args), args.run_time, args.lookback_days
    )


@_register_command("refresh-dimensions", *LOAD_ARGS, "--dimensions", "--new-only")
def _refresh_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Insert new dimension members and new versions of changed members (SCD Type 2)."""
    sources = _open_edited_sources(spark, args)
    warehouse = _open_warehouse(spark, args)
    job = (
        dimension_loads.append_new_members
        if args.new_only
        else dimension_loads.refresh_history
    )
    for name in args.dimensions:
        job(sources, warehouse, args.run_time, DIMENSIONS_BY_NAME[name])


@_register_command("refresh-prices", *LOAD_ARGS)
def _refresh_prices(spark: SparkSession, args: Namespace) -> None:
    """Add price table rows for new, renamed and repriced products."""
    price_loads.refresh_prices(
        _open_edited_sources(spark, args), _open_warehouse(spark, args), args.run_time
    )


@_register_command("refresh-aggregates", *WAREHOUSE_ARGS, *AGGREGATE_ARGS, "--rebuild")
def _refresh_aggregates(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh the aggregate tables from the published facts."""
    job = (
        aggregate_loads.build_aggregate
        if args.rebuild
        else aggregate_loads.refresh_aggregate
    )
    for aggregate in _select_aggregates(args):
        job(_open_warehouse(spark, args), aggregate)


@_register_command("backfill", *LOAD_ARGS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill all transactions missing from the fact table, regardless of age."""
    repairs.backfill_facts(
        _open_edited_sources(spark, args), _open_warehouse(spark, args), args.run_time
    )


@_register_command("late-lines", *LOAD_ARGS, "--output")
def _late_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and list late-arriving line items for transactions that are already loaded."""
    sources = _open_edited_sources(spark, args)
    return repairs.append_late_lines(
        sources, _open_warehouse(spark, args), args.run_time
    )


@_register_command("extend-calendar", "last_day", *LOAD_ARGS)
def _extend_calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the calendar and load line items dated after its previous end date."""
    sources = _open_edited_sources(spark, args)
    repairs.extend_calendar_to(
        sources, _open_warehouse(spark, args), args.run_time, args.last_day
    )


@_register_command("quarantine", *WAREHOUSE_ARGS, "--output")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """List quarantined line items with their rejection reasons."""
    return quarantined_lines(_open_warehouse(spark, args))


@_register_command("retry", *LOAD_ARGS)
def _retry(spark: SparkSession, args: Namespace) -> None:
    """Insert late-arriving dimension members and reprocess quarantined line items."""
    repairs.retry_quarantine(
        _open_edited_sources(spark, args), _open_warehouse(spark, args), args.run_time
    )


@_register_command("reload-month", "month", *LOAD_ARGS)
def _reload_month(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one business month of facts, using prices as of the run time."""
    sources = _open_edited_sources(spark, args)
    repairs.reload_month(
        sources, _open_warehouse(spark, args), args.run_time, args.month
    )


@_register_command("compact", *WAREHOUSE_ARGS, "--output")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the monthly partitions of published facts that were written by multiple loads."""
    return maintenance.compact_facts(_open_warehouse(spark, args).published(FACTS))


@_register_command("export", *WAREHOUSE_ARGS, "--export", "--output")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the published star schema as plain Parquet and report row counts."""
    exports.export_star(_open_warehouse(spark, args), args.export)
    return exports.export_summary(spark, args.export)


@_register_command("reconcile", *LOAD_ARGS, "--output")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count line items and dimension members in the source, staging and published layers."""
    return reconciliation.layer_counts(
        _open_edited_sources(spark, args), _open_warehouse(spark, args)
    )


@_register_command(
    "stream-load",
    "warehouse_stream",
    *SOURCE_ARGS,
    *WAREHOUSE_ARGS,
    "--rental-units",
    *FEED_ARGS,
)
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream facts into the warehouse from incoming line item files and, optionally, edit files."""
    job = WAREHOUSE_STREAMS[args.warehouse_stream](
        _open_sources(spark, args), _open_warehouse(spark, args)
    )
    job.start(_build_feed(args)).awaitTermination()


@_register_command(
    "stream-table", "table_stream", *SOURCE_ARGS, "--tables", *FEED_ARGS, "--output"
)
def _stream_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates one table as files arrive."""
    job = TABLE_STREAMS[args.table_stream](_open_sources(spark, args), args.tables)
    job.start(_build_feed(args)).awaitTermination()
    return job.table.read()


@_register_command("sql", "statement", *WAREHOUSE_ARGS, "--output")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the published tables."""
    views.create_views(_open_warehouse(spark, args))
    return spark.sql(args.statement)


@_register_command("query", "query", "--source", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, check, model or trial load directly against the extracts."""
    return QUERIES[args.query](spark, args.source)


def _open_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.landed:
        return LandingZone(spark, args.source).sources()
    return open_extracts(spark, args.source)


def _open_edited_sources(spark: SparkSession, args: Namespace) -> Sources:
    return as_of(_open_sources(spark, args), args.run_time)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.staging, args.warehouse)


def _build_feed(args: Namespace) -> Feed:
    return Feed(
        args.inbox, args.checkpoint, interval=args.interval, read_again=args.read_again
    )


def _select_aggregates(args: Namespace) -> list[Aggregate]:
    rules = SnapshotRules(
        args.featured_category, args.expensive_over, args.zip_prefix_length
    )
    return [get_aggregate_tables(rules)[name] for name in args.aggregates]
