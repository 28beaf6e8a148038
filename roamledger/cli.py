"""Command-line interface. Every command operates on a source directory and a warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.metrics.definitions import MARTS
from roamledger.metrics.requests import MetricRequest, execute_request_from_warehouse
from roamledger.plans import (
    build,
    corrections,
    gates,
    intake,
    refresh,
    snapshots,
    testing,
)
from roamledger.plans.lineage import (
    MODELS,
    STORED_MODELS,
    Project,
    resolve_upstream_tables,
)
from roamledger.plans.published import MartReader, publish_marts
from roamledger.plans.warehouse import Warehouse
from roamledger.quality.checks import ERROR, DataTestError
from roamledger.quality.declared import TESTED_MODELS
from roamledger.quality.freshness import check_freshness
from roamledger.reports.stored import REPORTS, export_audience, run_report
from roamledger.session import get_session
from roamledger.sources.country_file import read_lines
from roamledger.sources.raw import Sources
from roamledger.streaming.landing import STREAMED_TABLES, create_stream_job

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[Project, Options], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a blocking test failed, 2 for an invalid request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roamledger").setLevel(logging.INFO)
    sources = Sources(spark or get_session(), options.sources)
    warehouse = Warehouse.sized_for(sources, options.warehouse, options.grain)
    try:
        options.command(
            Project(sources, warehouse, options.pricing, options.screened), options
        )
    except DataTestError as error:
        log.error("%s", error)
        return 1
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2
    return 0


def _run_build(project: Project, options: Options) -> None:
    """Build every layer from the sources."""
    if options.gated:
        _raise_on_test_errors(gates.build_with_gates(project))
    else:
        _write_or_show(build.build_warehouse(project), options)


def _raise_on_test_errors(result: gates.GatedBuild) -> None:
    for outcome in result.outcomes:
        log.info("%s: %s, %s failed tests, %s rows", *outcome)
    if result.has_errors:
        raise DataTestError("the run stopped at a failed test")


def _run_refresh(project: Project, options: Options) -> None:
    """Merge a window of status changes; without a window, rebuild the selected models."""
    refresh.refresh(
        project,
        TimeWindow(*options.window) if options.window else None,
        (
            resolve_upstream_tables(*options.select)
            if options.with_upstream
            else options.select
        ),
        full_refresh=options.full_refresh,
        include_signups=options.include_signups,
    )
    publish_marts(project.warehouse)


def _run_gated_refresh(project: Project, options: Options) -> None:
    """Merge a window, testing each model before its dependents; --screened validates rows first."""
    _raise_on_test_errors(
        gates.refresh_with_gates(project, TimeWindow(*options.window), options.reject)
    )


def _run_daily(project: Project, options: Options) -> None:
    """Snapshot the given day's exchange rates, then merge the previous day using those rates."""
    refresh.run_day(project, options.day)


def _run_backfill(project: Project, options: Options) -> None:
    """Merge a window without overwriting newer statuses or leaving stale rows."""
    log.info(
        "%d orders changed", corrections.backfill(project, TimeWindow(*options.window))
    )


def _run_reprice(project: Project, options: Options) -> None:
    """Reprice the stored orders and customers at the current exchange rates."""
    log.info("%d orders repriced", corrections.reprice(project))


def _run_propagate_dimensions(project: Project, options: Options) -> None:
    """Propagate user inserts, updates and deletes and the country list to the stored marts."""
    log.info("%d rows changed", corrections.carry_dimensions(project))


def _run_snapshot(project: Project, options: Options) -> None:
    """Snapshot the current exchange rates or users into their history table."""
    job = (
        snapshots.keep_rates if options.source == "rates" else snapshots.snapshot_users
    )
    job(project, options.at)


def _run_load_countries(project: Project, options: Options) -> None:
    """Replace the country list with the contents of a CSV file."""
    intake.load_countries(project.warehouse, read_lines(project.spark, options.file))
    _write_or_show(project.warehouse.read("rejected_country_lines"), options)


def _run_quarantine(project: Project, options: Options) -> None:
    """Quarantine status changes that would fail a blocking test."""
    _, rejected_df = intake.screen_orders(
        project.warehouse, project.sources["raw_orders"]
    )
    _write_or_show(rejected_df, options)


def _run_tests(project: Project, options: Options) -> None:
    """Run data tests for the selected models (all models by default)."""
    if options.offenders:
        testing.record_test_failures(project.warehouse, project, *options.select)
    _raise_on_check_errors(
        testing.record_test_outcomes(project.warehouse, project, *options.select),
        options,
    )


def _run_freshness(project: Project, options: Options) -> None:
    """Check the freshness of the order and user sources."""
    _raise_on_check_errors(check_freshness(project.sources, options.at), options)


def _run_metrics(project: Project, options: Options) -> None:
    """Compute governed metrics from a stored mart."""
    request = MetricRequest(
        options.mart, options.metrics, options.by, options.filter, options.at
    )
    _write_or_show(execute_request_from_warehouse(request, project), options)


def _run_sql(project: Project, options: Options) -> None:
    """Query the published marts, named marts_orders_mart and marts_customers_mart."""
    _write_or_show(
        MartReader(project.spark, project.warehouse.root).sql(options.statement),
        options,
    )


def _run_report(project: Project, options: Options) -> None:
    """Compute a report from the stored models."""
    _write_or_show(run_report(project, options.name), options)


def _run_audience(project: Project, options: Options) -> None:
    """Export the customers who are due for a reminder on the given day."""
    _write_or_show(export_audience(project, options.day), options)


def _run_stream(project: Project, options: Options) -> None:
    """Incrementally update a table by streaming files from a landing directory."""
    job = create_stream_job(project, options.table, options.landing)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.drain()


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _raise_on_check_errors(outcomes_df: DataFrame, options: Options) -> None:
    _write_or_show(outcomes_df, options)
    if error_count := outcomes_df.filter(f"outcome = '{ERROR}'").count():
        raise DataTestError(f"{error_count} checks ended in an error")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roamledger", description=__doc__)
    parser.add_argument(
        "--sources", required=True, help="folder of the raw Parquet tables"
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--grain", choices=("day", "month"), default="day", help="of new folders"
    )
    parser.add_argument(
        "--pricing", choices=("current", "order-time"), default="current"
    )
    parser.add_argument(
        "--screened", action="store_true", help="build from the accepted log rows"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder, don't show it"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    window_kwargs = {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
    }
    timestamp_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(timezone.utc),
    }

    sub = add_command("build", _run_build)
    sub.add_argument(
        "--gated", action="store_true", help="skip what depends on a failed test"
    )

    sub = add_command("refresh", _run_refresh)
    sub.add_argument("--window", **window_kwargs)
    sub.add_argument(
        "--select", nargs="+", choices=MODELS, default=STORED_MODELS, metavar="MODEL"
    )
    sub.add_argument(
        "--with-upstream", action="store_true", help="also what the models rest on"
    )
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild up to the window's end"
    )
    sub.add_argument(
        "--include-signups", action="store_true", help="add users without orders"
    )

    sub = add_command("gated-refresh", _run_gated_refresh)
    reasons = tuple(intake.REJECTION_REASONS)
    sub.add_argument("--window", required=True, **window_kwargs)
    sub.add_argument("--reject", nargs="*", choices=reasons, default=reasons)

    add_command("run-day", _run_daily).add_argument("day", type=date.fromisoformat)
    add_command("backfill", _run_backfill).add_argument(
        "--window", required=True, **window_kwargs
    )
    add_command("reprice", _run_reprice)
    add_command("carry-dimensions", _run_propagate_dimensions)

    sub = add_command("snapshot", _run_snapshot)
    sub.add_argument("source", choices=("rates", "users"))
    sub.add_argument("--at", **timestamp_kwargs)

    add_command("load-countries", _run_load_countries).add_argument("file")
    add_command("quarantine", _run_quarantine)

    sub = add_command("test", _run_tests)
    sub.add_argument(
        "--select", nargs="+", choices=TESTED_MODELS, default=(), metavar="MODEL"
    )
    sub.add_argument(
        "--offenders", action="store_true", help="also store what fails each test"
    )

    add_command("freshness", _run_freshness).add_argument("--at", **timestamp_kwargs)

    sub = add_command("metrics", _run_metrics)
    sub.add_argument("mart", choices=MARTS)
    sub.add_argument("metrics", nargs="*", help="default: all of the mart's")
    sub.add_argument("--by", nargs="+", default=(), metavar="DIMENSION")
    sub.add_argument(
        "--filter", nargs="+", action="append", default=[], help="platform = ios"
    )
    sub.add_argument("--at", **timestamp_kwargs)

    add_command("sql", _run_sql).add_argument("statement")
    add_command("report", _run_report).add_argument("name", choices=REPORTS)
    add_command("audience", _run_audience).add_argument("day", type=date.fromisoformat)

    sub = add_command("stream", _run_stream)
    sub.add_argument("table", choices=STREAMED_TABLES)
    sub.add_argument(
        "--landing", required=True, help="holds raw_orders/ and raw_users/"
    )
    sub.add_argument(
        "--every", help="such as '1 hour'; default: stop when nothing is left"
    )
    return parser
