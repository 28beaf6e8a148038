"""End-to-end jobs that each run on a directory of raw tables and write to a new warehouse.

The incremental jobs share one schedule: an initial load, a one-month catch-up and one daily run.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import total
from roamledger.functions.times import TimeWindow, trunc_to_month, time_literal
from roamledger.models.history import get_latest_extract, rate_history
from roamledger.models.live import LiveModels
from roamledger.models.orders import latest_status
from roamledger.operators.joins import join_dimension
from roamledger.operators.reshape import create_literal_df, union_all
from roamledger.plans.build import build_warehouse
from roamledger.plans.lineage import STORED_MODELS, Project, resolve_upstream_tables
from roamledger.plans.loading import has_broadcastable_lookups
from roamledger.plans.refresh import DAILY_RUN_TIME, refresh, run_day
from roamledger.plans.warehouse import Warehouse
from roamledger.sources.raw import Sources
from roamledger.storage.merge import ALWAYS_REPLACE, row_hash_expr
from roamledger.storage.scratch import Scratch, materialize

FIRST_LOAD = TimeWindow.day_before(date(2025, 12, 1))
CATCH_UP = TimeWindow(date(2025, 12, 1), date(2025, 12, 31))
LAST_DAY = TimeWindow.day_before(date(2026, 1, 1))
SCHEDULE = (FIRST_LOAD, CATCH_UP, LAST_DAY)

REPLAYED_WINDOW = TimeWindow(date(2025, 1, 1), date(2025, 2, 1))
RUN_DAYS = (
    date(2025, 12, 29),
    date(2025, 12, 30),
    date(2025, 12, 31),
    date(2026, 1, 1),
)
MORNING_RUN = datetime(2026, 1, 2, 6)
OLD_RATES_AT = datetime(2025, 12, 1) - timedelta(microseconds=1)

# (window, rejection reasons) for each quality-gated run. The last accepts orders without a user.
GATED_RUNS = (
    (
        TimeWindow(date(2025, 12, 1), date(2026, 1, 1)),
        ("bad_status", "negative_amount"),
    ),
)

_LATEST_STATUS_MODEL = "orders_latest_status"
_MART_MODELS = ("orders_mart", "customers_mart")


def _create_project(
    spark: SparkSession, source_dir: str, without: Iterable[str] = ()
) -> Project:
    sources = Sources(spark, source_dir).without(*without)
    return Project(sources, Warehouse.sized_for(sources))


def _run_schedule(project: Project, targets: Iterable[str], **options: bool) -> Project:
    for window in SCHEDULE:
        refresh(project, window, resolve_upstream_tables(*targets), **options)
    return project


def warehouse_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, document and test every layer, and return the row count of each relation."""
    return build_warehouse(_create_project(spark, source_dir))


def latest_status_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest stored status of each order after the scheduled merges."""
    return _run_schedule(_create_project(spark, source_dir), [_LATEST_STATUS_MODEL])[
        _LATEST_STATUS_MODEL
    ]


def orders_mart_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the orders mart on schedule, renumbering only the orders of changed customers."""
    return _run_schedule(_create_project(spark, source_dir), ["orders_mart"])[
        "orders_mart"
    ]


def customer_totals_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the customer totals on schedule, recomputing only changed customers."""
    model_name = "customer_order_totals"
    project = _create_project(spark, source_dir, without=["raw_users", "country_names"])
    return _run_schedule(project, [model_name])[model_name]


def customers_mart_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the customers mart on schedule. New users are added with their first order."""
    project = _create_project(spark, source_dir)
    return _run_schedule(project, ["customers_mart"])["customers_mart"]


def customers_refresh_with_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the customers mart on schedule, including each window's signups."""
    project = _create_project(spark, source_dir)
    return _run_schedule(project, ["customers_mart"], include_signups=True)[
        "customers_mart"
    ]


def customers_selective_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the schedule, then fully refresh only the customers mart from the stored totals."""
    project = _run_schedule(_create_project(spark, source_dir), ["customers_mart"])
    refresh(project, models=["customers_mart"], full_refresh=True)
    return project["customers_mart"]


def daily_cycle_moving_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the enriched orders after four daily runs, each using that day's exchange rates."""
    project = _create_project(spark, source_dir)
    for day in RUN_DAYS:
        run_day(project, day, resolve_upstream_tables("orders_enriched"))
    return project["orders_enriched"]


def backfill_window_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay a past window and return all orders, flagging those reverted to an older status."""
    project = _create_project(spark, source_dir)
    refresh(project, models=[_LATEST_STATUS_MODEL])
    before_df = project[_LATEST_STATUS_MODEL].selectExpr(
        "order_id", "updated_at AS updated_before"
    )
    refresh(project, REPLAYED_WINDOW, [_LATEST_STATUS_MODEL])
    joined_df = project[_LATEST_STATUS_MODEL].join(before_df, "order_id")
    is_reverted = F.expr("(updated_before > updated_at) IS TRUE")
    return joined_df.withColumn("set_back", is_reverted).drop("updated_before")


def merge_new_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a table after an upsert with schema evolution: two columns added and one omitted."""
    project = _create_project(spark, source_dir)
    table = project.warehouse.table(_LATEST_STATUS_MODEL)
    status_log_df = project["raw_orders"]
    order_cols = ("order_id", "user_id", "status", "amount")
    time_cols = ("created_at", "updated_at")

    initial_df = latest_status(
        status_log_df.filter(FIRST_LOAD.known_by_end("updated_at"))
    )
    table.replace(initial_df.select(*order_cols, "card_country", *time_cols))
    updates_df = latest_status(
        status_log_df.filter(
            TimeWindow(CATCH_UP.start, LAST_DAY.end).holds("updated_at")
        )
    )
    added_cols = ("package_data_gigabytes", "package_validity_days")
    table.upsert(
        updates_df.select(*order_cols, *time_cols, *added_cols), when=ALWAYS_REPLACE
    )
    return table.read()
