"""Scheduled incremental refresh: merge one window of status changes into the stored models.

Each step's work depends only on the window, not on which rows the previous step changed. Runs are
therefore idempotent: an interrupted run can be restarted, and repeating a run changes no rows.

To stay cheap, the job assumes that windows are processed in order, an order's user never changes,
and every order has a user. Otherwise it leaves stale rows, which
:mod:`roamledger.plans.corrections` avoids and :func:`~roamledger.quality.marts.drifted_rows` finds.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame

from roamledger.functions.times import TimeWindow
from roamledger.models.history import get_latest_extract
from roamledger.models.orders import HISTORY_COLUMNS, orders_of
from roamledger.operators.joins import is_broadcastable, prefilter_by_keys, with_keys
from roamledger.plans.lineage import MODELS, STORED_MODELS, Project, sort_in_build_order
from roamledger.plans.loading import build_model
from roamledger.plans.renumbering import renumber_orders
from roamledger.plans.snapshots import keep_rates
from roamledger.quality.checks import unique
from roamledger.quality.declared import PRIMARY_KEYS, enforce_checks
from roamledger.session import wide_row_tuning
from roamledger.storage.merge import ALWAYS_REPLACE, replace_if_changed
from roamledger.storage.scratch import Scratch

log = logging.getLogger(__name__)

DAILY_RUN_TIME = time(8)

# Incoming rows overwrite stored rows, even newer ones, but a status row with the same updated_at
# is not rewritten. The other models compare a full-row hash, so a rerun writes nothing to them.
_MERGE_RULES = {
    "orders_latest_status": replace_if_changed("updated_at"),
    "orders_enriched": ALWAYS_REPLACE,
}


def refresh(
    project: Project,
    window: TimeWindow | None = None,
    models: Iterable[str] = STORED_MODELS,
    *,
    full_refresh: bool = False,
    include_signups: bool = False,
) -> None:
    """Refresh stored models up to the window's end, then check key uniqueness on the leaf models.

    Args:
        window: The ``updated_at`` range to merge. If omitted, the models are fully rebuilt.
        models: The tables to write. Their inputs are read as currently stored.
        full_refresh: Rebuild the models from all data up to the window's end. A model whose table
            does not exist yet is always built this way.
        include_signups: Add customer rows for the window's new users before their first order.
    """
    models = sort_in_build_order(models)
    with Scratch(project.spark) as scratch:
        run = RefreshRun(project, window, scratch, include_signups)
        for name in models:
            if (
                window is None
                or full_refresh
                or not project.warehouse.table(name).exists()
            ):
                run.build(name)
            else:
                run.merge(name)
    upstream = {input_name for name in models for input_name in MODELS[name].inputs}
    enforce_checks(
        project,
        [unique(name, PRIMARY_KEYS[name]) for name in models if name not in upstream],
    )


def run_day(project: Project, day: date, models: Iterable[str] = STORED_MODELS) -> None:
    """Run the daily job: snapshot the exchange rates, then merge the previous day using them.

    Rates come from the latest extract as of the run time, so past runs are reproducible.
    """
    run_time = datetime.combine(day, DAILY_RUN_TIME)
    with Scratch(project.spark) as scratch:
        rates_df = scratch.save(get_latest_extract(project["rate_extracts"], run_time))
        daily_project = project.using(raw_exchange_rates=rates_df)
        keep_rates(daily_project, run_time)
        refresh(daily_project, TimeWindow.day_before(day), models)


class RefreshRun:
    """The steps of one refresh. Downstream steps reuse merged rows to avoid rescanning tables."""

    def __init__(
        self,
        project: Project,
        window: TimeWindow | None,
        scratch: Scratch,
        include_signups: bool = False,
    ) -> None:
        self._project = project
        self._window = window
        self._scratch = scratch
        self._include_signups = include_signups
        self._merged: dict[str, DataFrame] = {}

    def build(self, name: str) -> None:
        project, input_overrides = self._project, {}
        if self._window and name == "orders_latest_status":
            input_overrides["raw_orders"] = self._known_by_end(
                "raw_orders", "updated_at"
            )
        if self._window and name == "customers_mart":
            input_overrides["stg_users"] = self._known_by_end("stg_users", "created_at")
        build_model(project, name, **input_overrides)
        log.info("built %s", name)

    def merge(self, name: str) -> None:
        table = self._project.warehouse.table(name)
        with wide_row_tuning(self._project.spark):
            updates_df = self._merged[name] = self._scratch.save_bulk(
                self._changed_rows(name)
            )
            changes = table.changes(
                updates_df, self._scratch, when=_MERGE_RULES.get(name)
            )
            table.apply(changes)
        log.info("merged %d rows into %s", changes.count, name)

    def _changed_rows(self, name: str) -> DataFrame:
        if name == "customer_order_totals":
            return self._changed_totals()
        if name != "orders_numbered":
            return self._project.derive(name, **self._changed_inputs(name))
        numbered_table, enriched_table = map(
            self._project.warehouse.table, (name, "orders_enriched")
        )
        merged_df = self._in_window("orders_enriched", "order_updated_at")
        read_enriched = enriched_table.read_partitions_of
        # Only renumbering needs the long order IDs; a totals-only run never shuffles or saves them.
        self._histories = self._scratch.save_bulk(self._histories)
        return renumber_orders(
            numbered_table, self._histories, merged_df, read_enriched, self._scratch
        )

    def _changed_inputs(self, name: str) -> dict[str, DataFrame]:
        if name == "orders_latest_status":
            return {"raw_orders": self._in_window("raw_orders", "updated_at")}
        if name == "orders_enriched":
            latest_df = self._in_window("orders_latest_status", "updated_at")
            return {
                "orders_latest_status": latest_df,
                "stg_users": self._buyers(latest_df),
            }
        users_df = with_keys(self._project["raw_users"], self._changed_customers)
        return {
            "customer_order_totals": self._totals(),
            "stg_users": self._staged(users_df),
        }

    def _changed_totals(self) -> DataFrame:
        """Recompute the totals of the changed customers from their full order history.

        If the customer keys are too large to broadcast, orders are prefiltered and aggregated
        first. The prefilter's false positives are dropped afterwards, so no order is shuffled.
        """
        project = self._project
        customers_df = self._changed_customers
        if "orders_numbered" in self._merged or is_broadcastable(customers_df):
            return project.derive(
                "customer_order_totals", orders_enriched=self._histories
            )
        orders_df = prefilter_by_keys(project["orders_enriched"], customers_df)
        return with_keys(
            project.derive("customer_order_totals", orders_enriched=orders_df),
            customers_df,
        )

    def _buyers(self, orders_df: DataFrame) -> DataFrame:
        """Return a superset of the orders' users. One day's users are few enough to broadcast."""
        users_df = self._project["stg_users"]
        if is_broadcastable(users_df):
            return users_df
        buyers_df = prefilter_by_keys(
            self._project["raw_users"], orders_df.select("user_id")
        )
        return self._scratch.save_bulk(self._staged(buyers_df))

    def _staged(self, raw_users_df: DataFrame) -> DataFrame:
        """Stage raw users. Staging preserves ``user_id``, so callers can filter on it first."""
        return self._project.derive("stg_users", raw_users=raw_users_df)

    def _known_by_end(self, name: str, column: str) -> DataFrame:
        return self._project[name].filter(self._window.known_by_end(column))

    def _in_window(self, name: str, column: str) -> DataFrame:
        if name in self._merged:
            return self._merged[name]
        return self._project.in_window(name, column, self._window)

    def _totals(self) -> DataFrame:
        if "customer_order_totals" in self._merged:
            return self._merged["customer_order_totals"]
        return with_keys(
            self._project["customer_order_totals"], self._changed_customers
        )

    @cached_property
    def _changed_customers(self) -> DataFrame:
        user_ids_df = self._in_window("orders_enriched", "order_updated_at").select(
            "user_id"
        )
        if self._include_signups:
            user_ids_df = user_ids_df.union(
                self._in_window("stg_users", "created_at").select("user_id")
            )
        return self._scratch.save(user_ids_df.dropna().distinct())

    @cached_property
    def _histories(self) -> DataFrame:
        enriched_df = self._project["orders_enriched"].select(*HISTORY_COLUMNS)
        return orders_of(enriched_df, self._changed_customers)
