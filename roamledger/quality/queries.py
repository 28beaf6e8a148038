"""Data tests, profiles and audits that run on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roamledger.models.customers import build_customer_profiles, customer_totals
from roamledger.models.live import LiveModels
from roamledger.models.orders import HISTORY_COLUMNS, number_orders
from roamledger.plans.testing import record_test_failures, record_test_outcomes
from roamledger.plans.warehouse import Warehouse
from roamledger.quality import arrivals, profiles, status_log
from roamledger.quality.freshness import check_freshness
from roamledger.sources.raw import Sources
from roamledger.storage.scratch import Scratch

FRESHNESS_CHECK_TIMES = tuple(datetime(2026, 1, day, 8) for day in (1, 3, 5))

_RAW_TABLES = ("raw_orders", "raw_users", "raw_exchange_rates")


def _build_models_under_test(
    sources: Sources, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return every source and model by name, with at least the columns that the tests need.

    Five models depend on the priced orders, so the few columns they use are materialized once.
    """
    live_models = LiveModels(sources)
    orders_df = scratch.save(
        live_models.priced(live_models.orders).select(*HISTORY_COLUMNS, "order_status")
    )
    numbered_df = number_orders(orders_df)
    totals_df = customer_totals(orders_df)
    return {
        **{name: sources[name] for name in _RAW_TABLES},
        **{
            name: getattr(live_models, name)
            for name in ("stg_orders", "stg_users", "stg_exchange_rates")
        },
        **dict.fromkeys(("orders_latest_status", "orders_enriched"), orders_df),
        **dict.fromkeys(("orders_numbered", "orders_mart"), numbered_df),
        "customer_order_totals": totals_df,
        "customers_mart": build_customer_profiles(live_models.stg_users, totals_df),
    }


def data_tests_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failure count and outcome of every declared data test."""
    with Scratch(spark) as scratch:
        models = _build_models_under_test(Sources(spark, source_dir), scratch)
        return record_test_outcomes(Warehouse.new(spark), models)


def data_tests_offenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every order, user, currency or status that fails a data test, for the source team."""
    with Scratch(spark) as scratch:
        models = _build_models_under_test(Sources(spark, source_dir), scratch)
        return record_test_failures(Warehouse.new(spark), models)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the freshness of orders and users at each of ``FRESHNESS_CHECK_TIMES``."""
    return check_freshness(Sources(spark, source_dir), *FRESHNESS_CHECK_TIMES)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of status changes that a daily run covers for each lookback in days."""
    return arrivals.needed_lookbacks(Sources(spark, source_dir)["order_deliveries"])


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null count, distinct count and top-value frequency of every raw column."""
    sources = Sources(spark, source_dir)
    return profiles.profile_columns({name: sources[name] for name in _RAW_TABLES})


def ip_country_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of users without a signup country by platform, channel and month."""
    return profiles.profile_signup_country_nulls(
        LiveModels.at(spark, source_dir).stg_users
    )


def card_country_null_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of orders without a card country by payment method and month."""
    return profiles.profile_card_country_nulls(
        LiveModels.at(spark, source_dir).orders_latest_status
    )


def package_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every package label, to help find those that parse to null or to a wrong number."""
    return profiles.audit_package_labels(LiveModels.at(spark, source_dir).stg_orders)


def lookup_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the codes in use that the rate and country lookup tables cannot resolve."""
    return profiles.find_unresolved_codes(
        LiveModels.at(spark, source_dir).orders_enriched
    )


def status_log_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders where a field other than the status differs between log records."""
    return status_log.find_field_conflicts(LiveModels.at(spark, source_dir).stg_orders)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return status_log.summarize_transitions(LiveModels.at(spark, source_dir).stg_orders)


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of accounts linked by reassigned orders, to be reviewed together."""
    return status_log.find_linked_account_groups(
        LiveModels.at(spark, source_dir).stg_orders
    )
