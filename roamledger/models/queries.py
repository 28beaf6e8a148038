"""Entry points that build one model from raw tables, writing and validating it where applicable."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.functions.times import time_literal
from roamledger.models import customers, history, orders, staging
from roamledger.models.live import LiveModels
from roamledger.plans.lineage import Project
from roamledger.plans.warehouse import Warehouse
from roamledger.quality.checks import not_null, unique
from roamledger.quality.declared import (
    REPEAT_FLAGS,
    enforce_checks,
    build_key_checks,
    build_known_user_check,
)
from roamledger.sources.raw import Sources

log = logging.getLogger(__name__)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned status log, logging how many numeric values failed to convert."""
    raw_orders = Sources(spark, source_dir)["raw_orders"]
    invalid_counts = staging.count_invalid_numbers(raw_orders)
    level = logging.WARNING if any(invalid_counts.values()) else logging.INFO
    log.log(level, "unconverted numbers: %s", invalid_counts)
    return staging.stage_orders(raw_orders)


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned users, logging how many signup timestamps failed to parse."""
    raw_users = Sources(spark, source_dir)["raw_users"]
    invalid_count = staging.count_invalid_signup_times(raw_users)
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "unreadable signup times: %d",
        invalid_count,
    )
    return staging.stage_users(raw_users)


def stg_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current rates as decimals, validating that there is one row per currency."""
    rates = LiveModels.at(spark, source_dir).stg_exchange_rates
    enforce_checks(
        {"stg_exchange_rates": rates}, build_key_checks("stg_exchange_rates")
    )
    return rates


def orders_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the current state of each order, organized by creation date."""
    table_name = "orders_latest_status"
    stored_df = Warehouse.new(spark).store(
        table_name, LiveModels.at(spark, source_dir).orders_latest_status
    )
    enforce_checks({table_name: stored_df}, build_key_checks(table_name))
    return stored_df


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write orders with signup attributes, country names and USD amounts. Warn on unknown users."""
    table_name = "orders_enriched"
    live = LiveModels.at(spark, source_dir)
    stored_df = Warehouse.new(spark).store(table_name, live.orders_enriched)
    enforce_checks(
        {table_name: stored_df, "stg_users": live.stg_users},
        [*build_key_checks(table_name), build_known_user_check(table_name)],
    )
    return stored_df


def orders_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the numbered orders by creation date and register the ``marts_orders_mart`` view."""
    numbered = LiveModels.at(spark, source_dir).orders_mart
    mart = orders.orders_mart(Warehouse.new(spark).store("orders_numbered", numbered))
    enforce_checks({"orders_mart": mart}, build_key_checks("orders_mart"))
    mart.createOrReplaceTempView("marts_orders_mart")
    return mart


def customer_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write counts, revenue and milestones for each customer with orders, organized by user."""
    table_name = "customer_order_totals"
    live = LiveModels.at(spark, source_dir)
    stored_df = Warehouse.sized_for(live.sources).store(
        table_name, live.customer_order_totals
    )
    enforce_checks({table_name: stored_df}, [unique(table_name, "user_id")])
    return stored_df


def customers_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all registered users with totals, cohort and repeat flags, organized by signup date."""
    table_name = "customers_mart"
    stored_df = Warehouse.new(spark).store(
        table_name, LiveModels.at(spark, source_dir).customers_mart
    )
    enforce_checks(
        {table_name: stored_df},
        [
            *build_key_checks(table_name),
            *(not_null(table_name, flag) for flag in REPEAT_FLAGS),
        ],
    )
    return stored_df


def rates_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the rate history from the daily extracts and write it to the snapshot table."""
    versions = LiveModels.at(spark, source_dir).rate_history
    return Warehouse.new(spark).store("rates_snapshot", versions)


def usd_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order to USD at the rate in effect when it was placed."""
    live = LiveModels.at(spark, source_dir)
    amounts = live.orders_latest_status.select(
        "order_id", "currency", "amount", "created_at"
    )
    return history.convert_to_usd(amounts, live.rate_history, at="created_at")


def usd_at_current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order to USD at the last known rate, even if the source dropped the currency."""
    live = LiveModels.at(spark, source_dir)
    amounts = live.orders_latest_status.select("order_id", "currency", "amount")
    return history.convert_to_usd(amounts, live.rate_history)


def customers_at_order_time_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customers mart with order-time rates, so USD amounts are stable across rebuilds."""
    live = LiveModels.at(spark, source_dir)
    priced_orders = history.convert_to_usd(
        live.orders_latest_status, live.rate_history, at="created_at"
    )
    totals = customers.customer_totals(orders.prefix_order_columns(priced_orders))
    return customers.customers_mart(
        totals, live.stg_users, live.sources["country_names"]
    )


def orders_with_user_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its user's attributes as of order creation."""
    live = LiveModels.at(spark, source_dir)
    return history.join_user_as_of(
        live.orders_latest_status, live.user_history, live.stg_users
    )
