"""SCD Type 2 histories and point-in-time lookups for exchange rates and users."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.money import to_usd
from roamledger.functions.times import time_literal
from roamledger.models.staging import stage_rates, stage_users
from roamledger.operators.joins import join_dimension
from roamledger.operators.versions import (
    build_version_history,
    join_current_version,
    join_version_as_of,
)

# Tracked columns: a change in any of them creates a new version.
RATE_ATTRIBUTES = ("usd_rate",)
USER_ATTRIBUTES = ("platform", "acquisition_channel", "ip_country")


def rate_history(extracts: DataFrame) -> DataFrame:
    """Build the version history of each currency's rate from timestamped source extracts."""
    staged = stage_rates(extracts, keep=["extracted_at"])
    return build_version_history(staged, "currency", RATE_ATTRIBUTES, "extracted_at")


def user_history(extracts: DataFrame) -> DataFrame:
    """Build each user's version history, normalizing first so formatting changes are ignored."""
    staged = stage_users(extracts, keep=["extracted_at"])
    return build_version_history(staged, "user_id", USER_ATTRIBUTES, "extracted_at")


def get_latest_extract(extracts: DataFrame, at: datetime) -> DataFrame:
    """Return the distinct rows of the latest extract taken at or before ``at``."""
    eligible_extracts = extracts.filter(f"extracted_at <= {time_literal(at)}")
    max_extracted_at = eligible_extracts.select(F.max("extracted_at")).scalar()
    return (
        extracts.filter(F.col("extracted_at") == max_extracted_at)
        .drop("extracted_at")
        .distinct()
    )


def convert_to_usd(
    orders: DataFrame, rates: DataFrame, at: str | None = None
) -> DataFrame:
    """Convert the staged ``amount`` from its ``currency`` to USD using a rate history.

    Adds ``usd_rate``, ``rate_valid_from`` and ``amount_usd``. Uses the version valid at the
    timestamp in column ``at``, or the current version if ``at`` is None. An invalid rate does not
    fall back to an older version.
    """
    if at is None:
        orders_with_rates = join_current_version(
            orders, rates, "currency", spread_by="order_id"
        )
    else:
        orders_with_rates = join_version_as_of(
            orders, rates, "currency", at, spread_by="order_id"
        )
    return orders_with_rates.select(
        *orders.columns,
        "usd_rate",
        F.expr("valid_from AS rate_valid_from"),
        to_usd("amount", "usd_rate").alias("amount_usd"),
    )


def join_user_as_of(
    latest_orders: DataFrame, history: DataFrame, users: DataFrame
) -> DataFrame:
    """Join user attributes as of order creation and flag whether the channel has since changed.

    Orders that predate the first snapshot use the earliest version as the best approximation.
    """
    current_channels = users.selectExpr(
        "user_id", "struct(acquisition_channel) AS today"
    )
    versions = history.join(current_channels, "user_id", "left").selectExpr(
        "user_id",
        "valid_from AS version_from",
        "valid_to",
        *USER_ATTRIBUTES,
        "today != struct(acquisition_channel) AS channel_changed",
        "row_number() OVER (PARTITION BY user_id ORDER BY valid_from) = 1 AS is_first",
    )
    as_of_condition = """created_at IS NOT NULL AND (is_first OR version_from <= created_at)
               AND (valid_to IS NULL OR valid_to > created_at)"""
    orders = latest_orders.select("order_id", "user_id", "created_at")
    joined = join_dimension(
        orders, versions, "user_id", spread_by="order_id", where=as_of_condition
    )
    return joined.drop("valid_to", "is_first")
