"""Staging: one clean, typed row for each raw row. Nothing is joined, dropped or imputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import AMOUNT_TYPE, RATE_TYPE, to_decimal
from roamledger.functions.text import (
    normalize_code,
    normalize_label,
    normalize_category,
    extract_digits_before,
    extract_number_before,
    strip,
    surrogate_key,
)
from roamledger.functions.times import parse_timestamp

# Order statuses expected from the source system.
STATUSES = ("completed", "refunded", "failed")

# Source sentinel values for an order without a user and for a package without a data limit.
NULL_USER_PLACEHOLDER = "None"
UNLIMITED_LABEL = "Unlimited"

# Maps each column parsed from a package label such as "3GB - 30 Days" to its unit suffix.
PACKAGE_UNITS = {"package_data_gigabytes": "GB", "package_validity_days": " Days"}

# Log rows that share this key are duplicates of the same status change.
STATUS_CHANGE_KEY = ("order_id", "updated_at")


def stage_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the order status log, retaining duplicates. ``keep`` lists passthrough columns."""
    status = normalize_category("status")
    package = strip("esim_package")
    return raw.select(
        *aliased_columns(
            order_status_key=surrogate_key(*STATUS_CHANGE_KEY),
            order_id="order_id",
            user_id=f"nullif(user_id, '{NULL_USER_PLACEHOLDER}')",
            currency=normalize_code("currency"),
            card_country=normalize_code("card_country"),
            destination_country=normalize_code("destination_country"),
            payment_method=normalize_label("payment_method"),
            status=status,
            esim_package=package,
            **{
                name: extract_number_before("esim_package", unit)
                for name, unit in PACKAGE_UNITS.items()
            },
            is_unlimited_package=package == UNLIMITED_LABEL,
            **{f"is_{name}": status == name for name in STATUSES},
            amount=to_decimal("amount", AMOUNT_TYPE),
        ),
        "created_at",
        "updated_at",
        *keep,
    )


def stage_users(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the users and parse ``created_at`` as a UTC timestamp, or null if parsing fails."""
    return raw.withColumn("created_at", strip("created_at")).select(
        "user_id",
        *aliased_columns(
            platform=normalize_category("platform"),
            acquisition_channel=normalize_label("acquisition_channel"),
            ip_country=normalize_code("ip_country"),
            created_at=parse_timestamp("created_at"),
        ),
        *keep,
    )


def stage_rates(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast rates to decimals. Currency codes are not normalized, so they remain case-sensitive."""
    return raw.select(
        "currency", *aliased_columns(usd_rate=to_decimal("usd_rate", RATE_TYPE)), *keep
    )


def distinct_status_changes(raw: DataFrame) -> DataFrame:
    """Stage the status log after removing exact duplicates caused by redelivery."""
    return stage_orders(raw.distinct()).drop("order_status_key")


def count_invalid_numbers(raw_orders: DataFrame) -> dict[str, int]:
    """Count the non-finite or out-of-range values in each numeric order column."""
    invalid_counts = {
        "amount": F.count("amount") - F.count(to_decimal("amount", AMOUNT_TYPE))
    }
    for name, unit in PACKAGE_UNITS.items():
        match_count = F.count(extract_digits_before("esim_package", unit))
        invalid_counts[name] = match_count - F.count(
            extract_number_before("esim_package", unit)
        )
    return raw_orders.agg(*aliased_columns(**invalid_counts)).first().asDict()


def count_invalid_signup_times(raw_users: DataFrame) -> int:
    """Count users whose ``created_at`` is non-null but cannot be parsed as a timestamp."""
    users_with_created_at = raw_users.filter("created_at IS NOT NULL")
    return stage_users(users_with_created_at).filter("created_at IS NULL").count()
