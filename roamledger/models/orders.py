"""Build the orders mart from the status log: latest status, enrichment and sequence numbering."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import to_usd
from roamledger.functions.times import days_between
from roamledger.models.staging import stage_orders
from roamledger.operators.joins import (
    ROW_LOCATION_COLUMNS,
    add_columns_with_narrow_shuffle,
    is_broadcastable,
    join_dimension,
)
from roamledger.operators.ranking import latest_by_key
from roamledger.operators.sequence import (
    count_preceding,
    previous_value,
    min_value,
    with_window_columns,
)
from roamledger.operators.versions import join_version_as_of
from roamledger.storage.scratch import Scratch

# A purchase is an order that is known not to have failed: a refund counts, a null status doesn't.
IS_PURCHASE = "NOT order_is_failed"

# Sort key for a customer's order history. Null timestamps sort first.
HISTORY_ORDER = ("order_created_at", "order_id")

COUNTRY_COLUMNS = (
    "order_card_country",
    "order_destination_country",
    "user_signup_ip_country",
)

_PAYMENT_COLUMNS = (
    "order_currency",
    "order_card_country",
    "order_card_country_name",
    "order_destination_country",
    "order_destination_country_name",
    "order_payment_method",
)
_PACKAGE_COLUMNS = (
    "order_esim_package",
    "order_package_data_gigabytes",
    "order_package_validity_days",
    "order_is_unlimited_package",
)
_STATUS_FLAG_COLUMNS = ("order_is_completed", "order_is_refunded", "order_is_failed")
_TIMESTAMP_COLUMNS = ("order_created_at", "order_updated_at")
_ATTEMPT_COLUMNS = ("customer_attempt_number", "is_first_attempt")
_PURCHASE_COLUMNS = (
    "customer_purchase_number",
    "is_first_purchase",
    "previous_purchase_at",
    "days_since_previous_purchase",
    "customer_first_purchase_at",
    "days_since_first_purchase",
)
_PRIOR_COUNT_COLUMNS = (
    "customer_prior_completions",
    "customer_prior_refunds",
    "customer_prior_failures",
)
_USER_COLUMNS = (
    "user_id",
    "user_signup_platform",
    "user_signup_acquisition_channel",
    "user_signup_ip_country",
    "user_signup_ip_country_name",
    "user_signup_at",
)
_AMOUNT_COLUMNS = ("order_amount_local", "order_amount_usd")
_PRICING_COLUMNS = ("usd_rate", *_AMOUNT_COLUMNS)
_DETAIL_COLUMNS = (*_PACKAGE_COLUMNS, *_STATUS_FLAG_COLUMNS, *_TIMESTAMP_COLUMNS)

# Input columns for order numbering and customer totals, and the columns that numbering adds.
HISTORY_COLUMNS = (
    "order_id",
    "user_id",
    *_TIMESTAMP_COLUMNS,
    *_STATUS_FLAG_COLUMNS,
    "order_amount_usd",
)
SEQUENCE_COLUMNS = (*_ATTEMPT_COLUMNS, *_PURCHASE_COLUMNS, *_PRIOR_COUNT_COLUMNS)

# Columns joined from the user and country tables.
LOOKUP_COLUMNS = (
    *_USER_COLUMNS[1:],
    "order_card_country_name",
    "order_destination_country_name",
)

# Published columns, in schema order.
ENRICHED_COLUMNS = (
    "order_id",
    *_PAYMENT_COLUMNS,
    "order_status",
    *_DETAIL_COLUMNS,
    *_USER_COLUMNS,
    *_PRICING_COLUMNS,
)
_MART_FACT_COLUMNS = ("order_id", "order_status", *_PAYMENT_COLUMNS, *_DETAIL_COLUMNS)
MART_COLUMNS = (
    *_MART_FACT_COLUMNS,
    *SEQUENCE_COLUMNS,
    *_USER_COLUMNS,
    *_AMOUNT_COLUMNS,
)


def latest_status(
    raw_orders: DataFrame,
    scratch: Scratch | None = None,
    arrange: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest status log row for each order, with all its columns staged.

    Staging changes neither ``order_id`` nor ``updated_at``, so it runs after deduplication to
    avoid processing superseded rows.

    Args:
        scratch: Lets orders with only one log row skip the shuffle; see :func:`latest_by_key`.
        arrange: Clusters rows by the given creation timestamp column before staging widens them.
    """
    latest = latest_by_key(raw_orders, ["order_id"], ["updated_at"], scratch)
    if arrange:
        latest = arrange(latest, "created_at")
    return stage_orders(latest).drop("order_status_key")


def prefix_order_columns(latest: DataFrame) -> DataFrame:
    """Prefix order columns with ``order_`` to distinguish them from user columns joined later."""
    name_overrides = {
        name: name for name in ("order_id", "user_id", *ROW_LOCATION_COLUMNS)
    }
    name_overrides["amount"] = "order_amount_local"
    return latest.toDF(
        *(name_overrides.get(name, f"order_{name}") for name in latest.columns)
    )


def with_usd_amount(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the USD amount at the current rate, or as of order creation if ``rates`` is a history."""
    rates = rates.withColumnRenamed("currency", "order_currency")
    if "valid_from" in rates.columns:
        orders_with_rates = join_version_as_of(
            orders, rates, "order_currency", "order_created_at", "order_id"
        )
        orders_with_rates = orders_with_rates.drop("valid_from", "valid_to")
    else:
        orders_with_rates = join_dimension(
            orders, rates, "order_currency", spread_by="order_id"
        )
    return orders_with_rates.withColumn(
        "order_amount_usd", to_usd("order_amount_local", "usd_rate")
    )


def with_signup(
    orders: DataFrame, users: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Add the user's signup attributes, which are null if no staged user matches."""
    signups = users.selectExpr(
        "user_id",
        "created_at AS user_signup_at",
        *(
            f"{c} AS user_signup_{c}"
            for c in ("platform", "acquisition_channel", "ip_country")
        ),
    )
    # Spread by the same columns as number_orders, so both share one skew detection pass.
    return join_dimension(
        orders, signups, "user_id", spread_by=", ".join(HISTORY_ORDER), outline=outline
    )


def with_country_names(
    df: DataFrame,
    countries: DataFrame,
    code_cols: Sequence[str] = COUNTRY_COLUMNS,
    spread_by: str = "order_id",
) -> DataFrame:
    """Add a ``<column>_name`` column for each country code column."""
    for code_col in code_cols:
        country_names = countries.selectExpr(
            f"country_code AS {code_col}", f"country_name AS {code_col}_name"
        )
        df = join_dimension(df, country_names, code_col, spread_by=spread_by)
    return df


def enrich_orders(
    latest: DataFrame, users: DataFrame, rates: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add signup attributes, country names and the USD amount, preserving one row per order."""
    orders = prefix_order_columns(latest)
    if is_broadcastable(users):
        orders = with_signup(orders, users)
    else:
        required_columns = "user_id", *HISTORY_ORDER
        orders = add_columns_with_narrow_shuffle(
            orders, required_columns, lambda df: with_signup(df, users)
        )
    orders = with_usd_amount(orders, rates)
    return with_country_names(orders, countries).selectExpr(*ENRICHED_COLUMNS)


def number_orders(orders: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Add per-customer attempt and purchase sequence columns to each order.

    Attempts count every order and are used for funnel analysis. Purchases exclude failed orders
    and are used for retention analysis; the purchase columns are null for failed orders. Orders
    with a null ``user_id`` are numbered as one customer. For ``outline``, see
    :func:`with_window_columns`.
    """
    window_columns = {
        "_attempts": count_preceding(),
        "_purchases": count_preceding(IS_PURCHASE),
        "_previous": previous_value("order_created_at", where=IS_PURCHASE),
        "_first": min_value("order_created_at", where=IS_PURCHASE),
        **{
            name: count_preceding(flag)
            for name, flag in zip(
                _PRIOR_COUNT_COLUMNS, _STATUS_FLAG_COLUMNS, strict=True
            )
        },
    }
    purchase_exprs = {
        "customer_purchase_number": "_purchases + 1",
        "is_first_purchase": "_purchases = 0",
        "previous_purchase_at": "_previous",
        "customer_first_purchase_at": "_first",
    }
    days_since_columns = {
        "days_since_previous_purchase": days_between(
            "previous_purchase_at", "order_created_at"
        ),
        "days_since_first_purchase": days_between(
            "customer_first_purchase_at", "order_created_at"
        ),
    }
    return (
        with_window_columns(orders, "user_id", HISTORY_ORDER, window_columns, outline)
        .select(
            "*",
            *aliased_columns(
                customer_attempt_number="_attempts + 1",
                is_first_attempt="_attempts = 0",
            ),
            *(
                F.expr(f"IF({IS_PURCHASE}, {expr}, NULL) AS {name}")
                for name, expr in purchase_exprs.items()
            ),
        )
        .withColumns(days_since_columns)
        .drop("_attempts", "_purchases", "_previous", "_first")
    )


def orders_mart(numbered: DataFrame) -> DataFrame:
    """Select the published mart columns that dashboards can depend on."""
    return numbered.selectExpr(*MART_COLUMNS)


def numbered_for_mart(enriched: DataFrame) -> DataFrame:
    """Build the mart's backing table, precomputing the window columns for dashboards."""
    required_columns = "user_id", *HISTORY_ORDER, *_STATUS_FLAG_COLUMNS
    return orders_mart(
        add_columns_with_narrow_shuffle(enriched, required_columns, number_orders)
    )


def orders_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all orders for the given ``user_id`` values, using a null-safe semi join."""
    return join_dimension(
        orders,
        customers,
        "user_id",
        spread_by="order_id",
        how="left_semi",
        nulls_match=True,
    )
