"""Data test definitions for the sources and models."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roamledger.models.staging import STATUSES
from roamledger.operators.ranking import count_rows_and_keys
from roamledger.quality.checks import (
    ERROR,
    PASS,
    WARN,
    Check,
    DataTestError,
    accepted_values,
    at_least,
    not_null,
    relationship,
    run_checks,
    unique,
)

log = logging.getLogger(__name__)

ORDER_MODELS = (
    "orders_latest_status",
    "orders_enriched",
    "orders_numbered",
    "orders_mart",
)
USER_MODELS = ("raw_users", "stg_users", "customer_order_totals", "customers_mart")
REPEAT_FLAGS = (
    "is_repeat_purchaser",
    "has_repeat_within_90d",
    "has_repeat_within_365d",
)

PRIMARY_KEYS = {
    **dict.fromkeys(("raw_exchange_rates", "stg_exchange_rates"), "currency"),
    **dict.fromkeys(USER_MODELS, "user_id"),
    **dict.fromkeys(ORDER_MODELS, "order_id"),
}


def build_key_checks(model: str) -> list[Check]:
    """Return the uniqueness and not-null checks for a model's primary key."""
    return [unique(model, PRIMARY_KEYS[model]), not_null(model, PRIMARY_KEYS[model])]


def build_known_user_check(model: str) -> Check:
    """Return a check that warns about user IDs missing from ``stg_users``."""
    return relationship(model, "user_id", "stg_users", severity=WARN)


CHECKS = (
    *(check for model in PRIMARY_KEYS for check in build_key_checks(model)),
    not_null("raw_exchange_rates", "usd_rate"),
    not_null("raw_users", "created_at"),
    not_null("raw_orders", "order_id"),
    not_null("raw_orders", "user_id"),
    unique("stg_orders", "order_status_key", report_as="order_id"),
    not_null("stg_orders", "order_status_key"),
    not_null("stg_orders", "order_id"),
    not_null("stg_orders", "user_id", severity=WARN),
    *(not_null(model, "user_id") for model in ORDER_MODELS),
    *(not_null("customers_mart", flag) for flag in REPEAT_FLAGS),
    build_known_user_check("stg_orders"),
    build_known_user_check("orders_latest_status"),
    build_known_user_check("orders_enriched"),
    build_known_user_check("orders_mart"),
    build_known_user_check("customer_order_totals"),
    accepted_values("stg_orders", "status", STATUSES),
    accepted_values("orders_mart", "order_status", STATUSES),
    at_least("orders_enriched", "order_amount_usd", 0),
    at_least("orders_numbered", "customer_attempt_number", 1),
    at_least("customer_order_totals", "total_revenue_usd", 0),
    at_least("customer_order_totals", "days_to_second_purchase", 0),
    at_least("customers_mart", "total_orders", 0),
    at_least("customers_mart", "customer_lifetime_days", 0),
)

TESTED_MODELS = frozenset(check.model for check in CHECKS)


def get_checks(*model_names: str) -> list[Check]:
    """Return the declared checks for the named models, or all checks if none is named."""
    if unknown_models := set(model_names) - TESTED_MODELS:
        raise ValueError(
            f"no tests are declared for {', '.join(sorted(unknown_models))}"
        )
    return [check for check in CHECKS if not model_names or check.model in model_names]


def enforce_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> None:
    """Run checks eagerly, log each failure, and raise if any failure has error severity."""
    checks = [check for check in checks if not _is_unique_by_count(models, check)]
    if not checks:
        return
    failed_checks = run_checks(models, checks).filter(f"outcome != '{PASS}'").collect()
    outcome_by_message = {
        f"{r.test}({r.model}.{r.column_name}): {r.failures}": r.outcome
        for r in failed_checks
    }
    for message, outcome in outcome_by_message.items():
        log.log(
            logging.ERROR if outcome == ERROR else logging.WARNING,
            "failures in %s",
            message,
        )
    errors = [
        message for message, outcome in outcome_by_message.items() if outcome == ERROR
    ]
    if errors:
        raise DataTestError("; ".join(errors))


def _is_unique_by_count(models: Mapping[str, DataFrame], check: Check) -> bool:
    """Return whether this is a uniqueness check whose row count equals its distinct key count."""
    if check.test != "unique":
        return False
    row_count, key_count = count_rows_and_keys(
        models[check.model].filter(check.suspect), [check.column]
    )
    return row_count == key_count
