"""Propensity models for repeat purchases and payment failures."""

from datetime import date

from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import TimeWindow, time_literal
from roamledger.learning.registry import TrainingResult, ModelRegistry
from roamledger.learning.training import (
    FeatureSpec,
    train_and_evaluate_classifier,
    log1p_sql,
)
from roamledger.models.orders import HISTORY_ORDER, IS_PURCHASE
from roamledger.operators.ranking import top_by_key
from roamledger.plans.warehouse import Warehouse

# To avoid leakage, use only features available at the time of the first purchase.
REPEAT_FEATURES = FeatureSpec(
    categories={
        "channel": "acquisition_channel",
        "signup_platform": "platform",
        "package": "order_esim_package",
    },
    numbers={
        "price": log1p_sql("order_amount_usd"),
        "unpriced": "order_amount_usd IS NULL",
        "gigabytes": log1p_sql("order_package_data_gigabytes"),
        "unlimited": "order_is_unlimited_package",
    },
)

# To avoid leakage, use only features available before the payment attempt.
FAILURE_FEATURES = FeatureSpec(
    categories={
        "method": "order_payment_method",
        "card_is_from_home": "order_card_country = user_signup_ip_country",
        "failures_so_far": "least(customer_prior_failures, 3)",
    },
    numbers={
        "price": log1p_sql("order_amount_usd"),
        "unpriced": "order_amount_usd IS NULL",
        "failure_record": "ln((customer_prior_failures + 1) / (customer_attempt_number + 6))",
    },
)


def predict_repeat_purchase(
    warehouse: Warehouse,
    orders_df: DataFrame,
    customers_df: DataFrame,
    test_window: TimeWindow,
) -> TrainingResult:
    """Predict each buyer's probability of a second purchase within 90 days of the first.

    Buyers acquired before ``test_window`` form the training set. Those acquired after it go in the
    ``open`` split: they are scored, but their label is not yet known.
    """
    purchases_df = orders_df.filter(f"{IS_PURCHASE} AND order_created_at IS NOT NULL")
    first_purchases_df = top_by_key(
        purchases_df, ["user_id"], HISTORY_ORDER, 1, "_place"
    )
    split_sql = f"""CASE WHEN first_purchase_at < {time_literal(test_window.start)} THEN 'train'
                     WHEN {test_window.holds("first_purchase_at")} THEN 'test' ELSE 'open' END"""
    buyers_df = customers_df.join(first_purchases_df, "user_id").select(
        "*",
        *aliased_columns(
            split=split_sql,
            label=f"IF({split_sql} = 'open', NULL, has_repeat_within_90d)",
        ),
    )
    return train_and_evaluate_classifier(
        ModelRegistry(warehouse, "repeat_purchase"),
        buyers_df,
        "user_id",
        REPEAT_FEATURES,
    )


def predict_payment_failure(
    warehouse: Warehouse, orders_df: DataFrame, test_start: date
) -> TrainingResult:
    """Predict each attempt's failure probability, training on attempts before ``test_start``."""
    split_sql = f"IF(order_created_at < {time_literal(test_start)}, 'train', 'test')"
    attempts_df = orders_df.dropna(
        subset=["user_id", "order_status", "order_created_at"]
    ).select("*", *aliased_columns(split=split_sql, label="order_is_failed"))
    return train_and_evaluate_classifier(
        ModelRegistry(warehouse, "payment_failure"),
        attempts_df,
        "order_id",
        FAILURE_FEATURES,
    )
