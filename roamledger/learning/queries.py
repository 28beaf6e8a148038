"""Entry points that train, save, evaluate and apply each model on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.learning.propensity import (
    predict_payment_failure,
    predict_repeat_purchase,
)
from roamledger.learning.segments import train_segments
from roamledger.learning.suggestions import suggest_destinations
from roamledger.learning.value import forecast_customer_value
from roamledger.models.live import LiveModels
from roamledger.plans.warehouse import Warehouse

AS_OF = date(2026, 1, 1)
# The last quarter is held out from training.
CUTOFF_DATE = date(2025, 10, 1)
# The most recent cohort of buyers with a full 90-day observation period.
REPEAT_TEST_WINDOW = TimeWindow(date(2025, 7, 1), CUTOFF_DATE)


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each first-time buyer's probability of a repeat purchase within 90 days."""
    live_models = LiveModels.at(spark, source_dir)
    orders_df = live_models.priced(live_models.orders)
    warehouse = Warehouse.new(spark)
    return predict_repeat_purchase(
        warehouse, orders_df, live_models.customers, REPEAT_TEST_WINDOW
    ).rows


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the failure probability of each order attempt."""
    live_models = LiveModels.at(spark, source_dir)
    attempts_df = live_models.numbered(
        "order_status", "order_payment_method", "order_card_country"
    )
    orders_df = live_models.priced(live_models.with_signup(attempts_df))
    return predict_payment_failure(Warehouse.new(spark), orders_df, CUTOFF_DATE).rows


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each existing buyer's predicted and actual revenue in the 90 days after the cutoff."""
    live_models = LiveModels.at(spark, source_dir)
    return forecast_customer_value(
        Warehouse.new(spark),
        live_models.priced(live_models.orders),
        live_models.stg_users,
        CUTOFF_DATE,
    ).rows


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    customers_df = LiveModels.at(spark, source_dir).customers
    return train_segments(Warehouse.new(spark), customers_df, AS_OF).rows


def next_destination_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three suggested destinations per buyer and their actual next destination."""
    live_models = LiveModels.at(spark, source_dir)
    return suggest_destinations(
        Warehouse.new(spark), live_models.with_signup(live_models.orders), CUTOFF_DATE
    ).rows
