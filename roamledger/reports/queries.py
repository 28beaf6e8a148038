"""Reports over a directory of raw tables. Each computes only the parts of the marts it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamledger.models.live import LiveModels
from roamledger.plans.warehouse import Warehouse
from roamledger.reports import (
    acquisition,
    destinations,
    finance,
    journeys,
    repurchase,
    retention,
)
from roamledger.storage.scratch import materialize

AS_OF = date(2026, 1, 1)


def _load_customers_without_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return LiveModels.at(spark, source_dir, without=["raw_exchange_rates"]).customers


def revenue_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare new and returning customers, to weigh acquisition against re-engagement."""
    models = LiveModels.at(spark, source_dir)
    return acquisition.new_versus_returning(models.priced(models.orders))


def channel_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize customers, repeat purchase rate and revenue by acquisition channel."""
    models = LiveModels.at(spark, source_dir)
    return acquisition.channels(models.priced(models.orders), models.stg_users)


def signup_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the signup, attempt, purchase and repeat purchase funnel by month and channel."""
    models = LiveModels.at(spark, source_dir)
    return acquisition.funnel(models.orders, models.stg_users)


def purchase_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count buyers in each purchase frequency bucket."""
    return repurchase.frequency_distribution(
        _load_customers_without_rates(spark, source_dir)
    )


def purchase_frequency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the repeat buyer rate and the number of power users."""
    return repurchase.frequency_summary(
        _load_customers_without_rates(spark, source_dir)
    )


def second_purchase_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a histogram of the time from first to second purchase, in weekly bins."""
    return repurchase.wait_histogram(_load_customers_without_rates(spark, source_dir))


def second_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the time to second purchase for repeat customers."""
    return repurchase.wait_summary(_load_customers_without_rates(spark, source_dir))


def gap_by_purchase_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the days between purchases by purchase number, to show whether the gap shrinks."""
    models = LiveModels.at(spark, source_dir)
    return repurchase.waits_by_purchase_number(models.numbered())


def second_purchase_survival(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each channel's cumulative probability of a second purchase by day."""
    return repurchase.compute_repurchase_curves(
        _load_customers_without_rates(spark, source_dir), as_of
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly active buyers and revenue for each acquisition cohort."""
    models = LiveModels.at(spark, source_dir)
    return retention.cohorts(models.priced(models.orders), models.stg_users)


def monthly_churn_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, reactivated and churned customers in each month."""
    return retention.churn_flow(LiveModels.at(spark, source_dir).orders)


def reengagement_audience(
    spark: SparkSession, source_dir: str, day: date = AS_OF
) -> DataFrame:
    """Export the customers due for a reminder on ``day`` to that day's directory."""
    models = LiveModels.at(spark, source_dir)
    audience = retention.build_reminder_audience(
        models.with_destination_name(models.orders), models.customers, day
    )
    return Warehouse.new(spark).export("reengagement_audience", day, audience)


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of revenue across buyer percentiles."""
    return retention.revenue_percentiles(LiveModels.at(spark, source_dir).customers)


def failed_attempt_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the next purchase after each failed order, to measure payment friction."""
    attempts = LiveModels.at(spark, source_dir).numbered("order_payment_method")
    return journeys.recoveries(materialize(attempts.select(*journeys.RECOVERY_COLUMNS)))


def double_charge_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find suspected duplicate charges for support to review."""
    return journeys.double_charges(LiveModels.at(spark, source_dir).orders)


def package_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize package transitions between each customer's consecutive purchases."""
    models = LiveModels.at(spark, source_dir)
    return journeys.package_switches(models.orders, models.outline)


def destination_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score destinations by PageRank over consecutive trips, to promote to returning travellers."""
    models = LiveModels.at(spark, source_dir)
    return journeys.destination_ranks(models.orders, models.outline)


def top_destinations_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five destinations by revenue for each home country."""
    models = LiveModels.at(spark, source_dir)
    orders = models.with_destination_name(
        models.priced(models.with_signup(models.orders))
    )
    return destinations.top_destinations(orders)


def active_packages_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active packages and the customers who hold them, by day and destination."""
    return destinations.active_packages(
        LiveModels.at(spark, source_dir).orders_latest_status
    )


def fx_revaluation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly revenue at current and historical exchange rates."""
    models = LiveModels.at(spark, source_dir)
    orders = models.orders_latest_status
    return finance.compute_fx_revaluation(
        orders, models.rate_history, models.stg_exchange_rates
    )


def refund_fx_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the FX gain or loss on each refund."""
    models = LiveModels.at(spark, source_dir)
    return finance.compute_refund_fx_gains(
        models.orders_latest_status, models.rate_history
    )


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how later refunds and corrections have restated each closed month."""
    models = LiveModels.at(spark, source_dir)
    return finance.restatements(models.stg_orders, models.stg_exchange_rates)
