"""Governed metric and dashboard queries over a directory of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.metrics import dashboards, sketches
from roamledger.metrics.definitions import CUSTOMERS, ORDERS
from roamledger.metrics.requests import (
    MetricRequest,
    execute_request,
    compute_metrics,
    get_drill_down_rows,
)
from roamledger.models.live import LiveModels
from roamledger.plans.warehouse import Warehouse

AS_OF = date(2026, 1, 1)
FIRST_QUARTER = TimeWindow(date(2025, 1, 1), date(2025, 4, 1))

MOBILE_CHANNELS_BY_QUARTER = MetricRequest(
    "orders_mart",
    metrics=(
        "total_orders",
        "total_revenue_usd",
        "revenue_per_customer",
        "new_customer_rate",
    ),
    by=("order_created_at__quarter", "user_signup_acquisition_channel"),
    filters=(
        ("user_signup_platform", "in", "ios", "android"),
        ("order_created_at", ">=", datetime(2025, 1, 1)),
    ),
    as_of=AS_OF,
)


def order_metrics(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute all order metrics across all orders."""
    models = LiveModels.at(spark, source_dir)
    orders = models.numbered(
        "order_package_data_gigabytes", "order_package_validity_days"
    )
    return compute_metrics(models.priced(orders), ORDERS, as_of=as_of)


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute all customer metrics across all registered users."""
    return compute_metrics(LiveModels.at(spark, source_dir).customers, CUSTOMERS)


def order_metrics_by_dimension(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute all order metrics, broken down separately by each dashboard dimension."""
    return dashboards.breakdowns(LiveModels.at(spark, source_dir).orders_mart, as_of)


def customer_metrics_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute all customer metrics by first-purchase month and acquisition channel."""
    customers = LiveModels.at(spark, source_dir).customers
    return compute_metrics(
        customers.groupBy("acquisition_cohort_month", "acquisition_channel"), CUSTOMERS
    )


def customer_metrics_signup_range(
    spark: SparkSession, source_dir: str, signed_up: TimeWindow = FIRST_QUARTER
) -> DataFrame:
    """Compute all customer metrics by platform, reading only mart partitions in ``signed_up``."""
    warehouse = Warehouse.new(spark)
    warehouse.table("customers_mart").replace(
        LiveModels.at(spark, source_dir).customers_mart
    )
    return compute_metrics(
        warehouse.read("customers_mart", signed_up).groupBy("platform"), CUSTOMERS
    )


def order_metrics_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order metrics for every combination of channel, platform and payment method."""
    models = LiveModels.at(spark, source_dir)
    orders = models.numbered("order_payment_method")
    return dashboards.acquisition_cube(models.priced(models.with_signup(orders)))


def rolling_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trailing 90-day and 365-day metrics for each day."""
    models = LiveModels.at(spark, source_dir)
    return dashboards.trailing_metrics(models.priced(models.numbered()))


def payment_group_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each payment group's order share, failure and refund rates, and revenue by month."""
    models = LiveModels.at(spark, source_dir)
    return dashboards.payment_mix(
        models.priced(models.orders), models.sources["payment_groups"]
    )


def revenue_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders that contribute to total revenue."""
    models = LiveModels.at(spark, source_dir)
    orders = models.with_destination_name(models.priced(models.orders))
    return get_drill_down_rows(orders, ORDERS, "total_revenue_usd")


def customers_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the users included in the unique customer count."""
    orders = LiveModels.at(spark, source_dir).orders_enriched
    return get_drill_down_rows(orders, ORDERS, "unique_customers")


def adhoc_metric_query(
    spark: SparkSession,
    source_dir: str,
    request: MetricRequest = MOBILE_CHANNELS_BY_QUARTER,
) -> DataFrame:
    """Execute an ad hoc metric request against either mart."""
    return execute_request(
        request, getattr(LiveModels.at(spark, source_dir), request.mart)
    )


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate unique customers by month and destination, with subtotals from stored sketches."""
    customer_sketches = sketches.customer_sketches(
        LiveModels.at(spark, source_dir).orders_latest_status
    )
    return sketches.estimate_customers_with_subtotals(
        Warehouse.new(spark).store("customer_sketches", customer_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean and the approximate median and upper quantiles of order value by destination."""
    models = LiveModels.at(spark, source_dir)
    return sketches.order_value_quantiles(models.priced(models.orders))
