"""Reports over a built warehouse, whose marts precompute the expensive joins and windows."""

from datetime import date

from pyspark.sql import DataFrame

from roamledger.metrics import dashboards
from roamledger.plans.lineage import Project
from roamledger.quality.arrivals import needed_lookbacks
from roamledger.quality.marts import reconcile
from roamledger.reports import (
    acquisition,
    destinations,
    finance,
    journeys,
    repurchase,
    retention,
)

# Maps each report name to its function, followed by the names of its input models.
REPORTS = {
    "revenue_split": (acquisition.new_versus_returning, "orders_mart"),
    "channel_breakdown": (acquisition.channels, "orders_mart", "stg_users"),
    "signup_funnel": (acquisition.funnel, "orders_mart", "stg_users"),
    "purchase_frequency": (repurchase.frequency_distribution, "customers_mart"),
    "purchase_frequency_summary": (repurchase.frequency_summary, "customers_mart"),
    "second_purchase_histogram": (repurchase.wait_histogram, "customers_mart"),
    "second_purchase_summary": (repurchase.wait_summary, "customers_mart"),
    "gap_by_purchase_number": (repurchase.waits_by_purchase_number, "orders_mart"),
    "cohort_retention": (retention.cohorts, "orders_mart", "stg_users"),
    "monthly_churn_flow": (retention.churn_flow, "orders_mart"),
    "revenue_concentration": (retention.revenue_percentiles, "customers_mart"),
    "failed_attempt_recovery": (journeys.recoveries, "orders_mart"),
    "double_charge_suspects": (journeys.double_charges, "orders_mart"),
    "package_switching": (journeys.package_switches, "orders_mart"),
    "destination_flow_rank": (journeys.destination_ranks, "orders_mart"),
    "top_destinations_by_country": (destinations.top_destinations, "orders_mart"),
    "active_packages_daily": (destinations.active_packages, "orders_latest_status"),
    "month_close_restatement": (
        finance.restatements,
        "stg_orders",
        "stg_exchange_rates",
    ),
    "order_metrics_by_dimension": (dashboards.breakdowns, "orders_mart"),
    "order_metrics_cube": (dashboards.acquisition_cube, "orders_mart"),
    "rolling_order_metrics": (dashboards.trailing_metrics, "orders_mart"),
    "payment_group_metrics": (dashboards.payment_mix, "orders_mart", "payment_groups"),
    "late_arrival_profile": (needed_lookbacks, "order_deliveries"),
    "marts_reconciliation": (reconcile, "orders_mart", "customers_mart", "stg_users"),
}


def run_report(project: Project, name: str) -> DataFrame:
    """Run the named report from :data:`REPORTS` on the project's stored models."""
    report_fn, *input_models = REPORTS[name]
    return report_fn(*(project[model] for model in input_models))


def export_audience(project: Project, day: date) -> DataFrame:
    """Export the customers due for a reminder to the day's directory; a rerun overwrites it."""
    audience = retention.build_reminder_audience(
        project["orders_mart"], project["customers_mart"], day
    )
    return project.warehouse.export("reengagement_audience", day, audience)
