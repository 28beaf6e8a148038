"""Retention reports: cohorts, churn, reminder audiences and revenue concentration."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import Expression, aliased_columns
from roamledger.functions.money import safe_divide, total
from roamledger.functions.times import (
    days_between,
    from_epoch_month,
    to_epoch_month,
    time_literal,
)
from roamledger.models.orders import HISTORY_ORDER, IS_PURCHASE
from roamledger.operators.ranking import latest_by_key
from roamledger.operators.reshape import fill_gaps
from roamledger.operators.sequence import count_preceding, with_window_columns
from roamledger.storage.scratch import materialize

CHURN_AFTER_DAYS = 90
# Inclusive range of days after a purchase during which a reminder is due.
REMINDER_DAYS = (30, 35)


def _aggregate_by_customer_month(
    orders: DataFrame, **aggregates: Expression
) -> DataFrame:
    """Aggregate purchases by customer and month, which bounds the size of per-customer windows."""
    return (
        orders.filter(
            f"{IS_PURCHASE} AND user_id IS NOT NULL AND order_created_at IS NOT NULL"
        )
        .groupBy("user_id", *aliased_columns(month=to_epoch_month("order_created_at")))
        .agg(*aliased_columns(**aggregates))
    )


def cohorts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue of registered customers by first-purchase cohort."""
    customer_months = _aggregate_by_customer_month(
        orders, revenue=total("order_amount_usd", "order_is_completed")
    )
    cohort_window = "OVER (PARTITION BY cohort ORDER BY month)"
    cohort_months = (
        customer_months.join(users.select("user_id"), "user_id")
        .withColumn("cohort", F.expr("min(month) OVER (PARTITION BY user_id)"))
        .groupBy("cohort", "month")
        .agg(*aliased_columns(active="count(*)", revenue="sum(revenue)"))
        .selectExpr(
            "*",
            f"first(active) {cohort_window} AS size",
            "max(month) OVER () AS horizon",
        )
    )
    return fill_gaps(
        cohort_months, "month", ["active", "revenue"], by=["cohort"], last="horizon"
    ).select(
        *aliased_columns(
            cohort_month=from_epoch_month("cohort"),
            months_since="bigint(month - cohort)",
            cohort_size="size",
            active_customers="active",
            retention="active / size",
            revenue_usd="revenue",
            cumulative_revenue_per_customer=safe_divide(
                f"sum(revenue) {cohort_window}", "size"
            ),
        )
    )


def churn_flow(orders: DataFrame) -> DataFrame:
    """Count new, reactivated and churned customers in each month.

    A customer churns in the month that contains the 90th day after their last purchase, unless
    they purchase again by the end of that month.
    """
    lapse_month = to_epoch_month(
        f"max(order_created_at) + INTERVAL {CHURN_AFTER_DAYS} DAYS"
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY month)"
    activity_event = f"""CASE WHEN lag(lapse) {user_window} IS NULL THEN 'new_customers'
                       WHEN lag(lapse) {user_window} < month THEN 'reactivated' ELSE 'stayed' END"""
    churn_event = f"IF(lead(month) {user_window} <= lapse, NULL, 'churned')"
    event_types = ("new_customers", "reactivated", "churned")
    monthly_counts = (
        _aggregate_by_customer_month(orders, lapse=lapse_month)
        .select("*", *aliased_columns(arrival=activity_event, departure=churn_event))
        .selectExpr("stack(2, month, arrival, lapse, departure) AS (month, event)")
        .groupBy("month")
        .agg(
            *aliased_columns(buyers="count_if(event != 'churned')"),
            *aliased_columns(
                **{event: f"count_if(event = '{event}')" for event in event_types}
            ),
        )
    )
    net_change = "(new_customers + reactivated - churned)"
    active_count = f"sum({net_change}) OVER (ORDER BY month)"
    return (
        fill_gaps(monthly_counts, "month", ["buyers", *event_types])
        .withColumn("horizon", F.expr("max(IF(buyers > 0, month, NULL)) OVER ()"))
        .filter("month <= horizon")
        .select(
            *aliased_columns(
                month_start=from_epoch_month("month"),
                active_at_start=f"{active_count} - {net_change}",
            ),
            *event_types,
            *aliased_columns(active_at_end=active_count),
        )
    )


def build_reminder_audience(
    orders: DataFrame, customers: DataFrame, day: date
) -> DataFrame:
    """Return the customers due for a reminder on ``day``, with details of their last purchase.

    A reminder is due about one repurchase cycle (``REMINDER_DAYS``) after the last purchase.
    """

    def days_since(column: str) -> Column:
        return days_between(column, time_literal(day))

    candidates = orders.filter(IS_PURCHASE).filter(
        days_since("order_created_at").between(*REMINDER_DAYS)
    )
    last_purchases = latest_by_key(candidates, ["user_id"], HISTORY_ORDER).selectExpr(
        "user_id",
        "order_id AS last_order_id",
        "order_esim_package AS last_package",
        "order_destination_country_name AS last_destination_name",
    )
    due_customers = customers.select(
        "user_id",
        *aliased_columns(days_since_purchase=days_since("last_purchase_at")),
        "acquisition_channel",
        "total_purchases",
        "total_revenue_usd",
    ).filter(F.col("days_since_purchase").between(*REMINDER_DAYS))
    return due_customers.join(last_purchases, "user_id")


def revenue_percentiles(customers: DataFrame) -> DataFrame:
    """Compute revenue for each exact percentile of buyers, ranked by descending revenue.

    All buyers share one partition key, which :func:`with_window_columns` splits like any hot key.
    """
    # Materialize the constant key, since Spark would plan a join on a literal as a nested loop.
    columns = (
        "user_id",
        "total_revenue_usd",
        "'all' AS ranking",
        "-total_revenue_usd AS descending",
    )
    buyers = materialize(customers.filter("total_purchases >= 1").selectExpr(*columns))
    ranked = with_window_columns(
        buyers, "ranking", ["descending", "user_id"], {"ahead": count_preceding()}
    )
    cumulative_share = safe_divide(
        "sum(revenue_usd) OVER (ORDER BY percentile)", "sum(revenue_usd) OVER ()"
    )
    return (
        ranked.groupBy(
            *aliased_columns(percentile=f"1 + 100 * ahead DIV {max(buyers.count(), 1)}")
        )
        .agg(
            *aliased_columns(
                customers="count(*)",
                revenue_usd="sum(total_revenue_usd)",
                min_revenue_usd="min(total_revenue_usd)",
            )
        )
        .withColumn("cumulative_share", cumulative_share)
    )
