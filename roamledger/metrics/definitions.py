"""Metric and dimension definitions for the orders and customers marts."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from string import Formatter

from roamledger.functions.times import time_literal
from roamledger.models import customers, orders

# SQL aggregate templates. Sums and means ignore nulls, and return null if no values remain.
COUNT = "count({})"
COUNT_DISTINCT = "count(DISTINCT {})"
COUNT_TRUE = "sum(int({}))"
SUM = "sum({})"
MEAN = "double(avg({}))"


@dataclass(frozen=True)
class Measure:
    """A metric that aggregates a single column.

    Attributes:
        where: A SQL predicate selecting the rows to aggregate. It may reference ``{as_of}``.
        drill_down: The columns to return when drilling down to the underlying rows.
    """

    aggregate: str
    column: str
    description: str
    where: str = "true"
    drill_down: tuple[str, ...] = ()


@dataclass(frozen=True)
class Formula:
    """A derived metric: a SQL expression where ``{name}`` references a metric of the same mart."""

    sql: str
    description: str


def ratio_metric(numerator: str, denominator: str, description: str) -> Formula:
    """Define the ratio of two metrics, which is null when the denominator is 0."""
    return Formula(
        f"try_divide(double({{{numerator}}}), {{{denominator}}})", description
    )


@dataclass(frozen=True)
class MartDefinition:
    """A mart's metrics and dimensions, and the ``time`` column used to partition it by day."""

    metrics: Mapping[str, Measure | Formula]
    dimensions: frozenset[str]
    time: str

    def metric(self, name: str) -> Measure | Formula:
        """Look up a metric definition by name."""
        if name not in self.metrics:
            raise ValueError(
                f"unknown metric {name}; choose from {', '.join(self.metrics)}"
            )
        return self.metrics[name]

    def sql(self, name: str, as_of: date | datetime) -> str:
        """Compile a metric to one aggregate expression. Spark computes repeated aggregates once."""
        metric = self.metric(name)
        if isinstance(metric, Measure):
            predicate = metric.where.format(as_of=time_literal(as_of))
            return metric.aggregate.format(f"IF({predicate}, {metric.column}, NULL)")
        dependencies = (
            field for _, field, _, _ in Formatter().parse(metric.sql) if field
        )
        return metric.sql.format_map(
            {dep: f"({self.sql(dep, as_of)})" for dep in dependencies}
        )


_ORDER_DRILL_DOWN_COLUMNS = ("order_created_at", "order_destination_country_name")
_BUYER_DRILL_DOWN_COLUMNS = (
    "user_id",
    "user_signup_platform",
    "user_signup_acquisition_channel",
    "user_signup_ip_country_name",
)


def _revenue_measure(description: str, predicate: str) -> Measure:
    return Measure(
        SUM,
        "order_amount_usd",
        description,
        where=f"order_is_completed AND {predicate}",
    )


def _recent_purchase_number_measure(days: int) -> Measure:
    return Measure(
        MEAN,
        "customer_purchase_number",
        f"How seasoned the buyers of the last {days} days are.",
        where=f"order_created_at >= {{as_of}} - INTERVAL {days} DAYS",
    )


_ORDER_METRICS = {
    # The mart's key is tested for uniqueness, so a distinct count is unnecessary.
    "total_orders": Measure(
        COUNT,
        "order_id",
        "Orders of any status.",
        drill_down=(
            "order_id",
            "order_status",
            "order_amount_usd",
            *_ORDER_DRILL_DOWN_COLUMNS,
        ),
    ),
    "completed_orders": Measure(
        COUNT_TRUE, "order_is_completed", "Orders that stand paid."
    ),
    "refunded_orders": Measure(
        COUNT_TRUE, "order_is_refunded", "Orders that were paid back."
    ),
    "failed_orders": Measure(
        COUNT_TRUE, "order_is_failed", "Orders whose payment failed."
    ),
    "first_purchases": Measure(
        COUNT_TRUE, "is_first_purchase", "Purchases that won a customer."
    ),
    "repeat_purchases": Formula(
        "{completed_orders} + {refunded_orders} - {first_purchases}",
        "Paid orders beyond those that won a customer.",
    ),
    "unique_customers": Measure(
        COUNT_DISTINCT,
        "user_id",
        "Users with an order.",
        drill_down=_BUYER_DRILL_DOWN_COLUMNS,
    ),
    "total_revenue_usd": Measure(
        SUM,
        "order_amount_usd",
        "Dollars earned and not paid back.",
        where="order_is_completed",
        drill_down=(
            "order_id",
            "order_amount_usd",
            "order_status",
            *_ORDER_DRILL_DOWN_COLUMNS,
        ),
    ),
    "average_order_value_usd": Measure(
        MEAN,
        "order_amount_usd",
        "Dollars per completed order.",
        where="order_is_completed",
    ),
    "new_customer_revenue_usd": _revenue_measure(
        "Revenue of first purchases.", "is_first_purchase"
    ),
    "repeat_customer_revenue_usd": _revenue_measure(
        "Revenue of later purchases.", "NOT is_first_purchase"
    ),
    "avg_package_data_gigabytes": Measure(
        MEAN, "order_package_data_gigabytes", "Gigabytes per package that names them."
    ),
    "avg_package_validity_days": Measure(
        MEAN,
        "order_package_validity_days",
        "Days of validity per package that names them.",
    ),
    "avg_customer_purchase_number": Measure(
        MEAN, "customer_purchase_number", "How seasoned buyers are; 1 if all are new."
    ),
    "avg_days_between_purchases": Measure(
        MEAN, "days_since_previous_purchase", "The wait from one purchase to the next."
    ),
    "avg_purchase_number_last_90d": _recent_purchase_number_measure(90),
    "avg_purchase_number_last_365d": _recent_purchase_number_measure(365),
    "completion_rate": ratio_metric(
        "completed_orders", "total_orders", "Share of completed orders."
    ),
    "refund_rate": ratio_metric(
        "refunded_orders", "total_orders", "Share of refunded orders."
    ),
    "failure_rate": ratio_metric(
        "failed_orders", "total_orders", "Share of failed orders."
    ),
    "revenue_per_customer": ratio_metric(
        "total_revenue_usd", "unique_customers", "Dollars per user with an order."
    ),
    "new_customer_rate": Formula(
        "try_divide({first_purchases}, {completed_orders} + {refunded_orders})",
        "Share of paid orders that won a customer.",
    ),
}

_CUSTOMER_METRICS = {
    "total_customers": Measure(
        COUNT, "user_id", "Registered users, with or without orders."
    ),
    "sum_total_orders": Measure(SUM, "total_orders", "Their orders of any status."),
    "sum_revenue_usd": Measure(SUM, "total_revenue_usd", "Their revenue in dollars."),
    "avg_orders_per_customer": Measure(MEAN, "total_orders", "Orders per user."),
    "avg_purchases_per_customer": Measure(
        MEAN, "total_purchases", "Purchases per user."
    ),
    "avg_customer_lifetime_days": Measure(
        MEAN,
        "customer_lifetime_days",
        "Days from first to last order, among those who ordered.",
    ),
    "avg_days_to_second_purchase": Measure(
        MEAN,
        "days_to_second_purchase",
        "Days until the second purchase, among those who made it.",
    ),
    "repeat_purchasers": Measure(
        COUNT_TRUE, "is_repeat_purchaser", "Users who bought again."
    ),
    "repeat_within_90d": Measure(
        COUNT_TRUE, "has_repeat_within_90d", "Users back in 90 days."
    ),
    "repeat_within_365d": Measure(
        COUNT_TRUE, "has_repeat_within_365d", "Users back in 365 days."
    ),
    "repeat_purchaser_rate": ratio_metric(
        "repeat_purchasers", "total_customers", "Share of users who bought again."
    ),
    "repeat_rate_90d": ratio_metric(
        "repeat_within_90d", "total_customers", "Share of users back in 90 days."
    ),
    "repeat_rate_365d": ratio_metric(
        "repeat_within_365d", "total_customers", "Share of users back in 365 days."
    ),
    "avg_revenue_per_customer": ratio_metric(
        "sum_revenue_usd", "total_customers", "Dollars per user."
    ),
}

# Columns used to compute metrics but not exposed as dimensions for grouping or filtering.
_INTERNAL_ORDER_COLUMNS = {
    "order_currency",
    "order_card_country",
    "order_destination_country",
    "order_is_completed",
    "order_is_refunded",
    "order_is_failed",
    "previous_purchase_at",
    "customer_first_purchase_at",
    "user_signup_ip_country",
    "order_amount_local",
}
_INTERNAL_CUSTOMER_COLUMNS = {
    "ip_country",
    "has_repeat_within_90d",
    "has_repeat_within_365d",
}

ORDERS = MartDefinition(
    _ORDER_METRICS,
    frozenset(orders.MART_COLUMNS) - _INTERNAL_ORDER_COLUMNS,
    "order_created_at",
)
CUSTOMERS = MartDefinition(
    _CUSTOMER_METRICS,
    frozenset(customers.MART_COLUMNS) - _INTERNAL_CUSTOMER_COLUMNS,
    "signup_at",
)

MARTS = {"orders_mart": ORDERS, "customers_mart": CUSTOMERS}
