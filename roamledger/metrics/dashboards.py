"""Predefined dashboards built on the orders mart."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import total
from roamledger.functions.times import format_month, trunc_to_month
from roamledger.metrics.definitions import ORDERS
from roamledger.metrics.requests import compute_metrics
from roamledger.operators.joins import join_dimension
from roamledger.operators.reshape import unpivot_expressions, fill_gaps

BREAKDOWNS = (
    "order_status",
    "order_payment_method",
    "order_esim_package",
    "order_card_country_name",
    "order_destination_country_name",
    "user_signup_platform",
    "user_signup_acquisition_channel",
    "user_signup_ip_country_name",
)

CUBE_METRICS = (
    "total_orders",
    "unique_customers",
    "total_revenue_usd",
    "revenue_per_customer",
    "completion_rate",
    "refund_rate",
    "failure_rate",
    "new_customer_rate",
)

PAYMENT_METRICS = ("total_orders", "total_revenue_usd", "failure_rate", "refund_rate")


def breakdowns(orders: DataFrame, as_of: date | datetime | None = None) -> DataFrame:
    """Compute all order metrics for each value of each dashboard dimension in a single scan."""
    dimensions = {name: name for name in BREAKDOWNS}
    dimensions["order_month"] = format_month("order_created_at")
    unpivoted = unpivot_expressions(orders, dimensions, "dimension", "dimension_value")
    return compute_metrics(
        unpivoted.groupBy("dimension", "dimension_value"), ORDERS, as_of=as_of
    )


def acquisition_cube(orders: DataFrame) -> DataFrame:
    """Compute metrics by channel, platform and payment method, with all subtotals.

    Grouping flags distinguish a rolled-up dimension from one whose value is null.
    """
    cube = orders.withColumnsRenamed(
        {
            "user_signup_acquisition_channel": "channel",
            "user_signup_platform": "platform",
            "order_payment_method": "payment_method",
        }
    ).cube("channel", "platform", "payment_method")
    grouping_flags = aliased_columns(
        all_channels="grouping(channel) = 1",
        all_platforms="grouping(platform) = 1",
        all_methods="grouping(payment_method) = 1",
    )
    return compute_metrics(cube, ORDERS, CUBE_METRICS, labels=grouping_flags)


def payment_mix(orders: DataFrame, payment_groups: DataFrame) -> DataFrame:
    """Compute monthly orders, revenue, and failure and refund rates per payment group.

    Unmapped payment methods fall into a single null group.
    """
    mapping = payment_groups.withColumnRenamed("payment_method", "order_payment_method")
    joined = join_dimension(
        orders, mapping, "order_payment_method", spread_by="order_id"
    )
    grouped = joined.groupBy(
        *aliased_columns(order_month=trunc_to_month("order_created_at")),
        "payment_group",
    )
    share = F.expr("total_orders / sum(total_orders) OVER (PARTITION BY order_month)")
    return compute_metrics(grouped, ORDERS, PAYMENT_METRICS).withColumn(
        "share_of_month", share
    )


def trailing_metrics(orders: DataFrame) -> DataFrame:
    """Compute trailing 90-day and 365-day metrics as of the end of each day.

    Distinct customer counts are exact without exploding each order into 90 rows. They are a running
    sum of deltas: +1 on each day a customer orders, and -1 after 90 days or on that customer's next
    order day, whichever comes first.
    """
    aggregates = {
        "orders": "count(*)",
        "revenue": total("order_amount_usd", "order_is_completed"),
        "purchases": "count(customer_purchase_number)",
        "numbers": total("double(customer_purchase_number)"),
    }
    expiry_day = "least(day + 90, lead(day) OVER (PARTITION BY user_id ORDER BY day))"
    daily = (
        orders.filter("order_created_at IS NOT NULL")
        .groupBy("user_id", *aliased_columns(day="unix_date(date(order_created_at))"))
        .agg(*aliased_columns(**aggregates))
        .selectExpr(
            "*", f"{expiry_day} AS leaves", "int(user_id IS NOT NULL) AS counts"
        )
        .selectExpr(
            f"stack(2, day, counts, struct({', '.join(aggregates)}), leaves, -counts, NULL)"
            " AS (day, customers, sums)"
        )
        .groupBy("day")
        .agg(
            *aliased_columns(
                customers="sum(customers)",
                **{name: total(f"sums.{name}") for name in aggregates},
            )
        )
    )

    def rolling_sum(days: int, column: str) -> str:
        return f"sum({column}) OVER (ORDER BY day ROWS {days - 1} PRECEDING)"

    def avg_purchase_number(days: int) -> str:
        return f"try_divide({rolling_sum(days, 'numbers')}, {rolling_sum(days, 'purchases')})"

    output_cols = aliased_columns(
        as_of_date="date_from_unix_date(day)",
        avg_purchase_number_last_90d=avg_purchase_number(90),
        avg_purchase_number_last_365d=avg_purchase_number(365),
        orders_last_90d=rolling_sum(90, "orders"),
        unique_customers_last_90d="sum(customers) OVER (ORDER BY day)",
        revenue_last_90d_usd=rolling_sum(90, "revenue"),
        is_past="day <= max(IF(orders > 0, day, NULL)) OVER ()",
    )
    dense_daily = fill_gaps(daily, "day", ["customers", *aggregates])
    return dense_daily.select(*output_cols).filter("is_past").drop("is_past")
