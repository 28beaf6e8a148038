"""Aggregate priced orders into one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import days_between, trunc_to_month
from roamledger.models.orders import IS_PURCHASE, with_country_names
from roamledger.models.staging import STATUSES

# A second purchase within each of these windows, in days, sets the corresponding repeat flag.
REPEAT_WINDOW_DAYS = (90, 365)

# Per-order expressions that are summed per customer. Orders with a different status contribute 0,
# so a monetary total is null only if all the customer's orders have that status and no USD amount.
ORDER_MEASURES = {
    "total_orders": "1",
    **{f"{status}_orders": f"IF(order_is_{status}, 1, 0)" for status in STATUSES},
    "total_purchases": f"IF({IS_PURCHASE}, 1, 0)",
    "total_revenue_usd": "IF(order_is_completed, order_amount_usd, 0)",
    "total_refunded_usd": "IF(order_is_refunded, order_amount_usd, 0)",
}

_PURCHASED_AT = f"IF({IS_PURCHASE}, order_created_at, NULL)"
_MILESTONE_AGGREGATES = {
    "first_order_at": ("min", "order_created_at"),
    "last_order_at": ("max", "order_created_at"),
    "first_purchase_at": ("min", _PURCHASED_AT),
    "last_purchase_at": ("max", _PURCHASED_AT),
}
_CUSTOMER_AGGREGATES = {
    **{name: ("sum", expr) for name, expr in ORDER_MEASURES.items()},
    **_MILESTONE_AGGREGATES,
    "last_order_updated_at": ("max", "order_updated_at"),
}

_SIGNUP_COLUMNS = (
    "platform",
    "acquisition_channel",
    "ip_country",
    "ip_country_name",
    "signup_at",
)
_LOYALTY_COLUMNS = (
    "customer_lifetime_days",
    "is_repeat_purchaser",
    "acquisition_cohort_month",
    "days_to_second_purchase",
    *(f"has_repeat_within_{days}d" for days in REPEAT_WINDOW_DAYS),
)

# Published columns, in schema order.
MART_COLUMNS = (
    "user_id",
    *_SIGNUP_COLUMNS,
    *ORDER_MEASURES,
    *_MILESTONE_AGGREGATES,
    *_LOYALTY_COLUMNS,
)


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, revenue and milestones per ``user_id``, including null.

    Uses a single aggregation that collects only distinct purchase dates, however many orders a
    customer has. The second purchase falls on the first date if that date's minimum and maximum
    row IDs differ.
    """
    purchase_date = f"date({_PURCHASED_AT})"

    def min_on_first_day(row_id: str) -> str:
        return f"min(IF({purchase_date} IS NULL, NULL, struct({purchase_date} AS day, {row_id} AS serial))).serial"

    second_purchase_date = """CASE WHEN _undated THEN NULL WHEN _twice_on_first_day THEN get(_days, 0)
                         ELSE get(_days, 1) END"""
    return (
        orders.withColumn("_serial", F.monotonically_increasing_id())
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in _CUSTOMER_AGGREGATES.items()
                },
                _days=f"sort_array(collect_set({purchase_date}))",
                _twice_on_first_day=f"{min_on_first_day('_serial')} != -{min_on_first_day('-_serial')}",
                _undated=f"any({IS_PURCHASE} AND order_created_at IS NULL)",
            )
        )
        .withColumn(
            "days_to_second_purchase",
            days_between("first_purchase_at", second_purchase_date),
        )
        .drop("_days", "_twice_on_first_day", "_undated")
    )


def build_customer_profiles(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Add totals, cohort and repeat flags to every staged user. Missing totals default to 0."""
    derived_columns = {
        **{name: F.expr(f"nvl({name}, 0)") for name in ORDER_MEASURES},
        "customer_lifetime_days": days_between("first_order_at", "last_order_at"),
        "is_repeat_purchaser": F.expr("(total_purchases > 1) IS TRUE"),
        "acquisition_cohort_month": trunc_to_month("first_purchase_at").cast(
            "timestamp_ntz"
        ),
        **{
            f"has_repeat_within_{days}d": F.expr(
                f"(days_to_second_purchase <= {days}) IS TRUE"
            )
            for days in REPEAT_WINDOW_DAYS
        },
    }
    signups = users.withColumnRenamed("created_at", "signup_at")
    return signups.join(totals, "user_id", "left").withColumns(derived_columns)


def customers_mart(
    totals: DataFrame, users: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the published customer table. Orders with a null or unknown user are excluded."""
    users = with_country_names(users, countries, ["ip_country"], spread_by="user_id")
    return build_customer_profiles(users, totals).selectExpr(*MART_COLUMNS)
