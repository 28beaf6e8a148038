"""Acquisition reports: channels, the signup funnel, and new versus returning customer revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import round_to_cents, percent, total, usd_difference
from roamledger.functions.times import trunc_to_month
from roamledger.models.orders import HISTORY_ORDER, IS_PURCHASE
from roamledger.operators.skew import sort_key_expr

_PURCHASE_COUNT_EXPRS = {
    "first_purchases": "count_if(purchases > 0)",
    "repeat_purchases": "nvl(sum(greatest(purchases - 1, 0)), 0)",
}
_TOTAL_PURCHASES_EXPR = "first_purchases + repeat_purchases"


def _buyers(orders: DataFrame) -> DataFrame:
    """Aggregate each user's purchase count, revenue and first-purchase revenue without a window."""
    revenue = "IF(order_is_completed, order_amount_usd, NULL)"
    first_revenue = f"min_by({revenue}, {sort_key_expr(HISTORY_ORDER)}) FILTER (WHERE {IS_PURCHASE})"
    aggs = aliased_columns(
        purchases=f"count_if({IS_PURCHASE})",
        earned=f"sum({revenue})",
        first_earned=first_revenue,
    )
    return orders.groupBy("user_id").agg(*aggs)


def new_versus_returning(orders: DataFrame) -> DataFrame:
    """Split purchases and revenue between new and returning customers.

    A refunded order counts as a purchase but contributes no revenue.
    """
    aggs = aliased_columns(
        **_PURCHASE_COUNT_EXPRS, new=total("first_earned"), revenue=total("earned")
    )
    totals = (
        _buyers(orders)
        .agg(*aggs)
        .withColumn("repeat", usd_difference("revenue", "new"))
    )
    return totals.select(
        *_PURCHASE_COUNT_EXPRS,
        *aliased_columns(
            new_customer_rate_pct=percent("first_purchases", _TOTAL_PURCHASES_EXPR),
            new_customer_revenue_usd=round_to_cents("new"),
            repeat_customer_revenue_usd=round_to_cents("repeat"),
            repeat_revenue_share_pct=percent("repeat", "revenue"),
        ),
    )


def channels(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Rank channels by revenue and compare each one's repeat purchase rate to the overall rate."""
    total_repeats = "sum(repeat_purchases) OVER ()"
    total_purchases = f"sum({_TOTAL_PURCHASES_EXPR}) OVER ()"
    aggs = aliased_columns(
        customers="count(*)", **_PURCHASE_COUNT_EXPRS, revenue=total("earned")
    )
    rounded_metrics = {
        "repeat_purchase_pct": percent("repeat_purchases", _TOTAL_PURCHASES_EXPR),
        "total_revenue_usd": round_to_cents("revenue"),
    }
    comparison_columns = aliased_columns(
        overall_repeat_pct=f"try_divide(100 * {total_repeats}, {total_purchases})",
        at_or_above_overall=f"(repeat_purchase_pct * {total_purchases} >= 100 * {total_repeats}) IS TRUE",
        revenue_rank="bigint(row_number() OVER (ORDER BY total_revenue_usd DESC, channel))",
    )
    return (
        _buyers(orders)
        .join(users, "user_id")
        .groupBy(*aliased_columns(channel="acquisition_channel"))
        .agg(*aggs)
        .filter("channel IS NOT NULL")
        .withColumns(rounded_metrics)
        .drop("revenue")
        .select("*", *comparison_columns)
        .orderBy("revenue_rank")
    )


def funnel(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count users at each funnel stage by signup month and channel.

    Also counts the users who purchased after a failed first attempt.
    """
    user_stats = orders.groupBy("user_id").agg(
        *aliased_columns(
            purchases=f"count_if({IS_PURCHASE})",
            began_badly=f"min_by(order_is_failed, {sort_key_expr(HISTORY_ORDER)})",
        )
    )
    stage_counts = aliased_columns(
        signups="count(*)",
        attempted="count(purchases)",
        purchased="count_if(purchases >= 1)",
        repeated="count_if(purchases >= 2)",
        first_attempt_failed="count_if(began_badly)",
        recovered="count_if(began_badly AND purchases >= 1)",
    )
    return (
        users.join(user_stats, "user_id", "left")
        .groupBy(
            *aliased_columns(signup_month=trunc_to_month("created_at")),
            "acquisition_channel",
        )
        .agg(*stage_counts)
        .withColumn("purchase_rate", F.expr("purchased / signups"))
    )
