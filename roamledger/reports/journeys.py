"""Customer journey reports: failure recovery, package switches, double charges and destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import days_between, minutes_between
from roamledger.models.orders import HISTORY_ORDER, IS_PURCHASE
from roamledger.operators.graph import page_rank
from roamledger.operators.sequence import (
    next_value,
    previous_value,
    with_window_columns,
)
from roamledger.storage.scratch import materialize

_ATTEMPT_COLUMNS = (
    "order_id",
    "customer_attempt_number",
    "order_created_at",
    "order_payment_method",
)
RECOVERY_COLUMNS = ("user_id", "order_is_failed", *_ATTEMPT_COLUMNS)

DOUBLE_CHARGE_MINUTES = 60

# Columns that must match for two orders to count as the same purchase.
_DOUBLE_CHARGE_MATCH_COLUMNS = (
    "order_esim_package",
    "order_destination_country",
    "order_currency",
    "order_amount_local",
)


def recoveries(orders: DataFrame) -> DataFrame:
    """Match each failed order to the user's next purchase, if any, with no time limit."""
    attempts = orders.filter("user_id IS NOT NULL")
    next_purchase = {
        "next": next_value(f"struct({', '.join(_ATTEMPT_COLUMNS)})", where=IS_PURCHASE)
    }
    outcome_columns = aliased_columns(
        next_purchase_id="next.order_id",
        attempts_needed="next.customer_attempt_number - customer_attempt_number",
        minutes_to_purchase=minutes_between(
            "order_created_at", "next.order_created_at"
        ),
        switched_method="""IF(next IS NULL, NULL,
                              next.order_payment_method IS DISTINCT FROM order_payment_method)""",
    )
    return (
        with_window_columns(
            attempts, "user_id", ["customer_attempt_number"], next_purchase
        )
        .filter("order_is_failed")
        .select("order_id", "user_id", *outcome_columns)
    )


def _pair_consecutive_purchases(
    orders: DataFrame, column: str, outline: DataFrame | None
) -> DataFrame:
    """Add the previous purchase's ``column`` and timestamp to each purchase as a ``before`` struct.

    Each user's first purchase is dropped.
    """
    purchases = orders.filter(f"{IS_PURCHASE} AND user_id IS NOT NULL")
    purchases = purchases.select("user_id", *HISTORY_ORDER, column)
    lag_columns = {"before": previous_value(f"struct({column}, order_created_at)")}
    paired = with_window_columns(
        purchases, "user_id", HISTORY_ORDER, lag_columns, outline
    )
    return paired.filter("before IS NOT NULL")


def package_switches(orders: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Count package-to-package transitions, with their share and average days between purchases."""
    share = "switches / sum(switches) OVER (PARTITION BY from_package) AS share_of_from"
    return (
        _pair_consecutive_purchases(orders, "order_esim_package", outline)
        .groupBy(
            *aliased_columns(
                from_package="before.order_esim_package",
                to_package="order_esim_package",
            )
        )
        .agg(
            *aliased_columns(
                switches="count(*)",
                customers="count(DISTINCT user_id)",
                avg_days_between=F.avg(
                    days_between("before.order_created_at", "order_created_at")
                ),
            )
        )
        .selectExpr("* EXCEPT (avg_days_between)", share, "avg_days_between")
    )


def double_charges(orders: DataFrame) -> DataFrame:
    """Find completed orders that duplicate one by the same user within ``DOUBLE_CHARGE_MINUTES``.

    A customer who retries a payment that only appeared to fail is charged twice, even if they
    bought something else in between. Orders with a null in any match column are excluded.
    """
    completed = materialize(
        orders.filter("order_is_completed")
        .dropna(subset=["user_id", "order_created_at", *_DOUBLE_CHARGE_MATCH_COLUMNS])
        .selectExpr(
            *HISTORY_ORDER,
            f"struct(user_id, {', '.join(_DOUBLE_CHARGE_MATCH_COLUMNS)}) AS purchase",
        )
    )
    lag_columns = {"before": previous_value("struct(order_id, order_created_at)")}
    gap_minutes = minutes_between("before.order_created_at", "order_created_at")
    duplicate_columns = aliased_columns(
        user_id="purchase.user_id", repeats_order_id="before.order_id"
    )
    return (
        with_window_columns(completed, "purchase", HISTORY_ORDER, lag_columns)
        .select("order_id", *duplicate_columns, gap_minutes.alias("minutes_apart"))
        .filter(f"minutes_apart <= {DOUBLE_CHARGE_MINUTES}")
    )


def destination_ranks(orders: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Compute each destination's PageRank in the graph of customers' consecutive trips."""
    destination_col = "order_destination_country"
    edges = materialize(
        _pair_consecutive_purchases(orders, destination_col, outline)
        .select(
            *aliased_columns(source=f"before.{destination_col}", target=destination_col)
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(*aliased_columns(weight="count(*)"))
    )
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, came, left)"
        )
        .groupBy("node")
        .agg(*aliased_columns(moves_in="sum(came)", moves_out="sum(left)"))
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "destination_country"
    )
