"""Reports on how exchange rate movements and late updates affect previously reported revenue."""

from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import to_usd, total, usd_difference
from roamledger.functions.times import days_between, trunc_to_month
from roamledger.models.history import convert_to_usd
from roamledger.operators.joins import join_dimension
from roamledger.operators.sequence import next_value, with_window_columns


def _with_usd_as_of(
    orders: DataFrame, rate_history: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    return convert_to_usd(orders, rate_history, time_col).selectExpr(
        *orders.columns, f"amount_usd AS {output_col}"
    )


def _with_usd_at_current_rates(
    orders: DataFrame, rates: DataFrame, output_col: str
) -> DataFrame:
    with_rates = join_dimension(orders, rates, "currency", spread_by="order_id")
    return with_rates.withColumn(output_col, to_usd("amount", "usd_rate")).drop(
        "usd_rate"
    )


def compute_fx_revaluation(
    latest_orders: DataFrame, rate_history: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare revenue at order-date and current exchange rates, by month and currency.

    Only orders that have both values are summed, so that the two sums cover the same orders.
    """
    completed = latest_orders.filter("is_completed").select(
        "order_id", "currency", "amount", "created_at"
    )
    converted = _with_usd_as_of(
        _with_usd_at_current_rates(completed, rates, "now"),
        rate_history,
        "created_at",
        "before",
    )
    is_priced = "before IS NOT NULL AND now IS NOT NULL"
    aggs = aliased_columns(
        orders="count(*)",
        priced_orders=f"count_if({is_priced})",
        historical_usd=total("before", is_priced),
        current_usd=total("now", is_priced),
    )
    return (
        converted.groupBy(
            *aliased_columns(order_month=trunc_to_month("created_at")), "currency"
        )
        .agg(*aggs)
        .withColumn("difference_usd", usd_difference("current_usd", "historical_usd"))
    )


def compute_refund_fx_gains(
    latest_orders: DataFrame, rate_history: DataFrame
) -> DataFrame:
    """Compute each refunded order's USD value when charged and when refunded, and the FX gain."""
    base_columns = ("order_id", "currency", "amount")
    refunds = latest_orders.filter("is_refunded").select(
        *base_columns, "created_at", "updated_at"
    )
    with_charged_usd = _with_usd_as_of(
        refunds, rate_history, "created_at", "charged_usd"
    )
    return _with_usd_as_of(
        with_charged_usd, rate_history, "updated_at", "refunded_usd"
    ).select(
        *base_columns,
        "charged_usd",
        "refunded_usd",
        *aliased_columns(
            fx_gain_usd=usd_difference("charged_usd", "refunded_usd"),
            days_to_refund=days_between("created_at", "updated_at"),
        ),
    )


def restatements(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each month's completed orders and revenue at month-end close with current values.

    An order's state at close is its latest log row before the close.
    """
    changes = staged.select(
        "order_id", "updated_at", "created_at", "is_completed", "currency", "amount"
    ).distinct()
    lead_columns = {"replaced_at": next_value("updated_at")}
    versions = with_window_columns(
        changes, "order_id", ["updated_at"], lead_columns, outline=staged
    )
    close_date = "add_months(order_month, 1)"
    completed_at_close = f"""is_completed AND (date(updated_at) >= {close_date}) IS NOT TRUE
                   AND (date(replaced_at) < {close_date}) IS NOT TRUE"""
    completed_now = "is_completed AND replaced_at IS NULL"
    aggs = aliased_columns(
        orders_at_close=f"count_if({completed_at_close})",
        orders_now=f"count_if({completed_now})",
        revenue_at_close_usd=total("usd", completed_at_close),
        revenue_now_usd=total("usd", completed_now),
    )
    return (
        _with_usd_at_current_rates(
            versions.filter("created_at IS NOT NULL"), rates, "usd"
        )
        .withColumn("order_month", trunc_to_month("created_at"))
        .groupBy("order_month")
        .agg(*aggs)
        .withColumn(
            "restated_usd", usd_difference("revenue_now_usd", "revenue_at_close_usd")
        )
    )
