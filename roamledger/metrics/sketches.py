"""Approximate metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import trunc_to_month
from roamledger.operators.joins import join_dimension
from roamledger.storage.scratch import materialize

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def customer_sketches(latest_orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per month and destination."""
    return (
        latest_orders.dropna(subset=["user_id", "created_at", "destination_country"])
        .groupBy(
            *aliased_columns(order_month=trunc_to_month("created_at")),
            "destination_country",
        )
        .agg(
            *aliased_columns(
                orders="count(*)",
                customers=F.hll_sketch_agg("user_id", CUSTOMER_SKETCH_BITS),
            )
        )
    )


def estimate_customers_with_subtotals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month, by destination, by both and overall."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(customers))"
    return sketches.cube("order_month", "destination_country").agg(
        *aliased_columns(orders="sum(orders)", unique_customers=estimate_expr)
    )


def order_value_quantiles(
    orders: DataFrame, group_col: str = "order_destination_country"
) -> DataFrame:
    """Return the exact count and mean, and approximate quantiles, of completed order values.

    Spark's quantile sketch uses doubles, so a second pass recovers each quantile's decimal value.
    """
    order_values = orders.filter(
        "order_is_completed AND order_amount_usd IS NOT NULL"
    ).selectExpr("order_id", group_col, "order_amount_usd AS value")
    probabilities = f"array({', '.join(map(str, QUANTILES.values()))})"
    approx_quantiles = order_values.groupBy(group_col).agg(
        *aliased_columns(
            rough=f"percentile_approx(double(value), {probabilities}, {QUANTILE_ACCURACY})"
        )
    )
    quantile_exprs = {
        name: f"min(IF(double(value) >= rough[{index}], value, NULL))"
        for index, name in enumerate(QUANTILES)
    }
    return (
        join_dimension(
            order_values,
            materialize(approx_quantiles),
            group_col,
            spread_by="order_id",
            nulls_match=True,
        )
        .groupBy(group_col)
        .agg(
            *aliased_columns(
                orders="count(*)",
                average_order_value_usd="double(avg(value))",
                **quantile_exprs,
            )
        )
    )
