"""Analysis of late-arriving status changes."""

from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import hours_between


def needed_lookbacks(deliveries: DataFrame, run_hour: int = 8) -> DataFrame:
    """Report the status changes covered and missed for each lookback that some change requires.

    A daily run at ``run_hour`` with an n-day lookback reads whatever has arrived for yesterday and
    the n days before it. A change's arrival time is its first delivery, and an order is stale if
    its latest change is missed. The unpartitioned window functions see only one row per lookback.
    """
    day_before_first_run = (
        f"date(arrived_at - INTERVAL {run_hour} HOURS - INTERVAL 1 MICROSECOND)"
    )
    lookback_expr = (
        f"bigint(greatest(datediff({day_before_first_run}, date(updated_at)), 0))"
    )
    changes_df = (
        deliveries.filter("updated_at IS NOT NULL")
        .groupBy("order_ref", "updated_at")
        .agg(*aliased_columns(arrived_at="min(loaded_at)"))
        .select("*", *aliased_columns(lookback_days=lookback_expr))
        .withColumn("hours", hours_between("updated_at", "arrived_at"))
    )
    delay_aggs = aliased_columns(
        status_changes="count(*)",
        avg_delay_hours="avg(hours)",
        max_delay_hours="max(hours)",
    )
    latest_lookback_agg = aliased_columns(
        lookback_days="max_by(lookback_days, updated_at)"
    )
    orders_df = changes_df.groupBy("order_ref").agg(*latest_lookback_agg)
    over_longer_lookbacks = "OVER (ORDER BY lookback_days DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    coverage_expr = "sum(status_changes) OVER (ORDER BY lookback_days) / sum(status_changes) OVER ()"
    return (
        changes_df.groupBy("lookback_days")
        .agg(*delay_aggs)
        .join(orders_df.groupBy("lookback_days").count(), "lookback_days", "left")
        .selectExpr(
            "* EXCEPT (count)",
            f"nvl(sum(status_changes) {over_longer_lookbacks}, 0) AS missed_changes",
            f"nvl(sum(count) {over_longer_lookbacks}, 0) AS stale_orders",
            f"{coverage_expr} AS covered_share",
        )
    )
