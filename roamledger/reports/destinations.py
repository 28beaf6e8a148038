"""Revenue and active package reports by destination country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import safe_divide, total
from roamledger.operators.reshape import fill_gaps
from roamledger.storage.scratch import materialize

# Exceeds any valid date range, but is small enough to add to an epoch day without overflow.
_UNBOUNDED_DAYS = 10**12


def top_destinations(orders: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` destinations by revenue for each customer home country."""
    country_pairs = (
        orders.filter("order_is_completed")
        .groupBy(
            *aliased_columns(
                home_country="user_signup_ip_country",
                destination_country="order_destination_country",
                destination_name="order_destination_country_name",
            )
        )
        .agg(
            *aliased_columns(
                orders="count(*)",
                customers="count(DISTINCT user_id)",
                revenue_usd=total("order_amount_usd"),
            )
        )
        .dropna(subset=["home_country", "destination_country"])
    )
    rank_window = "OVER (PARTITION BY home_country ORDER BY revenue_usd DESC, destination_country)"
    share = safe_divide(
        "revenue_usd", "sum(revenue_usd) OVER (PARTITION BY home_country)"
    )
    return country_pairs.select(
        "home_country",
        *aliased_columns(destination_rank=f"bigint(row_number() {rank_window})"),
        *country_pairs.columns[1:],
        *aliased_columns(revenue_share=share),
    ).filter(f"destination_rank <= {top}")


def active_packages(latest: DataFrame) -> DataFrame:
    """Count active packages and the customers who hold them, by day and destination.

    Uses a running sum of deltas instead of exploding each package into one row per day. A package
    emits +1 on its first day and -1 after its last. Customers are counted the same way, but only
    for the days not covered by their earlier packages.
    """
    intervals = (
        latest.filter(
            "is_completed AND created_at IS NOT NULL AND package_validity_days >= 1"
        )
        .withColumn("starts", F.expr("bigint(unix_date(date(created_at)))"))
        .withColumn(
            "ends", F.expr(f"starts + least(package_validity_days, {_UNBOUNDED_DAYS})")
        )
        .groupBy("destination_country", "user_id", "starts", "ends")
        .count()
    )
    max_previous_end = """max(ends) OVER (PARTITION BY destination_country, user_id ORDER BY starts, ends
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    deltas_expr = """stack(3, starts,    count, count,  0,
                        held_from, 0L,    0L,     holder,
                        ends,      0L,    -count, -holder) AS (day, started, packages, holders)"""
    counters = ("started", "packages", "holders")
    daily_deltas = materialize(
        intervals.withColumn(
            "held_from", F.expr(f"greatest(starts, {max_previous_end})")
        )
        .withColumn("holder", F.expr("int(user_id IS NOT NULL AND held_from < ends)"))
        .selectExpr("destination_country", deltas_expr)
        .groupBy("destination_country", "day")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in counters}))
    )
    last_start_day = daily_deltas.filter("started > 0").select(F.max("day")).scalar()
    daily_deltas = daily_deltas.withColumn("horizon", last_start_day).filter(
        "day <= horizon"
    )
    running_window = "OVER (PARTITION BY destination_country ORDER BY day)"
    return (
        fill_gaps(
            daily_deltas, "day", counters, by=["destination_country"], last="horizon"
        )
        .selectExpr(
            "date_from_unix_date(day) AS active_date",
            "destination_country",
            f"sum(packages) {running_window} AS active_packages",
            f"sum(holders) {running_window} AS active_customers",
            "started AS started_packages",
        )
        .filter("active_packages > 0")
    )
