"""Reports on purchase frequency and time to repurchase."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamledger.functions.columns import Expression, aliased_columns
from roamledger.functions.money import percent, rounded_ratio
from roamledger.functions.times import days_between, time_literal
from roamledger.operators.reshape import fill_gaps

# Frequency bucket labels, keyed by each bucket's minimum purchase count.
FREQUENCY_BUCKETS = {1: "1 (one-time)", 2: "2", 3: "3", 4: "4-5", 6: "6-10", 11: "11+"}
POWER_USER_PURCHASES = 6


def frequency_distribution(customers: DataFrame) -> DataFrame:
    """Count buyers in each purchase frequency bucket."""
    bucket = F.coalesce(
        *(
            F.expr(f"IF(total_purchases >= {min_purchases}, '{label}', NULL)")
            for min_purchases, label in reversed(FREQUENCY_BUCKETS.items())
        )
    )
    share = percent("customers", "sum(customers) OVER ()")
    return (
        customers.filter("total_purchases >= 1")
        .groupBy(*aliased_columns(purchase_bucket=bucket))
        .agg(*aliased_columns(customers="count(*)", sort_key="min(total_purchases)"))
        .select(
            "purchase_bucket",
            "customers",
            *aliased_columns(pct_of_total=share),
            "sort_key",
        )
        .orderBy("sort_key")
    )


def frequency_summary(customers: DataFrame) -> DataFrame:
    """Count buyers, repeat buyers and power users, and compute the repeat buyer rate."""
    thresholds = {"buyers": 1, "repeat_buyers": 2, "power_users": POWER_USER_PURCHASES}
    counts = aliased_columns(
        **{name: f"count_if(total_purchases >= {n})" for name, n in thresholds.items()}
    )
    return customers.agg(*counts).withColumn(
        "repeat_buyer_pct", percent("repeat_buyers", "buyers")
    )


def wait_histogram(customers: DataFrame, width: int = 7) -> DataFrame:
    """Build a histogram of days to second purchase, with the exact median.

    The last bin includes its upper edge. Customers are pre-aggregated by day count, so the median
    sorts only the distinct day counts instead of every customer.
    """
    last_bin = f"greatest(ceil(max(days) OVER () / {width}), 1) - 1"

    def days_at_rank(rank: str) -> str:
        return f"min(IF(so_far >= {rank}, days, NULL)) OVER ()"

    bins = (
        customers.filter("days_to_second_purchase IS NOT NULL")
        .groupBy(*aliased_columns(days="days_to_second_purchase"))
        .count()
        .selectExpr(
            "*", "sum(count) OVER (ORDER BY days) AS so_far", "sum(count) OVER () AS n"
        )
        .selectExpr(
            "count",
            f"least(days DIV {width}, {last_bin}) AS bin",
            f"({days_at_rank('(n + 1) DIV 2')} + {days_at_rank('n DIV 2 + 1')}) / 2 AS median_days",
        )
        .groupBy("bin", "median_days")
        .agg(*aliased_columns(customers="sum(count)"))
    )
    bin_edges = aliased_columns(
        bin_start=f"bin * {width}", bin_end=f"(bin + 1) * {width}"
    )
    all_bins = fill_gaps(bins, "bin", ["customers"], first="0")
    return all_bins.select(*bin_edges, "customers", "median_days")


def wait_summary(customers: DataFrame) -> DataFrame:
    """Summarize repeat customers' days to second purchase and the share within 90 and 365 days."""
    return customers.filter("is_repeat_purchaser").agg(
        *aliased_columns(
            repeat_customers="count(*)",
            **_avg_and_median_days("days_to_second_purchase"),
            within_90d="count_if(has_repeat_within_90d)",
            pct_within_90d=percent("count_if(has_repeat_within_90d)", "count(*)"),
            pct_within_365d=percent("count_if(has_repeat_within_365d)", "count(*)"),
        )
    )


def waits_by_purchase_number(orders: DataFrame, up_to: int = 8) -> DataFrame:
    """Compute the average and median days since the previous purchase, by purchase number."""
    return (
        orders.filter(f"customer_purchase_number <= {up_to}")
        .dropna(subset="days_since_previous_purchase")
        .groupBy(*aliased_columns(purchase_num="customer_purchase_number"))
        .agg(
            *aliased_columns(
                orders="count(*)",
                **_avg_and_median_days("days_since_previous_purchase"),
            )
        )
        .orderBy("purchase_num")
    )


def _avg_and_median_days(days_col: str) -> dict[str, Expression]:
    return {
        "avg_days": rounded_ratio(f"sum({days_col})", f"count({days_col})"),
        "median_days": f"percentile_approx({days_col}, 0.5)",
    }


def compute_repurchase_curves(customers: DataFrame, as_of: date) -> DataFrame:
    """Estimate each channel's cumulative probability of a second purchase by day (Kaplan-Meier).

    Customers without a second purchase are right-censored at ``as_of``.
    """
    as_of_literal = time_literal(as_of)
    duration_days = F.coalesce(
        "days_to_second_purchase", days_between("first_purchase_at", as_of_literal)
    )
    running_window = Window.partitionBy("acquisition_channel").orderBy("days")
    survival_probability = F.product(F.expr("1 - repeats / at_risk")).over(
        running_window
    )
    at_risk = "sum(customers) OVER (PARTITION BY acquisition_channel ORDER BY days DESC) AS at_risk"
    return (
        customers.filter(f"first_purchase_at < {as_of_literal}")
        .filter("NOT is_repeat_purchaser OR days_to_second_purchase IS NOT NULL")
        .groupBy("acquisition_channel", *aliased_columns(days=duration_days))
        .agg(
            *aliased_columns(
                customers="count(*)", repeats="count_if(is_repeat_purchaser)"
            )
        )
        .selectExpr("acquisition_channel", "days", at_risk, "repeats")
        .filter("repeats > 0")
        .withColumn("repeat_probability", 1 - survival_probability)
    )
