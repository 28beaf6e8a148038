"""Source data profiling: null rates, cardinality, value skew and unresolved lookup codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import Expression, aliased_columns
from roamledger.functions.times import format_month, trunc_to_month
from roamledger.models.staging import PACKAGE_UNITS, UNLIMITED_LABEL
from roamledger.operators.reshape import unpivot_expressions, union_all

# 2^14 HyperLogLog registers give a standard error of 0.8% in the distinct count.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.2% of the row count.
_TRACKED_VALUES = 1024
# Sketches are first merged into this many groups, so no single task receives all of them.
_MERGE_GROUPS = 64


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and approximate distinct and top-value counts per column.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    sketches_df = union_all(_build_sketches(name, df) for name, df in tables.items())
    top_value_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(frequent, {_TRACKED_VALUES}), 1)"
    )
    return sketches_df.groupBy("table_name", "column_name").agg(
        *aliased_columns(
            row_count="sum(rows)",
            null_count="sum(rows) - sum(filled)",
            distinct_values="hll_sketch_estimate(hll_union_agg(seen))",
            top_value_rows=f"coalesce(get({top_value_expr}, 0).count, least(sum(filled), 1))",
        )
    )


def _build_sketches(table_name: str, df: DataFrame) -> DataFrame:
    hash_exprs = {
        name: f"IF({name} IS NULL, NULL, xxhash64({name}))" for name in df.columns
    }
    # Add a zero-weight row so that an empty table's columns still appear in the profile.
    weighted_df = df.withColumn("_weight", F.lit(1)).unionByName(
        df.sparkSession.sql("SELECT 0 AS _weight"), allowMissingColumns=True
    )
    return (
        unpivot_expressions(weighted_df, hash_exprs, "column_name", "_hash")
        .withColumn("_group", F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})"))
        .groupBy("column_name", "_group")
        .agg(
            *aliased_columns(
                table_name=f"'{table_name}'",
                rows="sum(_weight)",
                filled="count(_hash)",
                seen=f"hll_sketch_agg(_hash, {_DISTINCT_SKETCH_BITS})",
                frequent=f"""approx_top_k_accumulate(_hash, {_TRACKED_VALUES})
                             FILTER (WHERE _hash IS NOT NULL)""",
            )
        )
    )


def profile_nulls(
    df: DataFrame, column: str, dimensions: Mapping[str, Expression]
) -> DataFrame:
    """Return a column's null rate for each segment of each dimension, and overall."""
    over_dimension = "OVER (PARTITION BY dimension)"
    return (
        unpivot_expressions(df, dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*aliased_columns(rows="count(*)", null_rows=f"count_if({column} IS NULL)"))
        .selectExpr(
            "*",
            "null_rows / rows AS null_rate",
            f"sum(null_rows) {over_dimension} / sum(rows) {over_dimension} AS overall_null_rate",
        )
    )


def profile_signup_country_nulls(users_df: DataFrame) -> DataFrame:
    """Return the signup country null rate by platform, acquisition channel and signup month."""
    dimensions = {
        "platform": "platform",
        "acquisition_channel": "acquisition_channel",
        "signup_month": format_month("created_at"),
    }
    profile_df = profile_nulls(users_df, "ip_country", dimensions)
    return profile_df.withColumnsRenamed({"rows": "users", "null_rows": "null_users"})


def profile_card_country_nulls(latest_orders_df: DataFrame) -> DataFrame:
    """Return the card country null rate by payment method and month.

    The method's previous-month and overall rates are included for comparison.
    """
    over_method = "OVER (PARTITION BY payment_method)"
    over_months = "OVER (PARTITION BY payment_method ORDER BY order_month)"
    return (
        latest_orders_df.filter("created_at IS NOT NULL")
        .groupBy(
            "payment_method", *aliased_columns(order_month=trunc_to_month("created_at"))
        )
        .agg(
            *aliased_columns(
                orders="count(*)", null_orders="count_if(card_country IS NULL)"
            )
        )
        .withColumn("null_rate", F.expr("null_orders / orders"))
        .selectExpr(
            "*",
            f"""IF(add_months(lag(order_month) {over_months}, 1) = order_month,
                   lag(null_rate) {over_months}, NULL) AS previous_null_rate""",
            f"sum(null_orders) {over_method} / sum(orders) {over_method} AS method_null_rate",
        )
    )


def audit_package_labels(staged_orders_df: DataFrame) -> DataFrame:
    """Return each package label, its parsed values, and whether it has the expected format."""
    category_expr = rf"""CASE WHEN nvl(esim_package, '') = '' THEN 'missing'
                        WHEN esim_package = '{UNLIMITED_LABEL}' THEN 'unlimited'
                        WHEN esim_package RLIKE r'\A[0-9]+GB - [0-9]+ Days\z' THEN 'regular'
                        ELSE 'unexpected' END"""
    return staged_orders_df.groupBy("esim_package", *PACKAGE_UNITS).agg(
        *aliased_columns(
            verdict=category_expr,
            orders="count(DISTINCT order_id)",
            first_seen_at="min(updated_at)",
        )
    )


def find_unresolved_codes(enriched_df: DataFrame) -> DataFrame:
    """Return the currency codes with a missing or zero rate and the country codes with no name."""
    country_cols = {
        "card_country": "order_card_country",
        "destination_country": "order_destination_country",
        "ip_country": "user_signup_ip_country",
    }
    unresolved_exprs = {
        "currency": "IF(nvl(usd_rate, 0) = 0, order_currency, NULL)"
    } | {
        lookup: f"IF({code_col}_name IS NULL, {code_col}, NULL)"
        for lookup, code_col in country_cols.items()
    }
    problem_expr = "IF(lookup = 'currency' AND usd_rate = 0, 'zero_rate', 'missing')"
    return (
        unpivot_expressions(enriched_df, unresolved_exprs, "lookup", "code")
        .filter("code IS NOT NULL")
        .groupBy("lookup", "code", *aliased_columns(problem=problem_expr))
        .agg(
            *aliased_columns(
                orders="count(*)",
                customers="count(DISTINCT user_id)",
                last_order_at="max(order_created_at)",
            )
        )
    )
