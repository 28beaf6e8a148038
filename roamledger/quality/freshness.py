"""Freshness checks that verify the sources are still receiving records."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import hours_between, time_literal
from roamledger.models.staging import stage_users
from roamledger.operators.reshape import union_all
from roamledger.quality.checks import ERROR, PASS, WARN
from roamledger.sources.raw import Sources

WARN_AFTER_HOURS = 36
ERROR_AFTER_HOURS = 72


def compute_freshness(
    tables: Mapping[str, DataFrame],
    loaded_at_col: str,
    check_times: Sequence[datetime],
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age in hours of each table's latest record at each check time.

    An empty table gets the ``error`` outcome.
    """
    latest_df = union_all(
        df.agg(
            *aliased_columns(
                source_name=f"'{name}'", max_loaded_at=f"max({loaded_at_col})"
            )
        )
        for name, df in tables.items()
    )
    time_literals = ", ".join(map(time_literal, check_times))
    outcome_expr = f"""CASE WHEN age_hours <= {warn_after_hours} THEN '{PASS}'
                       WHEN age_hours <= {error_after_hours} THEN '{WARN}' ELSE '{ERROR}' END"""
    return (
        latest_df.selectExpr(
            "source_name",
            f"explode(array({time_literals})) AS checked_at",
            "max_loaded_at",
        )
        .withColumn("age_hours", hours_between("max_loaded_at", "checked_at"))
        .withColumn("outcome", F.expr(outcome_expr))
    )


def check_freshness(sources: Sources, *check_times: datetime) -> DataFrame:
    """Check the freshness of orders and users. Exchange rates have no timestamp to check."""
    tables = {
        "raw_orders": sources["raw_orders"],
        "raw_users": stage_users(sources["raw_users"]),
    }
    return compute_freshness(tables, "created_at", check_times)
