"""Type 2 slowly changing dimensions (SCD2): version histories and point-in-time joins.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The open version of
a key has a null ``valid_to``. A key that is deleted from the source stays open.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.times import to_epoch_month, time_literal
from roamledger.operators.joins import join_dimension


def build_version_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Build an SCD2 history from full snapshots of a source, each dated by ``timestamp_col``.

    Duplicates are dropped first, so a key's window partition has at most one row per snapshot.
    """
    over = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    return (
        snapshots.selectExpr(key, f"{timestamp_col} AS valid_from", *tracked_cols)
        .distinct()
        .withColumn("_before", F.expr(f"lag({tracked_struct}) {over}"))
        .filter(f"_before IS DISTINCT FROM {tracked_struct}")
        .selectExpr(
            key, "valid_from", f"lead(valid_from) {over} AS valid_to", *tracked_cols
        )
    )


def extend_version_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Apply further snapshots and return the previously open versions along with any new ones.

    Snapshots that the history already covers have no effect, so they are safe to replay.
    """
    current_df = history.filter("valid_to IS NULL").selectExpr(
        key, f"valid_from AS {timestamp_col}", *tracked_cols
    )
    open_since_df = current_df.selectExpr(key, f"{timestamp_col} AS _open_since")
    newer_df = snapshots.join(open_since_df, key, "left").filter(
        f"({timestamp_col} <= _open_since) IS NOT TRUE"
    )
    return build_version_history(
        current_df.union(newer_df.select(*current_df.columns)),
        key,
        tracked_cols,
        timestamp_col,
    )


def compute_version_changes(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_at: datetime,
) -> DataFrame:
    """Return the versions that a new snapshot closes or opens, to upsert into the history.

    A snapshot older than a key's open version is ignored for that key. A snapshot with the same
    timestamp overwrites the open version instead of closing it.
    """
    snapshot_ts = time_literal(snapshot_at)
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    current_df = history.filter("valid_to IS NULL").selectExpr(
        key, "valid_from AS _open_since", f"{tracked_struct} AS _open"
    )
    closed_version = f"struct(_open_since AS valid_from, {snapshot_ts} AS valid_to, _open AS _values)"
    new_version = f"struct({snapshot_ts} AS valid_from, NULL AS valid_to, {tracked_struct} AS _values)"
    return (
        snapshot.join(current_df, key, "left")
        .filter(
            f"_open IS NULL OR (_open != {tracked_struct} AND _open_since <= {snapshot_ts})"
        )
        .selectExpr(key, f"inline(array({closed_version}, {new_version}))")
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select(key, "valid_from", "valid_to", "_values.*")
    )


def join_current_version(
    facts: DataFrame, history: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left-join each fact to the current version of its key."""
    return join_dimension(
        facts, history.filter("valid_to IS NULL"), on, spread_by=spread_by
    )


def join_version_as_of(
    facts: DataFrame, history: DataFrame, on: str, timestamp_col: str, spread_by: str
) -> DataFrame:
    """Left-join each fact to the version that was valid at its ``timestamp_col``.

    The month is part of the join key, so a fact is compared only with the versions of its month
    rather than the key's whole history. Later months are clamped to the month of the last change.
    """
    last_month = history.select(F.max(to_epoch_month("valid_from"))).scalar()
    monthly_versions_df = (
        history.withColumn("_until", F.coalesce(to_epoch_month("valid_to"), last_month))
        .withColumn(
            "_month", F.explode(F.sequence(to_epoch_month("valid_from"), "_until"))
        )
        .drop("_until")
    )
    facts_with_month_df = facts.withColumn(
        "_fact_month", F.least(to_epoch_month(timestamp_col), last_month)
    )
    as_of_condition = f"_fact_month = _month AND valid_from <= {timestamp_col} AND (valid_to > {timestamp_col} OR valid_to IS NULL)"
    joined_df = join_dimension(
        facts_with_month_df,
        monthly_versions_df,
        on,
        spread_by=spread_by,
        where=as_of_condition,
    )
    return joined_df.drop("_fact_month", "_month")
