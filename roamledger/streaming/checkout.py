"""Streaming jobs that track payment failure rates and checkout sessions."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.models.staging import stage_orders
from roamledger.operators.joins import with_keys, without_keys
from roamledger.operators.reshape import union_all
from roamledger.plans.warehouse import Warehouse
from roamledger.storage.merge import ChangeSet, replace_if_greater
from roamledger.storage.scratch import Scratch
from roamledger.storage.table import Table
from roamledger.streaming.job import StreamJob

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

# Maximum inactivity gap between two attempts in the same session.
SESSION_GAP = "30 minutes"


def watch_payment_failures(warehouse: Warehouse, raw_orders: DataFrame) -> StreamJob:
    """Maintain sliding-window failure rates per payment method, recomputing affected windows."""
    outcomes, windows = map(
        warehouse.table, ("payment_outcomes", "payment_failure_windows")
    )
    status_changes = (
        stage_orders(raw_orders)
        .filter("updated_at IS NOT NULL")
        .select("order_id", "updated_at", "payment_method", "is_failed")
    )

    def process_batch(batch_df: DataFrame) -> None:
        outcomes.insert_new(batch_df.distinct())
        with Scratch(warehouse.spark) as scratch:
            affected = scratch.save(
                _with_sliding_window(batch_df).select("window").distinct()
            )
            bounds = affected.selectExpr(
                "explode(array(window.start, window.end)) AS updated_at"
            )
            counts = count_failures_by_window(outcomes.read_partitions_of(bounds))
            windows.upsert(
                with_keys(counts, affected.selectExpr("window.start AS window_start"))
            )

    return StreamJob(
        warehouse, "payment_failure_windows", status_changes, process_batch
    )


def count_failures_by_window(status_changes: DataFrame) -> DataFrame:
    """Count status changes and failures per payment method and sliding window."""
    return (
        _with_sliding_window(status_changes)
        .groupBy(*aliased_columns(window_start="window.start"), "payment_method")
        .agg(
            *aliased_columns(status_changes="count(*)", failures="count_if(is_failed)")
        )
        .withColumn("failure_share", F.expr("failures / status_changes"))
    )


def _with_sliding_window(df: DataFrame) -> DataFrame:
    return df.withColumn("window", F.window("updated_at", WINDOW_LENGTH, WINDOW_SLIDE))


def keep_checkout_sessions(warehouse: Warehouse, raw_orders: DataFrame) -> StreamJob:
    """Maintain each user's checkout sessions. A late-arriving attempt may merge two sessions.

    Only new or newly failed attempts trigger recomputation, so a late refund reads no session
    partitions. Reads are limited to the days around those attempts. Sessions are written before
    attempts so that a retried batch detects the same changes.
    """
    attempts, sessions = map(
        warehouse.table, ("checkout_attempts", "checkout_sessions")
    )
    key_columns = attempts.layout.key
    status_changes = (
        stage_orders(raw_orders)
        .dropna(subset=key_columns)
        .select(*key_columns, "is_failed")
    )

    def process_batch(batch_df: DataFrame) -> None:
        incoming = batch_df.groupBy(*key_columns).agg(
            *aliased_columns(has_failed="count_if(is_failed) > 0")
        )
        with Scratch(warehouse.spark) as scratch:
            changes = attempts.changes(
                incoming, scratch, when=replace_if_greater("has_failed")
            )
            if not (sessions.exists() and attempts.exists()):
                sessions.replace(checkout_sessions(attempts.preview(changes)))
            elif changes.count:
                recomputed = _recompute_affected_sessions(attempts, changes, scratch)
                sessions.upsert(
                    recomputed,
                    scope=scratch.save(_find_superseded_sessions(sessions, recomputed)),
                )
            attempts.apply(changes)

    return StreamJob(warehouse, "checkout_sessions", status_changes, process_batch)


def _recompute_affected_sessions(
    attempts: Table, changes: ChangeSet, scratch: Scratch
) -> DataFrame:
    """Recompute the sessions overlapping days with changed attempts, reading only nearby days.

    A session is complete once the days covering the inactivity gaps before and after it have been
    read. The date range expands only for users with incomplete sessions, and only around the
    boundaries that are still unread.
    """
    changed_days = scratch.save(
        changes.written.selectExpr("user_id", "date(created_at) AS day").distinct()
    )
    gap = f"INTERVAL {SESSION_GAP}"
    lower_bound = f"date(session_start - {gap})"
    upper_bound = f"date(session_end + {gap})"
    scan_days = _expand_days(changed_days, 1)
    completed_dfs = []
    for radius in (2**exponent for exponent in count(1)):
        scan_days = scratch.save(scan_days.distinct())
        nearby_attempts = attempts.preview(
            changes, near=scan_days.selectExpr("day AS created_at")
        )
        nearby_attempts = with_keys(
            nearby_attempts.withColumn("day", F.to_date("created_at")), scan_days
        )
        sessions = checkout_sessions(nearby_attempts)
        affected = scratch.save(
            with_keys(_explode_session_days(sessions), changed_days)
            .drop("day")
            .distinct()
        )
        # Both days adjacent to a changed day have been read, so only longer spans can be incomplete.
        long_sessions = affected.filter(f"{upper_bound} > {lower_bound} + 1")
        boundary_days = long_sessions.selectExpr(
            "user_id", f"explode(array({lower_bound}, {upper_bound})) AS day"
        )
        if (
            long_sessions.isEmpty()
            or (
                unread_days := scratch.save(without_keys(boundary_days, scan_days))
            ).isEmpty()
        ):
            return union_all([*completed_dfs, affected])
        pending_users = unread_days.select("user_id").distinct()
        completed_dfs.append(without_keys(affected, pending_users))
        changed_days = scratch.save(with_keys(changed_days, pending_users))
        scan_days = with_keys(scan_days, pending_users).union(
            _expand_days(unread_days, radius)
        )


def _expand_days(df: DataFrame, radius: int) -> DataFrame:
    return df.withColumn(
        "day", F.expr(f"explode(sequence(day - {radius}, day + {radius}))")
    )


def _find_superseded_sessions(sessions: Table, recomputed: DataFrame) -> DataFrame:
    """Return the user and end time of stored sessions within ``recomputed`` (sessions never shrink)."""
    spans = _explode_session_days(recomputed).withColumnsRenamed(
        {"session_start": "low", "session_end": "high"}
    )
    stored = sessions.read_partitions_of(spans.selectExpr("day AS session_end"))
    session_ends = stored.selectExpr(
        "user_id", "date(session_end) AS day", "session_end"
    )
    superseded = session_ends.join(spans, ["user_id", "day"]).filter(
        "session_end BETWEEN low AND high"
    )
    return superseded.select("user_id", "session_end")


def _explode_session_days(sessions: DataFrame) -> DataFrame:
    days_expr = "explode(sequence(date(session_start), date(session_end)))"
    return sessions.withColumn("day", F.expr(days_expr))


def checkout_sessions(attempts: DataFrame) -> DataFrame:
    """Group each user's attempts into sessions.

    Attempts in the same tumbling window of length ``SESSION_GAP`` always share a session.
    Pre-aggregating them limits the window functions to one row per user and tumbling window,
    regardless of the number of attempts.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY first_at)"
    is_new_session = (
        f"int(first_at > lag(last_at) {user_window} + INTERVAL {SESSION_GAP})"
    )
    return (
        attempts.groupBy("user_id", F.window("created_at", SESSION_GAP))
        .agg(
            *aliased_columns(first_at="min(created_at)", last_at="max(created_at)"),
            *aliased_columns(tries="count(*)", failures="count_if(has_failed)"),
        )
        .withColumn("opens", F.expr(f"nvl({is_new_session}, 1)"))
        .withColumn("session", F.expr(f"sum(opens) {user_window}"))
        .groupBy("user_id", "session")
        .agg(
            *aliased_columns(session_start="min(first_at)", session_end="max(last_at)"),
            *aliased_columns(attempts="sum(tries)", failed_attempts="sum(failures)"),
        )
        .drop("session")
    )
