"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import re
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roamledger.models.history import rate_history
from roamledger.plans.lineage import Project
from roamledger.storage.table import Table
from roamledger.streaming.landing import STREAMED_TABLES, create_stream_job
from tests.compare import assert_same_rows, run_sql, values
from tests.shop import at, make_status_change, make_sources, write_source
from tests.work import recorded_plans, find_scans


class LandingZone:
    """A landing directory where tests write raw source files."""

    def __init__(self, folder):
        self.folder = folder
        self._deliveries = 0
        for table_name in ("raw_orders", "raw_users"):
            (folder / table_name).mkdir()

    def deliver(self, rows, table_name="raw_orders"):
        self._deliveries += 1
        write_source(
            self.folder / table_name / f"{self._deliveries}.parquet", table_name, rows
        )


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(tmp_path)


# Reference SQL model for each streamed table, listed only where the names differ.
BATCH_MODEL_BY_TABLE = {
    "status_changes": "distinct_status_changes",
    "refunds": "refunds_in_usd",
    "orders_numbered": "orders_mart",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_data_and_replay(
    project, inbox, shop_dir, name
):
    if name == "refunds":
        project.warehouse.store(
            "rates_snapshot", rate_history(project["rate_extracts"])
        )
    job = create_stream_job(project, name, inbox.folder)

    def deliver_half(offset):
        for table in ("raw_orders", "raw_users"):
            inbox.deliver(
                pq.read_table(f"{shop_dir}/{table}.parquet").to_pylist()[offset::2],
                table,
            )

    def merge_then_fail(batch_df):
        job.merge(batch_df)
        raise OSError("made-up failure before the batch is marked as done")

    deliver_half(0)
    job.drain()
    deliver_half(1)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        replace(job, merge=merge_then_fail).drain()
    job.drain()
    assert_same_rows(
        job.result(), run_sql(shop_dir, BATCH_MODEL_BY_TABLE.get(name, name))
    )


def test_failure_between_table_commits_does_not_lose_corrections(
    spark, warehouse, inbox, monkeypatch
):
    job = create_stream_job(
        Project(make_sources(spark, []), warehouse), "daily_revenue", inbox.folder
    )
    inbox.deliver([make_status_change("a", created="2025-01-01")])
    job.drain()

    def apply_then_fail(table, changes, original_apply=Table.apply):
        original_apply(table, changes)
        raise OSError("made-up failure")

    inbox.deliver(
        [make_status_change("a", "refunded", "2025-01-02", updated="2025-03-01")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "apply", apply_then_fail)
        job.drain()
    job.drain()
    assert values(job.result()) == [(at("2025-01-02").date(), 1, 0, 1, 0, 0, 10)]


def test_single_job_updates_orders_and_customers_marts(spark, warehouse, inbox):
    project = Project(make_sources(spark, []), warehouse)
    inbox.deliver([make_status_change("a")])
    create_stream_job(project, "customers_mart", inbox.folder).drain()
    inbox.deliver([make_status_change("a", updated="2025-01-02", user_id="2")])
    create_stream_job(project, "orders_numbered", inbox.folder).drain()
    assert values(project["orders_mart"], "order_id", "user_id") == [("a", "2")]
    assert values(project["customers_mart"], "user_id", "total_orders") == [
        ("1", 0),
        ("2", 1),
    ]


def test_late_attempt_merges_adjacent_sessions_and_preserves_older_sessions(
    project, inbox
):
    job = create_stream_job(project, "checkout_sessions", inbox.folder)
    timestamps = [
        "2024-12-01",
        "2025-01-01 23:40",
        "2025-01-02 00:10",
        "2025-01-02 01:10",
    ]
    inbox.deliver([make_status_change(ts, "failed", ts) for ts in timestamps])
    job.drain()
    assert job.result().count() == 3

    for rows in ([make_status_change("late", created="2025-01-02 00:40")], []):
        inbox.deliver(rows)
        job.drain()
        assert values(job.result()) == [
            ("1", at(timestamps[0]), at(timestamps[0]), 1, 1),
            ("1", at(timestamps[1]), at(timestamps[3]), 4, 3),
        ]


def test_micro_batch_scans_only_partitions_near_changed_attempts(spark, project, inbox):
    job = create_stream_job(project, "checkout_sessions", inbox.folder)
    inbox.deliver(
        [
            make_status_change(day, created=day)
            for day in ("2025-01-01", "2025-02-01", "2025-03-01")
        ]
    )
    job.drain()

    def ingest_and_get_scanned_days(row, table_prefix):
        with recorded_plans(spark) as plans:
            inbox.deliver([row])
            job.drain()
        paths = " ".join(
            location for location, _ in find_scans(plans, f"streams/{table_prefix}")
        )
        return set(re.findall(r"day=([0-9-]+)", paths))

    refund = make_status_change("2025-01-01", "refunded", updated="2025-04-01")
    assert ingest_and_get_scanned_days(refund, "checkout_sessions") == set()
    assert ingest_and_get_scanned_days(
        make_status_change("late", created="2025-02-01 00:10"), "checkout"
    ) == {"2025-02-01"}


def test_multi_day_session_is_fully_recomputed(project, inbox):
    job = create_stream_job(project, "checkout_sessions", inbox.folder)
    timestamps = [str(at("2025-01-01") + timedelta(minutes=30 * n)) for n in range(150)]
    for batch_timestamps in (timestamps[1:], timestamps[:1]):
        inbox.deliver([make_status_change(ts, created=ts) for ts in batch_timestamps])
        job.drain()
    assert values(job.result()) == [
        ("1", at(timestamps[0]), at(timestamps[-1]), 150, 0)
    ]


def test_long_session_does_not_widen_scan_range_for_other_users(spark, project, inbox):
    job = create_stream_job(project, "checkout_sessions", inbox.folder)
    timestamps = [str(at("2025-01-01") + timedelta(minutes=30 * n)) for n in range(240)]
    attempts = [make_status_change(ts, created=ts) for ts in timestamps]
    late_attempt = attempts.pop(120)
    inbox.deliver(
        [*attempts, make_status_change("old", created="2025-03-03", user_id="2")]
    )
    job.drain()
    with recorded_plans(spark) as plans:
        inbox.deliver(
            [late_attempt, make_status_change("new", created="2025-03-01", user_id="2")]
        )
        job.drain()
    assert not [
        paths
        for paths, _ in find_scans(plans, "checkout_attempts")
        if "2025-03-03" in paths
    ]
    assert values(job.result()) == [
        ("1", at(timestamps[0]), at(timestamps[-1]), 240, 0),
        ("2", at("2025-03-01"), at("2025-03-01"), 1, 0),
        ("2", at("2025-03-03"), at("2025-03-03"), 1, 0),
    ]
