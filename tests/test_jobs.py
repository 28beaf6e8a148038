"""Tests for job behavior beyond results: model selection, incremental writes and exports."""

from datetime import date
from pathlib import Path

import pytest

from roamledger.functions.times import TimeWindow
from roamledger.models.live import LiveModels
from roamledger.plans.lineage import STORED_MODELS, Project, resolve_upstream_tables
from roamledger.plans.refresh import refresh
from roamledger.storage.table import Table
from tests.compare import assert_same_rows, values
from tests.shop import make_status_change, source, make_sources

JANUARY = TimeWindow(date(2025, 1, 1), date(2025, 2, 1))
FEBRUARY = TimeWindow(date(2025, 2, 1), date(2025, 3, 1))


def get_commit_numbers(project):
    return {
        name: project.warehouse.table(name).commit().number for name in STORED_MODELS
    }


def assert_matches_full_rebuild(project):
    rebuilt = LiveModels(project.sources)
    for name in (
        "orders_latest_status",
        "orders_mart",
        "customer_order_totals",
        "customers_mart",
    ):
        assert_same_rows(project[name], getattr(rebuilt, name))


def test_upstream_tables_resolve_in_dependency_order():
    assert resolve_upstream_tables("customers_mart") == [
        "orders_latest_status",
        "orders_enriched",
        "customer_order_totals",
        "customers_mart",
    ]
    assert resolve_upstream_tables("stg_users") == []


def test_refresh_rejects_views(project):
    with pytest.raises(ValueError, match="not a stored model: orders_mart"):
        refresh(project, models=["orders_mart"])


def test_refresh_writes_only_affected_partitions_and_selected_models(spark, warehouse):
    status_log = [
        make_status_change("a", created="2025-01-05"),
        make_status_change("b", created="2025-01-06"),
        make_status_change("c", created="2025-01-07"),
        make_status_change("d", created="2025-01-08", user_id="2"),
        make_status_change("b", "failed", "2025-01-06", updated="2025-02-10"),
    ]
    project = Project(make_sources(spark, status_log), warehouse)
    refresh(project, JANUARY)
    files_before = set(project["orders_numbered"].inputFiles())

    refresh(project, FEBRUARY)
    new_files = set(project["orders_numbered"].inputFiles()) - files_before
    assert sorted(Path(file).parent.name[-2:] for file in new_files) == ["06", "07"]
    purchase_numbers = values(
        project["orders_mart"], "order_id", "customer_purchase_number"
    )
    assert purchase_numbers == [("a", 1), ("b", None), ("c", 2), ("d", 1)]

    before = get_commit_numbers(project)
    refresh(project, TimeWindow(FEBRUARY.end, FEBRUARY.end))
    refresh(project, FEBRUARY, ["orders_latest_status"])
    assert get_commit_numbers(project) == before
    refresh(project, models=["customers_mart"], full_refresh=True)
    assert get_commit_numbers(project) == before | {
        "customers_mart": before["customers_mart"] + 1
    }


def test_models_can_be_merged_in_separate_runs(spark, warehouse):
    status_log = [
        make_status_change("a"),
        make_status_change("a", "refunded", updated="2025-02-03"),
        make_status_change("b", created="2025-02-04"),
    ]
    project = Project(make_sources(spark, status_log), warehouse)
    refresh(project, JANUARY)
    for name in STORED_MODELS:
        refresh(project, FEBRUARY, [name])
    assert_matches_full_rebuild(project)


def test_export_overwrites_only_target_date(spark, warehouse):
    for day, user_id in [(1, "a"), (2, "b"), (2, "c")]:
        df = spark.sql(f"SELECT '{user_id}' AS user_id")
        warehouse.export("audience", date(2026, 1, day), df)
    recursive_reader = spark.read.option("recursiveFileLookup", "true")
    for day, user_id in [(1, "a"), (2, "c")]:
        export_dir = f"{warehouse.root}/exports/audience/2026-01-0{day}"
        assert values(recursive_reader.parquet(export_dir)) == [(user_id,)]
