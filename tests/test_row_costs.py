"""Physical plan tests checking that builds and merges avoid unnecessary per-row work."""

from datetime import date

import pytest

from roamledger.functions.times import TimeWindow
from roamledger.plans.lineage import Project, resolve_upstream_tables
from roamledger.plans.refresh import refresh
from roamledger.session import overriding
from roamledger.storage.layout import Layout, Partitioning
from roamledger.storage.merge import (
    ALWAYS_REPLACE,
    replace_if_changed,
    replace_if_greater,
)
from roamledger.storage.scratch import materialize
from roamledger.storage.table import Table
from tests.compare import values
from tests.shop import make_status_change, make_sources, user
from tests.work import find_plan_nodes, recorded_plans, find_scans

JANUARY = TimeWindow(date(2025, 1, 1), date(2025, 2, 1))
FEBRUARY = TimeWindow(date(2025, 2, 1), date(2025, 3, 1))


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with two same-named files in partitions whose long names differ only by prefix."""
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "(id % 2) || repeat('x', 90) AS kind", "0 AS version"
    )
    layout = Layout(("id",), Partitioning("kind", "value"))
    return Table(spark, tmp_path / "items", layout).replace(df, arranged=True)


def make_updated_row(table):
    return materialize(
        table.read().filter("id = 150").selectExpr("id", "kind", "1 AS version")
    )


@pytest.mark.parametrize(
    "rule",
    [ALWAYS_REPLACE, replace_if_changed("version"), replace_if_greater("version")],
)
def test_merge_comparing_at_most_one_column_scans_table_once(spark, table, rule):
    updates_df = make_updated_row(table)
    with recorded_plans(spark) as plans:
        assert table.upsert(updates_df, when=rule) == 1
    ((_, read_schema),) = find_scans(plans, "items/load=")
    assert "kind" not in read_schema
    assert values(table.read(), "id", "version") == [
        (n, int(n == 150)) for n in range(200)
    ]


def test_anti_join_on_replaced_rows_avoids_path_parsing_in_join_keys(spark, table):
    table.upsert(make_updated_row(table))
    with recorded_plans(spark) as plans:
        assert values(table.read(), "id", "version") == [
            (n, int(n == 150)) for n in range(200)
        ]
    (join,) = find_plan_nodes(plans, "BroadcastHashJoin")
    join_keys, _ = join["simpleString"].split("LeftAnti")
    assert "substring_index" not in join_keys


def test_upsert_hashes_only_matched_target_rows(spark, table):
    updates_df = make_updated_row(table)
    with recorded_plans(spark) as plans:
        assert table.upsert(updates_df) == 1
    (join,) = (
        node
        for node in find_plan_nodes(plans, "BroadcastHashJoin")
        if "[_key" in node["simpleString"]
    )
    assert not [
        node
        for node in find_plan_nodes(join["children"])
        if "AS _old" in node["simpleString"]
    ]
    assert table.upsert(updates_df) == 0


def test_initial_load_parses_once_in_signup_filter_and_avoids_sort_merge_join(
    spark, warehouse
):
    users = [user("1"), user("later", "2025-02-01"), user("undated", "soon")]
    sources = make_sources(spark, [make_status_change("a")], users)
    project = Project(
        sources.using(raw_users=materialize(sources["raw_users"])), warehouse
    )
    refresh(project, JANUARY, resolve_upstream_tables("customer_order_totals"))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with overriding(spark, large_table_conf), recorded_plans(spark) as plans:
        refresh(project, JANUARY, ["customers_mart"])
    assert (
        sum(
            node["simpleString"].count("RLIKE")
            for node in find_plan_nodes(plans, "Filter")
        )
        == 1
    )
    assert not any(find_plan_nodes(plans, "SortMergeJoin"))
    actual = values(project["customers_mart"], "user_id", "total_orders")
    assert actual == [("1", 1), ("undated", 0)]


def test_merge_stages_only_changed_customers(spark, warehouse):
    sources = make_sources(
        spark, [make_status_change("a"), make_status_change("b", created="2025-02-01")]
    )
    project = Project(
        sources.using(raw_users=materialize(sources["raw_users"])), warehouse
    )
    refresh(project, JANUARY, resolve_upstream_tables("customers_mart"))
    refresh(project, FEBRUARY, resolve_upstream_tables("customer_order_totals"))
    with recorded_plans(spark) as plans:
        refresh(project, FEBRUARY, ["customers_mart"])
    (parse_node,) = (
        node
        for node in find_plan_nodes(plans, "Project")
        if "RLIKE" in node["simpleString"]
    )
    assert any(
        "LeftSemi" in node["simpleString"]
        for node in find_plan_nodes(parse_node["children"])
    )
    assert values(project["customers_mart"], "user_id", "total_orders") == [
        ("1", 2),
        ("2", 0),
    ]
