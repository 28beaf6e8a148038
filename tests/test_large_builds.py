"""Tests that full builds and large batches minimize shuffles of wide rows and long keys."""

from contextlib import contextmanager
from datetime import date

import pytest

from roamledger.functions.times import TimeWindow
from roamledger.models.orders import latest_status
from roamledger.plans.lineage import Project, resolve_upstream_tables
from roamledger.plans.refresh import refresh
from roamledger.plans.testing import record_test_outcomes
from roamledger.session import BROADCAST_LIMIT_BYTES, MIN_SLICE_ROWS, overriding
from roamledger.storage.scratch import materialize
from tests.compare import values
from tests.shop import make_status_change, source, make_sources, user
from tests.work import find_plan_nodes, recorded_plans, find_scans

NUM_ORDERS = 20_000
JANUARY = TimeWindow(date(2025, 1, 1), date(2025, 2, 1))
FEBRUARY = TimeWindow(date(2025, 2, 1), date(2025, 3, 1))
ORDER_TABLES = resolve_upstream_tables("orders_mart")


@pytest.fixture(autouse=True)
def too_many_users_to_broadcast(spark):
    limits = {BROADCAST_LIMIT_BYTES: 4000, MIN_SLICE_ROWS: 500}
    with overriding(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """Write three days of synthetic orders; 2% fail in February and move to a fourth day."""
    path = str(tmp_path_factory.mktemp("large") / "status_log")
    failures = spark.range(0, NUM_ORDERS, 50, 1).selectExpr("id", "true AS late")
    events = (
        spark.range(NUM_ORDERS, numPartitions=2)
        .selectExpr("id", "false AS late")
        .union(failures)
    )
    created_expr = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(IF(late, 3, id % 3)), 0, 0, id)"
    generated_df = events.selectExpr(
        "sha2(string(id), 512) AS order_id",
        "string(IF(id % 7 = 0, 0, id % 997)) AS user_id",
        f"{created_expr} AS created_at",
        f"IF(late, TIMESTAMP_NTZ '2025-02-01', {created_expr}) AS updated_at",
        "IF(late, 'failed', 'completed') AS status",
    )
    defaults_df = source(spark, "raw_orders", [make_status_change("any")])
    generated_df.crossJoin(defaults_df.drop(*generated_df.columns)).select(
        *defaults_df.columns
    ).write.parquet(path)
    return path


@pytest.fixture
def shop(spark, log_dir, warehouse):
    sources = make_sources(spark, [], [user(str(i)) for i in range(900)])
    return Project(sources.using(raw_orders=spark.read.parquet(log_dir)), warehouse)


@contextmanager
def shuffling_less_than(spark, bytes_per_order):
    """Assert that the block's shuffle writes stay below `bytes_per_order`.

    For scale, an order ID alone takes more than 100 bytes in each shuffle.
    """
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert (get_shuffle_write_bytes() - bytes_before) // NUM_ORDERS < bytes_per_order


def assert_same_orders(actual, expected):
    assert actual.toArrow().sort_by("order_id").to_pydict() == (
        expected.toArrow().sort_by("order_id").to_pydict()
    )


def rebuild_from_log(project, name):
    """Compute a model directly from the status log, bypassing stored tables."""
    df, upstream = project["raw_orders"], "raw_orders"
    for model in resolve_upstream_tables(name):
        df = project.derive(model, **{upstream: df})
        upstream = model
    return df


def reads_without_exchange(plan, path, column):
    """Return whether `column`, scanned from `path`, reaches the plan node without an exchange."""
    if not plan["children"]:
        return any(column in schema for _, schema in find_scans([plan], path))
    inputs = (
        child for child in plan["children"] if "Exchange" not in child["nodeName"]
    )
    return any(reads_without_exchange(child, path, column) for child in inputs)


def test_build_shuffles_full_rows_once_per_order_table(spark, shop):
    for name, bytes_per_order in zip(ORDER_TABLES, (240, 260, 400), strict=True):
        with shuffling_less_than(spark, bytes_per_order):
            refresh(shop, models=[name])
        assert len(shop[name].inputFiles()) == 4
    assert_same_orders(
        shop["orders_numbered"], rebuild_from_log(shop, "orders_numbered")
    )


def test_renumbering_many_orders_shuffles_full_rows_once(spark, shop):
    refresh(shop, JANUARY, ORDER_TABLES)
    with shuffling_less_than(spark, 730):
        refresh(shop, FEBRUARY, ORDER_TABLES)
    assert_same_orders(
        shop["orders_numbered"], rebuild_from_log(shop, "orders_numbered")
    )


def test_data_tests_shuffle_only_candidate_duplicate_keys(spark, shop):
    models = {
        "orders_latest_status": shop["stg_orders"],
        "stg_users": shop["stg_users"],
    }
    with shuffling_less_than(spark, 60):
        outcomes = record_test_outcomes(shop.warehouse, models, "orders_latest_status")
    assert values(outcomes.filter("test = 'unique'"), "failures") == [
        (NUM_ORDERS // 50,)
    ]


def test_build_from_stored_orders_does_not_shuffle_full_rows(spark, shop):
    refresh(shop, models=["orders_latest_status"])
    for name, bytes_per_order in {
        "orders_enriched": 60,
        "orders_numbered": 220,
    }.items():
        with shuffling_less_than(spark, bytes_per_order):
            refresh(shop, models=[name])
        assert_same_orders(shop[name], rebuild_from_log(shop, name))
    assert spark.sql("SHOW TABLES LIKE 'roamledger_*'").isEmpty()


def test_totals_compute_days_to_second_purchase_in_one_shuffle(spark, warehouse):
    purchase_days = {
        "once": [1],
        "same time": [1, 1, 5],
        "later": [9, 1, 4, 4],
        "undated": [None, 1, 2],
    }
    status_log = [
        make_status_change("failure", "failed", "2025-01-01", user_id="later")
    ] + [
        make_status_change(
            f"{user_id} {i}", created=day and f"2025-01-0{day}", user_id=user_id
        )
        for user_id in purchase_days
        for i, day in enumerate(purchase_days[user_id])
    ]
    project = Project(make_sources(spark, status_log, []), warehouse)
    refresh(project, models=resolve_upstream_tables("orders_enriched"))
    with recorded_plans(spark) as plans:
        totals = project.derive("customer_order_totals").collect()
    actual = {row.user_id: row.days_to_second_purchase for row in totals}
    assert actual == {"once": None, "same time": 0, "later": 3, "undated": None}
    assert len([*find_plan_nodes(plans, "Exchange")]) == 1


def test_merging_totals_does_not_shuffle_order_ids(spark, shop):
    name = "customer_order_totals"
    refresh(shop, JANUARY, resolve_upstream_tables(name))
    refresh(shop, FEBRUARY, resolve_upstream_tables("orders_enriched"))
    with shuffling_less_than(spark, 40):
        refresh(shop, FEBRUARY, [name], include_signups=True)
    assert values(shop[name]) == values(rebuild_from_log(shop, name))


def test_incremental_enrichment_shuffles_only_users_with_orders_in_window(spark, shop):
    refresh(shop, JANUARY, resolve_upstream_tables("orders_enriched"))
    existing_users = shop["raw_users"]
    inactive_users = spark.range(NUM_ORDERS).selectExpr(
        "sha2(string(id), 512) AS user_id"
    )
    inactive_users = inactive_users.crossJoin(
        source(spark, "raw_users", [user("any")]).drop("user_id")
    )
    updated_project = shop.using(
        raw_users=materialize(existing_users.unionByName(inactive_users))
    )
    with shuffling_less_than(spark, 80):
        refresh(updated_project, FEBRUARY, resolve_upstream_tables("orders_enriched"))
    assert_same_orders(
        updated_project["orders_enriched"],
        rebuild_from_log(updated_project, "orders_enriched"),
    )


def test_large_totals_merge_partially_aggregates_before_shuffle(spark, shop):
    name = "customer_order_totals"
    refresh(shop, JANUARY, resolve_upstream_tables(name))
    with recorded_plans(spark) as plans:
        refresh(shop, FEBRUARY, resolve_upstream_tables(name))
    (order_history_shuffle,) = (
        shuffle
        for shuffle in find_plan_nodes(plans, "Exchange")
        if reads_without_exchange(shuffle, "orders_enriched/load=", "user_id")
    )
    assert "partial_sum" in order_history_shuffle["children"][0]["simpleString"]
    assert values(shop[name]) == values(rebuild_from_log(shop, name))


def test_prefilter_false_positives_keep_existing_totals(spark, shop):
    name = "customer_order_totals"
    refresh(shop, JANUARY, resolve_upstream_tables(name))
    original_df = shop[name]
    updated_project = shop.using(
        raw_exchange_rates=source(spark, "raw_exchange_rates", [("USD", 2.0)])
    )
    refresh(updated_project, models=resolve_upstream_tables("orders_enriched"))
    with overriding(spark, {BROADCAST_LIMIT_BYTES: 16}):
        refresh(updated_project, FEBRUARY, [name])
    changes_df = shop.in_window("raw_orders", "updated_at", FEBRUARY)
    rebuilt_df = rebuild_from_log(updated_project, name).join(
        changes_df, "user_id", "left_semi"
    )
    assert values(shop[name]) == values(
        rebuilt_df.union(original_df.join(changes_df, "user_id", "left_anti"))
    )
