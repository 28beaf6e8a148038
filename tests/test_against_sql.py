"""Check that every query with a reference SQL statement returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from roamledger import plain_sql
from roamledger.metrics import queries as metrics
from roamledger.models import queries as models
from roamledger.plans import queries as plans
from roamledger.quality import queries as quality
from roamledger.reports import queries as reports
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.work import find_plan_nodes, recorded_plans

QUERIES = {
    name: function
    for module in (models, quality, metrics, reports, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and plain_sql.has_statement(name)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def awkward_results(request, spark, shop_dir):
    """Run the selected queries concurrently, since Spark overhead dominates on small inputs.

    Intermediate plans are also checked for unscalable operators, because the plan of a
    materialized result contains only a scan.
    """
    selected_tests = (
        item for item in request.session.items if "awkward_results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with recorded_plans(spark) as executed_plans, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(QUERIES[name], spark, shop_dir)
            for name in reversed(query_names)
        }
    node_names = " ".join(
        {node["nodeName"] for node in find_plan_nodes(executed_plans)}
    )
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in node_names]
    return futures


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_rows(awkward_results, shop_dir, name):
    result_df = awkward_results[name].result()
    expected = run_sql(shop_dir, name)
    assert expected.num_rows, "the shop should give every query something to find"
    assert_same_rows(result_df, expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "order_metrics_by_dimension",
        "usd_at_order_time",
        "orders_with_user_as_of",
        "failed_attempt_recovery",
        "package_switching",
        "revenue_concentration",
        "status_log_conflicts",
        "merge_new_columns",
    ],
)
def test_matches_sql_with_salted_joins_and_sliced_windows(
    spark, shop_dir, as_if_huge, name
):
    result_df = QUERIES[name](spark, shop_dir)
    assert_same_rows(result_df, run_sql(shop_dir, name))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stg_orders",
        "stg_users",
        "usd_at_order_time",
        "order_metrics_by_dimension",
        "customer_metrics_by_cohort",
        "revenue_split",
        "channel_breakdown",
        "data_tests_report",
    ],
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    data_dir = str(sample_dir / "sf0.01")
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, name))
