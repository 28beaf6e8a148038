"""Tests for governed metric requests and approximate metrics."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from roamledger.metrics import queries
from roamledger.metrics.definitions import CUSTOMERS, ORDERS, Formula
from roamledger.metrics.requests import (
    MetricRequest,
    execute_request,
    compute_metrics,
    get_drill_down_rows,
)
from roamledger.metrics.sketches import QUANTILES
from roamledger.models.live import LiveModels
from tests.compare import run_sql, values
from tests.shop import at, make_status_change, make_sources, user


@pytest.fixture(scope="module")
def live(spark):
    status_log = [
        make_status_change("a", "completed", "2025-01-01", amount=10.0),
        make_status_change("b", "refunded", "2025-02-01", amount=20.0),
        make_status_change("c", "completed", "2025-02-02", amount=40.0),
        make_status_change("d", "failed", "2025-02-03", user_id="2"),
    ]
    return LiveModels(
        make_sources(
            spark, status_log, [user("1"), user("2", platform="Web"), user("3")]
        )
    )


def test_all_metrics_are_defined_with_descriptions():
    assert (len(ORDERS.metrics), len(CUSTOMERS.metrics)) == (22, 14)
    assert all(
        m.description for mart in (ORDERS, CUSTOMERS) for m in mart.metrics.values()
    )


def test_request_filters_and_groups_by_period(live):
    request = MetricRequest(
        "orders_mart",
        metrics=["total_revenue_usd", "refund_rate", "repeat_purchases"],
        by=["order_created_at__month"],
        filters=[
            ("user_signup_platform", "in", "ios"),
            ("order_created_at", ">=", at("2025-01-01")),
        ],
    )
    actual = values(execute_request(request, live.orders_mart))
    assert actual == [(date(2025, 1, 1), 10, 0.0, 0), (date(2025, 2, 1), 40, 0.5, 2)]


def test_request_computes_customer_metrics(live):
    request = MetricRequest(
        "customers_mart", ["total_customers", "repeat_rate_90d"], by=["platform"]
    )
    assert values(execute_request(request, live.customers_mart)) == [
        ("ios", 2, 0.5),
        ("web", 1, 0.0),
    ]


def test_trailing_metrics_look_back_from_as_of_date(live):
    def compute_trailing_avg(as_of):
        return compute_metrics(
            live.orders_mart, ORDERS, ["avg_purchase_number_last_90d"], as_of
        ).first()[0]

    assert [compute_trailing_avg(date(2025, 5, day)) for day in (2, 3, 4)] == [
        2.5,
        3.0,
        None,
    ]


def test_formula_can_reference_other_formulas(live):
    formula = Formula(
        "{refund_rate} + {failure_rate}", "Share of orders that earn nothing."
    )
    mart = replace(ORDERS, metrics={**ORDERS.metrics, "trouble_rate": formula})
    assert values(compute_metrics(live.orders_mart, mart, ["trouble_rate"])) == [(0.5,)]


def test_empty_input_returns_zero_for_counts_and_null_otherwise(live):
    actual = compute_metrics(live.orders_mart.limit(0), ORDERS).first().asDict()
    non_null_metrics = {
        name: value for name, value in actual.items() if value is not None
    }
    assert non_null_metrics == {"total_orders": 0, "unique_customers": 0}


@pytest.mark.parametrize(
    "fields, message",
    [
        ({"metrics": ["profit"]}, "unknown metric"),
        ({"by": ["order_currency"]}, "unknown dimension"),
        ({"by": ["order_created_at__decade"]}, "unknown dimension"),
        ({"filters": [("order_status", "like", "c%")]}, "unknown operator"),
    ],
)
def test_rejects_unknown_metrics_dimensions_and_operators(live, fields, message):
    with pytest.raises(ValueError, match=message):
        execute_request(MetricRequest("orders_mart", **fields), live.orders_mart)


def test_filter_values_are_safe_from_sql_injection(live):
    # Synthetic SQL injection payload.
    injection_filter = ("order_status", "=", "x' OR 'a' = 'a")
    request = MetricRequest("orders_mart", ["total_orders"], filters=[injection_filter])
    assert values(execute_request(request, live.orders_mart)) == [(0,)]


def test_drill_down_follows_metric_definition(live):
    detail_df = get_drill_down_rows(
        live.orders_mart, ORDERS, "repeat_customer_revenue_usd"
    )
    assert values(detail_df, "order_id") == [("c",)]
    assert get_drill_down_rows(live.orders_mart, ORDERS, "total_orders").count() == 4
    with pytest.raises(ValueError, match="computed from other metrics"):
        get_drill_down_rows(live.orders_mart, ORDERS, "refund_rate")


def test_approx_unique_customers_are_close_to_exact_counts(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.01")
    user_ids_by_group = defaultdict(list)
    for order in run_sql(data_dir, "orders_latest_status").to_pylist():
        if None not in (
            order["user_id"],
            order["created_at"],
            order["destination_country"],
        ):
            month = order["created_at"].date().replace(day=1)
            country = order["destination_country"]
            for group_key in (
                (month, country),
                (month, None),
                (None, country),
                (None, None),
            ):
                user_ids_by_group[group_key].append(order["user_id"])

    actual = queries.approx_unique_customers(spark, data_dir).collect()
    assert len(actual) == len(user_ids_by_group)
    for month, country, num_orders, num_customers in actual:
        assert num_orders == len(user_ids_by_group[month, country])
        assert num_customers == pytest.approx(
            len(set(user_ids_by_group[month, country])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, shop_dir
):
    for data_dir in (shop_dir, str(sample_dir / "sf0.01")):
        amounts_by_country = defaultdict(list)
        for order in run_sql(data_dir, "orders_enriched").to_pylist():
            if order["order_is_completed"] and order["order_amount_usd"] is not None:
                amounts_by_country[order["order_destination_country"]].append(
                    order["order_amount_usd"]
                )

        actual = queries.approx_order_value_quantiles(spark, data_dir).collect()
        assert len(actual) == len(amounts_by_country)
        for row in actual:
            amounts = amounts_by_country[row.order_destination_country]
            assert row.orders == len(amounts)
            assert row.average_order_value_usd == pytest.approx(
                float(sum(amounts)) / len(amounts)
            )
            for name, quantile in QUANTILES.items():
                assert row[name] in amounts
                assert sum(x < row[name] for x in amounts) <= (quantile + 0.01) * len(
                    amounts
                )
                assert sum(x > row[name] for x in amounts) <= (1.01 - quantile) * len(
                    amounts
                )
