"""Tests for reports, dashboards and audits, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from roamledger.metrics import dashboards
from roamledger.models.history import rate_history
from roamledger.models.live import LiveModels
from roamledger.operators.reshape import create_literal_df
from roamledger.quality import arrivals, status_log
from roamledger.reports import (
    acquisition,
    destinations,
    finance,
    journeys,
    repurchase,
    retention,
)
from tests.compare import values
from tests.shop import at, make_status_change, source, make_sources, user

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))


def build_models(spark, log, users=None):
    """Build live models from an order status log. By default, create a user for every buyer."""
    buyer_ids = sorted({row["user_id"] for row in log} - {"None"})
    return LiveModels(make_sources(spark, log, users or [*map(user, buyer_ids)]))


def make_completed_orders(user_id, *days, **fields):
    """Create completed orders for one user at the given day offsets from 2025-01-01."""
    return [
        make_status_change(
            f"{user_id}.{n}",
            created=f"{JAN + timedelta(day)}",
            user_id=user_id,
            **fields,
        )
        for n, day in enumerate(days)
    ]


def build_models_with_repeat_purchases(spark, *gap_days):
    log = [
        row
        for n, gap in enumerate(gap_days)
        for row in make_completed_orders(str(n), 0, gap)
    ]
    return build_models(spark, log + make_completed_orders("once", 0))


def test_refund_counts_as_purchase_without_revenue_and_results_round_half_up(spark):
    log = [
        make_status_change("a", "failed"),
        make_status_change("b", "refunded", "2025-01-02"),
        make_status_change("c", created="2025-01-03", amount=0.125),
        make_status_change("d", user_id="None", amount=1.875),
    ]
    models = build_models(spark, log)
    assert values(acquisition.new_versus_returning(models.priced(models.orders))) == [
        (2, 1, *map(Decimal, ("66.7", "1.88", "0.13", "6.3")))
    ]


def test_channels_with_equal_revenue_rank_by_name(spark):
    users = [
        user(n, acquisition_channel=name)
        for n, name in zip("1234", ["b", "a", "c", None])
    ]
    log = [
        *make_completed_orders("1", 0, 1),
        *make_completed_orders("2", 0, amount=20.0),
        *make_completed_orders("4", 0, 1),
    ]
    models = build_models(
        spark, [*log, make_status_change("x", "failed", user_id="3")], users
    )
    channels_df = acquisition.channels(models.priced(models.orders), models.stg_users)
    assert values(channels_df) == [
        ("a", 1, 1, 0, 0, 20, approx(100 / 3), False, 1),
        ("b", 1, 1, 1, 50, 20, approx(100 / 3), True, 2),
        ("c", 1, 0, 0, None, 0, approx(100 / 3), False, 3),
    ]


def test_funnel_counts_users_per_stage_and_recoveries(spark):
    log = [
        make_status_change("a", "failed"),
        *make_completed_orders("1", 1, 2),
        make_status_change("b", "failed", user_id="2"),
    ]
    models = build_models(
        spark, log + make_completed_orders("3", 0), [*map(user, "1234")]
    )
    assert values(acquisition.funnel(models.orders, models.stg_users)) == [
        (date(2024, 1, 1), "paid_search", 4, 3, 2, 1, 2, 1, 0.5)
    ]


def test_frequency_buckets_have_inclusive_bounds_and_match_summary(spark):
    counts = [0, *[1] * 10, 2, 4, 5, 6, 10, 12]
    customers_df = create_literal_df(spark, zip(counts), "total_purchases bigint")
    assert values(repurchase.frequency_distribution(customers_df)) == [
        ("1 (one-time)", 10, Decimal("62.5"), 1),
        ("11+", 1, Decimal("6.3"), 12),
        ("2", 1, Decimal("6.3"), 2),
        ("4-5", 2, Decimal("12.5"), 4),
        ("6-10", 2, Decimal("12.5"), 6),
    ]
    assert values(repurchase.frequency_summary(customers_df)) == [
        (16, 6, 3, Decimal("37.5"))
    ]


def test_wait_histogram_includes_last_bin_edge_and_interpolates_median(spark):
    customers_df = build_models_with_repeat_purchases(spark, 0, 6, 15, 21).customers
    expected_bins = [(0, 7, 2, 10.5), (7, 14, 0, 10.5), (14, 21, 2, 10.5)]
    assert values(repurchase.wait_histogram(customers_df)) == expected_bins


def test_wait_summary_90_and_365_day_thresholds_are_inclusive(spark):
    models = build_models_with_repeat_purchases(spark, 90, 91, 91, 91, 91, 91, 365, 368)
    assert values(repurchase.wait_summary(models.customers)) == [
        (8, Decimal("159.8"), 91, 1, Decimal("12.5"), Decimal("87.5"))
    ]


def test_purchase_gaps_are_reported_up_to_eighth_purchase(spark):
    models = build_models(
        spark,
        make_completed_orders("1", 0, 3, *range(10, 17))
        + make_completed_orders("None", 0, 3, 3),
    )
    gaps = values(
        repurchase.waits_by_purchase_number(models.numbered()).drop("median_days")
    )
    assert gaps == [
        (2, 2, 3),
        (3, 2, Decimal("3.5")),
        *((n, 1, 1) for n in range(4, 9)),
    ]


def test_repurchase_curve_right_censors_recent_customers(spark):
    log = [
        *make_completed_orders("1", 0, 5),
        *make_completed_orders("2", 0, 20),
        *make_completed_orders("3", 0),
        *make_completed_orders("4", 355),
    ]
    curve_df = repurchase.compute_repurchase_curves(
        build_models(spark, log).customers, date(2026, 1, 1)
    )
    assert values(curve_df.drop("acquisition_channel")) == [
        (5, 4, 1, 0.25),
        (20, 2, 1, 0.625),
    ]


def test_cohorts_start_at_full_retention_and_include_inactive_months(spark):
    models = build_models(
        spark,
        [
            *make_completed_orders("1", 0, 60),
            *make_completed_orders("2", 30),
            *make_completed_orders("3", 31),
        ],
    )
    cohorts_df = retention.cohorts(models.priced(models.orders), models.stg_users)
    columns = (
        "month(cohort_month)",
        "months_since",
        "cohort_size",
        "retention",
        "revenue_usd",
    )
    assert values(cohorts_df, *columns, "cumulative_revenue_per_customer") == [
        (1, 0, 2, 1, 20, 10),
        (1, 1, 2, 0, 0, 10),
        (1, 2, 2, 0.5, 10, 15),
        (2, 0, 1, 1, 10, 10),
        (2, 1, 1, 0, 0, 10),
    ]


def test_customer_is_active_for_exactly_90_days(spark):
    log = [
        *make_completed_orders("1", 0, 151),
        make_status_change("a", created="2024-12-31 23:59:59", user_id="2"),
    ]
    columns = (
        "active_at_start",
        "new_customers",
        "reactivated",
        "churned",
        "active_at_end",
    )
    flow = values(
        retention.churn_flow(build_models(spark, log).orders), "month_start", *columns
    )
    assert flow == [
        (date(2024, 12, 1), 0, 1, 0, 0, 1),
        (JAN, 1, 1, 0, 0, 2),
        (FEB, 2, 0, 0, 0, 2),
        (MAR, 2, 0, 0, 1, 1),
        (APR, 1, 0, 0, 1, 0),
        (MAY, 0, 0, 0, 0, 0),
        (JUN, 0, 0, 1, 0, 1),
    ]
    assert all(
        start + new + reactivated - churned == end
        for _, start, new, reactivated, churned, end in flow
    )


def test_reminder_audience_spans_30_to_35_days_and_ignores_failed_orders(spark):
    log = [row for day in (0, 1, 6, 7) for row in make_completed_orders(str(day), day)]
    models = build_models(
        spark, [*log, make_status_change("x", "failed", "2025-02-05", user_id="1")]
    )
    orders_df = models.with_destination_name(models.orders)
    audience_df = retention.build_reminder_audience(
        orders_df, models.customers, date(2025, 2, 6)
    )
    columns = "user_id", "days_since_purchase", "last_order_id", "last_destination_name"
    assert values(audience_df, *columns) == [
        ("1", 35, "1.0", "Brigadoon"),
        ("6", 30, "6.0", "Brigadoon"),
    ]


def test_buyers_with_equal_revenue_get_different_percentiles(spark):
    amounts = {"1": 20.0, "2": 60.0, "3": 20.0}
    log = [
        make_status_change(id_, user_id=id_, amount=amount)
        for id_, amount in amounts.items()
    ]
    percentiles_df = retention.revenue_percentiles(build_models(spark, log).customers)
    columns = "percentile", "customers", "min_revenue_usd", "cumulative_share"
    assert values(percentiles_df, *columns) == [
        (1, 1, 60, 0.6),
        (34, 1, 20, 0.8),
        (67, 1, 20, 1),
    ]


def test_consecutive_failures_match_same_recovery_purchase(spark):
    log = [
        make_status_change("a", "failed", "2025-01-01 10:00", payment_method=None),
        make_status_change("b", "failed", "2025-01-01 10:01"),
        make_status_change("c", "refunded", "2025-01-01 10:01:30"),
        make_status_change("d", "failed", "2025-01-02"),
    ]
    assert values(
        journeys.recoveries(build_models(spark, log).numbered("order_payment_method"))
    ) == [
        ("a", "1", "c", 2, 1.5, True),
        ("b", "1", "c", 1, 0.5, False),
        ("d", "1", None, None, None, None),
    ]


def test_double_charges_match_non_adjacent_orders_and_ignore_null_products(spark):
    null_fields = {
        "esim_package": None,
        "destination_country": None,
        "currency": None,
        "amount": None,
    }
    log = [
        make_status_change("a", created="2025-01-01 10:00"),
        make_status_change(
            "other", created="2025-01-01 10:01", esim_package="Unlimited"
        ),
        make_status_change("b", created="2025-01-01 10:02"),
        make_status_change("c", created="2025-01-01 11:02"),
        make_status_change("too late", created="2025-01-01 12:02:01"),
        *(make_status_change(order_id, **null_fields) for order_id in "xy"),
    ]
    double_charges_df = journeys.double_charges(build_models(spark, log).orders)
    assert values(double_charges_df) == [("b", "1", "a", 2), ("c", "1", "b", 60)]


def test_package_switches_exclude_failed_orders_and_shares_sum_to_one(spark):
    package_by_day = {1: "S", 2: "S", 6: None, 7: "S", 10: "S"}
    log = [
        make_status_change(str(d), created=f"2025-01-{d:02}", esim_package=p)
        for d, p in package_by_day.items()
    ]
    log.append(make_status_change("x", "failed", "2025-01-03", esim_package="L"))
    assert values(journeys.package_switches(build_models(spark, log).orders)) == [
        (None, "S", 1, 1, 1, 1),
        ("S", None, 1, 1, approx(1 / 3), 4),
        ("S", "S", 2, 1, approx(2 / 3), 2),
    ]


def test_dangling_node_rank_is_redistributed_to_all_destinations(spark):
    trips = enumerate(["AA", "AA", "BB", None, "CC"], start=1)
    log = [
        make_status_change(str(d), created=f"2025-01-0{d}", destination_country=code)
        for d, code in trips
    ]
    ranks_df = journeys.destination_ranks(build_models(spark, log).orders)
    assert values(ranks_df) == [
        ("AA", 0, 1, approx(20 / 57)),
        ("BB", 1, 0, approx(37 / 57)),
    ]


def test_top_destinations_break_ties_by_code_and_report_share_of_total_revenue(spark):
    log = [
        make_status_change(code, destination_country=code)
        for code in ("FF", "EE", "DD", "CC", "BB", "AA")
    ]
    models = build_models(
        spark, [*log, make_status_change("more", destination_country="FF", amount=40.0)]
    )
    columns = (
        "destination_rank",
        "destination_country",
        "orders",
        "customers",
        "revenue_share",
    )
    assert values(destinations.top_destinations(models.orders_enriched), *columns) == [
        (1, "FF", 2, 1, 0.5),
        *(
            (rank, code, 1, 1, 0.1)
            for rank, code in enumerate(["AA", "BB", "CC", "DD"], start=2)
        ),
    ]


def test_customer_with_overlapping_packages_is_counted_once(spark):
    two_day_package = {"esim_package": "1GB - 2 Days"}
    log = make_completed_orders("1", 0, 1, **two_day_package) + make_completed_orders(
        "None", 4, **two_day_package
    )
    active_df = destinations.active_packages(
        build_models(spark, log).orders_latest_status
    )
    columns = (
        "day(active_date)",
        "active_packages",
        "active_customers",
        "started_packages",
    )
    assert values(active_df, *columns) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 1, 1, 0),
        (5, 1, 0, 1),
    ]


def test_fx_reports_use_point_in_time_rates(spark):
    extracts = [("EUR", 0.5, at("2025-01-02")), ("EUR", 2.0, at("2025-01-10"))]
    history_df = rate_history(source(spark, "rate_extracts", extracts))
    eur_fields = {"currency": "EUR", "amount": 9.2}
    refund = make_status_change(
        "r", "refunded", "2025-01-09 23:59", "2025-01-10", **eur_fields
    )
    models = build_models(
        spark, [*make_completed_orders("1", 0, 1, **eur_fields), refund]
    )
    revalued_df = finance.compute_fx_revaluation(
        models.orders_latest_status, history_df, models.stg_exchange_rates
    )
    assert values(revalued_df) == [
        (JAN, "EUR", 2, 1, Decimal("18.4"), 10, Decimal("-8.4"))
    ]
    assert values(
        finance.compute_refund_fx_gains(models.orders_latest_status, history_df)
    ) == [("r", "EUR", *map(Decimal, ("9.2", "18.4", "4.6", "13.8")), 1)]


def test_restatements_treat_midnight_update_as_after_month_end_close(spark):
    log = [make_status_change(order_id) for order_id in "abc"] + [
        make_status_change("a", "refunded", updated="2025-01-31 23:59:59.999999"),
        make_status_change("b", "refunded", updated="2025-02-01"),
        make_status_change("c", updated="2025-03-01", amount=12.0),
    ]
    models = build_models(spark, log)
    restated_df = finance.restatements(models.stg_orders, models.stg_exchange_rates)
    assert values(restated_df) == [(JAN, 2, 1, 20, 12, -8)]


DASHBOARD_LOG = [
    make_status_change("a"),
    make_status_change("b", "failed", "2025-01-02", payment_method=None),
    make_status_change("c", "refunded", "2025-04-01", payment_method=None),
    make_status_change("d", user_id="None"),
]


def test_each_breakdown_sums_to_total_orders(spark):
    breakdowns_df = dashboards.breakdowns(
        build_models(spark, DASHBOARD_LOG).orders_mart, APR
    )
    columns = (
        "total_orders",
        "unique_customers",
        "first_purchases",
        "avg_customer_purchase_number",
    )
    rows = values(breakdowns_df, "dimension", "dimension_value", *columns)
    for dimension in ("order_month", *dashboards.BREAKDOWNS):
        assert sum(row[2] for row in rows if row[0] == dimension) == 4
    monthly_rows = [row[1:] for row in rows if row[0] == "order_month"]
    assert monthly_rows == [("2025-01", 3, 1, 2, 1), ("2025-04", 1, 1, 0, 2)]


def test_cube_distinguishes_null_values_from_subtotals(spark):
    cube_df = dashboards.acquisition_cube(
        build_models(spark, DASHBOARD_LOG).orders_mart
    )
    columns = (
        "all_methods",
        "payment_method",
        "total_orders",
        "unique_customers",
        "failure_rate",
    )
    assert values(cube_df.filter("all_channels AND all_platforms"), *columns) == [
        (False, None, 2, 1, 0.5),
        (False, "credit_card", 2, 1, 0),
        (True, None, 4, 1, 0.25),
    ]


def test_trailing_window_excludes_orders_after_90_days(spark):
    models = build_models(spark, DASHBOARD_LOG)
    trailing_df = dashboards.trailing_metrics(models.priced(models.numbered()))
    last_90d_columns = (
        "orders_last_90d",
        "unique_customers_last_90d",
        "revenue_last_90d_usd",
    )
    purchase_number_columns = (
        "avg_purchase_number_last_90d",
        "avg_purchase_number_last_365d",
    )
    daily_rows = values(
        trailing_df, "as_of_date", *last_90d_columns, *purchase_number_columns
    )
    assert len(daily_rows) == 91
    assert daily_rows[-2:] == [
        (date(2025, 3, 31), 3, 1, 20, 1, 1),
        (APR, 2, 1, 0, 2, approx(4 / 3)),
    ]


def test_unmapped_payment_methods_are_grouped_separately(spark):
    models = build_models(spark, DASHBOARD_LOG)
    groups = [("credit_card", "card")]
    mix_df = dashboards.payment_mix(
        models.priced(models.orders), source(spark, "payment_groups", groups)
    )
    assert values(mix_df) == [
        (JAN, None, 1, None, 1, 0, approx(1 / 3)),
        (JAN, "card", 2, 20, 0, 0, approx(2 / 3)),
        (APR, None, 1, None, 0, 1, 1),
    ]


def test_status_log_audits_ignore_formatting_differences_and_duplicates(spark):
    log = [
        make_status_change("a", "failed", updated_at=None),
        make_status_change(
            "a", updated="2025-01-01 23:00", currency=" usd", card_country=None
        ),
        make_status_change("a", "refunded", updated="2025-01-02 00:30"),
        make_status_change("b"),
    ]
    staged_df = build_models(spark, log * 2).stg_orders
    assert values(status_log.find_field_conflicts(staged_df)) == [
        ("a", "card_country", 2, 3)
    ]
    assert values(status_log.summarize_transitions(staged_df)) == [
        ("completed", "refunded", 1, 1, 1.5, 1.5, 1),
        ("failed", "completed", 1, 1, None, None, 0),
    ]


def test_accounts_are_linked_transitively_under_lexicographically_smallest_id(spark):
    order_users = [
        ("a", "9"),
        ("a", "10"),
        ("b", "9"),
        ("b", "2"),
        ("c", "5"),
        ("c", "None"),
    ]
    log = [
        make_status_change(order_id, updated=f"2025-01-0{day}", user_id=user_id)
        for day, (order_id, user_id) in enumerate(order_users, start=1)
    ]
    groups_df = status_log.find_linked_account_groups(
        build_models(spark, log).stg_orders
    )
    assert values(groups_df) == [
        ("10", "10", 3, 1),
        ("2", "10", 3, 1),
        ("9", "10", 3, 2),
    ]


def test_change_arriving_exactly_at_8am_cutoff_is_not_late(spark):
    deliveries = [
        ("a", "2025-01-01", "2025-01-02 08:00"),
        ("a", "2025-01-01", "2025-01-09"),
        ("b", "2025-01-01", "2025-01-02 08:30"),
        ("b", "2025-01-02", "2025-01-01 22:00"),
        ("c", "2025-01-01", "2025-01-05"),
    ]
    rows = [
        (n, order_id, *map(at, timestamps))
        for n, (order_id, *timestamps) in enumerate(deliveries)
    ]
    assert values(
        arrivals.needed_lookbacks(source(spark, "order_deliveries", rows))
    ) == [
        (0, 2, 15, 32, 2, 1, 0.5),
        (1, 1, 32.5, 32.5, 1, 1, 0.75),
        (3, 1, 96, 96, 0, 0, 1),
    ]
