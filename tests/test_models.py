"""Tests for model business rules, using small hand-verifiable datasets."""

from decimal import Decimal

from roamledger.models import staging
from roamledger.models.live import LiveModels
from tests.compare import get_physical_plan, values
from tests.shop import at, make_status_change, source, make_sources, user


def make_live_models(spark, status_log, users=None):
    return LiveModels(make_sources(spark, status_log, users))


def test_staging_counts_invalid_values(spark):
    status_log = [
        make_status_change(
            "a", amount=float("nan"), esim_package=f"{2**64}GB - 7 Days"
        ),
        make_status_change("b", amount=1e25, esim_package="Unlimited"),
        make_status_change("c", amount=None),
    ]
    invalid_counts = staging.count_invalid_numbers(
        source(spark, "raw_orders", status_log)
    )
    assert invalid_counts == {
        "amount": 2,
        "package_data_gigabytes": 1,
        "package_validity_days": 0,
    }
    users = source(spark, "raw_users", [user("1"), user("2", "None")])
    assert staging.count_invalid_signup_times(users) == 1


def test_deduplication_keeps_latest_record_including_nulls(spark):
    status_log = [
        make_status_change(
            "a", "refunded", updated="2025-01-02", amount=None, user_id="None"
        ),
        make_status_change("a", "completed"),
        make_status_change("b", "completed"),
        make_status_change("b", "completed"),
        make_status_change("c", "completed", updated_at=None),
        make_status_change("c", "failed", updated="2025-01-03"),
        make_status_change("c", "completed", updated="2025-01-02"),
    ]
    latest_df = make_live_models(spark, status_log).orders_latest_status
    assert values(latest_df, "order_id", "status", "user_id", "amount") == [
        ("a", "refunded", None, None),
        ("b", "completed", "1", 10),
        ("c", "failed", "1", 10),
    ]


def test_enrichment_keeps_orders_with_unmatched_lookup_keys(spark):
    status_log = [
        make_status_change("a", amount=100.0, currency=" eur", card_country="na"),
        make_status_change("b", amount=50.0, user_id="404", card_country="ZZ"),
        make_status_change("c", currency="NIL", card_country=None),
        make_status_change("d", currency="low", user_id="None"),
    ]
    country_cols = "order_card_country_name", "user_signup_ip_country_name"
    assert values(
        make_live_models(spark, status_log).orders_enriched,
        "order_id",
        "order_amount_usd",
        *country_cols,
    ) == [
        ("a", Decimal("108.695652174"), "Narnia, Realm of", "Avalon"),
        ("b", 50, None, None),
        ("c", None, None, "Avalon"),
        ("d", None, "Avalon", None),
    ]


def test_attempts_count_every_order_and_purchases_skip_failures(spark):
    status_log = [
        make_status_change("10", "completed", "2025-01-01 23:59"),
        make_status_change("11", "failed", "2025-01-02"),
        make_status_change("12", "completed", "2025-01-05"),
        make_status_change("13", "refunded", "2025-01-10"),
        make_status_change("2", "pending", "2025-01-10"),
        make_status_change("3", None, "2025-01-11"),
    ]
    mart = make_live_models(spark, status_log).orders_mart
    sequence_cols = (
        "customer_attempt_number",
        "customer_purchase_number",
        "is_first_purchase",
    )
    interval_cols = "days_since_previous_purchase", "days_since_first_purchase"
    prior_count_cols = (
        "customer_prior_completions",
        "customer_prior_refunds",
        "customer_prior_failures",
    )
    assert values(
        mart, "order_id", *sequence_cols, *interval_cols, *prior_count_cols
    ) == [
        ("10", 1, 1, True, None, 0, 0, 0, 0),
        ("11", 2, None, None, None, None, 1, 0, 0),
        ("12", 3, 2, False, 4, 4, 1, 0, 1),
        ("13", 4, 3, False, 5, 9, 2, 0, 1),
        ("2", 5, 4, False, 0, 9, 2, 1, 1),
        ("3", 6, None, None, None, None, 2, 1, 1),
    ]


def test_repeat_purchase_flags_and_customer_lifetime(spark):
    second_purchase_dates = {
        "1": "2025-04-01",
        "2": "2025-04-02",
        "3": "2026-01-02",
        "4": "2025-01-01",
    }
    status_log = [make_status_change(f"first {uid}", user_id=uid) for uid in "123456"]
    status_log += [
        make_status_change(f"second {uid}", "refunded", day, user_id=uid)
        for uid, day in second_purchase_dates.items()
    ]
    status_log.append(
        make_status_change("failure", "failed", "2025-03-01", user_id="5")
    )
    status_log.append(make_status_change("undated", created=None, user_id="6"))
    mart = make_live_models(
        spark, status_log, [user(uid) for uid in "1234567"]
    ).customers_mart
    flag_cols = "is_repeat_purchaser", "has_repeat_within_90d", "has_repeat_within_365d"
    assert values(
        mart, "user_id", "customer_lifetime_days", "days_to_second_purchase", *flag_cols
    ) == [
        ("1", 90, 90, True, True, True),
        ("2", 91, 91, True, False, True),
        ("3", 366, 366, True, False, False),
        ("4", 0, 0, True, True, True),
        ("5", 59, None, False, False, False),
        ("6", 0, None, True, False, False),
        ("7", None, None, False, False, False),
    ]
    assert set(values(mart, "acquisition_cohort_month")) == {
        (None,),
        (at("2025-01-01"),),
    }


def test_unpriced_revenue_is_null_in_totals_and_zero_in_mart(spark):
    models = make_live_models(spark, [make_status_change("a", currency="NIL")])
    columns = "user_id", "total_orders", "total_revenue_usd", "total_refunded_usd"
    assert values(models.customer_order_totals, *columns) == [("1", 1, None, 0)]
    assert values(models.customers_mart, *columns) == [("1", 1, 0, 0), ("2", 0, 0, 0)]


def test_orders_mart_shuffles_once_by_order_and_once_by_customer(spark, shop_dir):
    plan = get_physical_plan(LiveModels.at(spark, shop_dir).orders_mart)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("BroadcastHashJoin") == 5


def test_projection_prunes_unused_columns(spark, shop_dir):
    plan = get_physical_plan(
        LiveModels.at(spark, shop_dir).orders.select("order_is_failed")
    )
    assert (
        "ReadSchema: struct<order_id:string,updated_at:timestamp_ntz,status:string>"
        in plan
    )
