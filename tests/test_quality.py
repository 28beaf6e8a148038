"""Tests for data quality checks, source freshness and column profiling."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from roamledger.operators.reshape import create_literal_df
from roamledger.plans.testing import record_test_failures
from roamledger.quality import checks, queries
from roamledger.quality.declared import CHECKS, enforce_checks
from roamledger.quality.freshness import compute_freshness
from roamledger.quality.profiles import profile_columns
from tests.compare import get_physical_plan, values
from tests.shop import at, source, user


@pytest.fixture
def models(spark):
    orders = [
        ("a", "1", "ok", 5),
        ("a", "9", "odd", -1),
        ("a", "9", "odd", None),
        ("b", None, None, -2),
        (None, "1", "ok", 0),
        (None, "1", "ok", 0),
    ]
    schema = "order_id string, user_id string, status string, n int"
    return {
        "orders": create_literal_df(spark, orders, schema),
        "users": create_literal_df(spark, [("1",), (None,)], "user_id string"),
    }


ORDER_CHECKS = [
    checks.unique("orders", "order_id"),
    checks.not_null("orders", "order_id"),
    checks.relationship("orders", "user_id", "users", severity=checks.WARN),
    checks.accepted_values("orders", "status", ["ok"]),
    checks.at_least("orders", "n", 0),
    checks.satisfies("orders", "n", "n >= 0", where="status = 'ok'"),
]


def test_all_expected_checks_are_declared():
    counts = Counter(check.test for check in set(CHECKS))
    assert counts == Counter(
        unique=11, not_null=24, relationships=5, accepted_values=2, minimum=6
    )


def test_failures_are_counted_in_one_scan(models):
    report = checks.run_checks(
        models | {"orders": models["orders"].repartition(2)}, ORDER_CHECKS
    )
    assert get_physical_plan(report).count("Generate") == 1
    assert values(report, "test", "failures", "outcome") == [
        ("accepted_values", 1, "error"),
        ("expression", 0, "pass"),
        ("minimum", 2, "error"),
        ("not_null", 2, "error"),
        ("relationships", 2, "warn"),
        ("unique", 1, "error"),
    ]


def test_list_failures_reports_failing_values_and_row_counts(models):
    failures_df = checks.list_failures(models, ORDER_CHECKS)
    assert values(failures_df, "test", "offender", "failing_rows") == [
        ("accepted_values", "odd", 2),
        ("minimum", "a", 1),
        ("minimum", "b", 1),
        ("not_null", None, 2),
        ("relationships", "9", 2),
        ("unique", "a", 3),
    ]


def test_enforce_checks_raises_on_errors_and_logs_warnings(models, caplog):
    enforce_checks(models, [ORDER_CHECKS[2]])
    assert "relationships(orders.user_id): 2" in caplog.text
    with pytest.raises(checks.DataTestError, match=r"unique\(orders.order_id\): 1"):
        enforce_checks(models, ORDER_CHECKS)


def test_retesting_one_model_preserves_failures_of_other_models(spark, warehouse):
    duplicates_df = source(spark, "raw_users", [user("1"), user("1")])
    record_test_failures(
        warehouse,
        {"raw_users": duplicates_df, "stg_users": duplicates_df},
        "raw_users",
        "stg_users",
    )
    assert record_test_failures(
        warehouse, {"raw_users": duplicates_df.distinct()}, "raw_users"
    ).isEmpty()
    assert values(warehouse.read("test_offenders")) == [
        ("stg_users", "user_id", "unique", "1", 2)
    ]


def test_freshness_outcome_changes_only_when_threshold_is_exceeded(spark):
    source_df = create_literal_df(
        spark, [(at("2025-01-01"),), (None,)], "t timestamp_ntz"
    )
    check_times = [
        "2025-01-02 12:00",
        "2025-01-02 12:01",
        "2025-01-04 00:00",
        "2025-01-04 00:01",
    ]
    actual = compute_freshness(
        {"full": source_df, "void": source_df.limit(0)}, "t", list(map(at, check_times))
    )
    outcomes = [
        row[2] for row in values(actual, "source_name", "checked_at", "outcome")
    ]
    assert outcomes == ["pass", "warn", "warn", "error", *["error"] * 4]


def test_profiles_of_small_empty_and_null_columns_are_exact(spark):
    small_df = create_literal_df(
        spark, [("a", None), ("a", None), ("", None)], "x string, y double"
    )
    assert values(profile_columns({"small": small_df, "void": small_df.limit(0)})) == [
        ("small", "x", 3, 0, 2, 2),
        ("small", "y", 3, 3, 0, 0),
        ("void", "x", 0, 0, 0, 0),
        ("void", "y", 0, 0, 0, 0),
    ]


def test_profile_estimates_are_close_to_exact_counts(spark, sample_dir):
    profile = queries.source_column_profile(spark, str(sample_dir / "sf0.01")).collect()
    assert len(profile) == 18
    for row in profile:
        column = pq.read_table(sample_dir / f"sf0.01/{row.table_name}.parquet")[
            row.column_name
        ]
        counts = Counter(column.drop_null().to_pylist())
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_values == pytest.approx(len(counts), rel=0.05, abs=2)
        assert row.top_value_rows == pytest.approx(
            max(counts.values()), abs=0.01 * len(column)
        )
