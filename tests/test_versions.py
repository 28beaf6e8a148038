"""Tests for SCD Type 2 rate history and point-in-time lookups."""

from decimal import Decimal

import pytest

from roamledger.models.history import convert_to_usd, rate_history
from roamledger.models.orders import latest_status
from roamledger.quality.checks import DataTestError
from tests.compare import values
from tests.shop import at, make_status_change, source

RATES_BY_EXTRACT_DATE = {
    "2025-01-10": {"PEG": 1.0, "FLIP": 2.0, "GONE": 3.0, "VOID": 4.0},
    "2025-01-20": {"PEG": 1.0, "FLIP": 4.0, "VOID": None},
    "2025-04-01": {"PEG": 1.0, "FLIP": 2.0, "VOID": None, "LATE": 0.0},
}


@pytest.fixture
def history(spark):
    rows = [
        (*rate, at(day))
        for day, rates in RATES_BY_EXTRACT_DATE.items()
        for rate in rates.items()
    ]
    return rate_history(source(spark, "rate_extracts", rows * 2))


def test_new_version_is_created_only_when_rate_changes(history):
    assert values(
        history, "currency", "day(valid_from)", "day(valid_to)", "int(usd_rate)"
    ) == [
        ("FLIP", 1, None, 2),
        ("FLIP", 10, 20, 2),
        ("FLIP", 20, 1, 4),
        ("GONE", 10, None, 3),
        ("LATE", 1, None, 0),
        ("PEG", 10, None, 1),
        ("VOID", 10, 20, 4),
        ("VOID", 20, None, None),
    ]


def test_convert_to_usd_uses_point_in_time_or_current_rate(spark, history):
    cases = [
        ("FLIP", "2025-01-09 23:59:59", None, 5),
        ("FLIP", "2025-01-19 23:59:59", 5, 5),
        ("FLIP", "2025-01-20", Decimal("2.5"), 5),
        ("FLIP", "2025-03-15", Decimal("2.5"), 5),
        ("FLIP", "2040-01-01", 5, 5),
        ("FLIP", None, None, 5),
        ("GONE", "2026-01-01", Decimal("3.333333333"), Decimal("3.333333333")),
        ("VOID", "2025-02-01", None, None),
        ("LATE", "2025-05-01", None, None),
        (None, "2025-05-01", None, None),
    ]
    log = [
        make_status_change(str(n), created=case[1], currency=case[0])
        for n, case in enumerate(cases)
    ]
    orders_df = latest_status(source(spark, "raw_orders", log))
    for as_of_column, expected_index in (("created_at", 2), (None, 3)):
        converted = values(
            convert_to_usd(orders_df, history, as_of_column), "order_id", "amount_usd"
        )
        assert [usd for _, usd in converted] == [case[expected_index] for case in cases]
