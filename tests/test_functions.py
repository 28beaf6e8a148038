"""Tests for text cleaning, parsing and exact decimal arithmetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from roamledger.functions import money, text, times
from roamledger.operators.reshape import create_literal_df
from tests.shop import at

DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, schema, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, schema, cases, expression), strict=True))
        == cases
    )


def round_half_up(number, scale):
    return DECIMAL_CONTEXT.quantize(number, Decimal(10) ** -scale)


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    cases = {f"{space}a b{space}": "a b" for space in text.WHITESPACE}
    cases |= {f"a{space}": "a" for space in text.WHITESPACE}
    cases |= {"\x1fé\x00": "\x1fé\x00", " \t": "", "": "", None: None}
    assert_evaluates_to(spark, "x string", text.strip("x"), cases)


def test_normalize_label_converts_surrounding_spaces_to_underscores(spark):
    cases = {
        " A Pay ": "_a_pay_",
        "Paid Search\t": "paid_search",
        "CRÉDITO MÓVIL": "crédito_móvil",
    }
    assert_evaluates_to(spark, "x string", text.normalize_label("x"), cases)


def test_extracts_number_before_unit(spark):
    cases = {
        "3GB + 1GB": 3,
        "1.5GB": 5,
        "007GB": 7,
        "500MB": None,
        "10 GB": None,
        "3gb": None,
        "５GB": None,
        f"{2**63}GB": None,
        "9" * 50_000 + " and 2GB": 2,
        None: None,
    }
    assert_evaluates_to(spark, "x string", text.extract_number_before("x", "GB"), cases)


def test_surrogate_key_avoids_concatenation_collisions(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("-", None),
        (None, None),
    ]
    rows.append(rows[0])
    keys = evaluate(spark, "x string, y string", rows, text.surrogate_key("x", "y"))
    assert None not in keys
    assert keys[0] == keys[-1]
    assert len(set(keys)) == len(rows) - 1


def test_parse_timestamp(spark):
    valid_cases = {
        "2024-03-09": "2024-03-09",
        "2024-03-10 02:30:00": "2024-03-10 02:30",
        "2024-03-09T17:05:00.5Z": "2024-03-09 17:05:00.500",
        "2024-03-01T01:00:00+05:30": "2024-02-29 19:30",
        "2024-03-09 23:45:00-00:30": "2024-03-10 00:15",
        "2024-03-09 14:00:00+14:00": "2024-03-09",
    }
    invalid_inputs = [
        "None",
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-3-9",
        "2024-03-09Z",
        "2024-03-09 17:05",
        "2024-03-09 24:00:00",
        "2024-03-09 23:59:60",
        "2024-03-09t17:05:00",
        "2024-03-09 17:05:00.1234567",
        "2024-03-09 17:05:00+14:01",
        "2024-03-09 17:05:00+02:60",
    ]
    cases = {
        raw: at(expected) for raw, expected in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_evaluates_to(spark, "x string", times.parse_timestamp("x"), cases)


def test_durations_ignore_session_timezone_dst(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    interval = at("2024-03-09 23:30"), at("2024-03-10 12:00")
    assert_evaluates_to(spark, schema, times.hours_between("a", "b"), {interval: 12.5})
    assert_evaluates_to(
        spark, schema, times.days_between("a", "b"), {interval: 1, interval[::-1]: -1}
    )


def test_time_window_includes_start_and_excludes_end(spark):
    start = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    window = times.TimeWindow(start, date(2025, 1, 2))
    timestamps = [
        at("2024-12-31 23:59:59.999999"),
        at("2025-01-01"),
        at("2025-01-02"),
        None,
    ]
    df = create_literal_df(spark, [(ts,) for ts in timestamps], "t timestamp_ntz")
    assert [row.t for row in df.filter(window.holds("t")).collect()] == [
        at("2025-01-01")
    ]
    assert df.filter(window.known_by_end("t")).count() == 3


def test_time_window_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        times.TimeWindow(date(2025, 1, 2), date(2025, 1, 1))


def test_to_decimal_uses_shortest_representation_of_doubles(spark):
    rng = random.Random(1)
    numbers = [0.1 + 0.2, 5e-10, -5e-10, 1.0000000005, 2.82879384806159e17]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-10, 15) for _ in range(500)]
    numbers += [float(f"{rng.randint(1, 10**14)}e5") for _ in range(200)]
    cases = {number: round_half_up(Decimal(repr(number)), 9) for number in numbers}
    cases |= dict.fromkeys([float("inf"), float("nan"), 1e20, None])
    assert_evaluates_to(
        spark, "x double", money.to_decimal("x", money.AMOUNT_TYPE), cases
    )


def test_usd_conversion_is_exact_to_nine_decimal_places(spark):
    rng = random.Random(2)
    pairs = [(Decimal(100), Decimal("0.92")), (Decimal("-0.000000001"), Decimal(2))]
    for _ in range(300):
        unscaled_values = rng.randint(-(10**25), 10**25), rng.randint(1, 10**12)
        pairs.append(tuple(Decimal(value).scaleb(-9) for value in unscaled_values))
    cases = {pair: round_half_up(DECIMAL_CONTEXT.divide(*pair), 9) for pair in pairs}
    cases |= {(Decimal(1), Decimal(0)): None, (Decimal(1), None): None}
    assert cases[pairs[0]] == Decimal("108.695652174")
    assert_evaluates_to(
        spark,
        f"a {money.AMOUNT_TYPE}, r {money.RATE_TYPE}",
        money.to_usd("a", "r"),
        cases,
    )


def test_usd_difference_preserves_nine_decimal_places(spark):
    cases = {(Decimal("2.000000003"), Decimal("1.000000001")): Decimal("1.000000002")}
    assert_evaluates_to(
        spark, f"a {money.USD}, b {money.USD}", money.usd_difference("a", "b"), cases
    )


def test_percent_rounds_once_with_ties_away_from_zero(spark):
    cases = {
        (1, 16): Decimal("6.3"),
        (-1, 16): Decimal("-6.3"),
        (625 * 10**13 - 1, 10**17): Decimal("6.2"),
        (1, 0): None,
    }
    assert_evaluates_to(spark, "a bigint, b bigint", money.percent("a", "b"), cases)
