"""Exact decimal arithmetic.

Spark reduces the scale of a result whose precision would exceed 38 digits. These types are chosen
to preserve all nine decimal places: ``AMOUNT_TYPE / RATE_TYPE`` yields exactly ``USD``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(29,9)"
RATE_TYPE = "decimal(18,9)"
USD = "decimal(38,9)"


def to_decimal(column: str, decimal_type: str) -> Column:
    """Cast a double via its shortest decimal form, rounding half away from zero; null on overflow."""
    # JVMs before 19 print extra digits for magnitudes of 2^53 and up, so try shorter forms first.
    candidates = [f"format_string('%.{digits}e', {column})" for digits in (14, 15, 16)]
    return F.expr(
        f"""CASE WHEN {column} IS NULL OR abs({column}) < {2**53}
                 THEN try_cast({column} AS {decimal_type})
                 ELSE try_cast(CASE {column} WHEN double({candidates[0]}) THEN {candidates[0]}
                                             WHEN double({candidates[1]}) THEN {candidates[1]}
                                             ELSE {candidates[2]} END AS {decimal_type}) END"""
    )


def to_usd(amount: str, rate: str) -> Column:
    """Convert to USD (scale 9) at a rate in units per dollar; null if the rate is null or zero."""
    return F.expr(
        f"CAST({amount} AS {AMOUNT_TYPE}) / nullif(CAST({rate} AS {RATE_TYPE}), 0)"
    )


def usd_difference(left: str, right: str) -> Column:
    """Return ``left - right`` at scale 9, which requires limiting the operands to precision 37."""
    return F.expr(
        f"try_cast({left} AS decimal(37,9)) - try_cast({right} AS decimal(37,9))"
    )


def total(amount: str, condition: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``condition``; 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum(IF({condition}, {amount}, NULL)), 0)")


def round_to_cents(amount: str) -> Column:
    """Round half away from zero to two decimal places."""
    return F.expr(f"CAST({amount} AS decimal(38,2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles without rounding; null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(numerator: str, denominator: str, factor: int = 1) -> Column:
    """Return ``factor * numerator / denominator``, rounded half away from zero to one decimal.

    The exact quotient is truncated to hundredths first, which avoids double rounding.
    """
    hundredths = f"CAST({numerator} AS decimal(32,9)) * {100 * factor} DIV nullif({denominator}, 0)"
    return F.expr(f"CAST(({hundredths}) * 0.01 AS decimal(18,1))")


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half away from zero to one decimal; null if dividing by 0."""
    return rounded_ratio(numerator, denominator, factor=100)
