"""Exact arithmetic on amounts and percentages with two decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema.tables import MONEY, MONEY_SUM

MAX_CENTS = 9_999_999_999
HUNDREDTH = Decimal("0.01")


def apply_percent_discount(amount: Column, percentage: Column) -> Column:
    """Apply a percentage discount, rounding half away from zero to cents. Return null on overflow."""
    return (amount * (100 - percentage) * F.lit(HUNDREDTH)).try_cast(MONEY)


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to an integer: cents, or hundredths of a percent."""
    return (value * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount. Return null on overflow."""
    return (cents * F.lit(HUNDREDTH)).try_cast(MONEY)


def money_or_zero(total: Column) -> Column:
    """Cast a total to `MONEY_SUM`, replacing the null from an empty sum with 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)
