"""Shared business logic for active orders and discount audit notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import concat_skip_nulls, equals_normalized
from skyledger.schema.tables import PERCENTAGE

# Matches the output of `format_discount_note`. Group 1 is the code and group 2 the percentage.
DISCOUNT_NOTE_PATTERN = (
    r"(?s)\ADiscount (.{1,20}) applied with (-?[0-9]{1,2}\.[0-9]{2})?% off\.\z"
)


def is_cancelled() -> Column:
    """Check whether an order's status is 'cancelled', ignoring ASCII case and surrounding spaces."""
    return equals_normalized(F.col("status"), "cancelled")


def is_active() -> Column:
    """Check whether an order is not cancelled. A null status counts as active."""
    return ~is_cancelled()


def is_unexpired(expiry: Column, now: Column) -> Column:
    """Check whether a code expires at or after `now`. A code with a null expiry is never valid."""
    return expiry.isNotNull() & (expiry >= now)


def format_discount_note(code: Column, percentage: Column) -> Column:
    """Build the audit note for an applied discount."""
    return concat_skip_nulls("Discount ", code, " applied with ", percentage, "% off.")


def extract_discount_code(note: Column) -> Column:
    return F.regexp_extract(note, DISCOUNT_NOTE_PATTERN, 1)


def extract_discount_percentage(note: Column) -> Column:
    return F.regexp_extract(note, DISCOUNT_NOTE_PATTERN, 2).try_cast(PERCENTAGE)
