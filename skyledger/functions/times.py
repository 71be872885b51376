"""Helpers for UTC timestamps and timestamp sort keys."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIGINT = 2**63 - 1


def fixed_now(as_of: datetime | None = None) -> Column:
    """Return `as_of` or the current time as a literal, so it is stable across actions and task retries."""
    return F.lit(as_of or datetime.now(timezone.utc))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def nulls_last(timestamp: Column | str) -> Column:
    """Return an ascending sort key that puts null timestamps last."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(MAX_BIGINT))
