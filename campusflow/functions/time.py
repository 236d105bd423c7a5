"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400
DEFAULT_HORIZON_SECONDS = 86400
LOCAL_TZ = "Asia/Ho_Chi_Minh"


def to_ts(value) -> Column:
    """A timestamp column from a column, a ``datetime`` or an ISO string."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def second_of(ts: Column) -> Column:
    """Event time in whole epoch seconds."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def in_trailing_window(ts: Column, as_of: Column, horizon_seconds: int) -> Column:
    """``ts`` in ``(as_of - horizon, as_of]``; null times never qualify."""
    start = as_of - F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")
    return (ts > start) & (ts <= as_of)


def local_format(ts: Column, pattern: str, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock text of ``ts`` in zone ``tz`` (the session clock must be UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, tz), pattern)
