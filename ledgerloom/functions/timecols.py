"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch(ts: datetime) -> int:
    """Whole epoch seconds of an aware (or UTC-naive) datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def ts_lit(ts: datetime) -> Column:
    """Timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(epoch(ts)))


def seconds_to_ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def ts_to_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts``."""
    micros = F.unix_micros(ts)
    unit = F.lit(SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, unit))


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    days = ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def lag_seconds(as_of: datetime, newest: Column) -> Column:
    """Seconds from ``newest`` to ``as_of``, rounded half away from zero."""
    diff_micros = F.lit(epoch(as_of) * MICROS_PER_SECOND) - F.unix_micros(newest)
    return F.round(diff_micros / MICROS_PER_SECOND, 0).cast("long")
