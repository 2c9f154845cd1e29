"""Calendar fields of epoch-millisecond times.

UTC fields use exact integer arithmetic, so they never depend on the session time zone.
Other zones go through a zone-free timestamp and ``convert_timezone``; ``hour()`` is used
instead of ``date_format`` because the latter shifts inside daylight-saving gaps of the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
UTC = "UTC"
# Midnight starting 0001-01-01 and the last millisecond of 9999-12-31.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00")


def in_calendar(ts_ms: Column) -> Column:
    """``ts_ms`` if it falls in the years 1 to 9999, else null.

    Times in micro- or nanoseconds land far outside; they must not end a job.
    """
    return F.when(ts_ms.between(FIRST_MS, LAST_MS), ts_ms)


def epoch_day(ts_ms: Column) -> Column:
    """Whole days since 1970-01-01 (floor, also for times before 1970); null outside the calendar."""
    ts_ms = in_calendar(ts_ms)
    return F.call_function("div", ts_ms - F.pmod(ts_ms, F.lit(MS_PER_DAY)), F.lit(MS_PER_DAY)).cast("int")


def local_wall_time(ts_ms: Column, tz: str) -> Column:
    """Zone-free timestamp showing the wall-clock time of ``ts_ms`` in ``tz``."""
    utc_wall = F.timestamp_add("MILLISECOND", in_calendar(ts_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if _is_utc(tz):
        return utc_wall
    return F.convert_timezone(F.lit(UTC), F.lit(tz), utc_wall)


def log_date(ts_ms: Column, tz: str = UTC) -> Column:
    """Calendar date of ``ts_ms`` in ``tz``; null outside the years 1 to 9999."""
    if _is_utc(tz):
        return F.date_from_unix_date(epoch_day(ts_ms))
    return local_wall_time(ts_ms, tz).cast("date")


def log_hour(ts_ms: Column, tz: str = UTC) -> Column:
    """Two-digit hour ``00``..``23`` of ``ts_ms`` in ``tz``."""
    if _is_utc(tz):
        hour = F.floor(F.pmod(in_calendar(ts_ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    else:
        hour = F.hour(local_wall_time(ts_ms, tz))
    return F.lpad(hour.cast("string"), 2, "0")


def ntz_epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 of a zone-free timestamp, truncated."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def day_start_millis(day: Column) -> Column:
    """Epoch milliseconds of UTC midnight starting ``day`` (a DATE)."""
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)
