"""Event-time arithmetic on epoch-millisecond columns.

Windows are aligned to the epoch and computed with integer arithmetic, so
negative times (before 1970) round down like positive ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_to(ms: Column, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms`` (toward minus infinity)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def truncate_div(ms: Column, divisor: int) -> Column:
    """``ms / divisor`` truncated toward zero, as a BIGINT.

    ``%`` keeps the sign of the dividend, so ``ms - ms % d`` is an exact
    multiple of ``d`` toward zero; every click time is below 2**53, so the
    division is exact in double precision.
    """
    return ((ms - ms % F.lit(divisor)) / F.lit(divisor)).cast("bigint")


def seconds_of_ms(ms: Column) -> Column:
    """Whole seconds of a millisecond value, truncated toward zero."""
    return truncate_div(ms, 1000)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms value, whatever the session time zone."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date_of_ms(F.unix_millis(ts))


def hour_start_of(ts: Column) -> Column:
    """First instant of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_millis(floor_to(F.unix_millis(ts), HOUR_MS))


def epoch_ms_of(ts: Column) -> Column:
    """Epoch ms of a timestamp, microseconds truncated."""
    return F.unix_millis(ts)
