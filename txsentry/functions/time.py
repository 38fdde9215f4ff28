"""Time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# timestamp can hold. Outside it, an event time is null instead of an error.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_UNIT_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def epoch_millis_to_event_time(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds.

    Division truncates toward zero (-1500 ms is -1 s), milliseconds are dropped,
    and values outside years 1 to 9999 give null rather than failing the job.
    """
    secs = trunc_div(millis.cast("long"), 1000)
    in_range = secs.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    return F.when(in_range, F.timestamp_seconds(secs))


def trunc_div(col: Column, divisor: int) -> Column:
    """Long division truncating toward zero, like SQL ``div``.

    ``%`` keeps the sign of the dividend, so subtracting it moves toward zero
    and the division below is exact.
    """
    return ((col - col % F.lit(divisor)) / F.lit(divisor)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_UNIT_MICROS["day"]))) / F.lit(_UNIT_MICROS["day"])
    return F.date_from_unix_date(days.cast("int"))


def floor_timestamp(ts: Column, unit: str) -> Column:
    """Truncate an instant to a whole UTC second, minute, hour or day."""
    step = F.lit(_UNIT_MICROS[unit])
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
