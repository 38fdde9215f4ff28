"""Literals: instants that do not depend on the session time zone, and exact numbers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A UTC instant."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)


def epoch_micros(instant: dt.datetime) -> int:
    """Microseconds since the epoch; naive datetimes are taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def number(value: float) -> Column:
    """A numeric literal that compares exactly with decimal columns and as a double with others."""
    if not math.isfinite(value) or not 1e-18 <= abs(value) < 1e20:
        return F.lit(float(value))
    return F.lit(Decimal(f"{Decimal(repr(float(value))):f}"))
