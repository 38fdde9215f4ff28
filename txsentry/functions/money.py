"""Amount expressions."""

from __future__ import annotations

from pyspark.sql import Column

from txsentry.config import AMOUNT_DECIMAL


def to_cents(amount: Column) -> Column:
    """A double amount rounded half away from zero to cents, as DECIMAL(20,2).

    NaN, infinities and values that do not fit (at least 10^18 after rounding)
    give null instead of failing the job.
    """
    return amount.try_cast(AMOUNT_DECIMAL)


def amount_in_range(amount: Column) -> Column:
    """True when a non-null amount can be stored as DECIMAL(20,2)."""
    return to_cents(amount).isNotNull()
