"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and behaves the
same whatever the session time zone.
"""

from txsentry.functions.money import amount_in_range, to_cents
from txsentry.functions.ordering import arrival_key
from txsentry.functions.time import (
    epoch_millis_to_event_time,
    floor_timestamp,
    utc_date,
)

__all__ = [
    "amount_in_range",
    "arrival_key",
    "epoch_millis_to_event_time",
    "floor_timestamp",
    "to_cents",
    "utc_date",
]
