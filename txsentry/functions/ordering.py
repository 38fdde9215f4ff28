"""Ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_key(arrival: str = "arrival", partition: str = "partition", offset: str = "offset") -> Column:
    """Total arrival order of topic messages: broker time, then partition, then offset.

    Offsets order messages only within a partition, so the broker timestamp
    comes first; (partition, offset) is unique and breaks every tie.
    """
    return F.struct(F.col(arrival).alias("a"), F.col(partition).alias("p"), F.col(offset).alias("o"))
