"""Key semantics of the two stores.

The history keeps the *first* version of a transaction id (a primary key
that rejects later inserts); the search index keeps the *last* (a document
id that later writes replace). Both reduce to "one row per key, chosen by
an order", done here as a grouped ``min_by``/``max_by``. The aggregation is
partial: copies of one id collapse on the map side before the shuffle, so
a key with a great many resends does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.functions.ordering import arrival_key


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Column, pick) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    row = pick(F.struct(*[F.col(c) for c in cols]), order)
    return df.groupBy(*keys).agg(row.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the largest ``order``."""
    return _pick_per_key(df, keys, order, F.max_by)


_ARRIVAL = ("arrival", "partition", "offset")


def _by_arrival(decoded: DataFrame, key: str, columns: Sequence[str] | None, pick) -> DataFrame:
    # Null ids are dropped after the aggregation, not before: the partial
    # aggregate folds them into one row per map task, and a filter on a parsed
    # field placed before it would make Spark parse each body a second time.
    cols = list(columns) if columns is not None else [c for c in decoded.columns if c != key]
    cols = [c for c in _ARRIVAL if c not in cols] + cols
    picked = _pick_per_key(decoded.select(key, *cols), [key], arrival_key(), pick)
    return picked.filter(F.col(key).isNotNull())


def first_by_arrival(decoded: DataFrame, key: str = "transaction_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Each id's first message in arrival order (broker time, partition, offset); null ids dropped.

    ``columns`` names the fields to carry; only they travel through the shuffle.
    """
    return _by_arrival(decoded, key, columns, F.min_by)


def last_by_arrival(decoded: DataFrame, key: str = "transaction_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Each id's last message in arrival order; null ids dropped."""
    return _by_arrival(decoded, key, columns, F.max_by)


def first_transactions(valid: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate resends and revisions: each id's first valid message.

    Idempotent: applied to its own output it changes nothing.
    """
    return first_by_arrival(valid, columns=columns)


def new_transactions(
    valid: DataFrame, stored: DataFrame, key: str = "transaction_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """Each id's first valid message, unless the store already holds the id.

    Only the store's key column is read. After appending the result to the
    store, a second run returns nothing.
    """
    return first_transactions(valid, columns).join(stored.select(key), on=key, how="left_anti")


def latest_transactions(index_log: DataFrame, key: str = "transaction_id", order: str = "seq") -> DataFrame:
    """The current index: per id, the write with the largest write order.

    Idempotent: applied to its own output it changes nothing.
    """
    return last_per_key(index_log, [key], F.col(order)).select(*index_log.columns)


def first_written(index_log: DataFrame, key: str = "transaction_id", order: str = "seq") -> DataFrame:
    """Per id, the write with the smallest write order."""
    return first_per_key(index_log, [key], F.col(order)).select(*index_log.columns)


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``; the adaptive planner picks the join from measured sizes."""
    return df.join(keys.select(key).distinct(), on=key, how="left_semi")
