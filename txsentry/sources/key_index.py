"""Finding stored rows by key without reading the whole store.

Parquet files written with ``KEY_FILTERS`` hold a Bloom filter of the
transaction ids of every row group. A lookup pushes its ids down to the scan as
a list, and row groups whose filter knows none of them are never read. Files
without filters give the same rows and are read as before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.functions.ordering import arrival_key

KEY = "transaction_id"

# Ids that a lookup pushes down at most; more are joined with the key column.
PUSHED_KEYS = 4096

# Writer options. A row group is wrongly read for about one in 100,000 ids that
# it doesn't hold, so a full list of ids reads one in 25 row groups in vain.
KEY_FILTERS = {
    f"parquet.bloom.filter.enabled#{KEY}": "true",
    f"parquet.bloom.filter.fpp#{KEY}": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",  # as large as the row group's ids need
    "parquet.bloom.filter.max.bytes": str(4 << 20),
    "parquet.block.size": str(16 << 20),
}

_LONGEST_LIST = "spark.sql.parquet.pushdown.inFilterThreshold"


@contextmanager
def key_lists_pushed(spark: SparkSession) -> Iterator[None]:
    """Let scans that start in this block push down lists of up to ``PUSHED_KEYS`` ids."""
    old = spark.conf.get(_LONGEST_LIST)
    spark.conf.set(_LONGEST_LIST, str(PUSHED_KEYS))
    try:
        yield
    finally:
        spark.conf.set(_LONGEST_LIST, old)


def key_list(keys: DataFrame, key: str = KEY) -> list[str] | None:
    """The keys of a micro-batch, or None if there are more than a lookup pushes down."""
    found = [row[0] for row in keys.select(key).limit(PUSHED_KEYS + 1).collect()]
    return found if len(found) <= PUSHED_KEYS else None


def rows_with_keys(stored: DataFrame, keys: DataFrame, listed: list[str] | None, key: str = KEY) -> DataFrame:
    """The rows of ``stored`` whose key is in ``keys``; ``listed`` is ``key_list(keys)``."""
    if listed is None:
        return stored.join(keys.select(key).distinct(), key, "left_semi")
    return stored.filter(F.col(key).isin(listed))


def not_logged_yet(firsts: DataFrame, log: DataFrame, listed: list[str] | None, key: str = KEY) -> DataFrame:
    """First messages of ids that a log lacks (``is_new``), or holds from a message that arrived later."""
    logged = rows_with_keys(log, firsts, listed, key).groupBy(key).agg(F.min(arrival_key()).alias("_logged"))
    compared = firsts.join(logged, key, "left").withColumn("is_new", F.col("_logged").isNull())
    return compared.filter(F.col("is_new") | (arrival_key() < F.col("_logged"))).drop("_logged")
