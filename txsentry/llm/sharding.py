"""Shard assignment by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no table of ring positions. Appending a shard moves only the documents that
the new shard takes, about one in ``shards + 1``.

Keys may be null (all null keys share a shard) or repeated (they share a
shard, each with its own slot). Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.operators.ranking import global_positions

# The multiplier of the generator that jump consistent hashing is defined with.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each unsigned 64-bit key."""
    state = keys.astype(np.uint64, copy=True)
    place = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * JUMP_MULTIPLIER + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        place[moving] = target[inside]
    return place.astype(np.int32)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``grown_shard`` and ``slot``.

    ``grown_shard`` is the shard after one more is appended. ``slot`` numbers
    the rows of a shard from 0 without gaps, by ascending id. The numbers come
    from a sort over all tasks, so a shard may be of any size.
    """

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards))

    @F.pandas_udf("int")
    def grown_shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards + 1))

    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(id_col)).alias("_key"),
        F.monotonically_increasing_id().alias("_tie"),
    )
    placed = keyed.select(
        "_id", "size", "text_crc32", "_tie", shard_of("_key").alias("shard"), grown_shard_of("_key").alias("grown_shard")
    )
    numbered = global_positions(placed, [F.col("shard"), F.col("_id"), F.col("_tie")])
    starts = numbered.groupBy("shard").agg(F.min("_pos").alias("_start"))  # one row per shard
    return numbered.join(F.broadcast(starts), "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_pos") - F.col("_start")).alias("slot"), "grown_shard"
    )
