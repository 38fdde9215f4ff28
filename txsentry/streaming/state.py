"""Stateful streaming: first message per id, per-minute counts and per-user running totals.

The first-message step keeps one small state entry per transaction id in
Spark's state store (checkpointed with the query), so a resend days later
is still recognised, and the result does not depend on where micro-batches
are cut or on restarts. All of it runs as built-in streaming aggregations,
inside the JVM.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.money import to_cents
from txsentry.functions.ordering import arrival_key
from txsentry.functions.time import floor_timestamp
from txsentry.operators import constraints, ingest
from txsentry.runtime import query_name, shuffle_partitions
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming.batches import latest_per_key, maybe_compact, read_log, write_batch

ORDER = ["arrival", "partition", "offset"]

FIRST_MESSAGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.IntegerType()),
    ]
)

def first_messages(decoded: DataFrame, schema: T.StructType = FIRST_MESSAGE, key: str = "transaction_id") -> DataFrame:
    """Streaming (update mode): each id's first message, emitted in the micro-batch that first sees it.

    A streaming aggregation keeps, per id, the earliest message in arrival
    order in Spark's state store, together with the time of the micro-batch
    that contributed it. A row is emitted only when that earliest message came
    in the current micro-batch, so resends and revisions, however late, emit
    nothing. A message that arrived earlier but is read later corrects its id:
    the id is emitted again. The aggregation combines copies of an id on the map
    side before the shuffle, so a heavily resent id costs one row per task.
    """
    fields = [c for c in schema.fieldNames() if c != key]
    carried = list(dict.fromkeys(fields + ORDER))
    stamped = decoded.select(key, *carried, F.current_timestamp().alias("_seen_at"))
    agg = stamped.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in fields], F.col("_seen_at")), arrival_key()).alias("_first"),
    )
    # The current timestamp is the same for a whole micro-batch.
    fresh = agg.filter(F.col(key).isNotNull() & (F.col("_first._seen_at") == F.current_timestamp()))
    return fresh.select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in schema.fieldNames()])


class BatchLog:
    """foreachBatch writer: each micro-batch's rows into its own ``batch_id`` partition.

    With ``keys`` and ``compact_every`` the log is snapshotted (latest row per
    key) after every ``compact_every``-th batch, so readers stay fast.
    """

    def __init__(self, root: str, keys: list[str] | None = None, compact_every: int | None = None):
        self.root = root
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.root, batch_id)
        if self.keys and self.compact_every:
            maybe_compact(batch.sparkSession, self.root, batch.schema, self.keys, ["batch_id"], batch_id, self.compact_every)


def start_update_stream(
    df: DataFrame, root: str, name: str, writer=None, trigger: str | None = None, state_partitions: int | None = None
):
    """Start an update-mode query whose micro-batches go to ``writer`` (default: a batch log)."""
    w = (
        df.writeStream.outputMode("update")
        .foreachBatch(writer or BatchLog(os.path.join(root, name)))
        .option("checkpointLocation", os.path.join(root, "checkpoints", name))
        .queryName(query_name(name))
    )
    if trigger:
        w = w.trigger(processingTime=trigger)
    with shuffle_partitions(df.sparkSession, state_partitions):
        return w.start()


def dedup_transactions(spark: SparkSession, source: dict, root: str, state_partitions: int | None = None) -> list:
    """Start the deduplicating stream: each id's first message, logged per micro-batch."""
    decoded = ingest.decode_transactions(read_transaction_stream(spark, source))
    return [start_update_stream(first_messages(decoded), root, "first_messages", state_partitions=state_partitions)]


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated messages: per id, its latest emitted first message."""
    log = read_log(spark, os.path.join(root, "first_messages"), FIRST_MESSAGE)
    return latest_per_key(log, ["transaction_id"], ["batch_id"]).select(*FIRST_MESSAGE.fieldNames())


MINUTE_COUNTS = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("flagged_ids", T.LongType()),
    ]
)


def minute_flag_counts(scored: DataFrame) -> DataFrame:
    """Streaming per event-time minute: messages, flagged messages, distinct flagged ids.

    Distinct ids are counted by deduplicating (minute, id) among flagged
    messages in the state store and adding one per first sighting; plain
    counts come from every message. Both feed one aggregation, updated as
    batches arrive. No watermark: late messages still count in their minute.
    """
    timed = scored.filter(F.col("event_time").isNotNull()).withColumn(
        "minute", floor_timestamp(F.col("event_time"), "minute")
    )
    every = timed.select(
        "minute",
        F.lit(1).alias("m"),
        F.col("is_suspicious_rule").cast("long").alias("f"),
        F.lit(0).cast("long").alias("i"),
    )
    first_ids = (
        timed.filter(F.col("is_suspicious_rule") & F.col("transaction_id").isNotNull())
        .select("minute", "transaction_id")
        .dropDuplicates(["minute", "transaction_id"])
        .select("minute", F.lit(0).alias("m"), F.lit(0).cast("long").alias("f"), F.lit(1).cast("long").alias("i"))
    )
    return (
        every.unionByName(first_ids)
        .groupBy("minute")
        .agg(
            F.sum("m").cast("long").alias("messages"),
            F.sum("f").cast("long").alias("flagged"),
            F.sum("i").cast("long").alias("flagged_ids"),
        )
    )


def read_upserts(spark: SparkSession, root: str, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The table an upsert log describes: per key, the version of the latest batch."""
    versions = read_log(spark, os.path.join(root, name), schema)
    return latest_per_key(versions, keys, ["batch_id"]).select(*schema.fieldNames())


USER_TOTALS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("total_amount", T.DecimalType(30, 2)),
        T.StructField("last_event_time", T.TimestampType()),
    ]
)


def _user_totals(firsts: DataFrame) -> DataFrame:
    scored = ingest.flag_suspicious(ingest.with_event_time(firsts))
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_suspicious_rule").alias("flagged"),
        F.sum(to_cents(F.col("amount"))).cast("decimal(30,2)").alias("total_amount"),
        F.max("event_time").alias("last_event_time"),
    )


class UserTotalsSink:
    """foreachBatch: log the batch's new first messages and the per-user change they make.

    The per-batch rows of ``user_deltas`` are what a live dashboard adds to
    its running totals. The totals themselves are read from the logged first
    messages, so they stay exact even if a late message turns out to be an
    id's first.
    """

    def __init__(self, root: str):
        self.firsts = os.path.join(root, "first_valid_messages")
        self.deltas = os.path.join(root, "user_deltas")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch, self.firsts, batch_id)
            write_batch(_user_totals(batch), self.deltas, batch_id)
        finally:
            batch.unpersist()


def user_running_totals_stream(spark: SparkSession, source: dict, root: str, state_partitions: int | None = None) -> list:
    """Start the per-user running totals over each id's first valid message."""
    decoded = ingest.decode_transactions(read_transaction_stream(spark, source))
    firsts = first_messages(constraints.valid_transactions(decoded))
    return [start_update_stream(firsts, root, "user_totals", UserTotalsSink(root), state_partitions=state_partitions)]


def read_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per user: transactions, flagged, decimal total and latest event time of the counted messages."""
    log = read_log(spark, os.path.join(root, "first_valid_messages"), FIRST_MESSAGE)
    firsts = latest_per_key(log, ["transaction_id"], ["batch_id"]).select(*FIRST_MESSAGE.fieldNames())
    return _user_totals(firsts).select(*USER_TOTALS.fieldNames())
