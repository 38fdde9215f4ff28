"""The history sink with its key check in the state store.

Checking each micro-batch's ids against the stored history by scanning the
store costs a scan of every stored id per micro-batch. Here the stored ids
enter the stream instead: the topic's valid messages and a file stream of
the stored history's ids feed one streaming aggregation keyed by
transaction id. Its state remembers, per id, whether the store holds it and
the earliest valid message seen; a row is appended in the micro-batch that
brings an id's first valid message, unless the store holds the id. Each
micro-batch then costs lookups for its own ids only.

Rejected messages go to the quarantine by a second, stateless query over
the same topic.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import AMOUNT_THRESHOLD, HISTORY_TRIGGER
from txsentry.functions.literals import instant
from txsentry.functions.ordering import arrival_key
from txsentry.operators import constraints, ingest
from txsentry.runtime import query_name, shuffle_partitions
from txsentry.schemas import HISTORY
from txsentry.sources.key_index import KEY_FILTERS
from txsentry.sources.stores import read_store
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming.batches import path_exists, read_batches, write_batch
from txsentry.streaming.ingest import ORDER_COLUMNS, QUARANTINE, Layout, _metrics_row, append_to_store

CARRIED = [*ORDER_COLUMNS, "user_id", "amount", "currency", "timestamp", "location", "merchant_id", "event_time", "is_suspicious_rule"]


def stored_id_stream(spark: SparkSession, source: dict[str, Any], root: str) -> DataFrame:
    """The stored history's ids as a stream (a Parquet file or folder; new files are picked up).

    The ids of a SQL table are copied once, to a folder under ``root``. A copy
    that was broken off is added to; an id may come more than once.
    """
    if source.get("format") == "jdbc":
        copy = os.path.join(root, "stored_ids")
        if not path_exists(spark, os.path.join(copy, "_SUCCESS")):
            read_store(spark, source).select("transaction_id").write.mode("append").parquet(copy)
        source = {"path": copy}
    reader = spark.readStream.schema(HISTORY)
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    return reader.parquet(source["path"]).select("transaction_id")


def new_history_rows(scored: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Streaming (update mode): the first valid message of each id the store does not hold."""
    valid = constraints.valid_transactions(scored).select(
        "transaction_id", *CARRIED,
        F.lit(False).alias("_stored"), F.current_timestamp().alias("_seen_at"),
    )
    seeds = stored_ids.select(
        "transaction_id",
        *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in CARRIED],
        F.lit(True).alias("_stored"),
        F.current_timestamp().alias("_seen_at"),
    )
    # Seeds carry no arrival order, so they never become an id's first message.
    order = F.when(~F.col("_stored"), arrival_key())
    agg = valid.unionByName(seeds).groupBy("transaction_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in CARRIED], F.col("_seen_at")), order).alias("_first"),
        F.max(F.col("_stored").cast("int")).alias("_stored"),
    )
    fresh = agg.filter(
        F.col("transaction_id").isNotNull()
        & (F.col("_stored") == 0)
        & F.col("_first").isNotNull()
        & (F.col("_first._seen_at") == F.current_timestamp())
    )
    return fresh.select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in CARRIED])


@dataclass
class StatefulHistorySink:
    """foreachBatch: shape the batch's new ids as history rows and append them.

    Its metrics count the new rows, all of which are written. The messages
    themselves, and those set aside, are counted by the quarantine query.
    """

    layout: Layout
    now: dt.datetime | None = None
    store: dict[str, Any] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            clock = instant(self.now) if self.now else F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            rows = constraints.to_history_rows(batch, now=clock, keep=ORDER_COLUMNS)
            write_batch(rows, self.layout.history, batch_id, KEY_FILTERS)
            if self.store is not None:
                append_to_store(spark, self.layout, batch_id, self.store)
            written = batch.count()
            write_batch(_metrics_row(spark, "history", written, written, 0), self.layout.metrics, batch_id)
        finally:
            batch.unpersist()


@dataclass
class QuarantineSink:
    """foreachBatch: rejected messages of the batch, with every reason."""

    layout: Layout
    threshold: float = AMOUNT_THRESHOLD

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = ingest.decode_transactions(batch).persist()
        try:
            rejected = constraints.rejected_transactions(decoded).select(*QUARANTINE.fieldNames())
            write_batch(rejected, self.layout.quarantine, batch_id)
            received = decoded.count()
            set_aside = read_batches(spark, self.layout.quarantine, QUARANTINE).filter(F.col("batch_id") == batch_id).count()
            write_batch(_metrics_row(spark, "quarantine", received, 0, set_aside), self.layout.quarantine_metrics, batch_id)
        finally:
            decoded.unpersist()


def start_stateful_history(
    spark: SparkSession,
    source: dict[str, Any],
    stored_source: dict[str, Any],
    root: str,
    trigger: str | None = HISTORY_TRIGGER,
    now: dt.datetime | None = None,
    store: dict[str, Any] | None = None,
    state_partitions: int | None = None,
    threshold: float = AMOUNT_THRESHOLD,
    available_now: bool = False,
) -> list:
    """Start the quarantine query and the stateful history query; returns both."""
    layout = Layout(root)
    scored = ingest.score_messages(read_transaction_stream(spark, source), threshold)
    history = (
        new_history_rows(scored, stored_id_stream(spark, stored_source, root))
        .writeStream.outputMode("update")
        .foreachBatch(StatefulHistorySink(layout, now, store))
        .option("checkpointLocation", layout.checkpoint("history_state"))
        .queryName(query_name("history_state"))
    )
    quarantine = (
        read_transaction_stream(spark, source)
        .writeStream.foreachBatch(QuarantineSink(layout, threshold))
        .option("checkpointLocation", layout.checkpoint("quarantine"))
        .queryName(query_name("quarantine"))
    )
    if available_now:
        history = history.trigger(availableNow=True)
        quarantine = quarantine.trigger(availableNow=True)
    elif trigger:
        history = history.trigger(processingTime=trigger)
        quarantine = quarantine.trigger(processingTime=trigger)
    with shuffle_partitions(spark, state_partitions):
        return [history.start(), quarantine.start()]
