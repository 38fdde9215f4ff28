"""The ingest application: decode and score the topic, then feed the history, the index and the console.

``run_pipeline`` starts one streaming query that decodes each micro-batch once
and feeds every sink from it. A commit mark for each sink says which micro-batch
it has finished, so a failure between two sinks repeats only the unfinished ones:

* history: quarantine rejected rows with their reasons and append each new
  valid transaction id once. The first message in arrival order wins, also if
  it is read later than another: then a later batch holds the id's right row;
* index: append every scored message with an id to the index log, keyed
  by transaction id, with its write order; the current index is the latest
  write per id;
* console: print every scored message in full.

Each micro-batch's rows received and written are recorded per batch.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import AMOUNT_THRESHOLD, HISTORY_TRIGGER
from txsentry.functions.literals import instant
from txsentry.operators import constraints, ingest
from txsentry.functions.ordering import arrival_key
from txsentry.functions.time import utc_date
from txsentry.operators.keys import first_per_key, first_transactions, last_by_arrival
from txsentry.runtime import query_name, shuffle_partitions
from txsentry.schemas import HISTORY, HISTORY_COLUMNS, INDEX_DOCUMENT_COLUMNS
from txsentry.sources.key_index import KEY_FILTERS, key_list, key_lists_pushed, not_logged_yet, rows_with_keys
from txsentry.sources.stores import append_corrections, append_new_rows
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming.batches import last_commit, latest_per_key, mark_commit, read_batches, run_until_idle, write_batch

log = logging.getLogger(__name__)

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

# Appended history rows, with the arrival order of the messages they come from.
ORDER_COLUMNS = ("arrival", "partition", "offset")
LOGGED_HISTORY = T.StructType([*HISTORY, *QUARANTINE[:3]])

METRICS = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("received", T.LongType()),
        T.StructField("written", T.LongType()),
        T.StructField("set_aside", T.LongType()),
        T.StructField("empty", T.BooleanType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

INDEX_WRITE = T.StructType(
    [
        T.StructField("arrival", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("is_suspicious_rule", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

PRINTED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("is_suspicious_rule", T.BooleanType()),
    ]
)


@dataclass
class Layout:
    """Folders of one ingest deployment, all under a shared root."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def history(self) -> str:
        return self.path("history_appended")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def index_writes(self) -> str:
        return self.path("index_writes")

    @property
    def index_set_aside(self) -> str:
        return self.path("index_set_aside")

    @property
    def printed(self) -> str:
        return self.path("console_printed")

    @property
    def metrics(self) -> str:
        return self.path("batch_metrics")

    @property
    def index_metrics(self) -> str:
        return self.path("index_metrics")

    @property
    def quarantine_metrics(self) -> str:
        return self.path("quarantine_metrics")

    def commit_mark(self, sink: str) -> str:
        return self.path(os.path.join("commits", sink))

    def checkpoint(self, sink: str) -> str:
        return self.path(os.path.join("checkpoints", sink))


def _metrics_row(spark: SparkSession, sink: str, received: int, written: int, set_aside: int) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(sink, received, written, set_aside, received == 0, now)], METRICS)


def _observed_count(obs: Observation, name: str) -> int:
    return int(obs.get.get(name) or 0)


@dataclass
class HistorySink:
    """foreachBatch writer of the history: quarantine, deduplicate, append.

    ``stored`` is the history as it stood before this deployment. Rows this sink
    appended in earlier batches are read from its own folder. Both are asked
    for the batch's ids only (see ``sources.key_index``). A write error
    propagates and fails the batch, so Spark retries it from the same offsets
    instead of dropping it.
    """

    stored: DataFrame
    layout: Layout
    threshold: float = AMOUNT_THRESHOLD
    now: dt.datetime | None = None
    same_date_duplicates: bool = False
    store: dict[str, Any] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = ingest.score_messages(batch, self.threshold).persist()
        try:
            self.write(scored, batch_id)
        finally:
            scored.unpersist()

    def write(self, scored: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of scored messages."""
        spark = scored.sparkSession
        n_in = scored.count()
        if not n_in:
            write_batch(_metrics_row(spark, "history", 0, 0, 0), self.layout.metrics, batch_id)
            return
        quarantined = Observation(f"history_bad_{batch_id}")
        rejected = constraints.rejected_transactions(scored).select(*QUARANTINE.fieldNames())
        write_batch(rejected.observe(quarantined, F.count(F.lit(1)).alias("n")), self.layout.quarantine, batch_id)
        cols = [*ORDER_COLUMNS, "user_id", "amount", "currency", "timestamp", "location", "merchant_id", "event_time", "is_suspicious_rule"]
        firsts = first_transactions(constraints.valid_transactions(scored), columns=cols).persist()
        try:
            clock = instant(self.now) if self.now else F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            written = Observation(f"history_out_{batch_id}")
            with key_lists_pushed(spark):
                rows = constraints.to_history_rows(self._missing(spark, firsts, batch_id), now=clock, keep=ORDER_COLUMNS)
                write_batch(rows.observe(written, F.count(F.lit(1)).alias("n")), self.layout.history, batch_id, KEY_FILTERS)
        finally:
            firsts.unpersist()
        if self.store is not None:
            append_to_store(spark, self.layout, batch_id, self.store)
        n_bad, n_out = _observed_count(quarantined, "n"), _observed_count(written, "n")
        write_batch(_metrics_row(spark, "history", n_in, n_out, n_bad), self.layout.metrics, batch_id)
        log.info("history batch %s: received %s, appended %s, quarantined %s", batch_id, n_in, n_out, n_bad)

    def _missing(self, spark: SparkSession, firsts: DataFrame, batch_id: int) -> DataFrame:
        """First messages of ids that are not stored yet, or are stored from a message that arrived later.

        With ``same_date_duplicates`` (resends keep their event time) and a
        store laid out by ``event_date``, only the batch's dates are read.
        """
        listed, stored = key_list(firsts), self.stored
        if self.same_date_duplicates and "event_date" in stored.columns:
            # At most one entry per calendar day in the batch.
            days = [r[0] for r in firsts.select(utc_date(F.col("event_time"))).distinct().collect()]
            stored = stored.filter(F.col("event_date").isin(days))
        known = rows_with_keys(stored, firsts, listed).select("transaction_id")
        earlier = read_batches(spark, self.layout.history, LOGGED_HISTORY).filter(F.col("batch_id") != batch_id)
        return not_logged_yet(firsts.join(known, "transaction_id", "left_anti"), earlier, listed)


def append_to_store(spark: SparkSession, layout: Layout, batch_id: int, store: dict[str, Any]) -> None:
    """Append the history rows of a micro-batch to an external table as well (for example over JDBC).

    Ids that an earlier batch appended are corrections. Other ids that the
    table already holds are skipped, so a replayed batch adds nothing.
    """
    appended = read_batches(spark, layout.history, LOGGED_HISTORY)
    rows = appended.filter(F.col("batch_id") == batch_id).drop("batch_id")
    with key_lists_pushed(spark):
        earlier = rows_with_keys(appended.filter(F.col("batch_id") < batch_id), rows, key_list(rows)).select("transaction_id").distinct()
        append_new_rows(rows.join(earlier, "transaction_id", "left_anti").select(*HISTORY_COLUMNS), store)
        append_corrections(rows.join(earlier, "transaction_id", "left_semi"), store)


@dataclass
class IndexSink:
    """foreachBatch writer of the index log: every scored message with an id, in write order.

    Messages without an id cannot be documents; they are set aside in their
    own folder and never stop the job. With ``store``, the last document of
    each id in the batch also goes to a search engine through its Spark
    connector: ``{"format": ..., "options": {...}}``, where the options name the
    id field, so that a repeated write replaces a document.
    """

    layout: Layout
    threshold: float = AMOUNT_THRESHOLD
    store: dict[str, Any] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = ingest.score_messages(batch, self.threshold).persist()
        try:
            self.write(scored, batch_id)
        finally:
            scored.unpersist()

    def write(self, scored: DataFrame, batch_id: int) -> None:
        """Index a micro-batch of scored messages."""
        has_id = F.col("transaction_id").isNotNull()
        docs = scored.filter(has_id).select(*ORDER_COLUMNS, *constraints.index_document_columns())
        written = Observation(f"index_out_{batch_id}")
        write_batch(docs.observe(written, F.count(F.lit(1)).alias("n")), self.layout.index_writes, batch_id)
        if self.store is not None:
            last = last_by_arrival(docs).select(*INDEX_DOCUMENT_COLUMNS)
            last.write.format(self.store["format"]).options(**self.store.get("options", {})).mode("append").save()
        aside = scored.filter(~has_id).select(*QUARANTINE.fieldNames()[:4])
        write_batch(aside, self.layout.index_set_aside, batch_id)
        n_out = _observed_count(written, "n")
        n_aside = scored.filter(~has_id).count()
        metrics = _metrics_row(scored.sparkSession, "index", n_out + n_aside, n_out, n_aside)
        write_batch(metrics, self.layout.index_metrics, batch_id)


def _line(columns: list[str]) -> F.Column:
    return F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Print the lines where the task runs, and return how many there were."""
    for batch in batches:
        for line in batch.column(0):
            sys.stdout.write(line.as_py() + "\n")
        sys.stdout.flush()
        yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["printed"])


@dataclass
class ConsoleSink:
    """foreachBatch printer: every scored message in full, never truncated.

    Each task prints its own rows on the console of its executor (in local mode
    that of the application), so a large batch never passes through the driver.
    With ``out``, a text stream of this process, the rows are written to it
    instead, one partition at a time. The printed rows are also recorded per batch.
    """

    layout: Layout | None = None
    out: TextIO | None = None
    threshold: float = AMOUNT_THRESHOLD

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = ingest.score_messages(batch, self.threshold).select(*PRINTED.fieldNames()).persist()
        try:
            self.write(scored, batch_id)
        finally:
            scored.unpersist()

    def write(self, scored: DataFrame, batch_id: int) -> None:
        """Print a micro-batch of scored messages."""
        stream = self.out or sys.stdout
        stream.write(f"-------- batch {batch_id} --------\n{' | '.join(PRINTED.fieldNames())}\n")
        stream.flush()
        lines = scored.select(_line(PRINTED.fieldNames()).alias("line"))
        if self.out is None:
            lines.mapInArrow(_print_lines, "printed long").agg(F.sum("printed")).collect()
        else:
            for row in lines.toLocalIterator():
                stream.write(row["line"] + "\n")
            stream.flush()
        if self.layout is not None:
            write_batch(scored.select(*PRINTED.fieldNames()), self.layout.printed, batch_id)


@dataclass
class AllSinks:
    """foreachBatch: decode and score a micro-batch once, and feed every sink from it.

    Each sink has a commit mark. When a micro-batch is repeated after a
    failure, sinks that had finished it are passed over.
    """

    sinks: dict[str, HistorySink | IndexSink | ConsoleSink]
    layout: Layout
    threshold: float = AMOUNT_THRESHOLD
    finished: dict[str, int] = field(default_factory=dict)  # by sink; read from the marks after a start

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for name in self.sinks.keys() - self.finished.keys():
            self.finished[name] = last_commit(spark, self.layout.commit_mark(name))
        waiting = [name for name in self.sinks if self.finished[name] < batch_id]
        scored = ingest.score_messages(batch, self.threshold).persist()
        try:
            for name in waiting:
                self.sinks[name].write(scored, batch_id)
                mark_commit(spark, self.layout.commit_mark(name), batch_id)
                self.finished[name] = batch_id
        finally:
            scored.unpersist()


@dataclass
class PipelineConfig:
    """Where the topic is, where the stores live, and how often each sink runs.

    One query feeds all sinks, every ``trigger``. A single sink, and the history
    in "state" mode, run by themselves at the sink's own trigger.
    """

    source: dict[str, Any]
    root: str
    stored_history: DataFrame | None = None
    trigger: str | None = HISTORY_TRIGGER
    history_trigger: str = HISTORY_TRIGGER
    index_trigger: str | None = None
    console_trigger: str | None = None
    threshold: float = AMOUNT_THRESHOLD
    now: dt.datetime | None = None
    console_out: TextIO | None = None
    history_store: dict[str, Any] | None = None
    index_store: dict[str, Any] | None = None
    sinks: tuple[str, ...] = ("history", "index", "console")
    shuffle_partitions: int | None = None
    available_now: bool = False
    # "probe": each micro-batch looks its ids up in the stored history.
    # "state": the stored ids are streamed into the state store once
    # (needs ``stored_history_source``, Parquet or JDBC), so a micro-batch costs only its own lookups.
    history_mode: str = "probe"
    stored_history_source: dict[str, Any] | None = None


def _start(
    df: DataFrame,
    writer,
    name: str,
    checkpoint: str,
    trigger: str | None,
    partitions: int | None = None,
    available_now: bool = False,
):
    w = df.writeStream.queryName(query_name(name)).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    with shuffle_partitions(df.sparkSession, partitions):
        return w.start()


def start_history(spark: SparkSession, config: PipelineConfig):
    if config.history_mode == "state":
        from txsentry.streaming.history_state import start_stateful_history

        if config.stored_history_source is None:
            raise ValueError("history_mode='state' needs stored_history_source")
        trigger = None if config.available_now else config.history_trigger
        queries = start_stateful_history(
            spark, config.source, config.stored_history_source, config.root, trigger, config.now,
            config.history_store, config.shuffle_partitions, config.threshold, config.available_now,
        )
        return queries
    return start_sinks(spark, config, ("history",))


def start_sinks(spark: SparkSession, config: PipelineConfig, names: tuple[str, ...]):
    """Start one query for the named sinks."""
    layout = Layout(config.root)
    stored = config.stored_history if config.stored_history is not None else spark.createDataFrame([], HISTORY)
    known = {
        "history": HistorySink(stored, layout, config.threshold, config.now, store=config.history_store),
        "index": IndexSink(layout, config.threshold, config.index_store),
        "console": ConsoleSink(layout, config.console_out, config.threshold),
    }
    if len(names) == 1:
        name, sink, trigger = names[0], known[names[0]], getattr(config, f"{names[0]}_trigger")
    else:
        name, sink, trigger = "ingest", AllSinks({n: known[n] for n in names}, layout, config.threshold), config.trigger
    messages = read_transaction_stream(spark, config.source)
    return _start(messages, sink, name, layout.checkpoint(name), trigger, config.shuffle_partitions, config.available_now)


def run_pipeline(spark: SparkSession, config: PipelineConfig, until_idle: bool = False):
    """Start the ingest application.

    As a service (``until_idle=False``) it blocks until any query ends, stops
    the others, and re-raises a failure. For replays it processes what is
    available and stops; with ``config.available_now`` every query reads what
    is available in bounded batches and ends by itself (a backfill). Returns
    the queries.
    """
    stateful = config.history_mode == "state" and "history" in config.sinks
    queries = start_history(spark, config) if stateful else []
    together = tuple(sink for sink in config.sinks if not (stateful and sink == "history"))
    if together:
        queries.append(start_sinks(spark, config, together))
    if config.available_now:
        try:
            for q in queries:
                q.awaitTermination()
        finally:
            for q in queries:
                q.stop()
        return queries
    if until_idle:
        run_until_idle(queries)
        return queries
    try:
        while all(q.isActive for q in queries):
            time.sleep(0.5)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries


def appended_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows the history sink appended, as history rows; each id once.

    When a message turns up that arrived before the one an id was stored
    with, a later batch holds the id's corrected row, which replaces it.
    """
    rows = read_batches(spark, Layout(root).history, LOGGED_HISTORY)
    return first_per_key(rows, ["transaction_id"], F.struct(arrival_key(), -F.col("batch_id"))).select(*HISTORY_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, Layout(root).quarantine, QUARANTINE)


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch metrics of the history sink and, in state mode, of its quarantine query."""
    layout = Layout(root)
    return read_batches(spark, layout.metrics, METRICS).unionByName(
        read_batches(spark, layout.quarantine_metrics, METRICS)
    )


def printed_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, Layout(root).printed, PRINTED).drop("batch_id")


def index_writes(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, Layout(root).index_writes, INDEX_WRITE)


def current_index(index_log: DataFrame, writes: DataFrame) -> DataFrame:
    """The index after new writes on top of an existing log: the last write per id wins.

    Every new write is later than every logged one; new writes are ordered by
    arrival (broker time, partition, offset), logged ones by ``seq``.
    """
    old = index_log.select(
        *INDEX_DOCUMENT_COLUMNS,
        F.struct(F.lit(0).alias("g"), F.col("seq").alias("a"), F.lit(0).alias("p"), F.lit(0).cast("long").alias("o")).alias("_w"),
    )
    new = writes.select(
        *INDEX_DOCUMENT_COLUMNS,
        F.struct(
            F.lit(1).alias("g"), F.unix_micros("arrival").alias("a"), F.col("partition").alias("p"), F.col("offset").alias("o")
        ).alias("_w"),
    )
    both = old.unionByName(new)
    return latest_per_key(both, ["transaction_id"], ["_w"]).select(*INDEX_DOCUMENT_COLUMNS)
