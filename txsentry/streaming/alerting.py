"""Streaming alerting: alert once per transaction, and the poller's report as a stream."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import ALERT_LATENESS_SECONDS, AMOUNT_THRESHOLD, LOOKBACK_SECONDS, POLL_EVERY_SECONDS, TOP_K
from txsentry.functions.ordering import arrival_key
from txsentry.functions.time import utc_date
from txsentry.operators import alerts, ingest
from txsentry.operators.keys import first_per_key, first_transactions
from txsentry.runtime import query_name, shuffle_partitions
from txsentry.sources.key_index import KEY_FILTERS, key_list, key_lists_pushed, not_logged_yet
from txsentry.sources.topic import read_transaction_stream
from txsentry.sources.webhook import WebhookSender, deliver_alerts
from txsentry.streaming.batches import latest_per_key, maybe_compact, read_batches, read_log, write_batch
from txsentry.streaming.ingest import LOGGED_HISTORY, ORDER_COLUMNS

QUALIFYING_COLUMNS = ("user_id", "amount", "currency", "location", "event_time")

ALERT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("alert_json", T.StringType()),
    ]
)

# Candidates that a tick's stored list holds beyond those it reports.
SPARE_CANDIDATES = 20

# Recorded alerts, with the arrival order of the messages they come from.
LOGGED_ALERT = T.StructType([*ALERT, *[LOGGED_HISTORY[c] for c in ORDER_COLUMNS]])


def timely_flagged(scored: DataFrame, lateness_s: int = ALERT_LATENESS_SECONDS) -> DataFrame:
    """Messages that may alert: an id, flagged, a known event time, arrived at most ``lateness_s`` after it."""
    lag_us = F.unix_micros("arrival") - F.unix_micros("event_time")
    return scored.filter(
        F.col("transaction_id").isNotNull()
        & F.col("is_suspicious_rule")
        & F.col("event_time").isNotNull()
        & (lag_us <= F.lit(lateness_s * 1_000_000))
    )


class AlertSink:
    """foreachBatch: one alert per transaction id, from its first timely flagged message.

    The alert table itself says which ids have alerted. It is asked for the
    ids of the micro-batch only (see ``sources.key_index``), so nothing is kept
    in a state store, and a resend raises nothing however late it comes.

    Alerts are written to the table before delivery, so a failed post never
    loses an alert; the delivery log records every post. A message that is read
    late but arrived first corrects the recorded alert, which is not posted again.
    """

    def __init__(self, root: str, sender: WebhookSender | None = None, threshold: float = AMOUNT_THRESHOLD):
        self.root = root
        self.sender = sender
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_transactions(batch.select("transaction_id", *ORDER_COLUMNS, *QUALIFYING_COLUMNS)).persist()
        try:
            if firsts.isEmpty():
                return
            log = read_batches(spark, os.path.join(self.root, "alerts"), LOGGED_ALERT).filter(F.col("batch_id") != batch_id)
            with key_lists_pushed(spark):
                fresh = not_logged_yet(firsts, log, key_list(firsts))
                shaped = fresh.select(*alerts.alert_columns(self.threshold), *ORDER_COLUMNS, "is_new")
                shaped = shaped.withColumn("alert_json", alerts.alert_json()).persist()
                write_batch(shaped.select(*LOGGED_ALERT.fieldNames()), os.path.join(self.root, "alerts"), batch_id, KEY_FILTERS)
            new = shaped.filter("is_new").select(*ALERT.fieldNames())
            write_batch(deliver_alerts(new, self.sender), os.path.join(self.root, "deliveries"), batch_id)
            shaped.unpersist()
        finally:
            firsts.unpersist()


def start_alert_service(
    spark: SparkSession,
    source: dict,
    root: str,
    sender: WebhookSender | None = None,
    threshold: float = AMOUNT_THRESHOLD,
    lateness_s: int = ALERT_LATENESS_SECONDS,
    trigger: str | None = None,
    state_partitions: int | None = None,
):
    """Start continuous alerting over the topic."""
    scored = ingest.score_messages(read_transaction_stream(spark, source), threshold)
    w = (
        timely_flagged(scored, lateness_s)
        .writeStream.foreachBatch(AlertSink(root, sender, threshold))
        .option("checkpointLocation", os.path.join(root, "checkpoints", "alerts"))
        .queryName(query_name("alert_service"))
    )
    if trigger:
        w = w.trigger(processingTime=trigger)
    with shuffle_partitions(spark, state_partitions):
        return [w.start()]


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert, each transaction id once."""
    log = read_batches(spark, os.path.join(root, "alerts"), LOGGED_ALERT)
    return first_per_key(log, ["transaction_id"], arrival_key()).select(*ALERT.fieldNames())


# ---------------------------------------------------------------------------
# The poller's report as a stream.
#
# A streaming aggregation keeps, per transaction id, its latest message (by
# arrival) and the set of event times its candidate versions ever had; copies
# of one message share an event time, so the set stays tiny. Each micro-batch
# emits the ids whose latest message changed. The sink writes, per event date
# those versions touched, the id's current state there (a candidate, or a
# tombstone). Then it updates the ticks those event times fall in. The stored
# list of a tick holds some spare candidates below those it reports, so a
# micro-batch only takes its changed ids out of the list and puts their new
# versions in, whatever the number of candidates of that day. The change log is
# read again only for ticks whose spare candidates have run out. A tick is
# reported when it first gets candidates and again whenever a later message
# changes it; its last report is current.
# ---------------------------------------------------------------------------

CHANGE_LOG = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("put", T.BooleanType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def candidate_changes(scored: DataFrame) -> DataFrame:
    """Streaming (update mode): ids whose latest message changed, with every candidate event time they had."""
    candidate = F.col("is_suspicious_rule") & F.col("event_time").isNotNull()
    stamped = scored.select(
        "transaction_id",
        "arrival",
        "partition",
        "offset",
        "event_time",
        "user_id",
        "amount",
        candidate.alias("_candidate"),
        F.current_timestamp().alias("_seen_at"),
    )
    agg = stamped.groupBy("transaction_id").agg(
        F.max_by(
            F.struct("event_time", "user_id", "amount", "_candidate", "_seen_at"), arrival_key()
        ).alias("_latest"),
        F.collect_set(F.when(F.col("_candidate"), F.col("event_time"))).alias("candidate_times"),
    )
    changed = agg.filter(F.col("transaction_id").isNotNull() & (F.col("_latest._seen_at") == F.current_timestamp()))
    return changed.select(
        "transaction_id",
        F.col("_latest.event_time").alias("event_time"),
        F.col("_latest.user_id").alias("user_id"),
        F.col("_latest.amount").alias("amount"),
        F.col("_latest._candidate").alias("candidate"),
        "candidate_times",
    )


REPORT = T.StructType(
    [
        T.StructField("tick", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# Stored lists also tell whether a row is a spare one, and whether the tick has more candidates than its list.
TICK_LIST = T.StructType([*REPORT, T.StructField("spare", T.BooleanType()), T.StructField("cut", T.BooleanType())])


class WindowReportSink:
    """foreachBatch: record each changed id's state per event date, then update the ticks it touches."""

    def __init__(self, root: str, lookback_s: int, every_s: int, k: int, compact_every: int | None = None, spare: int = SPARE_CANDIDATES):
        self.changes = os.path.join(root, "candidate_changes")
        self.reports = os.path.join(root, "tick_reports")
        self.lookback_s, self.every_s, self.k = lookback_s, every_s, k
        self.compact_every = compact_every
        self.kept = k + spare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            times = batch.select("transaction_id", F.explode("candidate_times").alias("t"))
            dates = times.select("transaction_id", utc_date(F.col("t")).alias("event_date")).distinct()
            current = batch.filter("candidate").select(
                "transaction_id", "event_time", "user_id", "amount", utc_date(F.col("event_time")).alias("_d")
            )
            records = dates.join(current, on="transaction_id", how="left").select(
                "transaction_id",
                F.when(F.col("_d") == F.col("event_date"), F.col("event_time")).alias("event_time"),
                F.when(F.col("_d") == F.col("event_date"), F.col("user_id")).alias("user_id"),
                F.when(F.col("_d") == F.col("event_date"), F.col("amount")).alias("amount"),
                F.coalesce(F.col("_d") == F.col("event_date"), F.lit(False)).alias("put"),
                "event_date",
            )
            write_batch(records, self.changes, batch_id)
            touched = alerts.explode_ticks(times.select(F.col("t").alias("event_time")), self.lookback_s, self.every_s)
            touched = touched.select("tick").distinct().persist()
            self._report(spark, batch, touched, batch_id)
            touched.unpersist()
            maybe_compact(
                spark, self.changes, CHANGE_LOG, ["transaction_id", "event_date"], ["batch_id"], batch_id, self.compact_every
            )
        finally:
            batch.unpersist()

    def _report(self, spark: SparkSession, batch: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Write the new lists of all touched ticks."""
        lists, short = self._updated(spark, batch, touched, batch_id)
        try:
            refilled = self._read_again(spark, short, batch_id) if not short.isEmpty() else lists.limit(0)
            rows = lists.join(short, "tick", "left_anti").select(*TICK_LIST.fieldNames()).unionByName(refilled.select(*TICK_LIST.fieldNames()))
            # A mark for each tick, so that its last report counts even if it is empty.
            marks = touched.select("tick", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TICK_LIST.fields[1:]])
            write_batch(rows.unionByName(marks), self.reports, batch_id)
        finally:
            lists.unpersist()
            short.unpersist()

    def _updated(self, spark: SparkSession, batch: DataFrame, touched: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The touched ticks' lists after this micro-batch, and the ticks whose spare candidates have run out."""
        first, last = touched.agg(F.min("tick"), F.max("tick")).first()
        stored = read_batches(spark, self.reports, TICK_LIST).filter((F.col("batch_id") < batch_id) & F.col("tick").between(first, last))
        old = _last_reports(stored).join(touched, "tick", "left_semi").filter(F.col("rank").isNotNull())
        # Candidates below the last row of a cut list are not known, so new ones there are left out too.
        lowest = old.filter("cut").groupBy("tick").agg(F.max(_newest_key()).alias("_lowest"))
        changed = batch.filter("candidate").select("transaction_id", "event_time", "user_id", "amount")
        added = alerts.explode_ticks(changed, self.lookback_s, self.every_s)
        columns = ["tick", "transaction_id", "event_time", "user_id", "amount"]
        rows = old.join(batch.select("transaction_id"), "transaction_id", "left_anti").select(*columns).unionByName(added.select(*columns))
        rows = rows.join(lowest, "tick", "left").filter(F.col("_lowest").isNull() | (_newest_key() <= F.col("_lowest")))
        lists = self._listed(rows, F.col("_lowest").isNotNull()).persist()
        known = lists.groupBy("tick").agg(F.count(F.lit(1)).alias("n"))
        short = lowest.join(known, "tick", "left").filter(F.coalesce("n", F.lit(0)) < self.k).select("tick").persist()
        return lists, short

    def _listed(self, rows: DataFrame, more: Column) -> DataFrame:
        """Each tick's newest candidates with their ranks; ``more`` says that the tick has others besides ``rows``."""
        order = Window.partitionBy("tick").orderBy(*alerts.newest_first())
        ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= self.kept + 1)
        cut = more | (F.max("rank").over(Window.partitionBy("tick")) > self.kept)
        return ranked.withColumn("cut", cut).filter(F.col("rank") <= self.kept).withColumn("spare", F.col("rank") > self.k)

    def _read_again(self, spark: SparkSession, ticks: DataFrame, batch_id: int) -> DataFrame:
        """The lists of ``ticks`` from the change log."""
        # The dates whose change-log folders can hold candidates of the
        # ticks: a tick's range reaches back at most one day. At most one entry
        # per calendar day, so this list stays small.
        days = [r["d"] for r in ticks.select(utc_date(F.col("tick")).alias("d")).distinct().collect()]
        span = sorted({d for day in days for d in (day, day - dt.timedelta(days=1))})
        log = read_log(spark, self.changes, CHANGE_LOG)
        log = log.filter(F.col("event_date").isin(span) & (F.col("batch_id") <= batch_id))
        current = latest_per_key(log, ["transaction_id", "event_date"], ["batch_id"]).filter(F.col("put"))
        exploded = alerts.explode_ticks(current.select("transaction_id", "event_time", "user_id", "amount"), self.lookback_s, self.every_s)
        return self._listed(exploded.join(ticks, "tick", "left_semi"), F.lit(False))


def _newest_key() -> Column:
    """A value that orders candidates like ``alerts.newest_first``."""
    return F.struct((-F.unix_micros("event_time")).alias("t"), F.col("transaction_id").alias("id"))


def _last_reports(reports: DataFrame) -> DataFrame:
    """The rows of each tick's last report."""
    last = reports.groupBy("tick").agg(F.max("batch_id").alias("batch_id"))
    return reports.join(last, on=["tick", "batch_id"], how="left_semi")


def start_alert_windows(
    spark: SparkSession,
    source: dict,
    root: str,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str | None = None,
    state_partitions: int | None = None,
    compact_every: int | None = None,
):
    """Start the streaming poll report."""
    scored = ingest.score_messages(read_transaction_stream(spark, source), threshold)
    w = (
        candidate_changes(scored)
        .writeStream.outputMode("update")
        .foreachBatch(WindowReportSink(root, lookback_s, every_s, k, compact_every))
        .option("checkpointLocation", os.path.join(root, "checkpoints", "alert_windows"))
        .queryName(query_name("alert_windows"))
    )
    if trigger:
        w = w.trigger(processingTime=trigger)
    with shuffle_partitions(spark, state_partitions):
        return [w.start()]


def read_window_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each tick's latest report; ticks whose candidates all went away disappear."""
    reports = read_batches(spark, os.path.join(root, "tick_reports"), TICK_LIST)
    return _last_reports(reports).filter(~F.col("spare")).select(*REPORT.fieldNames())
