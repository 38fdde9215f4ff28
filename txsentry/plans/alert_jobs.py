"""Alert jobs: the recent-suspicious question, the poller's reports and alert-once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import AMOUNT_THRESHOLD, LOOKBACK_SECONDS, POLL_EVERY_SECONDS, TOP_K
from txsentry.functions.literals import utc
from txsentry.operators import alerts
from txsentry.operators.keys import latest_transactions, restrict_to_keys
from txsentry.plans.ingest_jobs import scored_messages
from txsentry.runtime import run_folder
from txsentry.sources.webhook import WebhookSender, deliver_alerts
from txsentry.sources.tables import read_table

# "Now" of the message topic, and of the search index.
TOPIC_AS_OF = utc(2025, 3, 31)
INDEX_AS_OF = utc(2025, 3, 14)

RECENT_FIELDS = ["transaction_id", "user_id", "amount", "currency", "location", "merchant_id", "event_time"]
INDEX_FIELDS = [
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp",
    "location",
    "merchant_id",
    "is_suspicious_rule",
    "event_time",
]


def within_lookback(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = TOPIC_AS_OF, lookback_s: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Flagged messages with event time at or after ``as_of - lookback`` (no upper bound)."""
    picked = alerts.within_lookback(scored_messages(spark, tables_dir), as_of, lookback_s)
    return picked.select("partition", "offset", "transaction_id", "event_time", "amount")


def recent_suspicious(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = TOPIC_AS_OF,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """The newest ``k`` suspicious transactions of the last minute before ``as_of``, newest first."""
    ranked = alerts.recent_suspicious(scored_messages(spark, tables_dir), as_of, lookback_s, k)
    return ranked.select("rank", *RECENT_FIELDS)


def recent_alerts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = TOPIC_AS_OF,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """The recent-alerts answer over the topic: ``count`` and ``alerts`` in rank order."""
    ranked = alerts.recent_suspicious(scored_messages(spark, tables_dir), as_of, lookback_s, k)
    return alerts.recent_alerts_answer(ranked, RECENT_FIELDS)


def recent_alerts_endpoint(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = INDEX_AS_OF,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """The recent-alerts answer read from the search index.

    Ids with a flagged write in range are found first with filters that reach
    the Parquet scan; only their writes are reduced to the latest document.
    Reading sends no alerts, and a failed read raises.
    """
    log = read_table(spark, tables_dir, "index_log")
    hit_ids = alerts.within_lookback(log, as_of, lookback_s)
    latest = latest_transactions(restrict_to_keys(log, hit_ids))
    ranked = alerts.top_recent(latest, as_of, lookback_s, k)
    return alerts.recent_alerts_answer(ranked, INDEX_FIELDS)


RECENT_ALERTS_ENDPOINT_SQL = """
WITH latest AS (
  SELECT * FROM index_log
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
), kept AS (
  SELECT * FROM latest
  WHERE is_suspicious_rule AND event_time >= TIMESTAMPTZ '2025-03-13 23:59:00+00'
  ORDER BY event_time DESC, transaction_id ASC
  LIMIT 20
)
SELECT CAST(count(*) AS BIGINT) AS count,
       coalesce(list({'transaction_id': transaction_id, 'user_id': user_id, 'amount': amount, 'currency': currency,
                      'timestamp': timestamp, 'location': location, 'merchant_id': merchant_id,
                      'is_suspicious_rule': is_suspicious_rule, 'event_time': event_time}
                     ORDER BY event_time DESC, transaction_id ASC), []) AS alerts
FROM kept
"""


WINDOW_COLUMNS = ["tick", "rank", "transaction_id", "event_time", "user_id", "amount"]


def alert_windows(
    spark: SparkSession,
    tables_dir: str,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Per idealised poll tick, the newest ``k`` suspicious transactions of the preceding minute."""
    return alerts.alert_windows(scored_messages(spark, tables_dir), lookback_s, every_s, k).select(*WINDOW_COLUMNS)


def capped_poll_ticks(
    spark: SparkSession,
    tables_dir: str,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Ticks with more than ``k`` candidates in range, and how many were dropped."""
    candidates = alerts.poll_candidates(scored_messages(spark, tables_dir))
    return alerts.capped_poll_ticks(candidates, lookback_s, every_s, k)


def missed_poll_alerts(
    spark: SparkSession,
    tables_dir: str,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Suspicious transactions that no capped poll ever reported."""
    candidates = alerts.poll_candidates(scored_messages(spark, tables_dir))
    reported = alerts.rank_poll_ticks(candidates, lookback_s, every_s, k)
    return alerts.missed_poll_alerts(candidates, reported).select("transaction_id", "event_time", "amount")


def alert_poll_service(
    spark: SparkSession,
    tables_dir: str,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
    threshold: float = AMOUNT_THRESHOLD,
    webhook_url: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The poller's alerts: one alert message per reported (tick, transaction), logged and delivered.

    The alerts are written once to a run folder; every alert is then logged
    and, when a webhook is set, posted with a timeout and bounded retries (a
    failed post affects only its own alert). The delivery log lands beside
    the alerts. Returns the alerts.
    """
    root = root or run_folder(spark, "alert_poll_service")
    ranked = alerts.alert_windows(scored_messages(spark, tables_dir, threshold), lookback_s, every_s, k)
    shaped = ranked.select("tick", "rank", *alerts.alert_columns(threshold)).withColumn("alert_json", alerts.alert_json())
    shaped = shaped.select("tick", "rank", "transaction_id", "title", *alerts.ALERT_FIELDS[2:], "alert_json")
    shaped.write.mode("errorifexists").parquet(os.path.join(root, "alerts"))
    stored = spark.read.parquet(os.path.join(root, "alerts"))
    sender = WebhookSender(webhook_url) if webhook_url else None
    deliver_alerts(stored, sender).write.mode("errorifexists").parquet(os.path.join(root, "deliveries"))
    return stored.drop("alert_json")


def alert_once(spark: SparkSession, tables_dir: str, lateness_s: int = 60) -> DataFrame:
    """One alert per suspicious transaction, from its first timely message."""
    first = alerts.alert_once(scored_messages(spark, tables_dir), lateness_s)
    return first.select(
        "transaction_id",
        "partition",
        "offset",
        "arrival",
        "event_time",
        "user_id",
        "amount",
        "currency",
        "location",
    )


def alert_poll_loop_replay(
    spark: SparkSession,
    tables_dir: str,
    poll_duration_s: float = 0.5,
    every_s: int = POLL_EVERY_SECONDS,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Replay the poller's drifting loop from the first arrival to the last against the growing index."""
    scored = scored_messages(spark, tables_dir)
    messages = read_table(spark, tables_dir, "tx_messages")
    start, end = (messages.agg(bound("timestamp")).scalar() for bound in (F.min, F.max))
    return alerts.poll_loop_replay(scored, start, end, poll_duration_s, every_s, lookback_s, k)
