"""Audit jobs: producer behaviour, data quality, store reconciliation and webhook delivery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.operators import audits, deliveries, ingest
from txsentry.runtime import run_folder
from txsentry.sources.tables import read_table
from txsentry.sources.webhook import WebhookSender, deliver_alerts


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))


def resend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sent more than once: messages, distinct bodies, arrival span and partitions."""
    return audits.resend_audit(_decoded(spark, tables_dir))


def revised_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose amount changed between messages, with first and last amount and flag."""
    return audits.revised_transactions(_decoded(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: messages too late to alert, future-dated ones, and the largest gap."""
    return audits.late_arrivals(ingest.with_event_time(_decoded(spark, tables_dir)))


def corrupt_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: missing, empty, unreadable, mistyped and rejected message bodies."""
    return audits.corrupt_message_summary(_decoded(spark, tables_dir))


def index_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by only one store, and ids whose stored values disagree."""
    return audits.index_history_reconcile(
        read_table(spark, tables_dir, "index_log"), read_table(spark, tables_dir, "tx_history")
    )


INDEX_HISTORY_RECONCILE_SQL = """
WITH i AS (
  SELECT * FROM index_log QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
), j AS (
  SELECT coalesce(i.transaction_id, h.transaction_id) AS transaction_id,
         i.transaction_id IS NOT NULL AS in_i, h.transaction_id IS NOT NULL AS in_h,
         list_filter([
           CASE WHEN i.user_id IS DISTINCT FROM CAST(h.user_id AS BIGINT) THEN 'user_id' END,
           CASE WHEN round(CAST(i.amount AS DECIMAL(38,10)), 2) IS DISTINCT FROM h.amount THEN 'amount' END,
           CASE WHEN i.currency IS DISTINCT FROM h.currency THEN 'currency' END,
           CASE WHEN i.timestamp IS DISTINCT FROM h.timestamp THEN 'timestamp' END,
           CASE WHEN i.location IS DISTINCT FROM h.location THEN 'location' END,
           CASE WHEN i.merchant_id IS DISTINCT FROM CAST(h.merchant_id AS BIGINT) THEN 'merchant_id' END,
           CASE WHEN i.is_suspicious_rule IS DISTINCT FROM h.is_suspicious_rule THEN 'is_suspicious_rule' END
         ], lambda x: x IS NOT NULL) AS diffs
  FROM i FULL OUTER JOIN tx_history h ON i.transaction_id = h.transaction_id
)
SELECT transaction_id,
       CASE WHEN NOT in_h THEN 'index_only' WHEN NOT in_i THEN 'history_only' ELSE 'differs' END AS status,
       CASE WHEN in_i AND in_h THEN diffs ELSE CAST([] AS VARCHAR[]) END AS differing
FROM j
WHERE NOT (in_i AND in_h) OR len(diffs) > 0
"""


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webhook_attempts")


def webhook_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: webhook posts, successes, failures, timeouts, alerts posted and delivered."""
    return deliveries.webhook_delivery_summary(_attempts(spark, tables_dir))


WEBHOOK_DELIVERY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM webhook_attempts)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status_code IS NOT NULL AND NOT status_code BETWEEN 200 AND 299) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status_code IS NULL) AS BIGINT) AS timeouts,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS alerts,
       CAST(count(DISTINCT transaction_id) FILTER (WHERE status_code BETWEEN 200 AND 299) AS BIGINT) AS delivered
FROM p GROUP BY 1
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts delivered successfully more than once."""
    return deliveries.duplicate_deliveries(_attempts(spark, tables_dir))


DUPLICATE_DELIVERIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM webhook_attempts)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS successes, min(sent_at) AS first_success, max(sent_at) AS last_success
FROM p WHERE status_code BETWEEN 200 AND 299
GROUP BY transaction_id HAVING count(*) >= 2
"""


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: time from event to first successful delivery, median, 95th percentile and maximum."""
    return deliveries.delivery_latency(_attempts(spark, tables_dir))


DELIVERY_LATENCY_SQL = """
WITH p AS (SELECT DISTINCT * FROM webhook_attempts WHERE status_code BETWEEN 200 AND 299),
f AS (
  SELECT transaction_id, sent_at, payload FROM p
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at, delivery_id) = 1
), l AS (
  SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day,
         (epoch_us(sent_at) - epoch_us(CAST(json_extract_string(payload, '$.timestamp') || '+00:00' AS TIMESTAMPTZ))) / 1e6 AS latency_s
  FROM f
)
SELECT day, CAST(count(*) AS BIGINT) AS alerts, quantile_cont(latency_s, 0.5) AS p50_s,
       quantile_cont(latency_s, 0.95) AS p95_s, max(latency_s) AS max_s
FROM l GROUP BY day
"""


def retry_failed_webhooks(
    spark: SparkSession, tables_dir: str, webhook_url: str | None = None, delivery_log: str | None = None
) -> DataFrame:
    """Alerts never delivered successfully, with the payload to send again.

    With ``webhook_url`` set, every payload is posted again (transaction id as
    idempotency key, bounded retries) and each post is appended to a delivery
    log like the one the table came from.
    """
    failed = deliveries.retry_failed_webhooks(_attempts(spark, tables_dir))
    if webhook_url:
        log_dir = delivery_log or os.path.join(run_folder(spark, "retry_failed_webhooks"), "deliveries")
        posts = deliver_alerts(failed.select("transaction_id", F.col("payload").alias("alert_json")), WebhookSender(webhook_url))
        posts.write.mode("append").parquet(log_dir)
    return failed


RETRY_FAILED_WEBHOOKS_SQL = """
WITH p AS (SELECT DISTINCT * FROM webhook_attempts),
g AS (
  SELECT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS posts,
         count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) OVER (PARTITION BY transaction_id) AS ok,
         sent_at, status_code, payload,
         row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, delivery_id DESC) AS rn
  FROM p
)
SELECT transaction_id, CAST(posts AS BIGINT) AS posts, sent_at AS last_sent_at, status_code AS last_status, payload
FROM g WHERE ok = 0 AND rn = 1
"""
