"""Jobs for investigators and for those who tune the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txsentry.operators import investigation, rules
from txsentry.operators.ingest import decode_transactions
from txsentry.sources.tables import read_table


def location_jumps(spark: SparkSession, tables_dir: str, within_millis: int = investigation.JUMP_MILLIS) -> DataFrame:
    """Payments of one user from two places within ten minutes: a card or account may be in two hands."""
    return investigation.location_jumps(read_table(spark, tables_dir, "tx_history"), within_millis)


LOCATION_JUMPS_SQL = r"""
WITH placed AS (
    SELECT * FROM tx_history WHERE datetime IS NOT NULL AND regexp_matches(location, '\S')
), pairs AS (
    SELECT transaction_id, user_id, datetime, location,
           lag(transaction_id) OVER w AS previous_id, lag(location) OVER w AS previous_location,
           "timestamp" - lag("timestamp") OVER w AS gap_ms
    FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
)
SELECT * FROM pairs
WHERE gap_ms <= 600000 AND trim(lower(nfc_normalize(location))) <> trim(lower(nfc_normalize(previous_location)))
"""


def suspicious_cases(spark: SparkSession, tables_dir: str, quiet_hours: int = investigation.QUIET_HOURS) -> DataFrame:
    """Each user's suspicious payments as cases, so that analysts review one case instead of many alerts."""
    history, outcomes = (read_table(spark, tables_dir, name) for name in ("tx_history", "fraud_outcomes"))
    return investigation.suspicious_cases(history, outcomes, quiet_hours)


SUSPICIOUS_CASES_SQL = """
WITH gaps AS (
    SELECT h.*, f.confirmed_fraud,
           datetime - lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime, h.transaction_id) > INTERVAL 24 HOUR AS quiet
    FROM tx_history h LEFT JOIN fraud_outcomes f ON f.transaction_id = h.transaction_id
    WHERE is_suspicious_rule AND datetime IS NOT NULL
), cases AS (
    SELECT *, count(*) FILTER (quiet) OVER (PARTITION BY user_id ORDER BY datetime, transaction_id) AS number FROM gaps
)
SELECT user_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS transactions,
       count(DISTINCT merchant_id) AS merchants, max(amount) AS max_amount, count(*) FILTER (confirmed_fraud) AS frauds,
       count(*) FILTER (NOT confirmed_fraud) AS honest, count(*) FILTER (confirmed_fraud IS NULL) AS undecided
FROM cases GROUP BY user_id, number
"""


def rule_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each rule tells frauds from honest payments, over the payments that are decided."""
    return rules.rule_outcomes(*(read_table(spark, tables_dir, name) for name in ("tx_history", "fraud_outcomes", "rule_defs")))


RULE_OUTCOMES_SQL = """
WITH decided AS (SELECT * FROM tx_history JOIN fraud_outcomes USING (transaction_id)),
counted AS (
    SELECT r.rule_id, r.rule_name, r.enabled, count(d.transaction_id) AS flagged, count(*) FILTER (d.confirmed_fraud) AS frauds
    FROM rule_defs r LEFT JOIN decided d
      ON (r.min_amount IS NULL OR d.amount > r.min_amount) AND (r.currency IS NULL OR d.currency = r.currency)
     AND (r.merchant_id IS NULL OR d.merchant_id = r.merchant_id)
    GROUP BY ALL
)
SELECT *, frauds / nullif(flagged, 0) AS "precision",
       frauds / nullif((SELECT count(*) FROM decided WHERE confirmed_fraud), 0) AS recall
FROM counted
"""


def trace_frauds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each confirmed fraud slipped through: never seen, not flagged, never alerted, or alert not delivered."""
    outcomes, history, messages, attempts = (
        read_table(spark, tables_dir, name) for name in ("fraud_outcomes", "tx_history", "tx_messages", "webhook_attempts")
    )
    return investigation.trace_frauds(outcomes, history, decode_transactions(messages), attempts)


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments far above what the same user usually pays: a rule that fits each user where a fixed threshold does not."""
    return investigation.unusual_amounts(read_table(spark, tables_dir, "tx_history"))


UNUSUAL_AMOUNTS_SQL = r"""
WITH earlier AS (
    SELECT transaction_id, user_id, amount, count(*) OVER w AS past, sum(amount) OVER w AS total
    FROM tx_history WHERE datetime IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY user_id, lower(regexp_replace(currency, '^\s+|\s+$', '', 'g')) ORDER BY "timestamp"
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, user_id, amount, past, total::DOUBLE / past AS mean_amount
FROM earlier WHERE past >= 10 AND amount * past > 5 * total
"""
