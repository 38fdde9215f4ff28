"""Decoding and scoring jobs over the message topic."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import AMOUNT_THRESHOLD
from txsentry.functions.literals import utc
from txsentry.operators import constraints, ingest, rules
from txsentry.operators.alerts import build_alerts
from txsentry.runtime import run_folder
from txsentry.sources.tables import read_table

TRANSACTION_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id"]

# The storage clock of history rows shaped by a batch job.
DATASET_NOW = utc(2025, 3, 31)


def scored_messages(spark: SparkSession, tables_dir: str, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """The topic decoded, timed and flagged."""
    return ingest.score_messages(read_table(spark, tables_dir, "tx_messages"), threshold)


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's body decoded into the seven typed fields, with a corrupt marker."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    return decoded.select("partition", "offset", "arrival", *TRANSACTION_COLUMNS, "corrupt")


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's event time (whole seconds) and its UTC date."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    return ingest.with_event_time(decoded).select("partition", "offset", "timestamp", "event_time", "event_date")


def flag_suspicious(spark: SparkSession, tables_dir: str, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Every message with the amount rule applied."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    flagged = ingest.flag_suspicious(decoded, threshold)
    return flagged.select("partition", "offset", "transaction_id", "amount", "currency", "is_suspicious_rule")


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that satisfy every history constraint."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    return constraints.valid_transactions(decoded).select("partition", "offset", "arrival", *TRANSACTION_COLUMNS)


def rejected_transactions(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Messages that break a history constraint, with every reason, written to a quarantine table.

    Returns the quarantine table as written.
    """
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    rejected = constraints.rejected_transactions(decoded).select("partition", "offset", "arrival", "value", "reasons")
    target = quarantine_dir or os.path.join(run_folder(spark, "rejected_transactions"), "quarantine")
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def to_history_rows(spark: SparkSession, tables_dir: str, now: dt.datetime = DATASET_NOW) -> DataFrame:
    """Valid messages shaped as history rows, stored at ``now``."""
    scored = scored_messages(spark, tables_dir)
    valid = constraints.valid_transactions(scored)
    return constraints.to_history_rows(valid, now=now, keep=("partition", "offset"))


def to_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored message with an id, shaped as a search-index document."""
    return constraints.to_index_documents(scored_messages(spark, tables_dir))


def encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanly decoded messages with an id, encoded back into JSON bodies."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    clean = decoded.filter(~F.col("corrupt") & F.col("transaction_id").isNotNull())
    return ingest.encode_transactions(clean)


def build_alerts_job(spark: SparkSession, tables_dir: str, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """An alert message for every flagged message, repeats included."""
    return build_alerts(scored_messages(spark, tables_dir, threshold), threshold)


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-defined rule list evaluated on every message."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    rule_list = rules.load_rules(read_table(spark, tables_dir, "rule_defs"))
    return rules.apply_rules(decoded, rule_list).select("partition", "offset", "transaction_id", "fired", "flagged")


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages and distinct transactions each rule fires on."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    rule_table = read_table(spark, tables_dir, "rule_defs")
    return rules.rule_hit_counts(decoded, rule_table)


def learned_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with an id scored by user spending profiles learned from the stored history."""
    from txsentry.operators import risk

    scored = scored_messages(spark, tables_dir).filter(F.col("transaction_id").isNotNull())
    scored = scored.select("partition", "offset", "arrival", "transaction_id", "user_id", "amount", "currency",
                           "location", "merchant_id", "event_time", "is_suspicious_rule")
    return risk.score(scored, read_table(spark, tables_dir, "tx_history"))
