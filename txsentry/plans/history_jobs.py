"""Jobs over the stored history and the search index log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from txsentry.functions.literals import utc
from txsentry.operators import constraints, ingest, repair
from txsentry.operators import history as hist
from txsentry.operators.constraints import valid_transactions
from txsentry.operators.keys import first_transactions, latest_transactions, new_transactions
from txsentry.runtime import run_folder
from txsentry.schemas import HISTORY, HISTORY_COLUMNS
from txsentry.sources import stores, topic
from txsentry.sources.tables import read_table

# Parameters of the standard lookups.
HEAVY_USER = 4217
RANGE_START = utc(2025, 3, 10)
RANGE_END = utc(2025, 3, 11)
USER_RANGE_START = utc(2025, 3, 1)
USER_RANGE_END = utc(2025, 3, 22)

MESSAGE_COLUMNS = ["partition", "offset", "arrival", "transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id"]


def only_suspicious(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows marked suspicious by their stored flag."""
    return hist.only_suspicious(read_table(spark, tables_dir, "tx_history"))


ONLY_SUSPICIOUS_SQL = "SELECT * FROM tx_history WHERE is_suspicious_rule"


def history_by_time_range(
    spark: SparkSession, tables_dir: str, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END
) -> DataFrame:
    """Stored rows with event time in ``[start, end)``."""
    return hist.in_time_range(read_table(spark, tables_dir, "tx_history"), start, end)


HISTORY_BY_TIME_RANGE_SQL = """
SELECT * FROM tx_history
WHERE datetime >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND datetime < TIMESTAMPTZ '2025-03-11 00:00:00+00'
"""


def history_by_user(spark: SparkSession, tables_dir: str, user_id: int = HEAVY_USER) -> DataFrame:
    """All stored rows of one user."""
    return hist.by_user(read_table(spark, tables_dir, "tx_history"), user_id)


HISTORY_BY_USER_SQL = "SELECT * FROM tx_history WHERE user_id = 4217"


def history_user_suspicious_range(
    spark: SparkSession,
    tables_dir: str,
    user_id: int = HEAVY_USER,
    start: dt.datetime = USER_RANGE_START,
    end: dt.datetime = USER_RANGE_END,
) -> DataFrame:
    """One user's flagged rows in ``[start, end)``, ranked newest first."""
    return hist.user_suspicious_in_range(read_table(spark, tables_dir, "tx_history"), user_id, start, end)


HISTORY_USER_SUSPICIOUS_RANGE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY datetime DESC, transaction_id ASC) AS INTEGER) AS rank
FROM tx_history
WHERE user_id = 4217 AND is_suspicious_rule
  AND datetime >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2025-03-22 00:00:00+00'
"""


def count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored in the history."""
    return hist.count_rows(read_table(spark, tables_dir, "tx_history"))


COUNT_HISTORY_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM tx_history"


def count_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the search index and the writes that produced them."""
    return hist.count_index(read_table(spark, tables_dir, "index_log"))


COUNT_INDEX_SQL = (
    "SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS documents, CAST(count(*) AS BIGINT) AS writes FROM index_log"
)


def preview_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The same five stored rows every time: the smallest ids."""
    return hist.preview(read_table(spark, tables_dir, "tx_history"), n)


PREVIEW_HISTORY_SQL = "SELECT * FROM tx_history ORDER BY transaction_id LIMIT 5"


def flag_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose flag disagrees with the stored amount under the rule."""
    return hist.flag_consistency_audit(read_table(spark, tables_dir, "tx_history"))


FLAG_CONSISTENCY_AUDIT_SQL = """
SELECT transaction_id, amount, is_suspicious_rule, amount > 30000 AS recomputed
FROM tx_history
WHERE is_suspicious_rule IS NULL OR is_suspicious_rule <> (amount > 30000)
"""


def latest_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current search index: each id's latest write."""
    return latest_transactions(read_table(spark, tables_dir, "index_log"))


LATEST_TRANSACTIONS_SQL = """
SELECT seq, transaction_id, user_id, amount, currency, timestamp, location, merchant_id,
       is_suspicious_rule, event_time, batch_id, written_at
FROM index_log
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
"""


def first_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's first valid message in arrival order."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    cols = [c for c in MESSAGE_COLUMNS if c != "transaction_id"]
    return first_transactions(valid_transactions(decoded), columns=cols).select(*MESSAGE_COLUMNS)


def new_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's first valid message, for ids the history does not hold yet."""
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    stored = read_table(spark, tables_dir, "tx_history")
    cols = [c for c in MESSAGE_COLUMNS if c != "transaction_id"]
    return new_transactions(valid_transactions(decoded), stored, columns=cols).select(*MESSAGE_COLUMNS)


def store_history_by_date(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the history with one folder per event date, and read it back."""
    out = target or os.path.join(run_folder(spark, "store_history_by_date"), "history")
    hist.write_by_date(read_table(spark, tables_dir, "tx_history"), out)
    stored = spark.read.parquet(out)
    return stored.select(*HISTORY_COLUMNS, "event_date")


STORE_HISTORY_BY_DATE_SQL = "SELECT *, CAST(timezone('UTC', datetime) AS DATE) AS event_date FROM tx_history"


def backfill_history_from_index(
    spark: SparkSession,
    tables_dir: str,
    store: dict | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Recover rows lost with failed batches from the index and append them to a history store.

    The history is the stored table plus ``store`` (a Parquet or JDBC target
    that receives recovered rows; by default a new folder). Existing rows are
    never touched, and a second run against the same store appends nothing.
    Returns the rows the store holds.
    """
    store = store or {"format": "parquet", "path": os.path.join(run_folder(spark, "backfill_history_from_index"), "recovered")}
    known = read_table(spark, tables_dir, "tx_history").select("transaction_id")
    if stores.store_exists(spark, store):
        known = known.unionByName(stores.read_store(spark, store).select("transaction_id"))
    recovered = hist.backfill_from_index(read_table(spark, tables_dir, "index_log"), known, now)
    if not stores.append_new_rows(recovered, store) and not stores.store_exists(spark, store):
        return spark.createDataFrame([], HISTORY).select(*HISTORY_COLUMNS)
    return stores.read_store(spark, store, HISTORY).select(*HISTORY_COLUMNS)


def repair_rejected_transactions(
    spark: SparkSession,
    tables_dir: str,
    store: dict | None = None,
    quarantine_dir: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Repair rejected messages that are only mistyped, and append those the history lacks to a history store.

    The history is the stored table plus ``store`` (a Parquet or JDBC target; by
    default a new folder). Messages that can't be repaired stay in quarantine
    with the reasons that are left. A second run against the same store appends
    nothing. Returns the rows the store holds.
    """
    folder = run_folder(spark, "repair_rejected_transactions")
    store = store or {"format": "parquet", "path": os.path.join(folder, "repaired")}
    decoded = ingest.decode_transactions(read_table(spark, tables_dir, "tx_messages"))
    rejected = os.path.join(folder, "rejected")
    decoded.filter(~constraints.storable()).write.parquet(rejected)
    repaired = repair.repair_fields(spark.read.parquet(rejected))
    still_rejected = constraints.rejected_transactions(repaired).select("partition", "offset", "arrival", "value", "reasons")
    still_rejected.write.mode("errorifexists").parquet(quarantine_dir or os.path.join(folder, "quarantine"))

    scored = ingest.flag_suspicious(ingest.with_event_time(valid_transactions(repaired)))
    firsts = first_transactions(scored, columns=[c for c in scored.columns if c not in ("transaction_id", "key", "value")])
    known = valid_transactions(decoded).select("transaction_id").unionByName(read_table(spark, tables_dir, "tx_history").select("transaction_id"))
    missing = firsts.join(known, "transaction_id", "left_anti")
    stores.append_new_rows(constraints.to_history_rows(missing, now), store)
    if not stores.store_exists(spark, store):
        return spark.createDataFrame([], HISTORY)
    return stores.read_store(spark, store, HISTORY).select(*HISTORY_COLUMNS)


def replay_to_topic(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the stored history as keyed JSON messages (files, one message per line), read back."""
    out = target or os.path.join(run_folder(spark, "replay_to_topic"), "messages")
    messages = topic.history_messages(read_table(spark, tables_dir, "tx_history"))
    topic.publish_messages(messages, {"format": "files", "path": out})
    return topic.read_published_files(spark, out)


def rebuild_index_from_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Refill a search index from the history, without touching the documents it has.

    The missing documents are written as bulk-load lines. Returns the complete index.
    """
    log = read_table(spark, tables_dir, "index_log")
    added = hist.documents_missing_from_index(read_table(spark, tables_dir, "tx_history"), log)
    hist.bulk_load_lines(added).write.text(target or os.path.join(run_folder(spark, "rebuild_index_from_history"), "bulk"))
    return hist.current_documents(log).unionByName(added)


REBUILD_INDEX_FROM_HISTORY_SQL = """
SELECT transaction_id, user_id, amount, currency, "timestamp", location, merchant_id, is_suspicious_rule, event_time
FROM index_log QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
UNION ALL
SELECT transaction_id, user_id, CAST(amount AS DOUBLE), currency, "timestamp", location, merchant_id, is_suspicious_rule, datetime
FROM tx_history WHERE transaction_id NOT IN (SELECT transaction_id FROM index_log)
"""
