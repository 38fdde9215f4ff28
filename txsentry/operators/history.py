"""The stored history: lookups, counts, audits, layout and recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import AMOUNT_THRESHOLD, MAX_CURRENCY_CHARS, MAX_ID_CHARS, MAX_LOCATION_CHARS
from txsentry.functions.literals import instant
from txsentry.functions.money import to_cents
from txsentry.functions.time import utc_date
from txsentry.operators.keys import first_written, latest_transactions
from txsentry.operators.ranking import rank_within
from txsentry.schemas import HISTORY_COLUMNS, INDEX_DOCUMENT_COLUMNS


def only_suspicious(history: DataFrame) -> DataFrame:
    """Rows whose stored flag is true; the amount is not tested again."""
    return history.filter(F.col("is_suspicious_rule"))


def _date_bounds(start: dt.datetime, end: dt.datetime) -> tuple[dt.date, dt.date]:
    s = start.astimezone(dt.timezone.utc) if start.tzinfo else start
    e = end.astimezone(dt.timezone.utc) if end.tzinfo else end
    return s.date(), e.date()


def in_time_range(history: DataFrame, start: dt.datetime, end: dt.datetime, time_col: str = "datetime") -> DataFrame:
    """Rows with ``start <= time < end``; null times are out.

    When the store is laid out by ``event_date`` the matching date predicate is
    added too, so only the folders of those dates are read.
    """
    cond = (F.col(time_col) >= instant(start)) & (F.col(time_col) < instant(end))
    if "event_date" in history.columns:
        first, last = _date_bounds(start, end)
        cond = cond & F.col("event_date").between(F.lit(first), F.lit(last))
    return history.filter(cond)


def by_user(history: DataFrame, user_id: int) -> DataFrame:
    """All rows of one user."""
    return history.filter(F.col("user_id") == F.lit(int(user_id)))


def user_suspicious_in_range(history: DataFrame, user_id: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One user's flagged rows in ``[start, end)``, ranked newest first (ties by id)."""
    rows = only_suspicious(in_time_range(by_user(history, user_id), start, end))
    # A heavy user's rows can be a large share of the table, so the ranking is
    # a distributed sort rather than a window over one task.
    return rank_within(rows, [], [F.col("datetime").desc(), F.col("transaction_id").asc()])


def lookup_history(
    history: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    user_id: int | None = None,
    suspicious: bool | None = None,
) -> DataFrame:
    """The lookups the history is laid out for, combined: time range, user and stored flag.

    Every given condition applies; plain column predicates reach the Parquet
    scan, and a date-partitioned store reads only the dates of the range.
    """
    out = history
    if start is not None or end is not None:
        lo = start or dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
        hi = end or dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
        out = in_time_range(out, lo, hi)
    if user_id is not None:
        out = by_user(out, user_id)
    if suspicious is not None:
        out = out.filter(F.col("is_suspicious_rule") == F.lit(bool(suspicious)))
    return out


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_index(index_log: DataFrame) -> DataFrame:
    """Documents the index holds (distinct ids) and the writes that produced them."""
    return index_log.agg(
        F.count_distinct("transaction_id").alias("documents"),
        F.count(F.lit(1)).alias("writes"),
    )


def preview(history: DataFrame, n: int = 5, key: str = "transaction_id") -> DataFrame:
    """The ``n`` rows with the smallest ids (code-point order): the same rows every time."""
    return history.orderBy(F.col(key).asc()).limit(n)


def flag_consistency_audit(history: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Rows whose stored flag is null or disagrees with the stored, rounded amount."""
    recomputed = F.col("amount") > F.lit(threshold).cast("decimal(20,2)")
    return history.select(
        "transaction_id", "amount", "is_suspicious_rule", recomputed.alias("recomputed")
    ).filter(F.col("is_suspicious_rule").isNull() | (F.col("is_suspicious_rule") != F.col("recomputed")))


def with_event_date(history: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``datetime`` (null when it is null)."""
    return history.withColumn("event_date", utc_date(F.col("datetime")))


def write_by_date(history: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Store the history with one folder per event date, rows sorted by user then time.

    Tasks get ranges of (date, user, time): a small date is written by one task
    and a large one by many, and each file holds few users, so that Parquet
    statistics let a user or time lookup skip files and row groups.
    """
    dated = with_event_date(history)
    (
        dated.repartitionByRange("event_date", "user_id", "datetime")
        .sortWithinPartitions("event_date", "user_id", "datetime")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(target)
    )


def history_constraint_ok() -> Column:
    """True when a written index document can be stored as a history row."""
    ok = (
        F.col("user_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("user_id").between(-(2**31), 2**31 - 1)
        & (F.char_length("transaction_id") <= MAX_ID_CHARS)
        & (F.char_length("currency") <= MAX_CURRENCY_CHARS)
        & (F.col("location").isNull() | (F.char_length("location") <= MAX_LOCATION_CHARS))
        & to_cents(F.col("amount")).isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def backfill_from_index(index_log: DataFrame, history: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """History rows recovered from the index for ids the history lacks.

    Each missing id's first write wins; an id whose first write breaks a
    history constraint is not recovered, even if a later write would pass.
    """
    # Reduce to one write per id first; the anti join then reuses that
    # partitioning by id instead of shuffling every write again.
    first = first_written(index_log).join(history.select("transaction_id"), on="transaction_id", how="left_anti")
    first = first.filter(history_constraint_ok())
    created = F.current_timestamp() if now is None else instant(now)
    cols = {
        "transaction_id": F.col("transaction_id"),
        "user_id": F.col("user_id").try_cast("int"),
        "amount": to_cents(F.col("amount")),
        "currency": F.col("currency"),
        "timestamp": F.col("timestamp"),
        "datetime": F.col("event_time"),
        "location": F.col("location"),
        "merchant_id": F.col("merchant_id").try_cast("int"),
        "is_suspicious_rule": F.col("is_suspicious_rule"),
        "created_at": created,
    }
    return first.select(*[cols[c].alias(c) for c in HISTORY_COLUMNS])


def documents_missing_from_index(history: DataFrame, index_log: DataFrame) -> DataFrame:
    """Index documents for the stored transactions that the index lacks, with their stored flag."""
    missing = history.join(index_log.select("transaction_id"), "transaction_id", "left_anti")
    changed = {
        "user_id": F.col("user_id").cast("long"),
        "merchant_id": F.col("merchant_id").cast("long"),
        "amount": F.col("amount").cast("double"),
        "event_time": F.col("datetime"),
    }
    return missing.select(*[changed.get(c, F.col(c)).alias(c) for c in INDEX_DOCUMENT_COLUMNS])


def current_documents(index_log: DataFrame) -> DataFrame:
    """The documents the index holds now."""
    return latest_transactions(index_log).select(*INDEX_DOCUMENT_COLUMNS)


def bulk_load_lines(documents: DataFrame) -> DataFrame:
    """Two lines for each document, as search engines load them: its id, then its fields.

    ``create`` leaves a document alone that is already there. The event time is
    written as ``@timestamp``, in epoch milliseconds.
    """
    action = F.to_json(F.struct(F.struct(F.col("transaction_id").alias("_id")).alias("create")))
    fields = [F.unix_millis(c).alias("@timestamp") if c == "event_time" else F.col(c) for c in documents.columns]
    document = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return documents.select(F.concat_ws("\n", action, document).alias("value"))
