"""Audits of the message topic and the two stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.functions.money import to_cents
from txsentry.functions.ordering import arrival_key
from txsentry.functions.time import trunc_div, utc_date
from txsentry.operators.constraints import storable
from txsentry.operators.ingest import suspicious
from txsentry.operators.keys import latest_transactions
from txsentry.schemas import TRANSACTION_FIELDS


def resend_audit(decoded: DataFrame) -> DataFrame:
    """Per id sent more than once: messages, distinct raw bodies, first and last arrival, partitions.

    Bodies are compared by their SHA-256 digest, so the distinct count moves
    32 bytes per message through the shuffle instead of the whole body.
    """
    return (
        decoded.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_bodies"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.count_distinct("partition").alias("partitions"),
        )
        .filter(F.col("transaction_id").isNotNull() & (F.col("messages") >= 2))
    )


def revised_transactions(decoded: DataFrame) -> DataFrame:
    """Ids whose messages carry at least two different amounts (null is a value; NaN equals NaN).

    First and last amount and flag come from the id's first and last message
    in arrival order.
    """
    order = arrival_key()
    return (
        decoded.groupBy("transaction_id")
        .agg(
            (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("versions"),
            F.min_by("amount", order).alias("first_amount"),
            F.max_by("amount", order).alias("last_amount"),
        )
        .filter(F.col("transaction_id").isNotNull() & (F.col("versions") >= 2))
        .select(
            "transaction_id",
            F.col("versions").cast("long").alias("versions"),
            "first_amount",
            "last_amount",
            suspicious(F.col("first_amount")).alias("first_flag"),
            suspicious(F.col("last_amount")).alias("last_flag"),
        )
    )


def late_arrivals(timed: DataFrame, lateness_s: int = 60) -> DataFrame:
    """Per UTC arrival day: messages, too late to alert, future-dated, and the largest gap in seconds."""
    gap_us = F.unix_micros("arrival") - F.unix_micros("event_time")
    limit = F.lit(lateness_s * 1_000_000)
    return (
        timed.filter(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("arrival")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(gap_us > limit).alias("late"),
            F.count_if(gap_us < -limit).alias("future"),
            F.max(gap_us).alias("_max_gap_us"),
        )
        .select("day", "messages", "late", "future", trunc_div(F.col("_max_gap_us"), 1_000_000).alias("max_gap_seconds"))
    )


def _all_fields_null() -> Column:
    cond = F.lit(True)
    for f in TRANSACTION_FIELDS:
        cond = cond & F.col(f).isNull()
    return cond


def corrupt_message_summary(decoded: DataFrame) -> DataFrame:
    """Per UTC arrival day: messages, null bodies, empty, unreadable, mistyped and rejected."""
    empty_fields = _all_fields_null()
    return decoded.groupBy(utc_date(F.col("arrival")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_bodies"),
        F.count_if(F.col("value").isNotNull() & empty_fields & ~F.col("corrupt")).alias("empty"),
        F.count_if(F.col("corrupt") & empty_fields).alias("unreadable"),
        F.count_if(F.col("corrupt") & ~empty_fields).alias("mistyped"),
        F.count_if(~storable()).alias("rejected"),
    )


# Columns compared by the reconciliation, in report order.
RECONCILED = ("user_id", "amount", "currency", "timestamp", "location", "merchant_id", "is_suspicious_rule")


def index_history_reconcile(index_log: DataFrame, history: DataFrame) -> DataFrame:
    """Ids held by only one store, and ids whose stored values disagree (with the differing columns).

    The index side is each id's latest document. The amount compares the
    index double rounded to cents with the stored decimal. Two nulls are equal.
    """
    idx = latest_transactions(index_log).select(
        "transaction_id",
        *[F.col(c).alias(f"i_{c}") for c in RECONCILED if c != "amount"],
        to_cents(F.col("amount")).alias("i_amount"),
        F.lit(True).alias("_in_index"),
    )
    his = history.select(
        "transaction_id",
        *[F.col(c).alias(f"h_{c}") for c in RECONCILED],
        F.lit(True).alias("_in_history"),
    )
    both = idx.join(his, on="transaction_id", how="full_outer")

    def same(c: str) -> Column:
        left, right = F.col(f"i_{c}"), F.col(f"h_{c}")
        if c in ("user_id", "merchant_id"):
            left, right = left.cast("long"), right.cast("long")
        return left.eqNullSafe(right)

    differing = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in RECONCILED]))
    status = (
        F.when(F.col("_in_history").isNull(), F.lit("index_only"))
        .when(F.col("_in_index").isNull(), F.lit("history_only"))
        .when(F.size(differing) > 0, F.lit("differs"))
    )
    return both.select(
        "transaction_id",
        status.alias("status"),
        F.when(status == F.lit("differs"), differing).otherwise(F.array().cast("array<string>")).alias("differing"),
    ).filter(F.col("status").isNotNull())
