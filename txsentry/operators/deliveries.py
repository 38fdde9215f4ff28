"""Audits of alert webhook deliveries.

The delivery log can hold the same row twice; one ``delivery_id`` is one
HTTP post, and its copies are identical, so posts are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.functions.time import seconds_between, utc_date
from txsentry.operators.ranking import exact_percentiles


def unique_posts(attempts: DataFrame) -> DataFrame:
    """One row per post (repeated log rows collapse)."""
    return attempts.dropDuplicates(["delivery_id"])


def succeeded() -> Column:
    """A post succeeded when its HTTP status is 2xx."""
    return F.coalesce(F.col("status_code").between(200, 299), F.lit(False))


def webhook_delivery_summary(attempts: DataFrame) -> DataFrame:
    """Per UTC day: posts, successes, failures, timeouts, alerts posted and alerts delivered."""
    posts = unique_posts(attempts)
    ok = succeeded()
    return posts.groupBy(utc_date(F.col("sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok & F.col("status_code").isNotNull()).alias("failed"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
        F.count_distinct("transaction_id").alias("alerts"),
        F.count_distinct(F.when(ok, F.col("transaction_id"))).alias("delivered"),
    )


def duplicate_deliveries(attempts: DataFrame) -> DataFrame:
    """Ids delivered successfully more than once: count and first and last success."""
    return (
        unique_posts(attempts)
        .filter(succeeded())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("successes"),
            F.min("sent_at").alias("first_success"),
            F.max("sent_at").alias("last_success"),
        )
        .filter(F.col("successes") >= 2)
    )


def payload_event_time(payload: Column) -> Column:
    """The alert payload's event time, an ISO-8601 UTC time, read without the session time zone."""
    text = F.get_json_object(payload, "$.timestamp")
    zoned = F.when(text.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.coalesce(
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def delivery_latency(attempts: DataFrame) -> DataFrame:
    """Per UTC day of first success: alerts, and exact median, 95th percentile and maximum latency.

    An alert's latency runs from the event time in its payload to its first
    successful post (ties by the smaller post id).
    """
    order = F.struct(F.col("sent_at"), F.col("delivery_id"))
    first = (
        unique_posts(attempts)
        .filter(succeeded())
        .groupBy("transaction_id")
        .agg(F.min_by(F.struct("sent_at", "payload"), order).alias("_first"))
        .select("transaction_id", F.col("_first.sent_at").alias("first_success"), F.col("_first.payload").alias("payload"))
    )
    latency = first.select(
        utc_date(F.col("first_success")).alias("day"),
        seconds_between(F.col("first_success"), payload_event_time(F.col("payload"))).alias("latency_s"),
    )
    agg = latency.groupBy("day").agg(F.count(F.lit(1)).alias("alerts"), F.max("latency_s").alias("max_s"))
    ps = exact_percentiles(latency, ["day"], "latency_s", [0.5, 0.95], ["p50_s", "p95_s"])
    return agg.join(ps, on="day", how="left").select("day", "alerts", "p50_s", "p95_s", "max_s")


def retry_failed_webhooks(attempts: DataFrame) -> DataFrame:
    """Ids with posts but no success: posts, and the latest post's time, status and payload."""
    order = F.struct(F.col("sent_at"), F.col("delivery_id"))
    return (
        unique_posts(attempts)
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(succeeded()).alias("_ok"),
            F.max_by(F.struct("sent_at", "status_code", "payload"), order).alias("_last"),
        )
        .filter(F.col("_ok") == 0)
        .select(
            "transaction_id",
            "posts",
            F.col("_last.sent_at").alias("last_sent_at"),
            F.col("_last.status_code").alias("last_status"),
            F.col("_last.payload").alias("payload"),
        )
    )
