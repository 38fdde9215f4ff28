"""Dashboard tables over the stored history.

All aggregations are exact unless named ``approx``. Sums of money are
decimal sums, never float sums. Groups are keyed exactly as stored: no
currency is normalised or converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.functions.time import floor_timestamp, utc_date
from txsentry.operators.ranking import exact_percentiles

MONEY_SUM = "decimal(30,2)"


def _flagged() -> Column:
    return F.coalesce(F.col("is_suspicious_rule"), F.lit(False))


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def transaction_overview(history: DataFrame, bucket: str = "day") -> DataFrame:
    """Per time bucket and stored currency: rows, decimal total, flagged rows and flagged share.

    ``bucket`` is "day" (a UTC date column ``day``) or "hour" / "minute"
    (a timestamp column named after the unit). Rows without an event time
    form the group with a null bucket.
    """
    key = utc_date(F.col("datetime")) if bucket == "day" else floor_timestamp(F.col("datetime"), bucket)
    return (
        history.groupBy(key.alias(bucket), "currency")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.count_if(_flagged()).alias("flagged"),
        )
        .withColumn("flagged_share", F.col("flagged") / F.col("transactions"))
    )


def hourly_overview(history: DataFrame) -> DataFrame:
    """Per UTC hour: rows, flagged rows, flagged decimal amount and distinct users."""
    return (
        history.filter(F.col("datetime").isNotNull())
        .groupBy(floor_timestamp(F.col("datetime"), "hour").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(_flagged()).alias("flagged"),
            F.coalesce(F.sum(F.when(_flagged(), F.col("amount"))), _zero_money()).cast(MONEY_SUM).alias("flagged_amount"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def top_suspicious(history: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most flagged rows (ties by key), with amount per currency.

    Counts per (key, currency) are aggregated first, with partial aggregation
    on the map side, so a heavy key costs one row per task. Ranking then
    runs over one row per key, and only the winners are joined back.
    """
    flagged = history.filter(F.col("is_suspicious_rule") & F.col(by).isNotNull())
    per_currency = flagged.groupBy(by, "currency").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY_SUM).alias("amount")
    )
    per_key = per_currency.groupBy(by).agg(F.sum("rows").alias("flagged_rows"))
    w = Window.orderBy(F.col("flagged_rows").desc(), F.col(by).asc())
    top = per_key.orderBy(F.col("flagged_rows").desc(), F.col(by).asc()).limit(n)
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(per_currency, on=by, how="inner").select(
        "rank", by, F.col("flagged_rows").cast("long").alias("flagged_rows"), "currency", "rows", "amount"
    )


def user_daily_activity(history: DataFrame) -> DataFrame:
    """Per user and UTC day: rows, decimal total, largest amount and flagged rows."""
    return (
        history.filter(F.col("datetime").isNotNull())
        .groupBy("user_id", utc_date(F.col("datetime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_if(_flagged()).alias("flagged"),
        )
    )


def merchant_daily_activity(history: DataFrame) -> DataFrame:
    """Per merchant (null included) and UTC day: rows, distinct users, decimal total, flagged rows."""
    return (
        history.filter(F.col("datetime").isNotNull())
        .groupBy("merchant_id", utc_date(F.col("datetime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.count_if(_flagged()).alias("flagged"),
        )
    )


def amount_quantiles_by_currency(history: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact amount distribution per stored currency: count, min, percentiles, max.

    Percentiles interpolate linearly at position ``p * (n - 1)``. One currency
    usually holds most rows, so the percentiles come from ``exact_percentiles``,
    which does not hold a large group in one task.
    """
    names = [f"p{round(q * 100):d}" for q in quantiles]
    agg = history.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    ps = exact_percentiles(history, ["currency"], "amount", quantiles, names)
    return agg.join(ps, on="currency", how="left").select("currency", "rows", "min_amount", *names, "max_amount")


def threshold_sweep(history: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """For each candidate threshold: rows strictly above it, their decimal sum, and their share.

    One scan computes every threshold's counters side by side; the single
    result row is then unpivoted to one row per threshold.
    """
    aggs = [F.count(F.lit(1)).alias("_all")]
    for i, t in enumerate(thresholds):
        above = F.col("amount") > F.lit(t).cast("decimal(38,2)")
        aggs.append(F.count_if(above).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(above, F.col("amount"))), _zero_money()).cast(MONEY_SUM).alias(f"_s{i}"))
    wide = history.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_n{i}").alias("flagged"),
                F.col(f"_s{i}").alias("flagged_amount"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.col("_all"), F.inline(rows)).select(
        "threshold",
        "flagged",
        "flagged_amount",
        F.try_divide(F.col("flagged").cast("double"), F.col("_all").cast("double")).alias("share"),
    )


def with_lag(history: DataFrame) -> DataFrame:
    """Storage minute and lag from event time to storage, in milliseconds."""
    lag = F.try_subtract(F.unix_millis(F.col("created_at")), F.col("timestamp"))
    return history.filter(F.col("created_at").isNotNull()).select(
        floor_timestamp(F.col("created_at"), "minute").alias("minute"), lag.alias("lag_ms")
    )


def ingest_performance(history: DataFrame) -> DataFrame:
    """Per storage minute: rows stored and exact lag percentiles (median, 95th) and maximum."""
    lags = with_lag(history)
    agg = lags.groupBy("minute").agg(F.count(F.lit(1)).alias("rows"), F.max("lag_ms").alias("max_lag_ms"))
    ps = exact_percentiles(lags, ["minute"], "lag_ms", [0.5, 0.95], ["p50_lag_ms", "p95_lag_ms"])
    return agg.join(ps, on="minute", how="left").select("minute", "rows", "p50_lag_ms", "p95_lag_ms", "max_lag_ms")


# Rank accuracy of the approximate percentiles: relative error 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def approx_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Per group: approximate percentiles that are always values of the group.

    The sketch (``percentile_approx``, fixed size per group) works in doubles,
    which cannot hold every BIGINT or DECIMAL(20,2) exactly; each estimate is
    therefore moved to the group's nearest actual value, in one more pass
    joined with one row per group.
    """
    estimates = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value).cast("double"), list(quantiles), accuracy).alias("_ps")
    )
    targets = estimates.select(*groups, *[F.col("_ps")[i].alias(f"_e{i}") for i in range(len(quantiles))])
    joined = df.select(*groups, value).join(targets, on=list(groups))
    return joined.groupBy(*groups).agg(
        *[
            F.min_by(F.col(value), F.abs(F.col(value).cast("double") - F.col(f"_e{i}"))).alias(name)
            for i, name in enumerate(names)
        ]
    )


def ingest_performance_approx(history: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per storage minute: rows, approximate lag median and 95th percentile, exact maximum.

    The percentile sketch has a fixed size per group, so a huge minute costs
    no more memory than a small one.
    """
    lags = with_lag(history)
    agg = lags.groupBy("minute").agg(F.count(F.lit(1)).alias("rows"), F.max("lag_ms").alias("max_lag_ms"))
    ps = approx_percentiles(lags, ["minute"], "lag_ms", [0.5, 0.95], ["p50_lag_ms", "p95_lag_ms"], accuracy)
    return agg.join(ps, on="minute", how="left").select("minute", "rows", "p50_lag_ms", "p95_lag_ms", "max_lag_ms")


def approx_amount_quantiles(
    history: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per stored currency: exact count and approximate amount percentiles (values of the group)."""
    names = [f"p{round(q * 100):d}" for q in quantiles]
    counts = history.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
    ps = approx_percentiles(history, ["currency"], "amount", quantiles, names, accuracy)
    return counts.join(ps, on="currency", how="left").select("currency", "rows", *names)


def approx_distinct_users_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct users (HyperLogLog++, relative standard error ``rsd``)."""
    return (
        history.filter(F.col("datetime").isNotNull())
        .groupBy(utc_date(F.col("datetime")).alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def heavy_merchants(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of the stored suspicious transactions.

    Counting per merchant is a grouped count with map-side combining, which
    is as cheap as a sketch and exact, so the reported counts carry no error.
    """
    flagged = history.filter(F.col("is_suspicious_rule") & F.col("merchant_id").isNotNull())
    counts = flagged.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("flagged"))
    total = flagged.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("flagged") >= F.lit(share) * total)


def velocity_alerts(
    history: DataFrame,
    length: str = "10 minutes",
    slide: str = "1 minute",
    max_payments: int = 5,
) -> DataFrame:
    """A user rule beside the amount rule: too many payments by one user in a short time.

    Per user and stored currency, sliding event-time windows of ``length``
    every ``slide``; windows holding more than ``max_payments`` payments are
    reported with their count, decimal total and rule-flagged count.

    A window touches at most two neighbouring spans of its own length, so only
    payments in spans that hold enough together are copied into their
    ``length / slide`` windows. The grouped counts combine on the map side, so
    a very active user is spread over all tasks.
    """
    w = F.window(F.col("datetime"), length, slide)
    payments = history.filter(F.col("datetime").isNotNull()).withColumn("span", F.window("datetime", length))
    spans = payments.groupBy("user_id", "currency", "span").agg(F.count(F.lit(1)).alias("held"))
    order = Window.partitionBy("user_id", "currency").orderBy("span")
    before = F.when(F.lag("span.end").over(order) == F.col("span.start"), F.lag("held").over(order)).otherwise(0)
    after = F.when(F.lead("span.start").over(order) == F.col("span.end"), F.lead("held").over(order)).otherwise(0)
    busy = spans.withColumn("most", F.col("held") + F.greatest(before, after)).filter(F.col("most") > max_payments)
    busy = busy.select(F.col("user_id").alias("_user"), F.col("currency").alias("_currency"), F.col("span").alias("_span"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("currency").eqNullSafe(F.col("_currency")) & (F.col("span") == F.col("_span"))
    return (
        payments.join(busy, same, "left_semi")
        .drop("span")
        .groupBy("user_id", "currency", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.count_if(_flagged()).alias("flagged"),
        )
        .filter(F.col("payments") > max_payments)
        .select(
            "user_id",
            "currency",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "payments",
            "total_amount",
            "flagged",
        )
    )
