"""Dashboards from stored partial results.

The history is summed up once per hour and currency. Counts and sums are exact;
distinct users and lags are kept as sketches, which merge like sums do. Any
longer period is answered from the partial results alone, so new rows never
mean reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.time import floor_timestamp, utc_date

# Sketch sizes: about 0.8 % standard error of distinct users (logarithm of the
# number of registers), and well under 1 % rank error of lags.
USER_SKETCH = 14
LAG_SKETCH = 800

LAG_PERCENTILE = 0.95

PARTIAL = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(30, 2)),
        T.StructField("flagged", T.LongType()),
        T.StructField("users", T.BinaryType()),
        T.StructField("lags", T.LongType()),
        T.StructField("lag_ms", T.BinaryType()),
    ]
)


def hourly_partials(history: DataFrame) -> DataFrame:
    """One partial result per hour and currency of history rows with a known time."""
    lag = F.unix_millis("created_at") - F.col("timestamp")
    hours = history.filter(F.col("datetime").isNotNull()).withColumn("hour", floor_timestamp(F.col("datetime"), "hour"))
    return hours.groupBy("hour", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(30,2)").alias("total_amount"),
        F.count_if("is_suspicious_rule").alias("flagged"),
        F.hll_sketch_agg("user_id", USER_SKETCH).alias("users"),
        F.count(lag).alias("lags"),
        F.kll_sketch_agg_bigint(lag, LAG_SKETCH).alias("lag_ms"),
    )


def dashboard_periods(partials: DataFrame) -> DataFrame:
    """Each day, week (from Monday) and month by currency, merged from partial results.

    An hour may have several partial results, from rows that were stored at different times.
    """
    day = utc_date(F.col("hour"))
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    periods = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items()]))
    merged = partials.select(periods, *partials.columns).groupBy("period", "start", "currency").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("total_amount").cast("decimal(30,2)").alias("total_amount"),
        F.sum("flagged").alias("flagged"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.sum("lags").alias("_lags"),
        F.kll_merge_agg_bigint(F.when(F.col("lags") > 0, F.col("lag_ms")), LAG_SKETCH).alias("_lag_ms"),
    )
    percentile = F.when(F.col("_lags") > 0, F.kll_sketch_get_quantile_bigint("_lag_ms", F.lit(LAG_PERCENTILE)))
    return merged.withColumn("p95_lag_ms", percentile).drop("_lags", "_lag_ms")
