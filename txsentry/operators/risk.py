"""A learned risk score beside the fixed amount rule.

The model is each user's spending profile per currency, learnt from the
stored history: the mean and variance of the user's log10 amounts, shrunk
toward the profile of all users in proportion to how few payments the user
has (empirical Bayes), plus the merchants and locations the user has paid
before. A payment is risky when its amount is far above what the user
usually pays, and more so at a merchant or place the user never used.

A message is scored by what was stored before the day it arrived, and before
the day its own payment was stored if that is earlier. So no payment is
judged by itself or by later ones, also when it is sent again.

Profiles are kept per day: daily sums, added up over the days. A heavy user
has one row for each day, however many payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.functions.time import utc_date

# Weight of the population profile, in payments: a user with this many stored
# payments counts as much as the population prior.
PRIOR_WEIGHT = 5.0

# Multipliers of the remaining "not risky" share for a first-time merchant or place.
NEW_MERCHANT_FACTOR = 0.75
NEW_LOCATION_FACTOR = 0.9


def _log_amount(amount: Column) -> Column:
    return F.when(amount > 0, F.log10(amount.cast("double")))


def daily_profiles(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and period: ``n``, ``sx`` and ``sxx`` of the log amounts stored before it.

    A period holds the days after ``_from``, up to and including ``_to`` (null for the last).
    """
    x = _log_amount(F.col("amount"))
    rows = history.select(*keys, utc_date(F.col("created_at")).alias("_from"), x.alias("x")).filter("x IS NOT NULL AND _from IS NOT NULL")
    days = rows.groupBy(*keys, "_from").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx")
    )
    by_day = Window.partitionBy(*keys).orderBy("_from")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return days.select(*keys, "_from", F.lead("_from").over(by_day).alias("_to"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "sx", "sxx")])


def first_days(history: DataFrame, place: str) -> DataFrame:
    """The day on which each user's first payment at a merchant or location was stored."""
    rows = history.filter(F.col(place).isNotNull()).groupBy("user_id", place)
    return rows.agg(utc_date(F.min("created_at")).alias(f"_first_{place}"))


def _with_profile(messages: DataFrame, profiles: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Join each message with the sums of its keys before its ``_day``."""
    sums = profiles.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_from", "_to", *[F.col(c).alias(prefix + c) for c in ("n", "sx", "sxx")])
    same = [F.col(k) == F.col(f"_k_{k}") for k in keys]
    before = (F.col("_from") < F.col("_day")) & (F.col("_to").isNull() | (F.col("_day") <= F.col("_to")))
    joined = messages.join(sums, [*same, before], "left").drop("_from", "_to", *[f"_k_{k}" for k in keys])
    return joined.fillna(0.0, subset=[prefix + c for c in ("n", "sx", "sxx")])


def normal_cdf(z: Column) -> Column:
    """The logistic approximation of the standard normal CDF (absolute error below 0.01)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-1.702) * z))


def score(
    scored: DataFrame,
    history: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    cutoff: float = 0.99,
) -> DataFrame:
    """Risk scores for scored messages, learned from the history stored before each."""
    own = history.select("transaction_id", utc_date(F.col("created_at")).alias("_stored"))
    dated = scored.join(own, "transaction_id", "left").withColumn("_day", F.least(utc_date(F.col("arrival")), "_stored")).drop("_stored")
    joined = _with_profile(dated, daily_profiles(history, ["user_id", "currency"]), ["user_id", "currency"], "_user_")
    joined = _with_profile(joined, daily_profiles(history, ["currency"]), ["currency"], "_all_")
    joined = joined.join(first_days(history, "merchant_id"), ["user_id", "merchant_id"], "left")
    joined = joined.join(first_days(history, "location"), ["user_id", "location"], "left")

    # The profile of all users; before any payment is stored, mean 0 and variance 1.
    everyone = F.greatest("_all_n", F.lit(1.0))
    all_mean = F.col("_all_sx") / everyone
    all_var = F.when(F.col("_all_n") > 0, F.col("_all_sxx") / everyone - all_mean * all_mean).otherwise(F.lit(1.0))

    k, n = F.lit(float(prior_weight)), F.col("_user_n")
    mean = (F.col("_user_sx") + k * all_mean) / (n + k)
    # Shrunk second moment, then variance around the shrunk mean.
    second = (F.col("_user_sxx") + k * (all_var + all_mean * all_mean)) / (n + k)
    var = F.greatest(second - mean * mean, F.lit(1e-6))

    z = (_log_amount(F.col("amount")) - mean) / F.sqrt(var)
    amount_risk = F.when(F.col("amount").isNull(), F.lit(0.0)).when(F.isnan("amount"), F.lit(1.0)).otherwise(
        F.coalesce(normal_cdf(z), F.lit(0.0))
    )
    new_merchant = F.col("merchant_id").isNotNull() & ~F.coalesce(F.col("_first_merchant_id") < F.col("_day"), F.lit(False))
    new_location = F.col("location").isNotNull() & ~F.coalesce(F.col("_first_location") < F.col("_day"), F.lit(False))
    keep = (F.lit(1.0) - amount_risk) * F.when(new_merchant, F.lit(NEW_MERCHANT_FACTOR)).otherwise(F.lit(1.0)) * F.when(
        new_location, F.lit(NEW_LOCATION_FACTOR)
    ).otherwise(F.lit(1.0))
    risk = F.lit(1.0) - keep
    return joined.select(
        *scored.columns,
        n.cast("long").alias("user_history"),
        z.alias("amount_z"),
        new_merchant.alias("new_merchant"),
        new_location.alias("new_location"),
        risk.alias("risk_score"),
        (risk >= F.lit(cutoff)).alias("risky"),
    )
