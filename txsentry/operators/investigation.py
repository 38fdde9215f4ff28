"""What investigators work from: cases, payments that jump between places or stand out, and the way of each fraud."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import AMOUNT_THRESHOLD
from txsentry.functions.money import to_cents
from txsentry.operators.constraints import valid_transactions
from txsentry.operators.ingest import suspicious
from txsentry.operators.keys import first_transactions

JUMP_MILLIS = 10 * 60 * 1000
QUIET_HOURS = 24


@F.pandas_udf(T.StringType())
def place_name(location: pd.Series) -> pd.Series:
    """A location in one spelling: composed characters, lower case, no white space at the ends."""
    return location.map(lambda name: None if name is None else unicodedata.normalize("NFC", name).lower().strip())


def location_jumps(history: DataFrame, within_millis: int = JUMP_MILLIS) -> DataFrame:
    """Payments whose user paid from another location directly before, at most ``within_millis`` earlier.

    Time is cut into slots of that length, and each payment is also put into
    the slot after its own. A predecessor that is near enough is then in the
    same slot, so a heavy user's payments are never ordered in one task.
    """
    placed = history.filter(F.col("datetime").isNotNull() & F.col("location").rlike(r"(?U)\S"))
    slot = F.floor(F.col("timestamp") / F.lit(within_millis).cast("decimal(20,0)")).cast("long")
    rows = placed.select("transaction_id", "user_id", "datetime", "timestamp", "location", slot.alias("own"))
    rows = rows.withColumn("slot", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    order = Window.partitionBy("user_id", "slot").orderBy("timestamp", "transaction_id")
    before = {c: F.lag(c).over(order) for c in ("transaction_id", "location", "timestamp")}
    pairs = rows.select(
        "*", before["transaction_id"].alias("previous_id"), before["location"].alias("previous_location"),
        (F.col("timestamp") - before["timestamp"]).alias("gap_ms"),
    )
    near = pairs.filter((F.col("slot") == F.col("own")) & (F.col("gap_ms") <= within_millis) & (F.col("location") != F.col("previous_location")))
    moved = near.filter(place_name("location") != place_name("previous_location"))
    return moved.select("transaction_id", "user_id", "datetime", "location", "previous_id", "previous_location", "gap_ms")


def suspicious_cases(history: DataFrame, outcomes: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Each user's suspicious payments in cases that end when the user is quiet for over ``quiet_hours``.

    A case counts how many of its payments are confirmed frauds, confirmed
    honest, or undecided.
    """
    rows = history.filter(F.col("is_suspicious_rule") & F.col("datetime").isNotNull())
    known = rows.join(outcomes.select("transaction_id", "confirmed_fraud"), "transaction_id", "left")
    # Payments in one slot as long as the quiet time always share a case. They are summed up
    # first, so however much a user pays, only one row per slot is put in order.
    quiet = int(quiet_hours) * 3600
    slot = F.floor(F.unix_seconds("datetime") / quiet)
    sums = known.groupBy("user_id", slot.alias("slot"), "merchant_id").agg(
        F.min("datetime").alias("started_at"),
        F.max("datetime").alias("ended_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("confirmed_fraud")).alias("frauds"),
        F.count_if(~F.col("confirmed_fraud")).alias("honest"),
        F.count_if(F.col("confirmed_fraud").isNull()).alias("undecided"),
    )
    slots = sums.groupBy("user_id", "slot").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    order = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    cases = slots.withColumn("starts", F.coalesce(gap > quiet * 1_000_000, F.lit(True)).cast("int"))
    cases = cases.select(F.col("user_id").alias("_user"), F.col("slot").alias("_slot"), F.sum("starts").over(order).alias("case"))
    joined = sums.join(cases, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("slot") == F.col("_slot")))
    totals = {name: F.sum(name).alias(name) for name in ("transactions", "frauds", "honest", "undecided")}
    extremes = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max("max_amount").alias("max_amount")]
    # Each merchant of a case first becomes one row, which then counts as one.
    merchants = joined.groupBy("user_id", "case", "merchant_id").agg(*extremes, *totals.values())
    found = merchants.groupBy("user_id", "case").agg(*extremes, *totals.values(), F.count("merchant_id").alias("merchants"))
    return found.select(
        "user_id", "started_at", "ended_at", "transactions", "merchants", "max_amount", "frauds", "honest", "undecided"
    )


def trace_frauds(outcomes: DataFrame, history: DataFrame, decoded: DataFrame, attempts: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """How far each confirmed fraud came: ``delivered``, ``not_delivered``, ``not_alerted``, ``not_flagged`` or ``unknown``.

    A payment that the history lacks is looked up among the messages
    (``decoded``), where its first valid one counts. Only messages of such
    frauds are grouped.
    """
    frauds = outcomes.filter("confirmed_fraud").select("transaction_id", "decided_at")
    stored = history.select("transaction_id", "amount", F.coalesce("is_suspicious_rule", F.lit(False)).alias("flag"))
    lacking = frauds.select("transaction_id").join(history.select("transaction_id"), "transaction_id", "left_anti")
    sent = first_transactions(valid_transactions(decoded).join(lacking, "transaction_id", "left_semi"), columns=["amount"])
    sent = sent.select("transaction_id", to_cents(F.col("amount")).alias("amount"), suspicious(F.col("amount"), threshold).alias("flag"))
    payments = stored.unionByName(sent)
    succeeded = F.col("status_code").between(200, 299)
    posts = attempts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("posts"), F.min(F.when(succeeded, F.col("sent_at"))).alias("delivered_at"))
    stage = (
        F.when(F.col("delivered_at").isNotNull(), "delivered")
        .when(F.col("posts") > 0, "not_delivered")
        .when(F.col("flag"), "not_alerted")
        .when(~F.col("flag"), "not_flagged")
        .otherwise("unknown")
    )
    known = frauds.join(payments, "transaction_id", "left").join(posts, "transaction_id", "left")
    return known.select("transaction_id", "decided_at", "amount", stage.alias("stage"), "delivered_at")


def unusual_amounts(history: DataFrame, least_past: int = 10, factor: int = 5) -> DataFrame:
    """Payments over ``factor`` times the mean of the user's earlier ones in the currency, of which there are ``least_past`` or more.

    Earlier payments are summed up per hour first, and sums of whole hours are
    added up from there. Only the payments of one hour are put in order
    together, so a user with a large share of all payments fills no single task.
    """
    currency = F.lower(F.regexp_replace("currency", r"(?U)^\s+|\s+$", ""))
    hour = F.floor(F.col("timestamp") / F.lit(3_600_000).cast("decimal(20,0)")).cast("long")
    keys = ["user_id", "_currency", "_hour"]
    paid = history.filter("datetime IS NOT NULL AND amount > 0").select(
        "transaction_id", "user_id", "amount", "timestamp", currency.alias("_currency"), hour.alias("_hour")
    )
    hours = paid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    before = Window.partitionBy("user_id", "_currency").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    within = paid.withColumns({"_n": F.count(F.lit(1)).over(earlier), "_total": F.sum("amount").over(earlier)})
    zero = F.lit(0).cast("decimal(38,2)")
    past = F.col("_n") + F.coalesce("n", F.lit(0))
    total = F.coalesce("_total", zero) + F.coalesce("total", zero)
    known = within.join(hours, keys).select("transaction_id", "user_id", "amount", past.alias("past"), total.alias("_sum"))
    unusual = known.filter((F.col("past") >= least_past) & (F.col("amount") * F.col("past").cast("decimal(14,0)") > F.col("_sum") * factor))
    return unusual.select("transaction_id", "user_id", "amount", "past", (F.col("_sum").cast("double") / F.col("past")).alias("mean_amount"))
