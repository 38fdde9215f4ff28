"""Alerting: the recent-suspicious question, the poller's view of it, and alert messages.

The alert service asks one question: "which are the newest ``k`` suspicious
transactions whose event time is at most ``lookback`` before now?". The
answer is read from the latest version of each transaction, so a revision
that is no longer suspicious hides the earlier flagged version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.config import (
    ALERT_LATENESS_SECONDS,
    ALERT_REASON_TEMPLATE,
    ALERT_TITLE,
    AMOUNT_THRESHOLD,
    LOOKBACK_SECONDS,
    POLL_EVERY_SECONDS,
    TOP_K,
)
from txsentry.functions.literals import instant
from txsentry.operators.ingest import JSON_WRITE_OPTIONS
from txsentry.operators.keys import first_by_arrival, last_by_arrival, restrict_to_keys
from txsentry.operators.ranking import next_in_group

KEY = "transaction_id"


def lookback_start(as_of: dt.datetime, lookback_s: int) -> Column:
    return instant(as_of - dt.timedelta(seconds=lookback_s))


def within_lookback(
    scored: DataFrame,
    as_of: dt.datetime,
    lookback_s: int = LOOKBACK_SECONDS,
    time_col: str = "event_time",
    flag_col: str = "is_suspicious_rule",
) -> DataFrame:
    """Flagged rows with event time at or after ``as_of - lookback``.

    The range has no upper bound: future-dated rows match. Null times never do.
    """
    return scored.filter(F.col(flag_col) & (F.col(time_col) >= lookback_start(as_of, lookback_s)))


def newest_first(time_col: str = "event_time", key: str = KEY) -> list[Column]:
    """Newest event first; ties broken by id so every cut is repeatable."""
    return [F.col(time_col).desc(), F.col(key).asc()]


def top_recent(
    latest: DataFrame,
    as_of: dt.datetime,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
    time_col: str = "event_time",
    key: str = KEY,
) -> DataFrame:
    """The ``k`` newest flagged rows within the lookback, ranked 1 to ``k``.

    ``latest`` must already hold one current version per id. The limit is a
    distributed top-k (each partition keeps its own ``k`` before the merge),
    and the rank is numbered over those ``k`` rows only.
    """
    order = newest_first(time_col, key)
    top = within_lookback(latest, as_of, lookback_s, time_col).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_suspicious(
    scored: DataFrame,
    as_of: dt.datetime,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """The newest ``k`` suspicious transactions of the lookback, from each id's last message.

    Only ids with at least one flagged message in range can qualify, so those
    few ids are found first and only their messages are shuffled to pick each
    id's last version, rather than shuffling the whole topic. The id set is
    counted before it is broadcast, with a regular join beyond the limit.
    """
    hit_ids = within_lookback(scored, as_of, lookback_s).filter(F.col(KEY).isNotNull())
    latest = last_by_arrival(restrict_to_keys(scored, hit_ids, KEY), columns=CANDIDATE_FIELDS)
    return top_recent(latest, as_of, lookback_s, k)


def recent_alerts_answer(ranked: DataFrame, fields: list[str]) -> DataFrame:
    """One row: ``count`` of ranked rows (after the cap) and ``alerts`` in rank order.

    With no rows, count is 0 and alerts is an empty list.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col("rank").alias("_rank"), *[F.col(f) for f in fields])))
    return ranked.agg(
        F.count(F.lit(1)).alias("count"),
        F.transform(items, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("alerts"),
    )


def alert_reason(threshold: float = AMOUNT_THRESHOLD) -> str:
    value = int(threshold) if float(threshold).is_integer() else threshold
    return ALERT_REASON_TEMPLATE.format(threshold=value)


def alert_columns(threshold: float = AMOUNT_THRESHOLD, time_col: str = "event_time") -> list[Column]:
    """The eight alert fields: fixed title, ids, amount, place, event time and a reason quoting the rule."""
    return [
        F.lit(ALERT_TITLE).alias("title"),
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("amount"),
        F.col("currency"),
        F.col("location"),
        F.col(time_col).alias("timestamp"),
        F.lit(alert_reason(threshold)).alias("reason"),
    ]


ALERT_FIELDS = ("title", "transaction_id", "user_id", "amount", "currency", "location", "timestamp", "reason")


def alert_json() -> Column:
    """The alert as a JSON object, nulls written as null, times in UTC.

    JSON has no NaN or infinite numbers. Such amounts are written as strings, so
    that every receiver can parse the object; the message decoder reads them as numbers.
    """
    opts = dict(JSON_WRITE_OPTIONS, timeZone="UTC")
    return F.to_json(F.struct(*[F.col(f) for f in ALERT_FIELDS]), opts)


def build_alerts(
    scored: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    keep: tuple[str, ...] = ("partition", "offset"),
    flag_col: str = "is_suspicious_rule",
) -> DataFrame:
    """One alert message per flagged row, with its JSON form for the log and webhook."""
    alerts = scored.filter(F.col(flag_col)).select(*keep, *alert_columns(threshold))
    return alerts.withColumn("alert_json", alert_json())


CANDIDATE_FIELDS = ("user_id", "amount", "currency", "location", "merchant_id", "event_time", "is_suspicious_rule")


def poll_candidates(scored: DataFrame, columns: tuple[str, ...] = CANDIDATE_FIELDS) -> DataFrame:
    """What a poll can report: each id's last message, if flagged with a known event time."""
    latest = last_by_arrival(scored, columns=columns)
    return latest.filter(F.col("is_suspicious_rule") & F.col("event_time").isNotNull())


def _tick_seconds(event_time: Column, lookback_s: int, every_s: int) -> Column:
    """The polls that see an event: ticks ``t`` (multiples of ``every_s``) with ``t - lookback <= e <= t``."""
    e = F.unix_seconds(event_time)
    first = e + F.pmod(-e, F.lit(every_s))
    last = (e + F.lit(lookback_s)) - F.pmod(e + F.lit(lookback_s), F.lit(every_s))
    return F.when(first <= last, F.sequence(first, last, F.lit(every_s).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def explode_ticks(
    candidates: DataFrame,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
) -> DataFrame:
    """One row per (tick, candidate) whose range ``[tick - lookback, tick]`` holds the event.

    Each candidate lands on ``lookback / every`` or one more ticks, so the
    fan-out is a fixed small factor.
    """
    ticks = F.explode(_tick_seconds(F.col("event_time"), lookback_s, every_s)).alias("_tick")
    exploded = candidates.select(ticks, *candidates.columns)
    return exploded.select(F.timestamp_seconds("_tick").alias("tick"), *candidates.columns)


def rank_poll_ticks(
    candidates: DataFrame,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Per poll tick, the ``k`` newest candidates, ranked 1 to ``k``.

    Written as ``row_number() <= k`` over a tick window so Catalyst plans a
    group limit on both sides of the shuffle: a crowded tick is cut to ``k``
    rows per map partition before any data moves.
    """
    w = Window.partitionBy("tick").orderBy(*newest_first())
    ranked = explode_ticks(candidates, lookback_s, every_s).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def alert_windows(
    scored: DataFrame,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """What every idealised poll reports: per tick, the newest ``k`` candidates. Repeats across ticks kept."""
    return rank_poll_ticks(poll_candidates(scored), lookback_s, every_s, k)


def capped_poll_ticks(
    candidates: DataFrame,
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = POLL_EVERY_SECONDS,
    k: int = TOP_K,
) -> DataFrame:
    """Ticks whose range held more than ``k`` candidates, so some went unreported."""
    counts = explode_ticks(candidates.select("event_time"), lookback_s, every_s).groupBy("tick").count()
    return counts.filter(F.col("count") > k).select(
        "tick", F.col("count").alias("in_range"), (F.col("count") - F.lit(k)).alias("dropped")
    )


def missed_poll_alerts(candidates: DataFrame, reported: DataFrame) -> DataFrame:
    """Candidates that no tick reported."""
    return candidates.join(reported.select(KEY).distinct(), on=KEY, how="left_anti")


def alert_once(
    scored: DataFrame,
    lateness_s: int = ALERT_LATENESS_SECONDS,
    columns: tuple[str, ...] = ("arrival", "partition", "offset", "event_time", "user_id", "amount", "currency", "location"),
) -> DataFrame:
    """One alert per suspicious transaction: its first qualifying message in arrival order.

    A message qualifies when it has an id, is flagged, has an event time and
    arrived at most ``lateness_s`` after it (future-dated messages qualify).
    Later resends and revisions of the id raise nothing.
    """
    lag_us = F.unix_micros("arrival") - F.unix_micros("event_time")
    qualifying = scored.filter(
        F.col(KEY).isNotNull()
        & F.col("is_suspicious_rule")
        & F.col("event_time").isNotNull()
        & (lag_us <= F.lit(lateness_s * 1_000_000))
    )
    return first_by_arrival(qualifying, columns=columns)


def _floor_div(x: Column, step: int) -> Column:
    return ((x - F.pmod(x, F.lit(step))) / F.lit(step)).cast("long")


def _ceil_div(x: Column, step: int) -> Column:
    return _floor_div(x + F.lit(step - 1), step)


# Polls are ranked in blocks of these sizes, the largest first.
POLL_BLOCKS = (4096, 64, 1)


def _poll_blocks(first: Column, after: Column) -> Column:
    """The polls from ``first`` up to ``after`` as few blocks: an array of ``size`` and ``block`` number."""
    def numbers(size: int, start: Column, end: Column) -> Column:
        found = F.transform(F.sequence(start, end - 1), lambda n: F.struct(F.lit(size).alias("size"), n.alias("block")))
        return F.when(start < end, found).otherwise(F.array().cast("array<struct<size:int,block:bigint>>"))

    parts, open_ranges = [], [(first, after)]
    for size in POLL_BLOCKS:
        left = []
        for start, end in open_ranges:
            inner, outer = _ceil_div(start, size), _floor_div(end, size)
            parts.append(numbers(size, inner, outer))
            # Without a whole block inside, the range stays as it is and the second part is empty.
            left += [(start, F.when(inner < outer, inner * size).otherwise(end)), (F.when(inner < outer, outer * size).otherwise(end), end)]
        open_ranges = left
    return F.concat(*parts)


def _newest_per_poll(seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest rows of each poll from ``_lo`` to ``_hi``, with ``poll`` and ``rank``.

    A row that many polls see is ranked once for each block of polls, and only
    the newest ``k`` of a block are handed down to the blocks or polls inside.
    """
    columns = [c for c in seen.columns if c not in ("_lo", "_hi")]
    tiles = seen.select(*columns, F.inline(_poll_blocks(F.col("_lo"), F.col("_hi") + 1)))
    window = Window.partitionBy("block").orderBy(*newest_first())
    ranked, larger = None, None
    for size in POLL_BLOCKS:
        rows = tiles.filter(F.col("size") == size).select(*columns, "block")
        if ranked is not None:
            inside = F.sequence(F.col("block") * (larger // size), (F.col("block") + 1) * (larger // size) - 1)
            rows = rows.unionByName(ranked.select(*columns, F.explode(inside).alias("block")))
        ranked = rows.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
        larger = size
    return ranked.withColumnRenamed("block", "poll")


def poll_loop_replay(
    scored: DataFrame,
    start: Column,
    end: Column,
    poll_duration_s: float = 0.5,
    every_s: int = POLL_EVERY_SECONDS,
    lookback_s: int = LOOKBACK_SECONDS,
    k: int = TOP_K,
    index_delay_s: float = 0.0,
) -> DataFrame:
    """Replay the alert poller's real loop against the index as it grows.

    Poll ``n`` runs at ``start + n * (poll_duration + every)``: each poll starts
    ``every_s`` after the previous one finished. A message is in the index
    from ``arrival + index_delay`` until the id's next message replaces it.
    Each poll reports the newest ``k`` flagged documents whose event time is
    at most ``lookback`` before the poll (future-dated ones included).

    A message version can only be seen by the polls between its own arrival
    and the earlier of its replacement and ``event_time + lookback``; no poll is
    materialised without a candidate. The replay ends with the first poll that
    has seen the last arrival, so an event dated far ahead is not polled for ever.
    """
    period = int(round((poll_duration_s + every_s) * 1_000_000))
    delay = int(round(index_delay_s * 1_000_000))
    versions = scored.filter(F.col(KEY).isNotNull()).select(
        KEY, "arrival", "partition", "offset", "is_suspicious_rule", "event_time", "user_id", "amount", "currency", "location"
    )
    versions = next_in_group(versions, KEY, ["arrival", "partition", "offset"], "arrival", "_next")
    s0 = F.unix_micros(start)
    visible_from = F.unix_micros("arrival") + F.lit(delay) - s0
    replaced_at = F.unix_micros("_next") + F.lit(delay) - s0 - F.lit(1)
    too_old_at = F.unix_micros("event_time") + F.lit(lookback_s * 1_000_000) - s0
    until = F.least(F.coalesce(replaced_at, too_old_at), too_old_at)
    final_poll = _ceil_div(F.unix_micros(end) + F.lit(delay) - s0, period)
    seen = versions.filter(F.col("is_suspicious_rule") & F.col("event_time").isNotNull()).select(
        *versions.columns[:-1],
        F.greatest(_ceil_div(visible_from, period), F.lit(0)).alias("_lo"),
        F.least(_floor_div(until, period), final_poll).alias("_hi"),
    ).filter(F.col("_hi") >= F.col("_lo"))
    ranked = _newest_per_poll(seen, k)
    return ranked.select(
        "poll",
        F.timestamp_micros(s0 + F.col("poll") * F.lit(period)).alias("polled_at"),
        F.col("rank").cast("int").alias("rank"),
        KEY,
        "event_time",
        "user_id",
        "amount",
        "currency",
        "location",
    )
