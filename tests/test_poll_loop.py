"""The poll-loop replay against a step-by-step simulation of the poller."""

import bisect
import datetime as dt
import os

import brute
from pyspark.sql import functions as F
from txsentry.operators import alerts
from txsentry.plans import alert_jobs


def simulate(msgs, period_s, lookback_s=60, k=20):
    """Walk the polls in time order, applying index writes as messages arrive."""
    msgs = sorted((m for m in msgs if m["transaction_id"] is not None), key=brute.arrival_order)
    start = msgs[0]["arrival"]
    period = dt.timedelta(seconds=period_s)
    index = {}
    by_time = []  # sorted (event_time, id) of flagged documents in the index
    out = {}
    i = 0
    n = 0
    while start + (n - 1) * period < msgs[-1]["arrival"]:
        now = start + n * period
        while i < len(msgs) and msgs[i]["arrival"] <= now:
            m = msgs[i]
            old = index.get(m["transaction_id"])
            if old is not None and old["is_suspicious_rule"] and old["event_time"] is not None:
                by_time.remove((old["event_time"], old["transaction_id"]))
            index[m["transaction_id"]] = m
            if m["is_suspicious_rule"] and m["event_time"] is not None:
                bisect.insort(by_time, (m["event_time"], m["transaction_id"]))
            i += 1
        lo = bisect.bisect_left(by_time, (now - dt.timedelta(seconds=lookback_s), ""))
        hits = sorted(by_time[lo:], key=lambda x: (-x[0].timestamp(), x[1].encode()))[:k]
        for rank, (_, tid) in enumerate(hits, 1):
            out[(n, tid)] = rank
        n += 1
    return out


def test_poll_loop_replay_matches_simulation(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {(r["poll"], r["transaction_id"]): r["rank"] for r in alert_jobs.alert_poll_loop_replay(spark, d).collect()}
    want = simulate(brute.load_messages(d), 10.5)
    assert got == want


def test_a_payment_dated_far_ahead_is_polled_until_the_last_arrival(spark):
    # Made-up messages: 30 flagged payments dated 3000, which stay in view for 40 days of polls.
    t0, day = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    far = dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"far{i:02}", t0, 0, i, True, far, 1, 50000.0, "VND", "A") for i in range(30)]
    rows.append(("last", t0 + 40 * day, 0, 99, False, t0, 1, 5.0, "VND", "A"))
    schema = "transaction_id string, arrival timestamp, partition int, offset long, is_suspicious_rule boolean, event_time timestamp, user_id int, amount double, currency string, location string"
    messages = spark.createDataFrame(rows, schema)
    got = alerts.poll_loop_replay(messages, F.lit(t0), F.lit(t0 + 40 * day))
    polls = -(-40 * 86_400 * 2 // 21) + 1
    assert got.count() == 20 * polls and got.select("poll").distinct().count() == polls
    assert {r.transaction_id for r in got.select("transaction_id").distinct().collect()} == {f"far{i:02}" for i in range(20)}
