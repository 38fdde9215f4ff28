"""Message-topic jobs against plain-Python brute-force versions (see brute.py)."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from pyspark.sql import functions as F

from txsentry.operators.ingest import decode_transactions
from txsentry.plans import alert_jobs, audit_jobs, history_jobs, ingest_jobs, investigation_jobs

AS_OF = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, brute.load_messages(d)


def _utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode(spark, case):
    d, msgs = case
    got = {(r["partition"], r["offset"]): r for r in ingest_jobs.decode_transactions(spark, d).collect()}
    assert len(got) == len(msgs)
    for m in msgs:
        r = got[(m["partition"], m["offset"])]
        for f in brute.FIELDS + ("corrupt",):
            assert _same(r[f], m[f]), (m["value"], f, r[f], m[f])


def test_valid_and_rejected(spark, case):
    d, msgs = case
    valid = {(r["partition"], r["offset"]) for r in ingest_jobs.valid_transactions(spark, d).collect()}
    rejected = {(r["partition"], r["offset"]): r["reasons"] for r in ingest_jobs.rejected_transactions(spark, d).collect()}
    for m in msgs:
        k = (m["partition"], m["offset"])
        want = brute.reasons(m)
        if want:
            assert rejected.get(k) == want, m["value"]
        else:
            assert k in valid and k not in rejected


def test_recent_suspicious(spark, case):
    d, msgs = case
    got = [(r["rank"], r["transaction_id"]) for r in alert_jobs.recent_suspicious(spark, d).orderBy("rank").collect()]
    assert got == brute.recent_suspicious(msgs, AS_OF)
    answer = alert_jobs.recent_alerts(spark, d).first()
    assert answer["count"] == len(got)
    assert [a["transaction_id"] for a in answer["alerts"]] == [t for _, t in got]


def test_within_lookback(spark, case):
    d, msgs = case
    start = AS_OF - dt.timedelta(seconds=60)
    want = {(m["partition"], m["offset"]) for m in msgs
            if m["is_suspicious_rule"] and m["event_time"] is not None and m["event_time"] >= start}
    got = {(r["partition"], r["offset"]) for r in alert_jobs.within_lookback(spark, d).collect()}
    assert got == want


def test_alert_windows_capped_and_missed(spark, case):
    d, msgs = case
    cands = brute.poll_candidates(msgs)
    want, sizes = brute.alert_windows(cands)
    got = {(int(_utc(r["tick"]).timestamp()), r["transaction_id"]): r["rank"] for r in alert_jobs.alert_windows(spark, d).collect()}
    assert got == want
    capped = {int(_utc(r["tick"]).timestamp()): (r["in_range"], r["dropped"]) for r in alert_jobs.capped_poll_ticks(spark, d).collect()}
    assert capped == {t: (n, n - 20) for t, n in sizes.items() if n > 20}
    reported = {t for _, t in want}
    missed = {r["transaction_id"] for r in alert_jobs.missed_poll_alerts(spark, d).collect()}
    assert missed == {m["transaction_id"] for m in cands} - reported


def test_alert_once(spark, case):
    d, msgs = case
    want = {k: (m["partition"], m["offset"]) for k, m in brute.alert_once(msgs).items()}
    got = {r["transaction_id"]: (r["partition"], r["offset"]) for r in alert_jobs.alert_once(spark, d).collect()}
    assert got == want


def test_first_and_new_transactions(spark, case):
    d, msgs = case
    valid = [m for m in msgs if not brute.reasons(m)]
    first = {k: (m["partition"], m["offset"]) for k, m in brute.first_per_id(valid).items()}
    got = {r["transaction_id"]: (r["partition"], r["offset"]) for r in history_jobs.first_transactions_job(spark, d).collect()}
    assert got == first
    stored = set(pq.read_table(f"{d}/tx_history.parquet", columns=["transaction_id"]).column(0).to_pylist())
    got_new = {r["transaction_id"] for r in history_jobs.new_transactions_job(spark, d).collect()}
    assert got_new == set(first) - stored


def test_resend_and_revised(spark, case):
    d, msgs = case
    by_id = defaultdict(list)
    for m in msgs:
        if m["transaction_id"] is not None:
            by_id[m["transaction_id"]].append(m)
    want = {
        k: (len(v), len({m["value"] for m in v}), len({m["partition"] for m in v}))
        for k, v in by_id.items()
        if len(v) >= 2
    }
    got = {r["transaction_id"]: (r["messages"], r["distinct_bodies"], r["partitions"]) for r in audit_jobs.resend_audit(spark, d).collect()}
    assert got == want

    def amount_key(a):
        return "null" if a is None else ("nan" if math.isnan(a) else a)

    revised = {}
    for k, v in by_id.items():
        versions = {amount_key(m["amount"]) for m in v}
        if len(versions) >= 2:
            v = sorted(v, key=brute.arrival_order)
            revised[k] = (len(versions), brute.flagged(v[0]["amount"]), brute.flagged(v[-1]["amount"]))
    got = {r["transaction_id"]: (r["versions"], r["first_flag"], r["last_flag"]) for r in audit_jobs.revised_transactions(spark, d).collect()}
    assert got == revised


def test_late_arrivals_and_corrupt_summary(spark, case):
    d, msgs = case
    late = defaultdict(lambda: [0, 0, 0, None])
    for m in msgs:
        if m["event_time"] is None:
            continue
        gap = m["arrival"] - m["event_time"]
        g = late[m["arrival"].date()]
        g[0] += 1
        g[1] += gap > dt.timedelta(seconds=60)
        g[2] += gap < dt.timedelta(seconds=-60)
        secs = int(gap.total_seconds()) if gap >= dt.timedelta(0) else -int((-gap).total_seconds())
        g[3] = secs if g[3] is None else max(g[3], secs)
    got = {r["day"]: [r["messages"], r["late"], r["future"], r["max_gap_seconds"]] for r in audit_jobs.late_arrivals(spark, d).collect()}
    assert got == {k: v for k, v in late.items()}

    summary = defaultdict(Counter)
    for m in msgs:
        c = summary[m["arrival"].date()]
        empty = all(m[f] is None for f in brute.FIELDS)
        c["messages"] += 1
        c["null_bodies"] += m["value"] is None
        c["empty"] += m["value"] is not None and empty and not m["corrupt"]
        c["unreadable"] += bool(m["corrupt"]) and empty
        c["mistyped"] += bool(m["corrupt"]) and not empty
        c["rejected"] += bool(brute.reasons(m))
    cols = ["messages", "null_bodies", "empty", "unreadable", "mistyped", "rejected"]
    got = {r["day"]: [r[c] for c in cols] for r in audit_jobs.corrupt_message_summary(spark, d).collect()}
    assert got == {k: [v[c] for c in cols] for k, v in summary.items()}


def test_rules(spark, case):
    d, msgs = case
    rules = sorted(pq.read_table(f"{d}/rule_defs.parquet").to_pylist(), key=lambda r: r["rule_id"])

    def fires(rule, m):
        if not rule["enabled"]:
            return False
        if rule["min_amount"] is not None and not (m["amount"] is not None and (math.isnan(m["amount"]) or m["amount"] > rule["min_amount"])):
            return False
        if rule["currency"] is not None and m["currency"] != rule["currency"]:
            return False
        if rule["merchant_id"] is not None and m["merchant_id"] != rule["merchant_id"]:
            return False
        return True

    want = {(m["partition"], m["offset"]): [r["rule_name"] for r in rules if fires(r, m)] for m in msgs}
    got = {(r["partition"], r["offset"]): list(r["fired"]) for r in ingest_jobs.apply_rules(spark, d).collect()}
    assert got == want
    counts = {r["rule_id"]: (r["messages"], r["transactions"]) for r in ingest_jobs.rule_hit_counts(spark, d).collect()}
    for rule in rules:
        hit = [m for m in msgs if fires(rule, m)]
        assert counts[rule["rule_id"]] == (len(hit), len({m["transaction_id"] for m in hit if m["transaction_id"] is not None}))


def test_event_time_flag_and_shapes(spark, case):
    d, msgs = case
    by_key = {(m["partition"], m["offset"]): m for m in msgs}
    for r in ingest_jobs.with_event_time(spark, d).collect():
        m = by_key[(r["partition"], r["offset"])]
        want = m["event_time"]
        got = None if r["event_time"] is None else _utc(r["event_time"])
        assert got == want, (m["timestamp"], got, want)
        assert r["event_date"] == (None if want is None else want.date())
    for r in ingest_jobs.flag_suspicious(spark, d).collect():
        assert r["is_suspicious_rule"] is by_key[(r["partition"], r["offset"])]["is_suspicious_rule"]

    rows = ingest_jobs.to_history_rows(spark, d).collect()
    valid = [m for m in msgs if not brute.reasons(m)]
    assert len(rows) == len(valid)
    for r in rows:
        m = by_key[(r["partition"], r["offset"])]
        assert r["amount"] == brute.to_cents(m["amount"])
        assert r["is_suspicious_rule"] is m["is_suspicious_rule"]
        assert (None if r["datetime"] is None else _utc(r["datetime"])) == m["event_time"]
        assert _utc(r["created_at"]) == AS_OF

    docs = ingest_jobs.to_index_documents(spark, d).collect()
    assert len(docs) == sum(m["transaction_id"] is not None for m in msgs)
    assert all(r["user_id"] == by_key[(r["partition"], r["offset"])]["user_id"] for r in docs)


def test_alerts_and_encoding_round_trip(spark, case):
    import json

    d, msgs = case
    by_key = {(m["partition"], m["offset"]): m for m in msgs}
    alerts = ingest_jobs.build_alerts_job(spark, d).collect()
    assert {(r["partition"], r["offset"]) for r in alerts} == {k for k, m in by_key.items() if m["is_suspicious_rule"]}
    for r in alerts[:200]:
        parsed = json.loads(r["alert_json"])
        assert parsed["transaction_id"] == r["transaction_id"] and parsed["user_id"] == r["user_id"]
        assert set(parsed) == {"title", "transaction_id", "user_id", "amount", "currency", "location", "timestamp", "reason"}
        assert "30000" in r["reason"]

    encoded = ingest_jobs.encode_transactions(spark, d)
    clean = {k for k, m in by_key.items() if not m["corrupt"] and m["transaction_id"] is not None}
    assert {(r["partition"], r["offset"]) for r in encoded.collect()} == clean
    # The law: decoding the encoded body gives the fields back, not corrupt.
    again = decode_transactions(encoded.withColumn("timestamp", F.current_timestamp())).collect()
    for r in again:
        m = by_key[(r["partition"], r["offset"])]
        assert r["corrupt"] is False
        for f in brute.FIELDS:
            assert _same(r[f], m[f]), (f, r[f], m[f])


def test_trace_frauds(spark, case):
    d, msgs = case
    table = lambda name: pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()
    payments = {tid: (brute.to_cents(m["amount"]), brute.flagged(m["amount"])) for tid, m in brute.first_per_id(m for m in msgs if not brute.reasons(m)).items()}
    payments |= {h["transaction_id"]: (h["amount"], bool(h["is_suspicious_rule"])) for h in table("tx_history")}
    posts = defaultdict(list)
    for post in table("webhook_attempts"):
        posts[post["transaction_id"]].append(post)
    want = {}
    for fraud in table("fraud_outcomes"):
        tid = fraud["transaction_id"]
        if not fraud["confirmed_fraud"]:
            continue
        amount, flag = payments.get(tid, (None, None))
        good = [_utc(p["sent_at"]) for p in posts[tid] if p["status_code"] and 200 <= p["status_code"] <= 299]
        stage = "delivered" if good else "not_delivered" if posts[tid] else "not_alerted" if flag else "unknown" if flag is None else "not_flagged"
        want[tid] = (amount, stage, min(good, default=None))
    rows = investigation_jobs.trace_frauds(spark, d).selectExpr("*", "unix_micros(delivered_at) AS micros").collect()
    micros = lambda t: None if t is None else (t - brute.EPOCH) // dt.timedelta(microseconds=1)
    assert len(rows) == len(want)
    assert {r.transaction_id: (r.amount, r.stage, r.micros) for r in rows} == {k: (a, s, micros(t)) for k, (a, s, t) in want.items()}
