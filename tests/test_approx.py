"""Approximate dashboards stay within their stated error bounds."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from txsentry.plans import report_jobs


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _history(d):
    return pq.read_table(f"{d}/tx_history.parquet").to_pylist()


def _rank_ok(values, got, p):
    """``got`` is a value of the group whose rank is within 1% of n (at least 1) of ceil(p*n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return ranks and any(abs(r - target) <= slack for r in ranks)


@pytest.fixture(params=["sf0.01", "odd"])
def d(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_users_within_five_percent(spark, d):
    exact = defaultdict(set)
    for r in _history(d):
        if r["datetime"] is not None:
            exact[r["datetime"].date()].add(r["user_id"])
    got = {r["day"]: r["users"] for r in report_jobs.approx_distinct_users_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users), day


def test_heavy_merchants(spark, d):
    flagged = [r["merchant_id"] for r in _history(d) if r["is_suspicious_rule"] and r["merchant_id"] is not None]
    n = len(flagged)
    counts = Counter(flagged)
    got = {r["merchant_id"]: r["flagged"] for r in report_jobs.approx_top_merchants(spark, d).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.005 * n


def test_amount_quantiles_rank_error(spark, d):
    by_currency = defaultdict(list)
    for r in _history(d):
        by_currency[r["currency"]].append(r["amount"])
    for r in report_jobs.approx_amount_quantiles(spark, d).collect():
        vals = by_currency[r["currency"]]
        assert r["rows"] == len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[name], p), (r["currency"], name)


def test_ingest_lag_rank_error(spark, d):
    lags = defaultdict(list)
    for r in _history(d):
        if r["created_at"] is None:
            continue
        delta = r["created_at"] - EPOCH
        created_ms = (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000
        minute = r["created_at"].astimezone(dt.timezone.utc).replace(second=0, microsecond=0)
        lags[minute].append(created_ms - r["timestamp"])
    rows = report_jobs.ingest_performance_approx(spark, d).collect()
    assert len(rows) == len(lags)
    for r in rows:
        vals = lags[r["minute"].replace(tzinfo=dt.timezone.utc)]
        assert r["rows"] == len(vals) and r["max_lag_ms"] == max(vals)
        assert _rank_ok(vals, r["p50_lag_ms"], 0.5) and _rank_ok(vals, r["p95_lag_ms"], 0.95)
