"""Dashboards from stored partial results, against exact values."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from txsentry.plans import stream_jobs


def exact_periods(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["datetime"] is not None:
            day = r["datetime"].date()
            for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                groups[period, start, r["currency"]].append(r)
    return groups


def check(result, rows):
    groups, epoch = exact_periods(rows), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    got = {(r.period, r.start, r.currency): r for r in result.collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        r, users = got[key], len({m["user_id"] for m in members})
        assert (r.transactions, r.total_amount) == (len(members), sum(m["amount"] for m in members))
        assert r.flagged == sum(bool(m["is_suspicious_rule"]) for m in members)
        assert abs(r.users - users) <= max(1, 0.05 * users)
        lags = sorted((m["created_at"] - epoch) // dt.timedelta(milliseconds=1) - m["timestamp"] for m in members if m["created_at"] is not None)
        if not lags:
            assert r.p95_lag_ms is None
            continue
        ranks = [i + 1 for i, lag in enumerate(lags) if lag == r.p95_lag_ms]
        assert ranks and min(abs(rank - 0.95 * len(lags)) for rank in ranks) <= 0.01 * len(lags) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_equal_exact_values(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check(stream_jobs.dashboard_periods(spark, tables), pq.read_table(f"{tables}/tx_history.parquet").to_pylist())


def test_a_later_run_reads_new_files_only(spark, tables_dir, scratch, monkeypatch):
    table, history, root = pq.read_table(f"{tables_dir}/tx_history.parquet"), os.path.join(scratch, "history"), os.path.join(scratch, "run")
    os.makedirs(history)
    read, write = [], stream_jobs.dashboards.write_batch
    monkeypatch.setattr(stream_jobs.dashboards, "write_batch", lambda df, path, n: read.append(df.agg({"transactions": "sum"}).first()[0]) or write(df, path, n))
    third = len(table) // 3
    for part in range(3):  # rows of every part fall in the same hours
        pq.write_table(table.take(list(range(part, 3 * third, 3))), f"{history}/{part}.parquet")
        result = stream_jobs.dashboard_periods(spark, tables_dir, root, {"path": history})
    check(result, table.slice(0, 3 * third).to_pylist())
    assert len(read) == 3 and max(read) <= third
