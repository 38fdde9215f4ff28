"""The command line runs a job and writes its result."""

import os

from txsentry.__main__ import main


def test_run_writes_parquet(spark, tables_dir, scratch):
    out = os.path.join(scratch, "overview")
    assert main(["run", "transaction_overview", "--tables", tables_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_list(capsys):
    assert main(["list"]) == 0
    assert "recent_suspicious" in capsys.readouterr().out


def test_params_reach_the_job(spark, tables_dir, scratch):
    import datetime as dt

    from txsentry.__main__ import parse_value

    assert parse_value("4217") == 4217 and parse_value("0.5") == 0.5
    assert parse_value("2025-03-14T00:00:00Z") == dt.datetime(2025, 3, 14, tzinfo=dt.timezone.utc)
    out = os.path.join(scratch, "user")
    assert main(["run", "history_by_user", "--tables", tables_dir, "--out", out, "--param", "user_id=1008"]) == 0
    assert {r[0] for r in spark.read.parquet(out).select("user_id").distinct().collect()} <= {1008}
