"""Report parameters beyond their defaults."""

from pyspark.sql import functions as F

from txsentry.operators import reports
from txsentry.sources.tables import read_table


def test_overview_buckets_add_up(spark, tables_dir):
    h = read_table(spark, tables_dir, "tx_history")
    daily = reports.transaction_overview(h).groupBy("currency").agg(F.sum("transactions"), F.sum("total_amount"), F.sum("flagged"))
    hourly = reports.transaction_overview(h, bucket="hour")
    assert "hour" in hourly.columns
    by_hour = hourly.groupBy("currency").agg(F.sum("transactions"), F.sum("total_amount"), F.sum("flagged"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, by_hour.collect()))


def test_threshold_sweep_with_other_thresholds(spark, tables_dir):
    h = read_table(spark, tables_dir, "tx_history")
    rows = {r["threshold"]: r for r in reports.threshold_sweep(h, [0.0, 1e12]).collect()}
    total = h.filter(F.col("amount") > 0).count()
    assert rows[0.0]["flagged"] == total
    assert rows[1e12]["flagged"] == 0 and str(rows[1e12]["flagged_amount"]) == "0.00"


def test_velocity_alerts_across_the_borders_of_spans(spark):
    start = 1_700_000_400  # a whole multiple of ten minutes
    seconds = {1: [590, 595, 599, 600, 601, 1100], 2: [0, 1, 2, 1200, 1201, 1202], None: [300] * 6}
    rows = [(u, None if u else "EUR", start + s, 1.0, True) for u, times in seconds.items() for s in times]
    history = spark.createDataFrame(rows, "user_id int, currency string, s long, amount double, is_suspicious_rule boolean")
    history = history.withColumn("datetime", F.timestamp_seconds("s")).withColumn("amount", F.col("amount").cast("decimal(20,2)"))
    got = reports.velocity_alerts(history).withColumn("at", F.unix_seconds("window_start") - start).collect()
    expected = {
        (u, at)
        for u, times in seconds.items()
        for at in range(-1200, 1800, 60)
        if sum(at <= s < at + 600 for s in times) > 5
    }
    assert {(r.user_id, r["at"]) for r in got} == expected and {u for u, _ in expected} == {1, None}
    assert all(r.payments == 6 and r.flagged == 6 for r in got)
