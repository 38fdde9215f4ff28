"""Stores, topic publishing, webhook delivery, and rule and lookup helpers."""

import datetime as dt
import math
import os
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import functions as F

from txsentry.operators import history as hist
from txsentry.operators import ingest, rules
from txsentry.plans import alert_jobs, history_jobs
from txsentry.sources.tables import read_table
from txsentry.sources.webhook import WebhookSender, deliver_alerts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_replay_to_topic_decodes_back(spark, tables_dir, scratch):
    published = history_jobs.replay_to_topic(spark, tables_dir, target=os.path.join(scratch, "topic"))
    decoded = ingest.decode_transactions(
        published.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "key", "value")
    )
    stored = {r["transaction_id"]: r for r in read_table(spark, tables_dir, "tx_history").collect()}
    got = decoded.collect()
    assert len(got) == len(stored)
    for r in got:
        s = stored[r["transaction_id"]]
        assert r["corrupt"] is False
        assert r["amount"] == float(s["amount"])
        for f in ("user_id", "currency", "timestamp", "location", "merchant_id"):
            assert r[f] == s[f], f
    assert all(bytes(r["key"]).decode("utf-8") == r["transaction_id"] for r in published.collect())


@dataclass(frozen=True)
class ScriptedSender:
    """A made-up webhook for the test: fails ids starting with 'bad', times out for 'slow'."""

    max_attempts: int = 3
    backoff_s: float = 0.0

    def post(self, payload, idempotency_key):
        if idempotency_key.startswith("bad"):
            return 503, "http 503"
        if idempotency_key.startswith("slow"):
            return None, "timeout"
        if idempotency_key.startswith("gone"):
            return 404, "http 404"
        return 200, None


def _alerts(spark, ids):
    return spark.createDataFrame([(i, '{"transaction_id": "%s"}' % i) for i in ids], "transaction_id string, alert_json string")


def test_delivery_retries_only_failures(spark):
    log = deliver_alerts(_alerts(spark, ["ok1", "bad1", "slow1", "gone1"]), ScriptedSender()).collect()
    attempts = {}
    for r in log:
        attempts.setdefault(r["transaction_id"], []).append((r["attempt"], r["status_code"]))
    assert attempts["ok1"] == [(1, 200)]
    assert attempts["bad1"] == [(1, 503), (2, 503), (3, 503)]
    assert attempts["slow1"] == [(1, None), (2, None), (3, None)]
    assert attempts["gone1"] == [(1, 404)]
    assert len({r["delivery_id"] for r in log}) == len(log)


def test_unreachable_webhook_fails_each_alert_alone(spark):
    # Nothing listens on this port; the connection is refused at once.
    sender = WebhookSender("http://127.0.0.1:9/alerts", timeout_s=1.0, max_attempts=2, backoff_s=0.0)
    log = deliver_alerts(_alerts(spark, ["a", "b"]), sender).collect()
    assert sorted((r["transaction_id"], r["attempt"]) for r in log) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    assert all(r["status_code"] is None and r["error"] for r in log)


def test_no_webhook_only_logs(spark):
    assert deliver_alerts(_alerts(spark, ["x"])).count() == 0


def test_lookup_history_combines_conditions(spark, tables_dir):
    h = read_table(spark, tables_dir, "tx_history")
    start, end = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 22, tzinfo=dt.timezone.utc)
    got = hist.lookup_history(h, start, end, user_id=4217, suspicious=True)
    want = h.filter((F.col("user_id") == 4217) & F.col("is_suspicious_rule") & (F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end)))
    assert sorted(r[0] for r in got.select("transaction_id").collect()) == sorted(r[0] for r in want.select("transaction_id").collect())


def test_column_rules(spark):
    df = spark.createDataFrame([(40000.0, "USD"), (100.0, "USD"), (None, "VND"), (float("nan"), "VND")], "amount double, currency string")
    out = rules.apply_column_rules(
        df, {"amount_over_threshold": F.col("amount") > 30000, "usd": F.col("currency") == "USD"}
    ).collect()
    assert [r["fired"] for r in out] == [["amount_over_threshold", "usd"], ["usd"], [], ["amount_over_threshold"]]
    assert [r["flagged"] for r in out] == [True, True, False, True]
    assert math.isnan(out[3]["amount"])


def test_poll_service_logs_every_alert(spark, scratch):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.join(scratch, "poll")
    alerts = alert_jobs.alert_poll_service(spark, small, root=root)
    assert alerts.count() == alert_jobs.alert_windows(spark, small).count()
    assert spark.read.parquet(os.path.join(root, "deliveries")).count() == 0
