"""Alerts with odd ids, non-finite amounts, and ids that a later batch corrects."""

import datetime as dt
import json
import math
from decimal import Decimal

from txsentry.operators.ingest import encode_body
from txsentry.schemas import HISTORY_COLUMNS, HISTORY
from txsentry.sources.webhook import WebhookSender, deliver_alerts
from txsentry.streaming.batches import write_batch
from txsentry.streaming.ingest import Layout, appended_history


def test_odd_ids_do_not_fail_other_alerts(spark):
    ids = ["ả", "line\nbreak", "plain"]
    alerts = spark.createDataFrame([(i, "{}") for i in ids], "transaction_id string, alert_json string")
    # Nothing listens on this port; each post fails for itself.
    sender = WebhookSender("http://127.0.0.1:9/alerts", timeout_s=1.0, max_attempts=2, backoff_s=0.0)
    posts = deliver_alerts(alerts, sender).collect()
    assert sorted(r.transaction_id for r in posts) == sorted(ids * 2)
    assert len({r.delivery_id for r in posts}) == len(posts)


def test_non_finite_amounts_are_numbers_in_json(spark):
    amounts = [math.nan, math.inf, -math.inf, 1.5]
    rows = [('a"amount":"NaN"', x) for x in amounts]
    bodies = spark.createDataFrame(rows, "transaction_id string, amount double").select(encode_body("transaction_id", "amount").alias("v"))
    read = [json.loads(r.v) for r in bodies.collect()]
    assert [repr(r["amount"]) for r in read] == [repr(x) for x in amounts]
    assert {r["transaction_id"] for r in read} == {'a"amount":"NaN"'}


def test_a_corrected_id_is_in_the_history_once(spark, scratch):
    now = dt.datetime(2025, 3, 1)
    row = {"transaction_id": "t1", "user_id": 1, "currency": "VND", "timestamp": 1, "datetime": now, "location": None, "merchant_id": None, "is_suspicious_rule": True, "created_at": now}
    for batch, amount in enumerate(["40000.00", "50000.00"]):
        values = row | {"amount": Decimal(amount)}
        rows = spark.createDataFrame([tuple(values[c] for c in HISTORY.fieldNames())], HISTORY)
        write_batch(rows, Layout(scratch).history, batch)
    found = appended_history(spark, scratch)
    assert found.columns == list(HISTORY_COLUMNS)
    assert [(r.transaction_id, r.amount) for r in found.collect()] == [("t1", Decimal("50000.00"))]
