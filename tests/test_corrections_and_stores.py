"""Messages read later than newer ones, and the stores behind the streaming sinks."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from txsentry.schemas import HISTORY, TOPIC_MESSAGE
from txsentry.streaming import alerting, ingest
from txsentry.streaming.batches import run_until_idle

SENT = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def _add_message(spark, topic, tid, amount, seconds, partition=0):
    # A message body made up for the test.
    body = f'{{"transaction_id": "{tid}", "user_id": 1, "amount": {amount}, "currency": "VND", "timestamp": {int(SENT.timestamp() * 1000)}}}'
    row = ("transactions", partition, seconds, SENT + dt.timedelta(seconds=seconds), 0, None, body.encode())
    spark.createDataFrame([row], TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic)


@pytest.fixture()
def posted(monkeypatch):
    """Amounts of the alerts handed to delivery."""
    amounts = []
    deliver = alerting.deliver_alerts
    monkeypatch.setattr(alerting, "deliver_alerts", lambda df, sender: amounts.extend(r.amount for r in df.collect()) or deliver(df, sender))
    return amounts


def test_a_corrected_alert_is_recorded_once_and_not_posted_again(spark, scratch, posted):
    topic, root = os.path.join(scratch, "topic"), os.path.join(scratch, "run")
    source = {"format": "parquet", "path": topic}
    for amount, seconds, partition in [(40000, 9, 0), (50000, 5, 1), (60000, 20, 0)]:
        _add_message(spark, topic, "t1", amount, seconds, partition)
        run_until_idle(alerting.start_alert_service(spark, source, root, state_partitions=2))
    assert posted == [40000.0]
    assert [(r.transaction_id, r.amount) for r in alerting.read_alerts(spark, root).collect()] == [("t1", 50000.0)]


def test_the_index_store_gets_the_last_document_of_each_id(spark, scratch):
    topic, target = os.path.join(scratch, "topic"), os.path.join(scratch, "documents")
    for amount, seconds in [(2, 2), (1, 1)]:
        _add_message(spark, topic, "t1", amount, seconds)
    store = {"format": "parquet", "options": {"path": target}}
    config = ingest.PipelineConfig({"format": "parquet", "path": topic}, os.path.join(scratch, "run"), sinks=("index",), index_store=store, shuffle_partitions=2)
    ingest.run_pipeline(spark, config, until_idle=True)
    assert [(r.transaction_id, r.amount) for r in spark.read.parquet(target).collect()] == [("t1", 2.0)]
