"""The poll report's stored lists: updated in place, and read again only when their spare candidates run out."""

import datetime as dt
import os
import random

import pytest

from txsentry.operators import alerts, ingest
from txsentry.schemas import TOPIC_MESSAGE
from txsentry.streaming import alerting
from txsentry.streaming.batches import run_until_idle

SENT = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def add_revisions(spark, topic, rng, part):
    """Messages made up for the test: few ids, revised again and again, many below the alert amount."""
    rows = []
    for n in range(60):
        amount, sent = rng.choice([1, 40000, 50000]), int(SENT.timestamp()) + rng.randint(0, 40)
        body = f'{{"transaction_id": "t{rng.randint(0, 25)}", "user_id": 1, "amount": {amount}, "currency": "VND", "timestamp": {sent * 1000}}}'
        offset = part * 60 + n
        rows.append(("transactions", 0, offset, SENT + dt.timedelta(seconds=offset), 0, None, bytearray(body.encode())))
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic)


@pytest.mark.parametrize("spare, reads_again", [(0, True), (100, False)])
def test_lists_equal_a_full_ranking(spark, scratch, monkeypatch, spare, reads_again):
    topic, rng, read = os.path.join(scratch, "topic"), random.Random(2), []
    again = alerting.WindowReportSink._read_again
    monkeypatch.setattr(alerting.WindowReportSink.__init__, "__defaults__", (None, spare))
    monkeypatch.setattr(alerting.WindowReportSink, "_read_again", lambda *args: read.append(1) or again(*args))
    source = {"format": "parquet", "path": topic}
    for part in range(4):
        add_revisions(spark, topic, rng, part)
        run_until_idle(alerting.start_alert_windows(spark, source, os.path.join(scratch, "run"), k=3, state_partitions=2))
        scored = ingest.score_messages(spark.read.schema(TOPIC_MESSAGE).parquet(topic))
        expected = alerts.alert_windows(scored, k=3).select(*alerting.REPORT.fieldNames())
        got = alerting.read_window_reports(spark, os.path.join(scratch, "run"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert bool(read) == reads_again
