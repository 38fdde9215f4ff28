"""The ingest application as one query: late messages, failures between sinks, and lookups that skip row groups."""

import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txsentry.plans import history_jobs, stream_jobs
from txsentry.schemas import HISTORY, TOPIC_MESSAGE
from txsentry.sources import key_index
from txsentry.streaming import alerting, ingest
from txsentry.streaming.batches import run_until_idle

SENT = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def add_messages(spark, topic, messages):
    """Add one file to the topic; the message bodies are made up for the test."""
    rows = []
    for tid, amount, second in messages:
        body = f'{{"transaction_id": "{tid}", "user_id": 1, "amount": {amount}, "currency": "VND", "timestamp": 1742428800000, "location": "Hue"}}'
        rows.append(("transactions", second % 3, second, SENT + dt.timedelta(seconds=second), 0, None, bytearray(body.encode())))
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic)


def test_a_failure_between_sinks_repeats_only_the_unfinished_one(spark, scratch, monkeypatch):
    topic, root = os.path.join(scratch, "topic"), os.path.join(scratch, "run")
    written, decoded = [], []
    score, write = ingest.ingest.score_messages, ingest.IndexSink.write

    def index_write(sink, scored, batch_id):
        written.append(batch_id)
        if len(written) == 2:
            raise RuntimeError("made-up failure between two sinks")
        write(sink, scored, batch_id)

    monkeypatch.setattr(ingest.IndexSink, "write", index_write)
    monkeypatch.setattr(ingest.ingest, "score_messages", lambda *args: decoded.append(1) or score(*args))
    history_write = ingest.HistorySink.write
    stored = []
    monkeypatch.setattr(ingest.HistorySink, "write", lambda sink, scored, n: stored.append(n) or history_write(sink, scored, n))
    out = io.StringIO()
    config = ingest.PipelineConfig({"format": "parquet", "path": topic}, root, console_out=out, shuffle_partitions=2)
    add_messages(spark, topic, [("a", 1, 1)])
    ingest.run_pipeline(spark, config, until_idle=True)
    assert len(decoded) == 1  # three sinks, one decoding
    add_messages(spark, topic, [("b", 2, 2)])
    with pytest.raises(Exception, match="made-up failure"):
        ingest.run_pipeline(spark, config, until_idle=True)
    ingest.run_pipeline(spark, config, until_idle=True)
    assert stored == [0, 1] and written == [0, 1, 1]
    assert out.getvalue().count("-------- batch") == 2
    assert sorted(r.transaction_id for r in ingest.index_writes(spark, root).collect()) == ["a", "b"]
    assert sorted(r.transaction_id for r in ingest.appended_history(spark, root).collect()) == ["a", "b"]


def rows_scanned(df):
    """How many rows the table scan of an executed query passed on."""
    rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return rows, leaves.head().metrics().apply("numOutputRows").value()


def test_lookups_skip_row_groups_without_their_ids(spark, scratch):
    path, count = os.path.join(scratch, "history"), 200_000
    ids = spark.range(count).select(F.sha2(F.col("id").cast("string"), 224).alias("transaction_id"), "id")
    small_groups = {**key_index.KEY_FILTERS, "parquet.block.size": str(512 << 10)}
    ids.repartition(4).write.options(**small_groups).parquet(path)
    stored = spark.read.parquet(path)
    wanted = ids.filter("id in (5, 99999)").select("transaction_id").unionByName(
        spark.range(30).select(F.concat(F.lit("a new id "), "id").alias("transaction_id"))
    )
    listed = key_index.key_list(wanted)
    with key_index.key_lists_pushed(spark):
        rows, scanned = rows_scanned(key_index.rows_with_keys(stored, wanted, listed))
    assert sorted(r.id for r in rows) == [5, 99999]
    assert 0 < scanned < count / 5
    joined = key_index.rows_with_keys(stored, wanted, None)  # too many ids for a list
    assert sorted(r.id for r in joined.collect()) == [5, 99999]


def test_one_query_equals_the_batch_definition(spark, scratch):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stream_jobs.ingest_transactions(spark, small, root=scratch, console_out=io.StringIO())
    new = history_jobs.new_transactions_job(spark, small)
    assert sorted(r[0] for r in ingest.appended_history(spark, scratch).select("transaction_id").collect()) == sorted(r.transaction_id for r in new.collect())


def test_a_resend_after_months_alerts_no_more_and_no_state_is_kept(spark, scratch, monkeypatch):
    posted, deliver = [], alerting.deliver_alerts
    monkeypatch.setattr(alerting, "deliver_alerts", lambda df, sender: posted.extend(r.transaction_id for r in df.collect()) or deliver(df, sender))
    topic, root = os.path.join(scratch, "topic"), os.path.join(scratch, "run")
    for messages in ([("a", 40000, 1), ("b", 50000, 2)], [("c", 60000, 3)], [("a", 70000, 40), ("c", 1, 41), ("d", 80000, 42)]):
        add_messages(spark, topic, messages)
        queries = alerting.start_alert_service(spark, {"format": "parquet", "path": topic}, root, lateness_s=10**8, state_partitions=2)
        run_until_idle(queries)
        assert all(not progress.stateOperators for query in queries for progress in query.recentProgress)
    assert sorted(posted) == ["a", "b", "c", "d"]
    assert sorted((r.transaction_id, r.amount) for r in alerting.read_alerts(spark, root).collect()) == [("a", 4e4), ("b", 5e4), ("c", 6e4), ("d", 8e4)]
