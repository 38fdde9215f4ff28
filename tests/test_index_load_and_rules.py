"""Bulk loads of the search index, rules that change while a stream runs, and the progress table; all messages are made up."""

import datetime as dt
import json
import os

import pytest

from txsentry.operators.rule_versions import RULE_VERSION
from txsentry.plans import stream_jobs
from txsentry.schemas import TOPIC_MESSAGE
from txsentry.sources import search_index
from txsentry.streaming import index_load, rules
from txsentry.streaming.batches import run_until_idle

SENT = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def add_messages(spark, topic, messages):
    """Add one file to the topic: id, amount as JSON text, location and arrival second of each message."""
    rows = []
    for tid, amount, location, second in messages:
        body = f'{{"transaction_id": {json.dumps(tid)}, "user_id": 1, "amount": {amount}, "currency": "VND", "timestamp": 1742428800000, "location": "{location}"}}'
        rows.append(("transactions", second % 3, second, SENT + dt.timedelta(seconds=second), 0, None, bytearray(body.encode())))
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic)


def file_index(folder):
    class Index:
        """A stand-in for a search engine that refuses some documents and fails once; it lives in this process's files."""

        def __init__(self, folder):
            self.folder = folder

        def send(self, lines):
            reasons = []
            for line in lines:
                action, source = map(json.loads, line.split("\n"))
                if source["transaction_id"] == "broken" and not os.path.exists(f"{self.folder}/failed"):
                    open(f"{self.folder}/failed", "w").close()
                    raise ConnectionError("made-up failure")
                reasons.append("mapping" if source["location"] == "Nowhere" else None)
                if reasons[-1] is None:
                    path = f"{self.folder}/{action['index']['_id'][:20]}.{action['index']['version']}"
                    with open(path, "w") as out:
                        out.write(json.dumps(source))
            return reasons

    return Index(folder)


def test_index_load_sets_refused_documents_aside_and_goes_on(spark, scratch):
    topic, root, index = (os.path.join(scratch, name) for name in ("topic", "run", "index"))
    os.mkdir(index)
    batches = [
        [("a", "1", "Hue", 5), (None, "1", "Hue", 6), ("", "1", "Hue", 7), ("é" * 257, "1", "Hue", 8), ("é" * 256, "null", "Hue", 9), ("n", "NaN", "Hue", 10)],
        [("a", "1", "Hue", 2), ("a", "1e39", "x" * 40_000, 1), ("a", "3.4e38", "Hue", 11), ("t", "1", "x" * 32_767, 12), ("m", "1", "Nowhere", 13), ("m", "1", "Hue", 14)],
        [("broken", "1", "Hue", 20), ("z", "2", "Hue", 21)],
    ]
    for batch in batches:
        add_messages(spark, topic, batch)
        load = lambda: run_until_idle([index_load.start_index_load(spark, {"format": "parquet", "path": topic}, root, file_index(index))])
        if batch is batches[-1]:
            with pytest.raises(Exception, match="made-up failure"):
                load()
        load()
    rows = index_load.read_load_results(spark, root).collect()
    got = {r.offset: (r.result, r.reason) for r in rows}
    created, updated, refused = ("created", None), ("updated", None), lambda why: ("refused", why)
    assert len(rows) == 14 and got == {
        1: refused("amount"), 2: created, 5: updated, 6: refused("id"), 7: refused("id"), 8: refused("id"), 9: created, 10: refused("amount"),
        11: updated, 12: refused("text"), 13: refused("mapping"), 14: created, 20: created, 21: created,
    }
    newest = max((f for f in os.listdir(index) if f.startswith("a.")), key=lambda f: int(f.split(".")[1]))
    with open(os.path.join(index, newest)) as document:
        assert json.load(document) | {"user_id": 1} == {
            "transaction_id": "a", "user_id": 1, "amount": 3.4e38, "currency": "VND", "timestamp": 1742428800000, "location": "Hue",
            "merchant_id": None, "is_suspicious_rule": True, "@timestamp": 1742428800000,
        }


def test_bulk_sender_repeats_only_what_the_engine_was_too_busy_for(monkeypatch):
    answers = [[201, 429, 409, 400], [200]]
    sent = []

    class Response:
        def __init__(self, statuses):
            self.body = json.dumps({"items": [{"index": {"status": s} | ({"error": {"type": "made-up"}} if s == 400 else {})} for s in statuses]})

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def read(self):
            return self.body

    def urlopen(request, timeout):
        sent.append(request.data.decode().splitlines())
        return Response(answers.pop(0))

    monkeypatch.setattr(search_index.urllib.request, "urlopen", urlopen)
    assert search_index.HttpBulkSender("http://index.example/_bulk", backoff_s=0).send(["a", "b", "c", "d"]) == [None, None, None, "made-up"]
    assert sent == [["a", "b", "c", "d"], ["b"]]


def add_rules(spark, path, *versions):
    rows = [(i, name, amount, None, None, enabled, n, SENT + dt.timedelta(seconds=start)) for i, name, amount, enabled, n, start in versions]
    spark.createDataFrame(rows, RULE_VERSION).write.mode("append").parquet(path)


def test_a_changed_rule_applies_from_its_start_without_a_restart(spark, scratch):
    topic, root, table = (os.path.join(scratch, name) for name in ("topic", "run", "rules"))
    source = {"format": "parquet", "path": topic}
    add_rules(spark, table, (1, "large", 100.0, True, 1, 0), (2, "any", None, False, 1, 0))
    add_messages(spark, topic, [("a", "60", "Hue", 1), ("b", "101", "Hue", 2)])
    query = rules.start_rule_stream(spark, source, table, root)
    try:
        query.processAllAvailable()
        # Of the versions that start together, the later one counts.
        add_rules(spark, table, (1, "large", 5000.0, True, 2, 10), (1, "large", 50.0, True, 3, 10), (2, "any", None, True, 2, 12))
        add_messages(spark, topic, [("c", "60", "Hue", 9), ("d", "60", "Hue", 10), ("e", "null", "Hue", 12), ("f", "60", "Hue", 13)])
        query.processAllAvailable()
    finally:
        query.stop()
    expected = {"a": [], "b": ["large"], "c": [], "d": ["large"], "e": ["any"], "f": ["large", "any"]}
    replay = os.path.join(scratch, "replay")
    run_until_idle([rules.start_rule_stream(spark, source, table, replay)])
    for run in (root, replay):
        rows = rules.read_flagged(spark, run).collect()
        assert {r.transaction_id: r.fired for r in rows} == expected
        assert all(r.flagged == bool(r.fired) for r in rows)


def test_progress_of_every_stream_is_recorded(spark, scratch):
    topic = os.path.join(scratch, "topic")
    source = {"format": "parquet", "path": topic, "max_files_per_trigger": 1}
    add_messages(spark, topic, [("a", "1", "Hue", 1), ("b", "1", "Hue", 2)])
    add_messages(spark, topic, [("c", "1", "Hue", 3)])
    rows = stream_jobs.stream_progress(spark, scratch, source=source).collect()
    inputs = {}
    for r in rows:
        inputs.setdefault(r["query"], []).append(r.input_rows)
        assert r.duration_ms is not None and r.started_at is not None
    assert set(inputs) == {"index_load", "minute_counts", "first_messages"}
    assert sorted(inputs["index_load"]) == [1, 2]
    assert max(r.state_rows for r in rows if r["query"] == "first_messages") == 3
