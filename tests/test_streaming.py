"""Streaming jobs: equal to their batch definitions, whatever the batch cuts and restarts."""

import datetime as dt
import decimal
import io
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from txsentry.operators import ingest as scoring
from txsentry.plans import alert_jobs, history_jobs, stream_jobs
from txsentry.sources.tables import read_table
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming import alerting, ingest, state
from txsentry.streaming.batches import run_until_idle


def _split_topic(src_dir, dst, parts):
    """Copy the topic table as ``parts`` files in arrival order, so a replay runs in several batches."""
    table = pq.read_table(os.path.join(src_dir, "tx_messages.parquet")).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]
    )
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _source(folder):
    return {"format": "parquet", "path": folder, "max_files_per_trigger": 1}


def _ids(df, col="transaction_id"):
    return sorted(r[col] for r in df.select(col).collect())


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_history_stream_appends_each_new_id_once(spark, tables_dir, scratch):
    appended = stream_jobs.write_history_stream(spark, tables_dir, root=os.path.join(scratch, "h"))
    expected = history_jobs.new_transactions_job(spark, tables_dir)
    assert _ids(appended) == _ids(expected)
    got = {r["transaction_id"]: r for r in appended.collect()}
    for r in expected.collect():
        g = got[r["transaction_id"]]
        assert g["user_id"] == r["user_id"] and g["timestamp"] == r["timestamp"] and g["currency"] == r["currency"]
        assert g["location"] == r["location"] and g["merchant_id"] == r["merchant_id"]


def test_history_stream_survives_restarts_and_batch_cuts(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    paths = _split_topic(small_dir, topic, 4)
    hidden = os.path.join(scratch, "later")
    os.makedirs(hidden)
    for p in paths[2:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    root = os.path.join(scratch, "run")
    stream_jobs.write_history_stream(spark, small_dir, root=root, source=_source(topic))
    history_batches = lambda: sorted(r["batch_id"] for r in ingest.batch_metrics(spark, root).collect() if r["sink"] == "history")
    assert history_batches() == [0, 1]
    for p in paths[2:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    again = stream_jobs.write_history_stream(spark, small_dir, root=root, source=_source(topic))
    assert _ids(again) == _ids(history_jobs.new_transactions_job(spark, small_dir))
    metrics = ingest.batch_metrics(spark, root).collect()
    assert history_batches() == [0, 1, 2, 3]
    received = sum(r["received"] for r in metrics if r["sink"] == "quarantine")
    assert received == pq.read_metadata(os.path.join(small_dir, "tx_messages.parquet")).num_rows
    # Running again over the same input adds nothing.
    third = stream_jobs.write_history_stream(spark, small_dir, root=root, source=_source(topic))
    assert third.count() == again.count()


def test_ingest_application_runs_all_sinks(spark, small_dir, scratch):
    out = io.StringIO()
    root = os.path.join(scratch, "ingest")
    history = stream_jobs.ingest_transactions(spark, small_dir, root=root, console_out=out)
    base = pq.read_metadata(os.path.join(small_dir, "tx_history.parquet")).num_rows
    new = history_jobs.new_transactions_job(spark, small_dir).count()
    assert history.count() == base + new
    assert history.select("transaction_id").distinct().count() == base + new
    lines = [l for l in out.getvalue().splitlines() if not l.startswith("--------") and not l.startswith("partition |")]
    assert len(lines) == pq.read_metadata(os.path.join(small_dir, "tx_messages.parquet")).num_rows
    assert ingest.quarantined(spark, root).count() > 0
    assert ingest.index_writes(spark, root).count() > 0


def test_console_prints_long_values_whole(spark, tables_dir, scratch):
    out = io.StringIO()
    printed = stream_jobs.console_preview_stream(spark, tables_dir, root=os.path.join(scratch, "c"), console_out=out)
    assert printed.count() == pq.read_metadata(os.path.join(tables_dir, "tx_messages.parquet")).num_rows
    longest = max((r["location"] or "" for r in printed.collect()), key=len)
    assert len(longest) > 255 and longest in out.getvalue()


def test_console_rows_are_printed_where_they_are(spark, capsys):
    row = {"partition": 1, "offset": 2, "location": "far " * 100}
    ingest.ConsoleSink().write(spark.createDataFrame([row], ingest.PRINTED), 0)
    assert "far" not in capsys.readouterr().out  # not sent to the driver
    counts = list(ingest._print_lines([pa.RecordBatch.from_arrays([pa.array(["far " * 100, "b"])], names=["line"])]))
    assert capsys.readouterr().out == "far " * 100 + "\nb\n"
    assert counts[0].column(0).to_pylist() == [2]


def test_index_stream_keeps_last_write(spark, small_dir, scratch):
    current = {r["transaction_id"]: r for r in stream_jobs.write_index_stream(spark, small_dir, root=os.path.join(scratch, "i")).collect()}
    msgs = brute.load_messages(small_dir)
    last = brute.last_per_id(msgs)
    log = pq.read_table(os.path.join(small_dir, "index_log.parquet")).to_pylist()
    by_seq = {}
    for r in log:
        if r["transaction_id"] not in by_seq or r["seq"] > by_seq[r["transaction_id"]]["seq"]:
            by_seq[r["transaction_id"]] = r
    assert set(current) == set(last) | set(by_seq)
    for k, r in current.items():
        if k in last:
            assert r["amount"] == last[k]["amount"] or (r["amount"] != r["amount"] and last[k]["amount"] != last[k]["amount"])
            assert r["timestamp"] == last[k]["timestamp"]
        else:
            assert r["timestamp"] == by_seq[k]["timestamp"]


def test_dedup_stream_equals_first_messages(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    got = stream_jobs.dedup_transaction_stream(spark, small_dir, root=os.path.join(scratch, "d"), source=_source(topic))
    want = {k: (m["partition"], m["offset"]) for k, m in brute.first_per_id(brute.load_messages(small_dir)).items()}
    assert {r["transaction_id"]: (r["partition"], r["offset"]) for r in got.collect()} == want


def test_minute_counts_stream(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    got = stream_jobs.minute_flag_counts_stream(spark, small_dir, root=os.path.join(scratch, "m"), source=_source(topic))
    want = defaultdict(lambda: [0, 0, set()])
    for m in brute.load_messages(small_dir):
        if m["event_time"] is None:
            continue
        minute = m["event_time"].replace(second=0)
        w = want[minute]
        w[0] += 1
        w[1] += m["is_suspicious_rule"]
        if m["is_suspicious_rule"] and m["transaction_id"] is not None:
            w[2].add(m["transaction_id"])
    rows = {r["minute"].replace(tzinfo=dt.timezone.utc): (r["messages"], r["flagged"], r["flagged_ids"]) for r in got.collect()}
    assert rows == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_user_totals_stream(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    got = stream_jobs.user_running_totals_stream(spark, small_dir, root=os.path.join(scratch, "u"), source=_source(topic))
    firsts = brute.first_per_id([m for m in brute.load_messages(small_dir) if not brute.reasons(m)])
    want = defaultdict(lambda: [0, 0, 0, None])
    for m in firsts.values():
        w = want[m["user_id"]]
        w[0] += 1
        w[1] += m["is_suspicious_rule"]
        w[2] += brute.to_cents(m["amount"])
        if m["event_time"] is not None:
            w[3] = m["event_time"] if w[3] is None else max(w[3], m["event_time"])
    rows = {r["user_id"]: (r["transactions"], r["flagged"], r["total_amount"],
                           None if r["last_event_time"] is None else r["last_event_time"].replace(tzinfo=dt.timezone.utc))
            for r in got.collect()}
    assert rows == {k: tuple(v) for k, v in want.items()}


def test_alert_stream_alerts_once(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    got = stream_jobs.alert_stream_service(spark, small_dir, root=os.path.join(scratch, "a"), source=_source(topic))
    want = brute.alert_once(brute.load_messages(small_dir))
    assert _ids(got) == sorted(want)
    assert {r["title"] for r in got.collect()} == {"Suspicious transaction detected"}


def test_alert_windows_stream_equals_batch(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 4)
    got = stream_jobs.alert_windows_stream(spark, small_dir, root=os.path.join(scratch, "w"), source=_source(topic))
    want = alert_jobs.alert_windows(spark, small_dir)
    key = lambda df: sorted((r["tick"], r["rank"], r["transaction_id"]) for r in df.collect())
    assert key(got) == key(want)


def test_replay_reads_a_topic_table_stored_as_a_folder(spark, small_dir, scratch):
    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(small_dir, "tx_messages.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "tx_messages.parquet")
    )
    spark.read.parquet(os.path.join(small_dir, "tx_history.parquet")).write.parquet(os.path.join(folder, "tx_history.parquet"))
    got = stream_jobs.dedup_transaction_stream(spark, folder, root=os.path.join(scratch, "d"))
    want = stream_jobs.dedup_transaction_stream(spark, small_dir, root=os.path.join(scratch, "d2"))
    assert _ids(got) == _ids(want) and got.count() > 0


class _FailOnce(ingest.HistorySink):
    """A history sink that fails its first micro-batch after quarantining, as a crash would."""

    failed = False

    def __call__(self, batch, batch_id):
        if not _FailOnce.failed:
            super().__call__(batch, batch_id)
            _FailOnce.failed = True
            raise RuntimeError("made-up failure after the batch was written")
        super().__call__(batch, batch_id)


def test_failure_mid_batch_then_restart_keeps_ids_once(spark, small_dir, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    root = os.path.join(scratch, "run")
    layout = ingest.Layout(root)
    stored = read_table(spark, small_dir, "tx_history")
    messages = read_transaction_stream(spark, _source(topic))
    first = ingest._start(messages, _FailOnce(stored, layout), "history", layout.checkpoint("history"), None, 4)
    with pytest.raises(Exception):
        run_until_idle([first])
    # Batch 0 was written but its offsets were not committed: it is replayed.
    config = stream_jobs._config(spark, small_dir, root, ("history",), source=_source(topic))
    ingest.run_pipeline(spark, config, until_idle=True)
    appended = ingest.appended_history(spark, root)
    assert appended.count() == appended.select("transaction_id").distinct().count()
    assert _ids(appended) == _ids(history_jobs.new_transactions_job(spark, small_dir))
    rejected = ingest.quarantined(spark, root)
    assert rejected.count() == rejected.select("partition", "offset").distinct().count()


def test_backfill_with_available_now_ends_by_itself(spark, small_dir, scratch):
    root = os.path.join(scratch, "b")
    config = stream_jobs._config(spark, small_dir, root, ("history", "index"))
    config.available_now = True
    queries = ingest.run_pipeline(spark, config)
    assert all(not q.isActive for q in queries)
    assert _ids(ingest.appended_history(spark, root)) == _ids(history_jobs.new_transactions_job(spark, small_dir))


def test_history_sink_with_date_partitioned_store(spark, small_dir, scratch):
    """When resends keep their event time, probing only the batch's dates gives the same rows."""
    from txsentry.operators import history as hist

    by_date = os.path.join(scratch, "by_date")
    hist.write_by_date(read_table(spark, small_dir, "tx_history"), by_date)
    stored = spark.read.parquet(by_date)
    root = os.path.join(scratch, "run")
    layout = ingest.Layout(root)
    sink = ingest.HistorySink(stored, layout, same_date_duplicates=True)
    messages = read_transaction_stream(spark, {"format": "parquet", "path": small_dir, "glob": "tx_messages.parquet"})
    run_until_idle([ingest._start(messages, sink, "history", layout.checkpoint("history"), None, 4)])
    assert _ids(ingest.appended_history(spark, root)) == _ids(history_jobs.new_transactions_job(spark, small_dir))


def test_compacted_logs_read_the_same(spark, small_dir, scratch):
    from txsentry.streaming import batches

    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 3)
    root = os.path.join(scratch, "m")
    before = stream_jobs.minute_flag_counts_stream(spark, small_dir, root=root, source=_source(topic))
    want = sorted(map(tuple, before.collect()))
    log = os.path.join(root, "minute_counts")
    batches.compact_log(spark, log, state.MINUTE_COUNTS, ["minute"], ["batch_id"], upto=1)
    assert batches.newest_snapshot(spark, log)[0] == 1
    after = state.read_upserts(spark, root, "minute_counts", state.MINUTE_COUNTS, ["minute"])
    assert sorted(map(tuple, after.collect())) == want


def test_poll_report_stream_continues_after_compaction(spark, small_dir, scratch):
    from txsentry.streaming import batches

    topic = os.path.join(scratch, "topic")
    paths = _split_topic(small_dir, topic, 4)
    hidden = os.path.join(scratch, "later")
    os.makedirs(hidden)
    for p in paths[2:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    root = os.path.join(scratch, "w")
    stream_jobs.alert_windows_stream(spark, small_dir, root=root, source=_source(topic))
    batches.compact_log(
        spark, os.path.join(root, "candidate_changes"), alerting.CHANGE_LOG, ["transaction_id", "event_date"], ["batch_id"], upto=1
    )
    for p in paths[2:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    got = stream_jobs.alert_windows_stream(spark, small_dir, root=root, source=_source(topic))
    key = lambda df: sorted((r["tick"], r["rank"], r["transaction_id"]) for r in df.collect())
    assert key(got) == key(alert_jobs.alert_windows(spark, small_dir))


def test_stateful_history_on_hand_built_messages(spark, scratch):
    from txsentry.schemas import HISTORY, TOPIC_MESSAGE
    from txsentry.streaming.history_state import start_stateful_history

    t0 = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)

    # Message bodies and the stored row below are made up for the test.
    def body(tid, amount, currency="VND", user=1):
        return ('{"transaction_id": "%s", "user_id": %d, "amount": %s, "currency": "%s", "timestamp": 1742428800000}'
                % (tid, user, amount, currency)).encode()

    rows = [
        ("transactions", 0, 1, t0, 0, None, body("stored", 10)),
        ("transactions", 0, 2, t0 + dt.timedelta(seconds=1), 0, None, body("b", 20)),
        ("transactions", 1, 1, t0 + dt.timedelta(seconds=2), 0, None, body("b", 20)),
        ("transactions", 0, 3, t0 + dt.timedelta(seconds=3), 0, None, body("c", 30, currency="TOO-LONG-CURRENCY")),
        ("transactions", 0, 4, t0 + dt.timedelta(seconds=4), 0, None, body("c", 31)),
        ("transactions", 0, 5, t0 + dt.timedelta(seconds=5), 0, None, b"not json"),
        ("transactions", 1, 2, t0 + dt.timedelta(seconds=6), 0, None, body("b", 99999)),
    ]
    topic = os.path.join(scratch, "topic")
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.parquet(topic)
    hist_dir = os.path.join(scratch, "stored")
    stored = [("stored", 1, decimal.Decimal("10.00"), "VND", 1742428800000, t0, None, None, False, t0)]
    spark.createDataFrame(stored, HISTORY).write.parquet(hist_dir)
    root = os.path.join(scratch, "run")
    run_until_idle(start_stateful_history(spark, {"format": "parquet", "path": topic}, {"format": "parquet", "path": hist_dir}, root, trigger=None, state_partitions=2))
    got = {r["transaction_id"]: r for r in ingest.appended_history(spark, root).collect()}
    assert sorted(got) == ["b", "c"]
    assert str(got["b"]["amount"]) == "20.00" and str(got["c"]["amount"]) == "31.00"
    reasons = sorted(tuple(r["reasons"]) for r in ingest.quarantined(spark, root).collect())
    assert reasons == [("currency_too_long",), ("null_id", "null_user", "null_amount", "null_currency", "null_timestamp")]


@pytest.fixture(scope="module")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_streams_equal_batch_on_odd_rows(spark, odd_tables, scratch):
    topic = os.path.join(scratch, "topic")
    _split_topic(odd_tables, topic, 3)
    msgs = brute.load_messages(odd_tables)
    got = stream_jobs.dedup_transaction_stream(spark, odd_tables, root=os.path.join(scratch, "d"), source=_source(topic))
    want = {k: (m["partition"], m["offset"]) for k, m in brute.first_per_id(msgs).items()}
    assert {r["transaction_id"]: (r["partition"], r["offset"]) for r in got.collect()} == want

    windows = stream_jobs.alert_windows_stream(spark, odd_tables, root=os.path.join(scratch, "w"), source=_source(topic))
    key = lambda df: sorted((r["tick"], r["rank"], r["transaction_id"]) for r in df.collect())
    assert key(windows) == key(alert_jobs.alert_windows(spark, odd_tables))

    appended = stream_jobs.write_history_stream(spark, odd_tables, root=os.path.join(scratch, "h"), source=_source(topic))
    assert _ids(appended) == _ids(history_jobs.new_transactions_job(spark, odd_tables))


def test_automatic_compaction_keeps_results(spark, small_dir, scratch):
    from txsentry.streaming import batches
    from txsentry.streaming.alerting import read_window_reports, start_alert_windows

    topic = os.path.join(scratch, "topic")
    _split_topic(small_dir, topic, 4)
    root = os.path.join(scratch, "w")
    run_until_idle(start_alert_windows(spark, _source(topic), root, state_partitions=4, compact_every=2))
    assert batches.newest_snapshot(spark, os.path.join(root, "candidate_changes"))[0] == 3
    key = lambda df: sorted((r["tick"], r["rank"], r["transaction_id"]) for r in df.collect())
    assert key(read_window_reports(spark, root)) == key(alert_jobs.alert_windows(spark, small_dir))

    mroot = os.path.join(scratch, "m")
    scored = scoring.score_messages(read_transaction_stream(spark, _source(topic)))
    log = state.BatchLog(os.path.join(mroot, "minute_counts"), keys=["minute"], compact_every=2)
    run_until_idle([state.start_update_stream(state.minute_flag_counts(scored), mroot, "minute_counts", writer=log, state_partitions=4)])
    assert batches.newest_snapshot(spark, os.path.join(mroot, "minute_counts"))[0] == 3
    compacted = state.read_upserts(spark, mroot, "minute_counts", state.MINUTE_COUNTS, ["minute"])
    plain = stream_jobs.minute_flag_counts_stream(spark, small_dir, root=os.path.join(scratch, "m2"), source=_source(topic))
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, plain.collect()))
