"""Streaming jobs run as replays of a stored topic table.

Each job starts the same streaming queries a deployment would run, over a
Parquet copy of the topic, processes everything available, stops, and
returns what its sinks hold. Sinks, checkpoints and state live in a new
folder under the cluster's checkpoint directory.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from txsentry.config import AMOUNT_THRESHOLD
from txsentry.operators import ingest as scoring
from txsentry.operators import partials
from txsentry.runtime import default_state_partitions, run_folder
from txsentry.schemas import HISTORY_COLUMNS
from txsentry.sources.tables import read_table
from txsentry.sources.search_index import BulkSender
from txsentry.sources.topic import read_transaction_stream, table_source
from txsentry.sources.webhook import WebhookSender
from txsentry.streaming import alerting, dashboards, index_load, ingest, progress, state
from txsentry.streaming.batches import run_until_idle


def _config(spark: SparkSession, tables_dir: str, root: str, sinks, console_out: TextIO | None = None,
            source: dict | None = None, history_mode: str = "probe") -> ingest.PipelineConfig:
    return ingest.PipelineConfig(
        source=source or table_source(spark, tables_dir),
        root=root,
        stored_history=read_table(spark, tables_dir, "tx_history"),
        sinks=tuple(sinks),
        console_out=console_out,
        shuffle_partitions=default_state_partitions(spark),
        history_mode=history_mode,
        stored_history_source=table_source(spark, tables_dir, "tx_history"),
    )


def ingest_transactions(spark: SparkSession, tables_dir: str, root: str | None = None,
                        console_out: TextIO | None = None, source: dict | None = None) -> DataFrame:
    """Run the whole ingest application over the topic, decoding each message once; return the history after the run."""
    root = root or run_folder(spark, "ingest_transactions")
    config = _config(spark, tables_dir, root, ("history", "index", "console"), console_out, source)
    ingest.run_pipeline(spark, config, until_idle=True)
    base = read_table(spark, tables_dir, "tx_history").select(*HISTORY_COLUMNS)
    return base.unionByName(ingest.appended_history(spark, root))


def write_history_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Run the history sink alone; return the rows it appended.

    The stored ids are streamed into the state store once, so each
    micro-batch checks only its own ids.
    """
    root = root or run_folder(spark, "write_history_stream")
    config = _config(spark, tables_dir, root, ("history",), source=source, history_mode="state")
    ingest.run_pipeline(spark, config, until_idle=True)
    return ingest.appended_history(spark, root)


def write_index_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Run the index sink alone on top of the existing index log; return the current index."""
    root = root or run_folder(spark, "write_index_stream")
    ingest.run_pipeline(spark, _config(spark, tables_dir, root, ("index",), source=source), until_idle=True)
    return ingest.current_index(read_table(spark, tables_dir, "index_log"), ingest.index_writes(spark, root))


def console_preview_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                           console_out: TextIO | None = None, source: dict | None = None) -> DataFrame:
    """Print every scored message in full; return the printed rows."""
    root = root or run_folder(spark, "console_preview_stream")
    ingest.run_pipeline(spark, _config(spark, tables_dir, root, ("console",), console_out, source), until_idle=True)
    return ingest.printed_rows(spark, root)


def batch_metrics(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Run the history and index sinks; return rows received and written per micro-batch."""
    root = root or run_folder(spark, "batch_metrics")
    ingest.run_pipeline(spark, _config(spark, tables_dir, root, ("history", "index"), source=source), until_idle=True)
    history = ingest.batch_metrics(spark, root)
    index = ingest.read_batches(spark, ingest.Layout(root).index_metrics, ingest.METRICS)
    return history.unionByName(index).select("sink", "batch_id", "received", "written", "set_aside", "empty", "finished_at")


def dedup_transaction_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Pass on each transaction id's first message once; return what was passed on."""
    root = root or run_folder(spark, "dedup_transaction_stream")
    run_until_idle(state.dedup_transactions(spark, source or table_source(spark, tables_dir), root, default_state_partitions(spark)))
    return state.read_dedup(spark, root)


def minute_flag_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Live per-minute message, flagged and flagged-id counts; return the final counts."""
    root = root or run_folder(spark, "minute_flag_counts_stream")
    scored = scoring.score_messages(read_transaction_stream(spark, source or table_source(spark, tables_dir)))
    run_until_idle([state.start_update_stream(
        state.minute_flag_counts(scored), root, "minute_counts", state_partitions=default_state_partitions(spark)
    )])
    return state.read_upserts(spark, root, "minute_counts", state.MINUTE_COUNTS, ["minute"])


def user_running_totals_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Per-user running totals over each id's first valid message; return the final totals."""
    root = root or run_folder(spark, "user_running_totals_stream")
    run_until_idle(state.user_running_totals_stream(spark, source or table_source(spark, tables_dir), root, default_state_partitions(spark)))
    return state.read_user_totals(spark, root)


def alert_stream_service(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    webhook_url: str | None = None,
    threshold: float = AMOUNT_THRESHOLD,
    source: dict | None = None,
) -> DataFrame:
    """Continuous alerting over the topic: one alert per transaction, logged and delivered."""
    root = root or run_folder(spark, "alert_stream_service")
    sender = WebhookSender(webhook_url) if webhook_url else None
    run_until_idle(alerting.start_alert_service(
        spark, source or table_source(spark, tables_dir), root, sender, threshold, state_partitions=default_state_partitions(spark)
    ))
    return alerting.read_alerts(spark, root).select(
        "transaction_id", "title", "user_id", "amount", "currency", "location", "timestamp", "reason"
    )


def alert_windows_stream(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """The poll report as a stream; return every tick's current report."""
    root = root or run_folder(spark, "alert_windows_stream")
    run_until_idle(alerting.start_alert_windows(
        spark, source or table_source(spark, tables_dir), root, state_partitions=default_state_partitions(spark)
    ))
    return alerting.read_window_reports(spark, root)


def dashboard_periods(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Transactions, amounts, users and storage lag of every day, week and month, from stored hourly partial results.

    With a ``root`` of an earlier run, only history files added since are read.
    """
    root = root or run_folder(spark, "dashboard_periods")
    stored = dashboards.update_partials(spark, source or table_source(spark, tables_dir, "tx_history"), root)
    return partials.dashboard_periods(stored)


def load_search_index(spark: SparkSession, tables_dir: str, root: str | None = None, sender: BulkSender | None = None,
                      source: dict | None = None) -> DataFrame:
    """Load every message into an empty search index; return what became of each."""
    root = root or run_folder(spark, "load_search_index")
    run_until_idle([index_load.start_index_load(spark, source or table_source(spark, tables_dir), root, sender)])
    return index_load.read_load_results(spark, root)


def stream_progress(spark: SparkSession, tables_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Run the index load, the per-minute counts and the deduplication at once; return the progress of each micro-batch."""
    root = root or run_folder(spark, "stream_progress")
    source = source or table_source(spark, tables_dir)
    partitions = default_state_partitions(spark)
    with progress.recorded_progress(spark, f"{root}/progress") as recorder:
        counts = state.minute_flag_counts(scoring.score_messages(read_transaction_stream(spark, source)))
        recorder.run_until_idle([
            index_load.start_index_load(spark, source, root),
            state.start_update_stream(counts, root, "minute_counts", state_partitions=partitions),
            *state.dedup_transactions(spark, source, root, partitions),
        ])
    return progress.read_progress(spark, f"{root}/progress")
