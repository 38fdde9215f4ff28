"""The job catalogue: every job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txsentry.plans import alert_jobs, audit_jobs, history_jobs, ingest_jobs, investigation_jobs, report_jobs, stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "decode_transactions": ingest_jobs.decode_transactions,
    "with_event_time": ingest_jobs.with_event_time,
    "flag_suspicious": ingest_jobs.flag_suspicious,
    "valid_transactions": ingest_jobs.valid_transactions,
    "rejected_transactions": ingest_jobs.rejected_transactions,
    "to_history_rows": ingest_jobs.to_history_rows,
    "to_index_documents": ingest_jobs.to_index_documents,
    "encode_transactions": ingest_jobs.encode_transactions,
    "build_alerts": ingest_jobs.build_alerts_job,
    "apply_rules": ingest_jobs.apply_rules,
    "rule_hit_counts": ingest_jobs.rule_hit_counts,
    "learned_risk_scores": ingest_jobs.learned_risk_scores,
    "within_lookback": alert_jobs.within_lookback,
    "recent_suspicious": alert_jobs.recent_suspicious,
    "recent_alerts": alert_jobs.recent_alerts,
    "recent_alerts_endpoint": alert_jobs.recent_alerts_endpoint,
    "alert_windows": alert_jobs.alert_windows,
    "capped_poll_ticks": alert_jobs.capped_poll_ticks,
    "missed_poll_alerts": alert_jobs.missed_poll_alerts,
    "alert_poll_service": alert_jobs.alert_poll_service,
    "alert_poll_loop_replay": alert_jobs.alert_poll_loop_replay,
    "alert_once": alert_jobs.alert_once,
    "only_suspicious": history_jobs.only_suspicious,
    "history_by_time_range": history_jobs.history_by_time_range,
    "history_by_user": history_jobs.history_by_user,
    "history_user_suspicious_range": history_jobs.history_user_suspicious_range,
    "count_history": history_jobs.count_history,
    "count_index": history_jobs.count_index,
    "preview_history": history_jobs.preview_history,
    "flag_consistency_audit": history_jobs.flag_consistency_audit,
    "latest_transactions": history_jobs.latest_transactions_job,
    "first_transactions": history_jobs.first_transactions_job,
    "new_transactions": history_jobs.new_transactions_job,
    "store_history_by_date": history_jobs.store_history_by_date,
    "backfill_history_from_index": history_jobs.backfill_history_from_index,
    "replay_to_topic": history_jobs.replay_to_topic,
    "repair_rejected_transactions": history_jobs.repair_rejected_transactions,
    "transaction_overview": report_jobs.transaction_overview,
    "hourly_overview": report_jobs.hourly_overview,
    "top_suspicious_users": report_jobs.top_suspicious_users,
    "top_suspicious_merchants": report_jobs.top_suspicious_merchants,
    "top_suspicious_locations": report_jobs.top_suspicious_locations,
    "user_daily_activity": report_jobs.user_daily_activity,
    "merchant_daily_activity": report_jobs.merchant_daily_activity,
    "amount_quantiles_by_currency": report_jobs.amount_quantiles_by_currency,
    "threshold_sweep": report_jobs.threshold_sweep,
    "ingest_performance": report_jobs.ingest_performance,
    "ingest_performance_approx": report_jobs.ingest_performance_approx,
    "approx_amount_quantiles": report_jobs.approx_amount_quantiles,
    "approx_distinct_users_daily": report_jobs.approx_distinct_users_daily,
    "approx_top_merchants": report_jobs.approx_top_merchants,
    "velocity_alerts": report_jobs.velocity_alerts,
    "resend_audit": audit_jobs.resend_audit,
    "revised_transactions": audit_jobs.revised_transactions,
    "late_arrivals": audit_jobs.late_arrivals,
    "corrupt_message_summary": audit_jobs.corrupt_message_summary,
    "index_history_reconcile": audit_jobs.index_history_reconcile,
    "webhook_delivery_summary": audit_jobs.webhook_delivery_summary,
    "duplicate_deliveries": audit_jobs.duplicate_deliveries,
    "delivery_latency": audit_jobs.delivery_latency,
    "retry_failed_webhooks": audit_jobs.retry_failed_webhooks,
    "location_jumps": investigation_jobs.location_jumps,
    "suspicious_cases": investigation_jobs.suspicious_cases,
    "rule_outcomes": investigation_jobs.rule_outcomes,
    "rebuild_index_from_history": history_jobs.rebuild_index_from_history,
    "ingest_transactions": stream_jobs.ingest_transactions,
    "write_history_stream": stream_jobs.write_history_stream,
    "write_index_stream": stream_jobs.write_index_stream,
    "console_preview_stream": stream_jobs.console_preview_stream,
    "batch_metrics": stream_jobs.batch_metrics,
    "dedup_transaction_stream": stream_jobs.dedup_transaction_stream,
    "minute_flag_counts_stream": stream_jobs.minute_flag_counts_stream,
    "user_running_totals_stream": stream_jobs.user_running_totals_stream,
    "alert_stream_service": stream_jobs.alert_stream_service,
    "alert_windows_stream": stream_jobs.alert_windows_stream,
    "dashboard_periods": stream_jobs.dashboard_periods,
    "load_search_index": stream_jobs.load_search_index,
    "stream_progress": stream_jobs.stream_progress,
    "trace_frauds": investigation_jobs.trace_frauds,
    "unusual_amounts": investigation_jobs.unusual_amounts,
}
