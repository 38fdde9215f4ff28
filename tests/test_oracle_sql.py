"""Jobs whose result SQL can state: compare them with DuckDB over the same tables."""

import pytest

from frames import compare, duckdb_rows, spark_rows
from txsentry.plans import alert_jobs, audit_jobs, history_jobs, investigation_jobs, report_jobs

CASES = {
    "recent_alerts_endpoint": (alert_jobs.recent_alerts_endpoint, alert_jobs.RECENT_ALERTS_ENDPOINT_SQL),
    "only_suspicious": (history_jobs.only_suspicious, history_jobs.ONLY_SUSPICIOUS_SQL),
    "history_by_time_range": (history_jobs.history_by_time_range, history_jobs.HISTORY_BY_TIME_RANGE_SQL),
    "history_by_user": (history_jobs.history_by_user, history_jobs.HISTORY_BY_USER_SQL),
    "history_user_suspicious_range": (
        history_jobs.history_user_suspicious_range,
        history_jobs.HISTORY_USER_SUSPICIOUS_RANGE_SQL,
    ),
    "count_history": (history_jobs.count_history, history_jobs.COUNT_HISTORY_SQL),
    "count_index": (history_jobs.count_index, history_jobs.COUNT_INDEX_SQL),
    "preview_history": (history_jobs.preview_history, history_jobs.PREVIEW_HISTORY_SQL),
    "flag_consistency_audit": (history_jobs.flag_consistency_audit, history_jobs.FLAG_CONSISTENCY_AUDIT_SQL),
    "latest_transactions": (history_jobs.latest_transactions_job, history_jobs.LATEST_TRANSACTIONS_SQL),
    "store_history_by_date": (history_jobs.store_history_by_date, history_jobs.STORE_HISTORY_BY_DATE_SQL),
    "transaction_overview": (report_jobs.transaction_overview, report_jobs.TRANSACTION_OVERVIEW_SQL),
    "hourly_overview": (report_jobs.hourly_overview, report_jobs.HOURLY_OVERVIEW_SQL),
    "top_suspicious_users": (report_jobs.top_suspicious_users, report_jobs.TOP_SUSPICIOUS_USERS_SQL),
    "top_suspicious_merchants": (report_jobs.top_suspicious_merchants, report_jobs.TOP_SUSPICIOUS_MERCHANTS_SQL),
    "top_suspicious_locations": (report_jobs.top_suspicious_locations, report_jobs.TOP_SUSPICIOUS_LOCATIONS_SQL),
    "user_daily_activity": (report_jobs.user_daily_activity, report_jobs.USER_DAILY_ACTIVITY_SQL),
    "merchant_daily_activity": (report_jobs.merchant_daily_activity, report_jobs.MERCHANT_DAILY_ACTIVITY_SQL),
    "amount_quantiles_by_currency": (
        report_jobs.amount_quantiles_by_currency,
        report_jobs.AMOUNT_QUANTILES_BY_CURRENCY_SQL,
    ),
    "threshold_sweep": (report_jobs.threshold_sweep, report_jobs.THRESHOLD_SWEEP_SQL),
    "ingest_performance": (report_jobs.ingest_performance, report_jobs.INGEST_PERFORMANCE_SQL),
    "velocity_alerts": (report_jobs.velocity_alerts, report_jobs.VELOCITY_ALERTS_SQL),
    "index_history_reconcile": (audit_jobs.index_history_reconcile, audit_jobs.INDEX_HISTORY_RECONCILE_SQL),
    "webhook_delivery_summary": (audit_jobs.webhook_delivery_summary, audit_jobs.WEBHOOK_DELIVERY_SUMMARY_SQL),
    "duplicate_deliveries": (audit_jobs.duplicate_deliveries, audit_jobs.DUPLICATE_DELIVERIES_SQL),
    "delivery_latency": (audit_jobs.delivery_latency, audit_jobs.DELIVERY_LATENCY_SQL),
    "retry_failed_webhooks": (audit_jobs.retry_failed_webhooks, audit_jobs.RETRY_FAILED_WEBHOOKS_SQL),
    "location_jumps": (investigation_jobs.location_jumps, investigation_jobs.LOCATION_JUMPS_SQL),
    "suspicious_cases": (investigation_jobs.suspicious_cases, investigation_jobs.SUSPICIOUS_CASES_SQL),
    "rule_outcomes": (investigation_jobs.rule_outcomes, investigation_jobs.RULE_OUTCOMES_SQL),
    "unusual_amounts": (investigation_jobs.unusual_amounts, investigation_jobs.UNUSUAL_AMOUNTS_SQL),
    "rebuild_index_from_history": (history_jobs.rebuild_index_from_history, history_jobs.REBUILD_INDEX_FROM_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    diff = compare(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))
    assert diff is None, diff


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    diff = compare(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))
    assert diff is None, diff
