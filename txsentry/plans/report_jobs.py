"""Dashboard jobs over the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txsentry.operators import reports
from txsentry.sources.tables import read_table

SWEEP_THRESHOLDS = (10000.0, 20000.0, 30000.0, 50000.0, 100000.0, 1000000.0)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tx_history")


def transaction_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and stored currency: rows, decimal total, flagged rows and share."""
    return reports.transaction_overview(_history(spark, tables_dir))


TRANSACTION_OVERVIEW_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, currency,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(30,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_suspicious_rule) AS BIGINT) AS flagged,
       count(*) FILTER (WHERE is_suspicious_rule) / count(*) AS flagged_share
FROM tx_history GROUP BY 1, 2
"""


def hourly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: rows, flagged rows, flagged amount and distinct users."""
    return reports.hourly_overview(_history(spark, tables_dir))


HOURLY_OVERVIEW_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', datetime))) AS hour,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_suspicious_rule) AS BIGINT) AS flagged,
       CAST(coalesce(sum(amount) FILTER (WHERE is_suspicious_rule), 0) AS DECIMAL(30,2)) AS flagged_amount,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM tx_history WHERE datetime IS NOT NULL GROUP BY 1
"""


def _top_sql(by: str) -> str:
    return f"""
WITH f AS (SELECT * FROM tx_history WHERE is_suspicious_rule AND {by} IS NOT NULL),
k AS (SELECT {by}, count(*) AS flagged_rows FROM f GROUP BY {by}),
r AS (SELECT {by}, flagged_rows, row_number() OVER (ORDER BY flagged_rows DESC, {by} ASC) AS rank FROM k)
SELECT CAST(r.rank AS INTEGER) AS rank, r.{by}, CAST(r.flagged_rows AS BIGINT) AS flagged_rows, f.currency,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(f.amount) AS DECIMAL(30,2)) AS amount
FROM r JOIN f ON f.{by} = r.{by}
WHERE r.rank <= 10
GROUP BY r.rank, r.{by}, r.flagged_rows, f.currency
"""


def top_suspicious_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The users with most stored suspicious transactions, with flagged amount per currency."""
    return reports.top_suspicious(_history(spark, tables_dir), "user_id", n)


TOP_SUSPICIOUS_USERS_SQL = _top_sql("user_id")


def top_suspicious_merchants(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The merchants with most stored suspicious transactions, with flagged amount per currency."""
    return reports.top_suspicious(_history(spark, tables_dir), "merchant_id", n)


TOP_SUSPICIOUS_MERCHANTS_SQL = _top_sql("merchant_id")


def top_suspicious_locations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The locations (compared exactly) with most stored suspicious transactions."""
    return reports.top_suspicious(_history(spark, tables_dir), "location", n)


TOP_SUSPICIOUS_LOCATIONS_SQL = _top_sql("location")


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: rows, decimal total, largest amount and flagged rows."""
    return reports.user_daily_activity(_history(spark, tables_dir))


USER_DAILY_ACTIVITY_SQL = """
SELECT user_id, CAST(timezone('UTC', datetime) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(30,2)) AS total_amount,
       max(amount) AS max_amount, CAST(count(*) FILTER (WHERE is_suspicious_rule) AS BIGINT) AS flagged
FROM tx_history WHERE datetime IS NOT NULL GROUP BY 1, 2
"""


def merchant_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and UTC day: rows, distinct users, decimal total and flagged rows."""
    return reports.merchant_daily_activity(_history(spark, tables_dir))


MERCHANT_DAILY_ACTIVITY_SQL = """
SELECT merchant_id, CAST(timezone('UTC', datetime) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(amount) AS DECIMAL(30,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_suspicious_rule) AS BIGINT) AS flagged
FROM tx_history WHERE datetime IS NOT NULL GROUP BY 1, 2
"""


def amount_quantiles_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount distribution per stored currency."""
    return reports.amount_quantiles_by_currency(_history(spark, tables_dir))


AMOUNT_QUANTILES_BY_CURRENCY_SQL = """
SELECT currency, CAST(count(*) AS BIGINT) AS rows, min(amount) AS min_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amount AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(amount AS DOUBLE), 0.99) AS p99,
       max(amount) AS max_amount
FROM tx_history GROUP BY currency
"""


def threshold_sweep(
    spark: SparkSession, tables_dir: str, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """What each candidate threshold would flag over the stored history."""
    return reports.threshold_sweep(_history(spark, tables_dir), thresholds)


THRESHOLD_SWEEP_SQL = """
SELECT CAST(t.threshold AS DOUBLE) AS threshold,
       CAST(count(h.amount) FILTER (WHERE h.amount > t.threshold) AS BIGINT) AS flagged,
       CAST(coalesce(sum(h.amount) FILTER (WHERE h.amount > t.threshold), 0) AS DECIMAL(30,2)) AS flagged_amount,
       count(h.amount) FILTER (WHERE h.amount > t.threshold) / (SELECT count(*) FROM tx_history) AS share
FROM (VALUES (10000.0), (20000.0), (30000.0), (50000.0), (100000.0), (1000000.0)) AS t(threshold)
LEFT JOIN tx_history h ON h.amount > t.threshold
GROUP BY t.threshold
"""


def ingest_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage minute: rows stored and exact lag percentiles and maximum."""
    return reports.ingest_performance(_history(spark, tables_dir))


INGEST_PERFORMANCE_SQL = """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', created_at))) AS minute,
       CAST(count(*) AS BIGINT) AS rows,
       quantile_cont(epoch_us(created_at) // 1000 - timestamp, 0.5) AS p50_lag_ms,
       quantile_cont(epoch_us(created_at) // 1000 - timestamp, 0.95) AS p95_lag_ms,
       max(epoch_us(created_at) // 1000 - timestamp) AS max_lag_ms
FROM tx_history WHERE created_at IS NOT NULL GROUP BY 1
"""


def ingest_performance_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage minute: rows, approximate lag percentiles, exact maximum."""
    return reports.ingest_performance_approx(_history(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per stored currency."""
    return reports.approx_amount_quantiles(_history(spark, tables_dir))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day."""
    return reports.approx_distinct_users_daily(_history(spark, tables_dir))


def approx_top_merchants(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Merchants holding at least one percent of stored suspicious transactions."""
    return reports.heavy_merchants(_history(spark, tables_dir), share)


def velocity_alerts(spark: SparkSession, tables_dir: str, max_payments: int = 5) -> DataFrame:
    """Users paying more than ``max_payments`` times within 10 minutes (windows every minute), per currency."""
    return reports.velocity_alerts(_history(spark, tables_dir), max_payments=max_payments)


VELOCITY_ALERTS_SQL = """
WITH w AS (
  SELECT user_id, currency, amount, is_suspicious_rule,
         epoch(datetime)::BIGINT // 60 * 60 - k * 60 AS start_s
  FROM tx_history, range(0, 10) AS r(k)
  WHERE datetime IS NOT NULL
)
SELECT user_id, currency, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 600) AS window_end,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(30,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_suspicious_rule) AS BIGINT) AS flagged
FROM w GROUP BY user_id, currency, start_s HAVING count(*) > 5
"""
