"""Physical plans: filters reach the scan, top-k is distributed, bodies are parsed once."""

import os


from txsentry.functions.literals import utc
from txsentry.operators import history as hist
from txsentry.plans import alert_jobs, history_jobs, ingest_jobs, report_jobs
from txsentry.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_lookup_pushes_filters_and_prunes_columns(spark, tables_dir):
    p = plan(history_jobs.history_by_user(spark, tables_dir).select("transaction_id"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,4217)]" in p
    assert "ReadSchema: struct<transaction_id:string,user_id:int>" in p


def test_time_lookup_reads_only_needed_dates(spark, tables_dir, scratch):
    target = os.path.join(scratch, "by_date")
    hist.write_by_date(read_table(spark, tables_dir, "tx_history"), target)
    stored = spark.read.parquet(target)
    p = plan(hist.in_time_range(stored, utc(2025, 3, 10), utc(2025, 3, 11)))
    assert "PartitionFilters: [isnotnull(event_date" in p
    assert "2025-03-10" in p


def test_a_large_date_is_written_by_many_tasks(spark, scratch):
    # Made-up payments of one day.
    rows = spark.range(4000).selectExpr("int(id % 500) AS user_id", "timestamp_seconds(1741600000 + id) AS datetime")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hist.write_by_date(rows, os.path.join(scratch, "one_day"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(os.path.join(scratch, "one_day"))
    files = stored.groupBy("_metadata.file_path").agg({"user_id": "min"}).count()
    assert files > 4 and stored.count() == 4000


def test_recent_questions_use_distributed_top_k(spark, tables_dir):
    assert "TakeOrderedAndProject" in plan(alert_jobs.recent_suspicious(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan(history_jobs.preview_history(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan(report_jobs.top_suspicious_users(spark, tables_dir))


def test_poll_ticks_are_cut_before_the_shuffle(spark, tables_dir):
    p = plan(alert_jobs.alert_windows(spark, tables_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_each_body_is_parsed_once_per_scan(spark, tables_dir):
    for job in (ingest_jobs.valid_transactions, ingest_jobs.to_history_rows, alert_jobs.alert_once, alert_jobs.within_lookback):
        assert plan(job(spark, tables_dir)).count("from_json(") == 1, job.__name__


def test_per_key_picks_combine_before_the_shuffle(spark, tables_dir):
    p = plan(history_jobs.first_transactions_job(spark, tables_dir))
    assert "partial_min_by" in p
    # Only the carried fields travel, never the raw body.
    assert "value" not in p.split("partial_min_by")[1].split("Exchange")[0].split("struct(")[1].split(")")[0]


def test_rules_compile_to_one_projection(spark, tables_dir):
    p = plan(ingest_jobs.apply_rules(spark, tables_dir))
    assert "Join" not in p and "Exchange" not in p


def test_recent_question_filters_the_topic_by_key(spark, tables_dir):
    p = plan(alert_jobs.recent_suspicious(spark, tables_dir))
    assert "LeftSemi" in p and "TakeOrderedAndProject" in p
