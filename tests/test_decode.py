"""Decoding, event time, the amount rule and constraints on small hand-built messages."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txsentry.operators import ingest

SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark, bodies):
    rows = [(0, i, T0, None if b is None else b.encode("utf-8")) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def _decode(spark, bodies):
    return {r["offset"]: r for r in ingest.decode_transactions(_messages(spark, bodies)).collect()}


# Message bodies below are made up for the test.
CASES = [
    ("not json", {}, True),
    ('{"transaction_id": "a", "user_id": 12', {}, True),
    ('[{"transaction_id": "a"}]', {}, True),
    ('{"transaction_id": "a"} trailing', {}, True),
    ('{"transaction_id": "a"}{"transaction_id": "b"}', {}, True),
    ('{"transaction_id": "a"},{"transaction_id": "b"}', {}, True),
    ('{"transaction_id": "a"}]', {}, True),
    ('{"transaction_id": "a"}}', {}, True),
    ('{"transaction_id": "a"} \n', {"transaction_id": "a"}, False),
    ("null", {}, True),
    ("  ", {}, False),
    ("", {}, False),
    (None, {}, False),
    ("{}", {}, False),
    ('{"transaction_id": "a", "channel": "qr"}', {"transaction_id": "a"}, False),
    ("{'transaction_id': 'a', 'amount': 5}", {"transaction_id": "a", "amount": 5.0}, False),
    ('{"amount": "40000", "transaction_id": "x"}', {"transaction_id": "x"}, True),
    ('{"amount": 40000}', {"amount": 40000.0}, False),
    ('{"amount": NaN}', {"amount": "nan"}, False),
    ('{"amount": Infinity}', {"amount": math.inf}, False),
    ('{"Amount": 5.5}', {}, False),
    ('{"user_id": "12", "currency": "VND"}', {"currency": "VND"}, True),
    ('{"user_id": 2147483648}', {}, True),
    ('{"timestamp": 1.5}', {}, True),
    ('{"transaction_id": 7}', {"transaction_id": "7"}, False),
    ('{"location": "Tr\\u01b0\\u1edd"}', {"location": "Trườ"}, False),
    ('{"location": " HA NOI "}', {"location": " HA NOI "}, False),
]


def test_decode_edge_cases(spark):
    decoded = _decode(spark, [c[0] for c in CASES])
    for i, (body, expect, corrupt) in enumerate(CASES):
        row = decoded[i]
        assert row["corrupt"] is corrupt, body
        for f in ("transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id"):
            want = expect.get(f)
            got = row[f]
            if want == "nan":
                assert got is not None and math.isnan(got), body
            else:
                assert got == want, (body, f, got)


def test_decode_keeps_unicode_form(spark):
    nfd = "Hà Nội"
    row = _decode(spark, ['{"location": "%s"}' % nfd])[0]
    assert row["location"] == nfd


def test_event_time_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(1704067200999,), (-1500,), (1999,), (None,), (9223372036854775807,), (-9223372036854775808,)], "timestamp bigint"
    )
    rows = ingest.with_event_time(df).collect()
    secs = [None if r["event_time"] is None else int(r["event_time"].timestamp()) for r in rows]
    assert secs == [1704067200, -1, 1, None, None, None]
    assert rows[0]["event_date"] == dt.date(2024, 1, 1)
    assert rows[1]["event_date"] == dt.date(1969, 12, 31)


def test_event_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1730615400000,)], "timestamp bigint")
        row = ingest.with_event_time(df).select(F.unix_seconds("event_time").alias("s"), "event_date").first()
        assert row["s"] == 1730615400
        assert row["event_date"] == dt.date(2024, 11, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "amount,flag",
    [(30000.0, False), (30000.004, True), (30000.01, True), (-50000.0, False), (None, False),
     (float("nan"), True), (float("inf"), True), (1e18, True)],
)
def test_amount_rule(spark, amount, flag):
    df = spark.createDataFrame([(amount,)], "amount double")
    assert ingest.flag_suspicious(df).first()["is_suspicious_rule"] is flag


def test_rule_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([(3500.0,), (2500.0,)], "amount double")
    assert [r["is_suspicious_rule"] for r in ingest.flag_suspicious(df, threshold=3000).collect()] == [True, False]


def test_encode_then_decode_gives_fields_back(spark):
    bodies = [
        '{"transaction_id": "e1", "user_id": 5, "amount": NaN, "currency": " vnd", "timestamp": -1500, "location": "Hà", "merchant_id": null}',
        '{"transaction_id": "e2", "user_id": null, "amount": 12345678.9, "currency": "VND", "timestamp": 9223372036854775807}',
        '{"transaction_id": "e3", "amount": -Infinity, "location": "quote \\" and \\\\ slash"}',
    ]
    decoded = ingest.decode_transactions(_messages(spark, bodies))
    encoded = ingest.encode_transactions(decoded.filter(~F.col("corrupt")))
    again = ingest.decode_transactions(encoded.withColumn("timestamp", F.lit(T0)))
    fields = ["transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id"]
    before = {r["offset"]: r for r in decoded.collect()}
    for r in again.collect():
        assert r["corrupt"] is False
        for f in fields:
            a, b = before[r["offset"]][f], r[f]
            assert (a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (f, a, b)
