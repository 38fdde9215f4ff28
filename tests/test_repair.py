"""Repair of mistyped messages, against plain Python and on made-up bodies."""

import ast
import datetime as dt
import json
import math
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from txsentry.operators import ingest
from txsentry.operators.rules import Rule
from txsentry.plans import history_jobs
from txsentry.schemas import TOPIC_MESSAGE

NOW = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)
DIGITS = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def pairs_of(value):
    text = (value or b"").decode()
    try:
        found = json.loads(text, object_pairs_hook=lambda pairs: [("object", pairs)], parse_float=lambda t: ("float", t))
    except json.JSONDecodeError:
        try:
            found = [("object", list(ast.literal_eval(text).items()))]
        except (ValueError, SyntaxError, AttributeError):
            return []
    return found[0][1] if isinstance(found, list) and found and found[0][0] == "object" else []


def recovered(name, value):
    """A value of a rejected body as the field's type, or None."""
    if isinstance(value, tuple):
        is_text, text = False, value[1]
    elif isinstance(value, (str, int, float)) and not isinstance(value, bool):
        is_text, text = isinstance(value, str), str(value)
    else:
        return None
    if name in ("transaction_id", "currency", "location"):
        return text
    if is_text and not DIGITS.fullmatch(text):
        return None
    if name == "amount":
        return float(text)
    if name == "timestamp":
        number = int(Decimal(text)) if math.isfinite(float(text)) else 1 << 80
        return number if -(1 << 63) <= number < 1 << 63 else None
    number = int(text) if re.fullmatch("-?[0-9]+", text) else 1 << 80
    return number if -(1 << 31) <= number < 1 << 31 else None


def repaired(message, key):
    out = dict(message)
    pairs = pairs_of(message["value"])
    for name in brute.FIELDS:
        exact = [v for k, v in pairs if k == name]
        alike = [v for k, v in pairs if k.lower() == name]
        if out[name] is None and (exact or alike):
            out[name] = recovered(name, exact[-1] if exact else alike[0])
    if out["transaction_id"] is None and key is not None:
        out["transaction_id"] = key.decode()
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_rows_equal_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    messages = brute.load_messages(tables)
    keys = [r["key"] for r in pq.read_table(f"{tables}/tx_messages.parquet", columns=["key"]).to_pylist()]
    known = set(pq.read_table(f"{tables}/tx_history.parquet")["transaction_id"].to_pylist())
    candidates = []
    for message, key in zip(messages, keys):
        if not message["decided"] or not brute.reasons(message):
            known.add(message["transaction_id"])
        else:
            candidates.append(repaired(message, key))
    first = brute.first_per_id([m for m in candidates if not brute.reasons(m)])
    expected = {
        m["transaction_id"]: (m["user_id"], brute.to_cents(m["amount"]), m["currency"], m["timestamp"], m["location"], m["merchant_id"], m["amount"] > 30000)
        for m in first.values() if m["transaction_id"] not in known
    }
    rows = history_jobs.repair_rejected_transactions(spark, tables, now=NOW).collect()
    got = {r.transaction_id: (r.user_id, r.amount, r.currency, r.timestamp, r.location, r.merchant_id, r.is_suspicious_rule) for r in rows}
    assert len(got) == len(rows) and len(expected) > 20
    assert got == expected


GOOD = '"user_id": 7, "currency": "VND", "timestamp": 1741000000000'


def test_text_that_closes_the_body_early_is_corrupt(spark):
    bodies = ['{"transaction_id": "a"},{}]} rubbish', '{"transaction_id": "a"}', '{"transaction_id": "a"} {}', "{}"]  # made up
    messages = spark.createDataFrame([("t", 0, i, NOW, 0, None, bytearray(b.encode())) for i, b in enumerate(bodies)], TOPIC_MESSAGE)
    got = ingest.decode_transactions(messages).orderBy("offset").collect()
    assert [(r.transaction_id, r.corrupt) for r in got] == [(None, True), ("a", False), (None, True), (None, False)]


def test_rules_compare_stored_amounts_exactly(spark):
    amounts = spark.createDataFrame([(Decimal("900000000000000000.01"),), (Decimal("900000000000000000.00"),)], "amount decimal(20,2)")
    assert [r[0] for r in amounts.select(Rule(1, "r", min_amount=9e17).condition()).collect()] == [True, False]
    doubles = spark.createDataFrame([(30000.004,), (30000.0,), (math.nan,), (None,)], "amount double")
    assert [r[0] for r in doubles.select(Rule(1, "r", min_amount=30000.0).condition()).collect()] == [True, False, True, False]
