"""Brute-force versions of the message-topic queries, in plain Python.

Each message is decoded here by Python's own JSON parser with the typing
rules of the decoder, so these results do not depend on Spark at all.
Bodies that only a lenient parser accepts (single quotes) are marked
``None`` and left out of row-level comparisons.
"""

from __future__ import annotations

import ast
import datetime as dt
import decimal
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

THRESHOLD = 30000.0
FIELDS = ("transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MIN_S, MAX_S = -62135596800, 253402300799
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


class Undecided(Exception):
    pass


def _num_text(v):
    if isinstance(v, bool):
        raise Undecided
    if isinstance(v, int):
        return str(v)
    raise Undecided


def _field(name, v):
    """(value, corrupt) for one field."""
    if v is None:
        return None, False
    if name in ("transaction_id", "currency", "location"):
        if isinstance(v, str):
            return v, False
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return _num_text(v), False
        raise Undecided
    if name in ("user_id", "merchant_id", "timestamp"):
        lo, hi = INT32 if name != "timestamp" else INT64
        if isinstance(v, int) and not isinstance(v, bool):
            return (v, False) if lo <= v <= hi else (None, True)
        if isinstance(v, (float, str)) or isinstance(v, bool):
            return None, True
        raise Undecided
    if name == "amount":
        if isinstance(v, bool):
            return None, True
        if isinstance(v, (int, float)):
            return float(v), False
        if isinstance(v, str):
            if v in ("NaN", "Infinity", "+Infinity", "-Infinity"):
                raise Undecided
            return None, True
        raise Undecided
    raise Undecided


def decode(value: bytes | None):
    """dict of the seven fields plus ``corrupt``, or None when undecided."""
    empty = {f: None for f in FIELDS}
    if value is None:
        return dict(empty, corrupt=False)
    text = value.decode("utf-8")
    if text == "":
        return dict(empty, corrupt=False)
    try:
        obj = json.loads(text)
    except json.JSONDecodeError:
        if "'" not in text:
            return dict(empty, corrupt=True)
        try:
            obj = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    if not isinstance(obj, dict):
        return dict(empty, corrupt=True)
    out = dict(empty, corrupt=False)
    try:
        for f in FIELDS:
            val, bad = _field(f, obj.get(f))
            out[f] = val
            out["corrupt"] = out["corrupt"] or bad
    except Undecided:
        return None
    return out


def event_time(ms):
    if ms is None:
        return None
    s = abs(ms) // 1000
    s = s if ms >= 0 else -s
    if not (MIN_S <= s <= MAX_S):
        return None
    return EPOCH + dt.timedelta(seconds=s)


def flagged(amount, threshold=THRESHOLD):
    if amount is None:
        return False
    return math.isnan(amount) or amount > threshold


def to_cents(amount):
    if amount is None or math.isnan(amount) or math.isinf(amount):
        return None
    d = decimal.Decimal(repr(amount)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** 18 else None


def reasons(m):
    out = []
    if m["transaction_id"] is None:
        out.append("null_id")
    if m["user_id"] is None:
        out.append("null_user")
    if m["amount"] is None:
        out.append("null_amount")
    if m["currency"] is None:
        out.append("null_currency")
    if m["timestamp"] is None:
        out.append("null_timestamp")
    if m["transaction_id"] is not None and len(m["transaction_id"]) > 255:
        out.append("id_too_long")
    if m["currency"] is not None and len(m["currency"]) > 10:
        out.append("currency_too_long")
    if m["location"] is not None and len(m["location"]) > 255:
        out.append("location_too_long")
    if m["amount"] is not None and to_cents(m["amount"]) is None:
        out.append("amount_out_of_range")
    return out


def load_messages(tables_dir: str):
    """All messages with Python-decoded fields; ``decided`` is False for bodies left undecided."""
    table = pq.read_table(f"{tables_dir}/tx_messages.parquet").to_pylist()
    out = []
    for r in table:
        arrival = r["timestamp"]
        if arrival.tzinfo is None:
            arrival = arrival.replace(tzinfo=dt.timezone.utc)
        d = decode(r["value"])
        m = {"partition": r["partition"], "offset": r["offset"], "arrival": arrival, "value": r["value"]}
        m["decided"] = d is not None
        m.update(d or {f: None for f in FIELDS})
        m["corrupt"] = (d or {}).get("corrupt")
        m["event_time"] = event_time(m["timestamp"])
        m["is_suspicious_rule"] = flagged(m["amount"])
        out.append(m)
    return out


def arrival_order(m):
    return (m["arrival"], m["partition"], m["offset"])


def last_per_id(msgs):
    best = {}
    for m in msgs:
        k = m["transaction_id"]
        if k is None:
            continue
        if k not in best or arrival_order(m) > arrival_order(best[k]):
            best[k] = m
    return best


def first_per_id(msgs):
    best = {}
    for m in msgs:
        k = m["transaction_id"]
        if k is None:
            continue
        if k not in best or arrival_order(m) < arrival_order(best[k]):
            best[k] = m
    return best


def newest_key(m):
    return (-m["event_time"].timestamp(), m["transaction_id"].encode("utf-8"))


def recent_suspicious(msgs, as_of, lookback_s=60, k=20):
    start = as_of - dt.timedelta(seconds=lookback_s)
    latest = last_per_id(msgs).values()
    hits = [m for m in latest if m["is_suspicious_rule"] and m["event_time"] is not None and m["event_time"] >= start]
    hits.sort(key=newest_key)
    return [(i + 1, m["transaction_id"]) for i, m in enumerate(hits[:k])]


def poll_candidates(msgs):
    return [m for m in last_per_id(msgs).values() if m["is_suspicious_rule"] and m["event_time"] is not None]


def ticks_of(e: dt.datetime, lookback_s=60, every_s=10):
    s = int((e - EPOCH).total_seconds())
    first = -((-s) // every_s) * every_s
    t = first
    while t <= s + lookback_s:
        yield t
        t += every_s


def alert_windows(cands, lookback_s=60, every_s=10, k=20):
    per_tick = defaultdict(list)
    for m in cands:
        for t in ticks_of(m["event_time"], lookback_s, every_s):
            per_tick[t].append(m)
    out = {}
    for t, ms in per_tick.items():
        ms.sort(key=newest_key)
        for i, m in enumerate(ms[:k]):
            out[(t, m["transaction_id"])] = i + 1
    return out, {t: len(ms) for t, ms in per_tick.items()}


def alert_once(msgs, lateness_s=60):
    q = [
        m
        for m in msgs
        if m["transaction_id"] is not None
        and m["is_suspicious_rule"]
        and m["event_time"] is not None
        and (m["arrival"] - m["event_time"]).total_seconds() <= lateness_s
    ]
    return first_per_id(q)
