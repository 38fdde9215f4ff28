"""The learned risk score: fitted profiles, and held-out agreement with known large payments."""

import datetime as dt
import decimal
import math

import numpy as np
from pyspark.sql import functions as F

from txsentry.operators import risk
from txsentry.plans import ingest_jobs

HISTORY = "transaction_id string, user_id int, amount decimal(20,2), currency string, merchant_id int, location string, created_at timestamp"
MESSAGES = "transaction_id string, user_id int, amount double, currency string, merchant_id int, location string, arrival timestamp"


def day(n):
    return dt.datetime(2025, 3, n, 12, tzinfo=dt.timezone.utc)


def stored(spark, payments):
    rows = [(f"h{i}", u, decimal.Decimal(a), c, m, l, day(d)) for i, (u, a, c, m, l, d) in enumerate(payments)]
    return spark.createDataFrame(rows, HISTORY)


# Made-up stored payments of one user.
USUAL = [(1, a, "VND", 10, "A", d) for d, a in enumerate(("100.00", "120.00", "80.00", "110.00", "95.00", "105.00"), 1)]


def test_profiles_add_up_over_days(spark):
    got = {r["_from"].day: r for r in risk.daily_profiles(stored(spark, [*USUAL, (1, "7.00", "USD", 1, "A", 1)]), ["user_id", "currency"]).filter("currency = 'VND'").collect()}
    xs = np.log10([100, 120, 80])
    assert got[3]["n"] == 3 and math.isclose(got[3]["sx"], xs.sum()) and math.isclose(got[3]["sxx"], (xs**2).sum())
    assert got[3]["_to"].day == 4 and got[6]["_to"] is None


def test_unusual_amount_and_new_merchant_raise_risk(spark):
    msgs = spark.createDataFrame(
        [("usual", 1, 100.0, "VND", 10, "A", day(9)), ("big", 1, 50000.0, "VND", 10, "A", day(9)), ("new_shop", 1, 100.0, "VND", 99, "A", day(9)),
         ("none", 1, None, "VND", 10, "A", day(9)), ("early", 1, 100.0, "VND", 10, "A", day(1)), ("dollars", 1, 100.0, "USD", 10, "A", day(9))],
        MESSAGES,
    )
    got = {r["transaction_id"]: r for r in risk.score(msgs, stored(spark, USUAL)).collect()}
    assert got["big"]["risk_score"] > 0.99 and got["big"]["risky"]
    assert got["usual"]["risk_score"] < 0.8 and not got["usual"]["risky"]
    assert got["new_shop"]["new_merchant"] and got["new_shop"]["risk_score"] > got["usual"]["risk_score"]
    assert got["none"]["risk_score"] == 0.0
    assert [got[i]["user_history"] for i in ("usual", "early", "dollars")] == [6, 0, 0]
    assert got["early"]["new_merchant"] and not got["usual"]["new_merchant"]


def test_a_payment_is_not_judged_by_its_own_stored_row(spark):
    # The payment h6 is stored on day 7 and sent again on day 9.
    msgs = spark.createDataFrame([("h6", 1, 9000.0, "VND", 55, "Z", day(d)) for d in (7, 9)], MESSAGES)
    with_own = risk.score(msgs, stored(spark, [*USUAL, (1, "9000.00", "VND", 55, "Z", 7)])).collect()
    without = risk.score(msgs, stored(spark, USUAL)).collect()
    assert {r["risk_score"] for r in with_own} == {r["risk_score"] for r in without}
    assert all(r["new_merchant"] and r["new_location"] for r in with_own)


def test_held_out_messages_rank_large_payments_first(spark, tables_dir):
    """Profiles come from the stored history; messages arriving after it are held out.

    On them the score should rank rule-flagged (large) payments above the
    rest: the area under the ROC curve must clearly beat chance.
    """
    scored = ingest_jobs.learned_risk_scores(spark, tables_dir)
    held_out = scored.filter(F.col("arrival") >= F.lit(dt.datetime(2025, 3, 22, tzinfo=dt.timezone.utc)))
    rows = [(r["risk_score"], r["is_suspicious_rule"]) for r in held_out.select("risk_score", "is_suspicious_rule").collect()]
    pos = [s for s, f in rows if f]
    neg = [s for s, f in rows if not f]
    assert pos and neg
    neg_sorted = np.sort(np.array(neg))
    wins = sum(np.searchsorted(neg_sorted, s, side="left") + 0.5 * (np.searchsorted(neg_sorted, s, side="right") - np.searchsorted(neg_sorted, s, side="left")) for s in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.85, auc
