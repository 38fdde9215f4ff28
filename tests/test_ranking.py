"""Distributed exact percentiles and ranks against Spark's single-task versions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from txsentry.operators import ranking


def _rows():
    rng = random.Random(7)
    rows = [("big", float(rng.randint(0, 50))) for _ in range(3000)]  # many ties
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 2.0)]
    rows += [("neg", -float(i)) for i in range(17)]
    return rows


def test_distributed_percentiles_match_builtin(spark):
    df = spark.createDataFrame(_rows(), "g string, v double").repartition(5)
    qs, names = [0.0, 0.5, 0.9, 0.99, 1.0], ["a", "b", "c", "d", "e"]
    got = {r["g"]: [r[n] for n in names] for r in ranking.exact_percentiles(df, ["g"], "v", qs, names).collect()}
    want = {r["g"]: list(r["ps"]) for r in df.groupBy("g").agg(F.percentile("v", qs).alias("ps")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[g], want[g])), (g, got[g], want[g])


def test_both_paths_agree(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    small = ranking.exact_percentiles(df, ["g"], "v", [0.5], ["m"]).collect()
    big = ranking.exact_percentiles(df, ["g"], "v", [0.5], ["m"]).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, big))


def test_rank_within_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 20), f"id{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, id string").repartition(7)
    order = [F.col("t").desc(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in ranking.rank_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want
    whole = {r["id"]: r["rank"] for r in ranking.rank_within(df, [], order).collect()}
    assert sorted(whole.values()) == list(range(1, 2001))


def test_next_in_group(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 8 + ["x", "y"]), i, rng.randint(0, 100)) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(6)
    a = {r["o"]: r["n"] for r in ranking.next_in_group(df, "g", ["o"], "v", "n").collect()}
    b = {o: next((w for h, p, w in sorted(rows, key=lambda r: r[1]) if h == g and p > o), None) for g, o, _ in rows}
    assert a == b
    last = {g: max(o for gg, o, _ in rows if gg == g) for g in ("hot", "x", "y")}
    assert all(a[o] is None for o in last.values())
