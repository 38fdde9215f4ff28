"""Flag rules that change: each message is judged by the rules in force when it arrived.

A rule table with versions is configuration that people write, like the plain
rule list. Each rule becomes one column expression that picks its version by
the message's arrival, so all rules and versions are one projection.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.operators.rules import Rule
from txsentry.schemas import RULE_DEF

# One row per version of a rule; of versions that start together, the highest number counts.
RULE_VERSION = T.StructType(
    [f for f in RULE_DEF if f.name != "updated_at"]
    + [T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType())]
)


def load_rule_versions(table: DataFrame) -> list[list[tuple[int, Rule]]]:
    """Each rule's versions with their start in microseconds, the newest first; rules in order of their ids.

    A version without a start is not in force yet.
    """
    rows = table.filter("valid_from IS NOT NULL").withColumn("start", F.unix_micros("valid_from"))
    rows = sorted(rows.distinct().collect(), key=lambda r: (r.rule_id, -r.start, -(r.version or 0)))
    return [
        [(r.start, Rule(r.rule_id, r.rule_name, r.min_amount, r.currency, r.merchant_id, bool(r.enabled))) for r in versions]
        for _, versions in groupby(rows, key=lambda r: r.rule_id)
    ]


def fired_by_version(versions: list[list[tuple[int, Rule]]], arrival: str = "arrival") -> Column:
    """Names of the rules that fire in the version in force at ``arrival``, in rule-id order."""
    none = F.array().cast("array<string>")
    at = F.unix_micros(arrival)
    fired = []
    for of_rule in versions:
        chosen = F.when(F.lit(False), none)
        for start, rule in of_rule:
            chosen = chosen.when(at >= F.lit(start), F.when(rule.condition(), F.array(F.lit(rule.rule_name))).otherwise(none))
        fired.append(chosen.otherwise(none))
    return F.concat(*fired) if fired else none


def apply_rule_versions(decoded: DataFrame, versions: list[list[tuple[int, Rule]]]) -> DataFrame:
    """Add ``fired`` (names of the firing rules) and ``flagged`` (any rule fired)."""
    return decoded.withColumn("fired", fired_by_version(versions)).withColumn("flagged", F.size("fired") > 0)
