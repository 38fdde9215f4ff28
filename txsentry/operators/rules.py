"""User-defined flag rules.

A rule list is configuration: a handful of rows naming conditions on the
amount, currency and merchant. It is compiled into column expressions, one
``when`` per rule, so evaluating every rule on every message is a single
projection in generated code: no join, no shuffle. People write the list, so
it does not grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.functions.literals import number


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str
    min_amount: float | None = None
    currency: str | None = None
    merchant_id: int | None = None
    enabled: bool = True

    def condition(self) -> Column:
        """True when every condition the rule sets holds; a null condition is no test."""
        cond = F.lit(bool(self.enabled))
        if self.min_amount is not None:
            cond = cond & F.coalesce(F.col("amount") > number(self.min_amount), F.lit(False))
        if self.currency is not None:
            cond = cond & F.coalesce(F.col("currency") == F.lit(self.currency), F.lit(False))
        if self.merchant_id is not None:
            cond = cond & F.coalesce(F.col("merchant_id") == F.lit(int(self.merchant_id)), F.lit(False))
        return cond


def load_rules(rule_table: DataFrame) -> list[Rule]:
    """Read a rule table into rules ordered by id."""
    cols = ["rule_id", "rule_name", "min_amount", "currency", "merchant_id", "enabled"]
    rows = rule_table.select(*cols).orderBy("rule_id").collect()
    return [
        Rule(r.rule_id, r.rule_name, r.min_amount, r.currency, r.merchant_id, bool(r.enabled)) for r in rows
    ]


def amount_rule(threshold: float, name: str = "amount_over_threshold") -> Rule:
    """The default rule: amount strictly above the threshold."""
    return Rule(0, name, min_amount=threshold)


def fired_rules(rule_list: list[Rule], label: str = "name") -> Column:
    """Names (or ids) of the rules that fire, in rule-id order."""
    def value(rule: Rule) -> Column:
        return F.lit(rule.rule_name) if label == "name" else F.lit(rule.rule_id)

    empty = F.array().cast("array<string>" if label == "name" else "array<bigint>")
    ordered = sorted(rule_list, key=lambda r: r.rule_id)
    if not ordered:
        return empty
    # A concatenation of one-element arrays compiles to generated code, unlike
    # filtering nulls out of one array with a lambda.
    return F.concat(*[F.when(r.condition(), F.array(value(r))).otherwise(empty) for r in ordered])


def any_rule(rule_list: list[Rule]) -> Column:
    """True when at least one rule fires."""
    cond = F.lit(False)
    for r in rule_list:
        cond = cond | r.condition()
    return cond


def apply_rules(decoded: DataFrame, rule_list: list[Rule]) -> DataFrame:
    """Add ``fired`` (names of firing rules) and ``flagged`` (any rule fired)."""
    return decoded.withColumn("fired", fired_rules(rule_list)).withColumn("flagged", any_rule(rule_list))


def apply_column_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Evaluate rules given as named boolean columns, in the given order.

    Adds ``fired`` (names of the rules whose column is true; null counts as
    not firing) and ``flagged``. The amount rule is
    ``{"amount_over_threshold": col("amount") > 30000}``.
    """
    if not rules:
        fired = F.array().cast("array<string>")
    else:
        fired = F.array_compact(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
        )
    return df.withColumn("fired", fired).withColumn("flagged", F.size("fired") > 0)


def rule_hit_counts(decoded: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per rule, the messages it fires on and the distinct transaction ids among them.

    Every rule of the table appears, disabled ones with zeros. The distinct
    count groups by (rule, id) first, so a rule that fires on every message
    still spreads over all tasks.
    """
    rule_list = load_rules(rule_table)
    hits = decoded.select("transaction_id", F.explode(fired_rules(rule_list, label="id")).alias("rule_id"))
    counts = hits.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    return (
        rule_table.select("rule_id", "rule_name")
        .join(counts, on="rule_id", how="left")
        .select(
            "rule_id",
            "rule_name",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        )
    )


def rule_outcomes(history: DataFrame, outcomes: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per rule, the decided payments it flags, and how many of them are frauds (precision) and of all frauds (recall).

    Disabled rules are judged too, as if they were enabled. All rules are
    counted in one pass over the payments.
    """
    decided = history.join(outcomes.select("transaction_id", "confirmed_fraud"), "transaction_id")
    fraud = F.coalesce("confirmed_fraud", F.lit(False))
    counts = [
        F.struct(F.lit(rule.rule_id).cast("long").alias("rule_id"), F.count_if(fires).alias("flagged"), F.count_if(fires & fraud).alias("frauds"))
        for rule in load_rules(rule_table)
        for fires in [replace(rule, enabled=True).condition()]
    ]
    none = F.array().cast("array<struct<rule_id:bigint,flagged:bigint,frauds:bigint>>")
    summed = decided.agg(F.count_if(fraud).alias("all_frauds"), (F.array(*counts) if counts else none).alias("rules"))
    judged = summed.select("all_frauds", F.inline("rules"))
    share = lambda total: F.when(F.col(total) > 0, F.col("frauds") / F.col(total))
    return rule_table.select("rule_id", "rule_name", "enabled").join(judged, "rule_id").select(
        "rule_id", "rule_name", "enabled", "flagged", "frauds", share("flagged").alias("precision"), share("all_frauds").alias("recall")
    )
