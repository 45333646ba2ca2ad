"""The two billing rules and the anomaly score.

A rule flags a row when an actual figure exceeds a base figure times a
factor, compared strictly in double arithmetic (3.45 hours on 3.0 is flagged
because 3.0 * 1.15 is 3.4499999999999997). A null operand gives a null flag;
the score counts a null flag as not fired and is never null. NaN sorts above
every number, so a NaN actual figure fires its rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``flag`` := ``actual`` > ``base`` * ``factor``; contributes ``weight`` to the score."""

    flag: str
    actual: str
    base: str
    factor: float
    weight: float = 0.5

    def condition(self) -> Column:
        return F.col(self.actual) > F.col(self.base) * F.lit(float(self.factor))


# Default thresholds: billed hours above real hours + 15 %, rate above contract + 10 %.
OVERBILLING_FACTOR = 1.15
WRONG_RATE_FACTOR = 1.10


def overbilling_rule(factor: float = OVERBILLING_FACTOR) -> Rule:
    return Rule("is_overbilling", "billed_duration", "real_duration", factor)


def wrong_rate_rule(factor: float = WRONG_RATE_FACTOR) -> Rule:
    return Rule("is_wrong_rate", "rate_applied", "contract_rate", factor)


DEFAULT_RULES: tuple[Rule, ...] = (overbilling_rule(), wrong_rate_rule())


def flag_overbilling(df: DataFrame, factor: float = OVERBILLING_FACTOR) -> DataFrame:
    """Add ``is_overbilling``: billed hours above real hours times ``factor``."""
    rule = overbilling_rule(factor)
    return df.withColumn(rule.flag, rule.condition())


def flag_wrong_rate(df: DataFrame, factor: float = WRONG_RATE_FACTOR) -> DataFrame:
    """Add ``is_wrong_rate``: applied rate above contract rate times ``factor``."""
    rule = wrong_rate_rule(factor)
    return df.withColumn(rule.flag, rule.condition())


def score_invoices(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add one flag column per rule and ``anomaly_score`` = sum of fired weights."""
    flags = [rule.condition().alias(rule.flag) for rule in rules]
    score = F.lit(0.0)
    for rule in rules:
        score = score + F.when(F.col(rule.flag), F.lit(float(rule.weight))).otherwise(F.lit(0.0))
    return df.select("*", *flags).withColumn("anomaly_score", score)


def scoring_rules(overbilling_factor: float = OVERBILLING_FACTOR, wrong_rate_factor: float = WRONG_RATE_FACTOR):
    """The two default rules with custom factors."""
    return (overbilling_rule(overbilling_factor), wrong_rate_rule(wrong_rate_factor))


# DuckDB text of the scoring over the ``decoded`` CTE (reference SQL for tests).
SCORED_INVOICES_SQL = """
scored AS (
  SELECT *,
         billed_duration > real_duration * 1.15 AS is_overbilling,
         rate_applied > contract_rate * 1.10 AS is_wrong_rate,
         (CASE WHEN billed_duration > real_duration * 1.15 THEN 0.5 ELSE 0.0 END)
         + (CASE WHEN rate_applied > contract_rate * 1.10 THEN 0.5 ELSE 0.0 END) AS anomaly_score
  FROM decoded
)
"""
