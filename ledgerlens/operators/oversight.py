"""Decisions and checks on top of the audit: payment release, late invoices, KPI drift, rule thresholds, serving layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decode import billing_day
from ledgerlens.functions.scoring import overbilling_rule, wrong_rate_rule
from ledgerlens.schemas import BATCH_TIMESTAMP, SERVING_LAYOUT

POSITION = ("partition_id", "record_offset")


def late_invoice_impact(decoded: DataFrame, snapshot_hours: float = 0) -> DataFrame:
    """Per billing day: invoices and billed amount, and how much of both came after the day's snapshot.

    ``decoded`` has the records' ``broker_time``. The snapshot of a day is taken
    ``snapshot_hours`` after the next day begins (UTC) and misses what arrives from then on.
    """
    snapshot = F.timestamp_seconds((F.unix_date("billing_day").cast("long") + 1) * 86_400 + int(snapshot_hours * 3_600))
    rows = decoded.withColumn("billing_day", billing_day()).where("billing_day IS NOT NULL")
    rows = rows.select("billing_day", "invoice_id", "billed_amount", (F.col("broker_time") >= snapshot).alias("late"))
    return rows.groupBy("billing_day").agg(
        F.count("invoice_id").alias("invoices"),
        F.count_if(F.col("late") & F.col("invoice_id").isNotNull()).alias("late_invoices"),
        F.coalesce(F.sum("billed_amount"), F.lit(0.0)).alias("total_billed"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("billed_amount"))), F.lit(0.0)).alias("late_billed"),
    )


def kpi_drift(history: DataFrame, risk_threshold: float = 0.5) -> DataFrame:
    """How each subcontractor's mean anomaly score and billed total moved between the two latest KPI snapshots.

    ``risk_move`` says who 'entered' or 'left' the high-risk group. A
    subcontractor missing from a snapshot has a null score there.
    """
    runs = history.select(BATCH_TIMESTAMP).distinct().orderBy(F.desc(BATCH_TIMESTAMP)).limit(2).collect()
    latest, previous = [*(run[0] for run in runs), None, None][:2]

    def at(time, column: str) -> Column:
        return F.max(F.when(F.col(BATCH_TIMESTAMP) == F.lit(time).cast("timestamp"), F.col(column)))

    moved = history.where(F.col(BATCH_TIMESTAMP).isin([run[0] for run in runs])) if runs else history
    moved = moved.groupBy("subcontractor_id").agg(
        at(previous, "avg_anomaly_score").alias("previous_score"),
        at(latest, "avg_anomaly_score").alias("latest_score"),
        (at(latest, "total_billed") - at(previous, "total_billed")).alias("billed_change"),
    )
    was, is_now = (F.coalesce(F.col(c) >= risk_threshold, F.lit(False)) for c in ("previous_score", "latest_score"))
    return moved.select(
        "subcontractor_id",
        "previous_score",
        "latest_score",
        (F.col("latest_score") - F.col("previous_score")).alias("score_change"),
        F.round("billed_change", 2).alias("billed_change"),
        F.when(is_now & ~was, "entered").when(was & ~is_now, "left").alias("risk_move"),
    )


def payment_decisions(classified: DataFrame, interventions: DataFrame) -> DataFrame:
    """Whether each received invoice may be paid, or the first reason to hold it.

    ``classified`` holds scored records with their position, ``broker_time`` and
    ``is_valid``. Only the first valid record of an intervention can be paid. It
    is found by an aggregate and joined back by its position, so an
    intervention with very many invoices puts no load on a single task.
    """
    known = interventions.select("intervention_id").distinct().withColumn("has_work_order", F.lit(True))
    first = classified.where("is_valid").groupBy("intervention_id").agg(
        F.min(F.struct("broker_time", *POSITION)).alias("first")
    )
    first = first.join(known, "intervention_id", "left").select(
        *[F.col(f"first.{c}").alias(c) for c in POSITION], F.coalesce("has_work_order", F.lit(False)).alias("has_work_order")
    )
    reason = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("has_work_order").isNull(), "duplicate")
        .when(~F.col("has_work_order"), "no_work_order")
        .when(F.col("anomaly_score") > 0, "anomalous")
    )
    decided = classified.join(first, [*POSITION], "left").withColumn("hold_reason", reason)
    payable = F.when(F.col("hold_reason").isNull(), F.col("billed_amount")).otherwise(0.0)
    return decided.select(
        *POSITION, "invoice_id", "intervention_id", "subcontractor_id", "hold_reason", payable.alias("payable")
    )


def threshold_backtest(decoded: DataFrame, factor_percents: Sequence[int] = tuple(range(100, 151, 5))) -> DataFrame:
    """Precision and recall of both rules against the labelled faults, for each factor, in one pass over the invoices."""
    measures, rows = [], []
    for name, rule_with in (("overbilling", overbilling_rule), ("wrong_rate", wrong_rate_rule)):
        labelled = F.col("anomaly_type") == name
        measures.append(F.count_if(labelled).alias(name))
        for percent in factor_percents:
            flagged = rule_with(percent / 100).condition()
            measures += [F.count_if(flagged).alias(f"{name}_{percent}"), F.count_if(flagged & labelled).alias(f"{name}_{percent}_hits")]
            counts = [F.col(f"{name}_{percent}").alias("flagged"), F.col(name).alias("labelled"), F.col(f"{name}_{percent}_hits").alias("hits")]
            rows.append(F.struct(F.lit(name).alias("rule"), F.lit(percent).alias("factor_percent"), *counts))
    return decoded.agg(*measures).select(F.inline(F.array(*rows))).select(
        "*", F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "labelled").alias("recall")
    )


def layout_problems(rows: DataFrame, table: str) -> DataFrame:
    """For each declared column of a serving table: rows to load, nulls, and texts that are too long for it."""
    measures, lines = [F.count(F.lit(1)).alias("row_count")], []
    for position, (name, declared) in enumerate(SERVING_LAYOUT[table].items(), 1):
        limit = int(declared[8:-1]) if declared.startswith("varchar(") else None
        too_long = F.count_if(F.length(name) > limit) if limit else F.count_if(F.lit(False))
        measures += [F.count_if(F.col(name).isNull()).alias(f"{name}_nulls"), too_long.alias(f"{name}_long")]
        fixed = {"table_name": table, "position": position, "column_name": name, "declared_type": declared}
        counted = {"row_count": "row_count", "null_values": f"{name}_nulls", "too_long": f"{name}_long"}
        lines.append(F.struct(*[F.lit(v).alias(k) for k, v in fixed.items()], *[F.col(v).alias(k) for k, v in counted.items()]))
    return rows.agg(*measures).select(F.inline(F.array(*lines)))
