"""Jobs that act on the audit: release payments, size late invoices, follow KPI drift, test thresholds and the serving layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scoring import score_invoices
from ledgerlens.jobs.common import DUPLICATES_CTE_SQL, KPIS_CTE_SQL, decoded_invoices, scored_invoices, with_decoded, with_scored
from ledgerlens.jobs.lake import DEFAULT_BATCH_TIME, INVOICE_VALIDATION_QUARANTINE_SQL
from ledgerlens.operators import oversight
from ledgerlens.operators.audit import duplicate_invoices, stamp_batch, subcontractor_kpis
from ledgerlens.operators.quality import classify_records
from ledgerlens.plans.batch import append_kpi_snapshot, write_payments
from ledgerlens.schemas import SERVING_LAYOUT
from ledgerlens.session import work_dir
from ledgerlens.sources import tables

# KPI runs that the drift report compares: each sees the records before its cut.
DRIFT_CUTS = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc), None)


def late_invoice_impact(spark: SparkSession, data_dir: str, snapshot_hours: float = 0) -> DataFrame:
    """Per billing day, how many invoices and how much billed the day's KPI snapshot missed."""
    return oversight.late_invoice_impact(decoded_invoices(spark, data_dir, keep=("broker_time",)), snapshot_hours)


LATE_INVOICE_IMPACT_SQL = with_decoded(
    """
, days AS (
  SELECT invoice_id, billed_amount, broker_time,
         CASE WHEN regexp_full_match(substr(billing_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(substr(billing_date, 1, 10) AS DATE) END AS billing_day
  FROM decoded
), timed AS (
  SELECT *, broker_time >= CAST(billing_day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS late FROM days WHERE billing_day IS NOT NULL
)
SELECT billing_day, count(invoice_id) AS invoices, count(invoice_id) FILTER (WHERE late) AS late_invoices,
       coalesce(sum(billed_amount), 0) AS total_billed, coalesce(sum(billed_amount) FILTER (WHERE late), 0) AS late_billed
FROM timed GROUP BY billing_day
"""
)


def subcontractor_kpi_drift(spark: SparkSession, data_dir: str, risk_threshold: float = 0.5) -> DataFrame:
    """Whose anomaly score and billing moved between the two latest KPI snapshots."""
    history = f"{work_dir(spark, 'drift-history')}/history"
    scored = scored_invoices(spark, data_dir, keep=("broker_time",))
    for day, cut in enumerate(DRIFT_CUTS):
        seen = scored if cut is None else scored.where(F.col("broker_time") < F.lit(cut))
        append_kpi_snapshot(seen, history, DEFAULT_BATCH_TIME + dt.timedelta(days=day))
    return oversight.kpi_drift(spark.read.parquet(history), risk_threshold)


SUBCONTRACTOR_KPI_DRIFT_SQL = with_scored(
    """
, runs AS (
  SELECT subcontractor_id, 1 AS run, avg(anomaly_score) AS score, sum(billed_amount) AS billed
  FROM scored WHERE broker_time < TIMESTAMPTZ '2026-05-01 00:00:00+00' GROUP BY subcontractor_id
  UNION ALL
  SELECT subcontractor_id, 2, avg(anomaly_score), sum(billed_amount) FROM scored GROUP BY subcontractor_id
), both_runs AS (
  SELECT subcontractor_id, max(score) FILTER (WHERE run = 1) AS previous_score, max(score) FILTER (WHERE run = 2) AS latest_score,
         max(billed) FILTER (WHERE run = 2) - max(billed) FILTER (WHERE run = 1) AS billed_change
  FROM runs GROUP BY subcontractor_id
)
SELECT subcontractor_id, previous_score, latest_score, latest_score - previous_score AS score_change,
       round(billed_change, 2) AS billed_change,
       CASE WHEN coalesce(latest_score >= 0.5, false) AND NOT coalesce(previous_score >= 0.5, false) THEN 'entered'
            WHEN coalesce(previous_score >= 0.5, false) AND NOT coalesce(latest_score >= 0.5, false) THEN 'left' END AS risk_move
FROM both_runs
"""
)


def payment_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for every received invoice whether it is paid or held, and write the payment and the hold table."""
    decoded = decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset", "broker_time", "value"))
    classified = score_invoices(classify_records(decoded).drop("value"))
    folder = work_dir(spark, "payments")
    decisions = oversight.payment_decisions(classified, tables.interventions(spark, data_dir))
    return write_payments(decisions, f"{folder}/payments", f"{folder}/holds")


PAYMENT_RELEASE_SQL = (
    INVOICE_VALIDATION_QUARANTINE_SQL.rsplit("SELECT", 1)[0].rstrip()
    + """
, ordered AS (
  SELECT d.*, r.reason, row_number() OVER (
           PARTITION BY r.reason IS NULL, d.intervention_id ORDER BY d.broker_time, d.partition_id, d.record_offset) AS place
  FROM decoded d JOIN reasons r USING (partition_id, record_offset)
), held AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'invalid'
                 WHEN place > 1 THEN 'duplicate'
                 WHEN intervention_id NOT IN (SELECT intervention_id FROM interventions) THEN 'no_work_order'
                 WHEN billed_duration > real_duration * 1.15 OR rate_applied > contract_rate * 1.10 THEN 'anomalous' END AS hold_reason
  FROM ordered
)
SELECT partition_id, record_offset, invoice_id, intervention_id, subcontractor_id, hold_reason,
       CASE WHEN hold_reason IS NULL THEN billed_amount ELSE 0 END AS payable
FROM held
"""
)


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each scoring rule finds the labelled faults at factors from 1.00 to 1.50."""
    return oversight.threshold_backtest(decoded_invoices(spark, data_dir))


RULE_THRESHOLD_BACKTEST_SQL = with_decoded(
    """
, measured AS (
  SELECT 'overbilling' AS rule, billed_duration AS actual, real_duration AS base, anomaly_type FROM decoded
  UNION ALL
  SELECT 'wrong_rate', rate_applied, contract_rate, anomaly_type FROM decoded
), flags AS (
  SELECT rule, CAST(p AS INTEGER) AS factor_percent, coalesce(actual > base * (p / 100), false) AS flagged,
         coalesce(anomaly_type = rule, false) AS labelled
  FROM measured, range(100, 151, 5) AS f(p)
)
SELECT rule, factor_percent, count(*) FILTER (WHERE flagged) AS flagged, count(*) FILTER (WHERE labelled) AS labelled,
       count(*) FILTER (WHERE flagged AND labelled) AS hits,
       count(*) FILTER (WHERE flagged AND labelled) / nullif(count(*) FILTER (WHERE flagged), 0) AS precision,
       count(*) FILTER (WHERE flagged AND labelled) / nullif(count(*) FILTER (WHERE labelled), 0) AS recall
FROM flags GROUP BY rule, factor_percent
"""
)


def serving_layout_check(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Whether the audit's results fit the declared columns of both serving tables."""
    scored = scored_invoices(spark, data_dir)
    kpis = oversight.layout_problems(stamp_batch(subcontractor_kpis(scored), at), "subcontractor_kpis")
    return kpis.unionByName(oversight.layout_problems(stamp_batch(duplicate_invoices(scored), at), "duplicate_invoices"))


SERVING_LAYOUT_CHECK_SQL = with_scored(
    KPIS_CTE_SQL
    + DUPLICATES_CTE_SQL
    + "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {position} AS position, '{column}' AS column_name, '{declared}' AS declared_type,"
        f" count(*) AS row_count, count(*) FILTER (WHERE {column} IS NULL) AS null_values,"
        f" {f'count(*) FILTER (WHERE length({column}) > 50)' if declared == 'varchar(50)' else '0'} AS too_long"
        f" FROM (SELECT *, now() AS batch_timestamp FROM {source})"
        for table, source in (("subcontractor_kpis", "kpis"), ("duplicate_invoices", "dups"))
        for position, (column, declared) in enumerate(SERVING_LAYOUT[table].items(), 1)
    )
)
