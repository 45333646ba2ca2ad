"""Jobs that look back over the whole topic: rebilled work, risk at receipt, change days and KPIs of any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.common import decoded_invoices, scored_invoices, with_decoded, with_scored
from ledgerlens.operators import history
from ledgerlens.plans.incremental import StateTable
from ledgerlens.session import work_dir
from ledgerlens.sources import tables

PERIODS = (
    (dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
    (dt.date(2026, 2, 15), dt.date(2026, 3, 14)),
    (dt.date(2026, 3, 1), dt.date(2026, 6, 30)),
)
# The summaries take in the topic in three parts, cut at these times.
INTAKE_CUTS = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))


def rebilled_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work that was probably billed again under a new intervention id."""
    return history.rebilled_work(decoded_invoices(spark, data_dir), tables.interventions(spark, data_dir))


REBILLED_WORK_SQL = with_decoded(
    """
, billed AS (
  SELECT intervention_id, round(sum(billed_amount), 2) AS billed_again
  FROM (SELECT DISTINCT invoice_id, intervention_id, subcontractor_id, billed_amount, expected_amount, billed_duration,
               real_duration, rate_applied, contract_rate, billing_date, anomaly_type FROM decoded WHERE invoice_id IS NOT NULL)
  GROUP BY intervention_id
), jobs AS (
  SELECT w.*, lower(trim(location, ' ')) AS place, billed_again
  FROM (SELECT DISTINCT * FROM interventions) w JOIN billed USING (intervention_id)
  WHERE real_duration > 0 AND isfinite(real_duration)
)
SELECT a.intervention_id AS first_id, b.intervention_id AS second_id, b.technician_id, b.subcontractor_id, b.billed_again
FROM jobs a JOIN jobs b
  ON a.technician_id = b.technician_id AND a.intervention_type = b.intervention_type AND a.place = b.place
 AND (a.start_time, a.intervention_id) < (b.start_time, b.intervention_id)
 AND b.start_time <= a.start_time + INTERVAL 168 HOURS
 AND greatest(a.real_duration, b.real_duration) <= 1.15::DOUBLE * least(a.real_duration, b.real_duration)
"""
)


def risk_at_receipt(spark: SparkSession, data_dir: str, risk_threshold: float = 0.5) -> DataFrame:
    """For each invoice record, what the audit knew of its subcontractor when it arrived."""
    scored = scored_invoices(spark, data_dir, keep=("partition_id", "record_offset", "broker_time"))
    return history.risk_at_receipt(scored, risk_threshold)


RISK_AT_RECEIPT_SQL = with_scored(
    """
, snapshots AS (
  SELECT t.day, s.subcontractor_id, count(s.invoice_id) AS known_invoices, avg(s.anomaly_score) AS known_score
  FROM (SELECT DISTINCT broker_time::DATE AS day FROM scored) t JOIN scored s ON s.broker_time::DATE < t.day
  GROUP BY t.day, s.subcontractor_id
)
SELECT s.partition_id, s.record_offset, s.subcontractor_id, s.anomaly_score,
       coalesce(k.known_invoices, 0) AS known_invoices, k.known_score, coalesce(k.known_score >= 0.5, false) AS known_high_risk
FROM scored s LEFT JOIN snapshots k
  ON k.day = s.broker_time::DATE AND k.subcontractor_id IS NOT DISTINCT FROM s.subcontractor_id
"""
)


def subcontractor_change_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each subcontractor's billing behaviour changed most."""
    return history.change_days(scored_invoices(spark, data_dir, keep=("broker_time",)))


SUBCONTRACTOR_CHANGE_DAY_SQL = with_scored(
    """
, given AS (
  SELECT subcontractor_id, broker_time::DATE AS day, (anomaly_score * 2)::HUGEINT AS halves FROM scored WHERE subcontractor_id IS NOT NULL
), totals AS (
  SELECT subcontractor_id, count(*)::HUGEINT AS n, sum(halves)::HUGEINT AS a FROM given GROUP BY subcontractor_id
), shifts AS (
  SELECT d.subcontractor_id, d.day, count(*)::HUGEINT AS n, sum(g.halves)::HUGEINT AS a
  FROM (SELECT DISTINCT subcontractor_id, day FROM given) d
  JOIN given g ON g.subcontractor_id = d.subcontractor_id AND g.day < d.day
  GROUP BY d.subcontractor_id, d.day
), best AS (
  SELECT s.* FROM shifts s JOIN totals t USING (subcontractor_id) WHERE s.a * t.n <> t.a * s.n
  QUALIFY row_number() OVER (PARTITION BY s.subcontractor_id ORDER BY abs(s.a * t.n - t.a * s.n) DESC, s.day) = 1
)
SELECT t.subcontractor_id, b.day AS change_day,
       coalesce(b.a / b.n, t.a / t.n) / 2 AS score_before,
       coalesce((t.a - b.a) / (t.n - b.n), t.a / t.n) / 2 AS score_after
FROM totals t LEFT JOIN best b USING (subcontractor_id)
"""
)


def period_kpis(spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Subcontractor KPIs of any periods, answered from daily summaries that take in the topic part by part."""
    summaries = StateTable(spark, work_dir(spark, "day-summaries"), history.DAY_SUMMARY_SCHEMA)
    scored, when = scored_invoices(spark, data_dir, keep=("broker_time",)), F.col("broker_time")
    first, second = map(F.lit, INTAKE_CUTS)
    for name, part in (("1", when < first), ("2", (when >= first) & (when < second)), ("3", when >= second)):
        new = history.day_summaries(scored.where(part))
        summaries.merge(name, lambda state, new=new: history.merge_day_summaries(state, new))
    return history.period_kpis(summaries.state(), periods)
