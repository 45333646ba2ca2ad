"""Jobs for the accounts: settlement of billed work, and accruals for work not billed yet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.common import decoded_invoices, with_decoded
from ledgerlens.jobs.lake import INVOICE_VALIDATION_QUARANTINE_SQL
from ledgerlens.jobs.quality import ENVELOPE
from ledgerlens.operators import settlement
from ledgerlens.operators.quality import validation_reason
from ledgerlens.schemas import INVOICE_FIELDS
from ledgerlens.sources import tables

MONTH_STARTS = tuple(dt.date(2026, month, 1) for month in range(2, 8))

# One row per work order with its value: true hours by contract rate.
_PRICED_SQL = """
  SELECT DISTINCT w.intervention_id, w.subcontractor_id, w.start_time, w.real_duration,
         CAST(round(CAST(w.real_duration AS DECIMAL(18,6)) * CAST(s.contract_rate AS DECIMAL(18,6)), 2) AS DOUBLE) AS value
  FROM interventions w LEFT JOIN subcontractors s USING (subcontractor_id)
"""


def billing_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subcontractor billed for each work order, what it was owed, and the excess to claim back."""
    valid = decoded_invoices(spark, data_dir, keep=ENVELOPE).where(validation_reason().isNull())
    return settlement.settle_billing(valid, tables.interventions(spark, data_dir), tables.subcontractors(spark, data_dir))


BILLING_SETTLEMENT_SQL = with_decoded(
    f"""
, checked AS ({INVOICE_VALIDATION_QUARANTINE_SQL}
), invoices AS (
  SELECT DISTINCT {", ".join(INVOICE_FIELDS)} FROM decoded JOIN checked USING (partition_id, record_offset) WHERE is_valid
), billed AS (
  SELECT intervention_id, upper(trim(subcontractor_id, ' ')) AS subcontractor_id, count(*) AS invoices,
         round(sum(billed_amount), 2) AS billed
  FROM invoices GROUP BY 1, 2
), owing AS (
  SELECT b.*, CASE WHEN p.intervention_id IS NULL OR p.value < 0 THEN 0 ELSE p.value END AS owed
  FROM billed b LEFT JOIN ({_PRICED_SQL}) p
    ON b.intervention_id = p.intervention_id AND b.subcontractor_id = upper(trim(p.subcontractor_id, ' '))
)
SELECT *, round(billed - owed, 2) AS excess FROM owing
"""
)


def month_end_accruals(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.date] = MONTH_STARTS) -> DataFrame:
    """The value of work that was finished but not yet invoiced when each month began."""
    decoded = decoded_invoices(spark, data_dir, keep=("broker_time",))
    return settlement.accrue_unbilled_work(
        decoded, tables.interventions(spark, data_dir), tables.subcontractors(spark, data_dir), cutoffs
    )


MONTH_END_ACCRUALS_SQL = with_decoded(
    f"""
, cutoffs AS (SELECT CAST(unnest(range(DATE '2026-02-01', DATE '2026-07-02', INTERVAL 1 MONTH)) AS DATE) AS cutoff)
, finished AS (
  SELECT *, start_time + to_seconds(CAST(round(CAST(real_duration AS DECIMAL(18,6)) * 3600, 0) AS BIGINT)) AS end_time
  FROM ({_PRICED_SQL}) WHERE real_duration > 0 AND isfinite(real_duration)
)
SELECT cutoff, subcontractor_id, count(*) AS open_work_orders, count(*) - count(value) AS unpriced,
       coalesce(round(sum(value), 2), 0) AS accrued
FROM cutoffs c JOIN finished f ON f.end_time <= c.cutoff
WHERE NOT EXISTS (
  SELECT 1 FROM decoded d
  WHERE d.intervention_id = f.intervention_id AND d.invoice_id IS NOT NULL AND timezone('UTC', d.broker_time) < c.cutoff
)
GROUP BY cutoff, subcontractor_id
"""
)
