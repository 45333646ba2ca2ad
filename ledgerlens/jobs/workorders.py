"""Jobs over work orders and contracts, alone or checked against invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.encode import encode_interventions, encode_invoices
from ledgerlens.jobs.common import decoded_invoices, scored_invoices, with_decoded, with_scored
from ledgerlens.operators import billing, reconcile
from ledgerlens.session import work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.topic import write_messages_to_folder

# Billing time stamped on invoices priced from work orders, unless given.
DEFAULT_BILLED_AT = dt.datetime(2026, 7, 1, 0, 0, 0)

_WO_CTE = "wo AS (SELECT DISTINCT ON (intervention_id) * FROM interventions)"
_END_TIME_SQL = (
    "start_time + to_seconds(CAST(round(CAST(real_duration AS DECIMAL(20,10)) * 3600, 0) AS BIGINT))"
)


def _cents(a: str, b: str) -> str:
    return f"CAST(round(CAST({a} AS DECIMAL(20,10)) * CAST({b} AS DECIMAL(20,10)), 2) AS DOUBLE)"


def _work(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """De-duplicated work orders, restricted to ``columns`` when given."""
    return billing.interventions_dedup(tables.interventions(spark, data_dir), columns or None)


def interventions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per intervention: redelivered work orders removed."""
    return _work(spark, data_dir)


INTERVENTIONS_DEDUP_SQL = f"WITH {_WO_CTE} SELECT * FROM wo"


def intervention_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work order with its end time (start + hours, to the second)."""
    return billing.intervention_end_time(tables.interventions(spark, data_dir))


INTERVENTION_END_TIMES_SQL = f"SELECT *, {_END_TIME_SQL} AS end_time FROM interventions"


def intervention_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work order with its subcontractor's contract rate."""
    return billing.attach_contract(tables.interventions(spark, data_dir), tables.subcontractors(spark, data_dir))


INTERVENTION_CONTRACTS_SQL = """
SELECT i.*, s.contract_rate
FROM interventions i LEFT JOIN subcontractors s ON i.subcontractor_id = s.subcontractor_id
"""


def intervention_invoices(spark: SparkSession, data_dir: str, billed_at: dt.datetime = DEFAULT_BILLED_AT) -> DataFrame:
    """One clean invoice per work order, priced at the contract rate."""
    return billing.price_invoices(intervention_contracts(spark, data_dir), billed_at)


_PRICED_SQL = f"""
priced AS (
  SELECT 'INV-' || i.intervention_id AS invoice_id, i.intervention_id, i.subcontractor_id,
         {_cents('i.real_duration', 's.contract_rate')} AS billed_amount,
         {_cents('i.real_duration', 's.contract_rate')} AS expected_amount,
         i.real_duration AS billed_duration, i.real_duration,
         s.contract_rate AS rate_applied, s.contract_rate,
         '2026-07-01T00:00:00' AS billing_date, CAST(NULL AS VARCHAR) AS anomaly_type
  FROM interventions i LEFT JOIN subcontractors s ON i.subcontractor_id = s.subcontractor_id
)
"""
INTERVENTION_INVOICES_SQL = f"WITH {_PRICED_SQL} SELECT * FROM priced"


def anomaly_injection(
    spark: SparkSession, data_dir: str, rate: float = 0.20, seed: int = 42, billed_at: dt.datetime = DEFAULT_BILLED_AT
) -> DataFrame:
    """Priced invoices with labelled faults planted in a reproducible share."""
    return billing.inject_anomalies(intervention_invoices(spark, data_dir, billed_at), rate, seed)


def _hash(purpose: str) -> str:
    return f"CAST(('0x' || substr(md5('42:{purpose}:' || intervention_id), 1, 8)) AS BIGINT)"


_INJECTED_SQL = f"""
, drawn AS (
  SELECT *,
         intervention_id IS NOT NULL AND {_hash('pick')} / 4294967296.0 < 0.2 AS chosen,
         CAST(floor({_hash('label')} / 4294967296.0 * 3) AS INTEGER) AS slot,
         {_hash('factor')} AS hf
  FROM priced
), labelled AS (
  SELECT *, CASE WHEN chosen THEN ['overbilling', 'wrong_rate', 'duplicate'][slot + 1] END AS label FROM drawn
), changed AS (
  SELECT *,
         CASE WHEN label = 'overbilling'
              THEN CAST(round(CAST(real_duration AS DECIMAL(20,10)) * CAST((130 + hf % 71) / 100 AS DECIMAL(5,2)), 2) AS DOUBLE)
              ELSE billed_duration END AS new_hours,
         CASE WHEN label = 'wrong_rate'
              THEN CAST(round(CAST(contract_rate AS DECIMAL(20,10)) * CAST((120 + hf % 61) / 100 AS DECIMAL(5,2)), 2) AS DOUBLE)
              ELSE rate_applied END AS new_rate
  FROM labelled
), injected AS (
  SELECT invoice_id, intervention_id, subcontractor_id,
         CASE WHEN label IS NOT NULL THEN {_cents('new_hours', 'new_rate')} ELSE billed_amount END AS billed_amount,
         expected_amount, new_hours AS billed_duration, real_duration, new_rate AS rate_applied, contract_rate,
         billing_date, coalesce(label, anomaly_type) AS anomaly_type
  FROM changed
)
"""
ANOMALY_INJECTION_SQL = f"WITH {_PRICED_SQL} {_INJECTED_SQL} SELECT * FROM injected"


def duplicate_injection(spark: SparkSession, data_dir: str, rate: float = 0.20, seed: int = 42) -> DataFrame:
    """Anomaly injection plus a second invoice for every row labelled duplicate."""
    return billing.inject_anomalies(intervention_invoices(spark, data_dir), rate, seed, emit_duplicates=True)


DUPLICATE_INJECTION_SQL = (
    f"WITH {_PRICED_SQL} {_INJECTED_SQL} SELECT * FROM injected UNION ALL "
    "SELECT invoice_id || '-D', intervention_id, subcontractor_id, billed_amount, expected_amount, billed_duration, "
    "real_duration, rate_applied, contract_rate, billing_date, anomaly_type FROM injected WHERE anomaly_type = 'duplicate'"
)


def invoice_event_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced invoices encoded as JSON messages for the invoices topic.

    The messages are written to a folder of records under the checkpoint root
    (``sources.topic.write_messages_to_kafka`` publishes to a broker instead)
    and returned as stored.
    """
    folder = f"{work_dir(spark, 'invoice-messages')}/invoices"
    write_messages_to_folder(encode_invoices(intervention_invoices(spark, data_dir)), folder)
    return spark.read.parquet(folder)


def intervention_event_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with end time encoded as JSON messages for the interventions topic."""
    return encode_interventions(intervention_end_times(spark, data_dir))


def intervention_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with a missing type or duration, or hours outside their type's range."""
    return billing.duration_problems(_work(spark, data_dir, "intervention_type", "real_duration"))


INTERVENTION_DURATION_CHECK_SQL = f"""
WITH {_WO_CTE}, checked AS (
  SELECT intervention_id, intervention_type, real_duration,
         CASE WHEN intervention_type IS NULL
                   OR intervention_type NOT IN ('installation', 'repair', 'maintenance', 'audit') THEN 'missing_type'
              WHEN real_duration IS NULL THEN 'missing_duration'
              WHEN NOT (real_duration >= CASE intervention_type WHEN 'installation' THEN 2 WHEN 'repair' THEN 1
                                               WHEN 'maintenance' THEN 1 ELSE 2 END
                    AND real_duration <= CASE intervention_type WHEN 'installation' THEN 8 WHEN 'repair' THEN 4
                                               WHEN 'maintenance' THEN 3 ELSE 6 END) THEN 'out_of_range'
         END AS problem
  FROM wo
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""


def contract_start_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work done before the subcontractor's contract started."""
    return reconcile.contract_start_violations(
        _work(spark, data_dir, "subcontractor_id", "start_time"), tables.subcontractors(spark, data_dir)
    )


CONTRACT_START_VIOLATIONS_SQL = f"""
WITH {_WO_CTE}
SELECT wo.intervention_id, wo.subcontractor_id, wo.start_time, s.contract_start_date
FROM wo JOIN subcontractors s ON wo.subcontractor_id = s.subcontractor_id
WHERE CAST(wo.start_time AS DATE) < s.contract_start_date
"""


def uninvoiced_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders for which no invoice was received."""
    return reconcile.uninvoiced_interventions(
        _work(spark, data_dir, "subcontractor_id", "status", "start_time"), decoded_invoices(spark, data_dir)
    )


UNINVOICED_INTERVENTIONS_SQL = with_decoded(
    f""", {_WO_CTE}
SELECT intervention_id, subcontractor_id, status, start_time FROM wo
WHERE intervention_id NOT IN (SELECT intervention_id FROM decoded
                              WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL)
"""
)


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that name no known work order."""
    return reconcile.orphan_invoices(decoded_invoices(spark, data_dir), tables.interventions(spark, data_dir))


ORPHAN_INVOICES_SQL = with_decoded(
    """
SELECT invoice_id, intervention_id, min(subcontractor_id) AS subcontractor_id, count(*) AS records
FROM decoded d
WHERE invoice_id IS NOT NULL
  AND (intervention_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM interventions i WHERE i.intervention_id = d.intervention_id))
GROUP BY invoice_id, intervention_id
"""
)


def failed_interventions_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed work orders that were invoiced anyway, with the amount billed."""
    return reconcile.failed_interventions_billed(
        _work(spark, data_dir, "subcontractor_id", "status"), decoded_invoices(spark, data_dir)
    )


FAILED_INTERVENTIONS_BILLED_SQL = with_decoded(
    f""", {_WO_CTE}
SELECT wo.intervention_id, wo.subcontractor_id, count(*) AS invoices, sum(d.billed_amount) AS total_billed
FROM wo JOIN decoded d ON d.intervention_id = wo.intervention_id AND d.invoice_id IS NOT NULL
WHERE wo.status = 'failed'
GROUP BY wo.intervention_id, wo.subcontractor_id
"""
)


_BILLING_TIME_SQL = (
    "CASE WHEN regexp_full_match(billing_date, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') "
    "THEN TRY_CAST(replace(billing_date, ' ', 'T') AS TIMESTAMP) END"
)


def billed_before_work_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices dated before the work they bill had ended."""
    return reconcile.billed_before_work_end(
        decoded_invoices(spark, data_dir), _work(spark, data_dir, "start_time", "real_duration")
    )


BILLED_BEFORE_WORK_END_SQL = with_decoded(
    f""", {_WO_CTE}, ends AS (SELECT intervention_id, {_END_TIME_SQL} AS end_time FROM wo),
inv AS (SELECT invoice_id, intervention_id, {_BILLING_TIME_SQL} AS billing_time FROM decoded WHERE invoice_id IS NOT NULL)
SELECT DISTINCT inv.invoice_id, inv.intervention_id, inv.billing_time, ends.end_time
FROM inv JOIN ends ON inv.intervention_id = ends.intervention_id
WHERE inv.billing_time < ends.end_time
"""
)


def invoice_intervention_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose work order is missing, belongs to another subcontractor or has other hours."""
    return reconcile.reconcile_invoices(
        decoded_invoices(spark, data_dir), _work(spark, data_dir, "subcontractor_id", "real_duration")
    )


INVOICE_INTERVENTION_RECONCILIATION_SQL = with_decoded(
    f""", {_WO_CTE}, ranked AS (
  SELECT d.invoice_id, d.intervention_id,
         CASE WHEN wo.intervention_id IS NULL THEN 0
              WHEN d.subcontractor_id IS DISTINCT FROM wo.subcontractor_id THEN 1
              WHEN d.real_duration IS DISTINCT FROM wo.real_duration THEN 2 END AS r
  FROM decoded d LEFT JOIN wo ON d.intervention_id = wo.intervention_id
  WHERE d.invoice_id IS NOT NULL AND d.intervention_id IS NOT NULL
)
SELECT invoice_id, intervention_id, ['no_work_order', 'other_subcontractor', 'hours_differ'][min(r) + 1] AS finding
FROM ranked WHERE r IS NOT NULL GROUP BY invoice_id, intervention_id
"""
)


def invoice_repricing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose expected amount disagrees with the work order priced at the contract rate."""
    return reconcile.reprice_invoices(
        decoded_invoices(spark, data_dir),
        _work(spark, data_dir, "subcontractor_id", "real_duration"),
        tables.subcontractors(spark, data_dir),
    )


INVOICE_REPRICING_CHECK_SQL = with_decoded(
    f""", {_WO_CTE}, priced AS (
  SELECT wo.intervention_id, {_cents('wo.real_duration', 's.contract_rate')} AS repriced_expected
  FROM wo LEFT JOIN subcontractors s ON wo.subcontractor_id = s.subcontractor_id
), inv AS (
  SELECT DISTINCT invoice_id, intervention_id, expected_amount FROM decoded
  WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL
)
SELECT inv.invoice_id, inv.intervention_id, inv.expected_amount, priced.repriced_expected,
       inv.expected_amount - priced.repriced_expected AS difference
FROM inv JOIN priced ON inv.intervention_id = priced.intervention_id
WHERE priced.repriced_expected IS NULL OR inv.expected_amount IS NULL OR isnan(inv.expected_amount)
   OR abs(CAST(inv.expected_amount AS DECIMAL(20,10)) - CAST(priced.repriced_expected AS DECIMAL(20,10))) > 0.01
"""
)


def invoice_contract_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices quoting a contract rate other than the contract table's."""
    return reconcile.contract_rate_mismatches(decoded_invoices(spark, data_dir), tables.subcontractors(spark, data_dir))


INVOICE_CONTRACT_RATE_CHECK_SQL = with_decoded(
    """
SELECT DISTINCT d.invoice_id, d.subcontractor_id, d.contract_rate AS invoice_rate, s.contract_rate AS table_rate
FROM decoded d JOIN subcontractors s ON d.subcontractor_id = s.subcontractor_id
WHERE d.invoice_id IS NOT NULL AND d.contract_rate IS NOT NULL AND s.contract_rate IS NOT NULL
  AND d.contract_rate <> s.contract_rate
"""
)


def subcontractor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice subcontractor ids that differ from a contract id only by case or blanks."""
    return reconcile.subcontractor_id_variants(decoded_invoices(spark, data_dir), tables.subcontractors(spark, data_dir))


SUBCONTRACTOR_ID_VARIANTS_SQL = with_decoded(
    """, raw AS (
  SELECT subcontractor_id AS raw_id, count(*) AS records FROM decoded
  WHERE subcontractor_id IS NOT NULL GROUP BY subcontractor_id
)
SELECT raw_id, min(s.subcontractor_id) AS canonical_id, records
FROM raw JOIN subcontractors s ON upper(regexp_replace(raw_id, '^\\s+|\\s+$', '', 'g')) = s.subcontractor_id
WHERE raw_id NOT IN (SELECT subcontractor_id FROM subcontractors WHERE subcontractor_id IS NOT NULL)
GROUP BY raw_id, records
"""
)


def intervention_type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly counts and mean score by kind of work."""
    return reconcile.intervention_type_anomalies(
        scored_invoices(spark, data_dir), _work(spark, data_dir, "intervention_type")
    )


INTERVENTION_TYPE_ANOMALIES_SQL = with_scored(
    f""", {_WO_CTE}
SELECT wo.intervention_type,
       count(s.invoice_id) AS invoices,
       count(*) FILTER (WHERE s.anomaly_score > 0) AS anomaly_count,
       count(*) FILTER (WHERE s.is_overbilling) AS overbilling_count,
       avg(s.anomaly_score) AS avg_anomaly_score
FROM scored s LEFT JOIN wo ON s.intervention_id = wo.intervention_id
GROUP BY wo.intervention_type
"""
)


def technician_anomaly_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top technicians by anomalous invoices on their work."""
    return reconcile.technician_anomaly_ranking(
        scored_invoices(spark, data_dir), _work(spark, data_dir, "technician_id"), k
    )


TECHNICIAN_ANOMALY_RANKING_SQL = with_scored(
    f""", {_WO_CTE}, per_tech AS (
  SELECT wo.technician_id, count(s.invoice_id) AS invoices,
         count(*) FILTER (WHERE s.anomaly_score > 0) AS anomaly_count
  FROM scored s JOIN wo ON s.intervention_id = wo.intervention_id
  GROUP BY wo.technician_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, technician_id ASC NULLS FIRST) AS INTEGER) AS rank,
         technician_id, invoices, anomaly_count
  FROM per_tech
)
SELECT * FROM ranked WHERE rank <= 20 ORDER BY rank
"""
)


def technician_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one technician's work orders whose working times overlap."""
    return reconcile.technician_double_booking(
        _work(spark, data_dir, "technician_id", "start_time", "real_duration")
    )


TECHNICIAN_DOUBLE_BOOKING_SQL = f"""
WITH {_WO_CTE}, jobs AS (
  SELECT technician_id, intervention_id, start_time AS s, {_END_TIME_SQL} AS e
  FROM wo WHERE real_duration IS NOT NULL AND real_duration > 0 AND NOT isnan(real_duration)
)
SELECT a.technician_id, a.intervention_id AS first_id, b.intervention_id AS second_id,
       CAST(epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s)) AS BIGINT) AS overlap_seconds
FROM jobs a JOIN jobs b ON a.technician_id = b.technician_id AND a.intervention_id < b.intervention_id
WHERE a.s < b.e AND b.s < a.e
"""
