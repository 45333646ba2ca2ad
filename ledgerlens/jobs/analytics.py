"""Analytical jobs over scored invoices: exposure, trends, zones, top-k, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.common import DUPLICATES_CTE_SQL, KPIS_CTE_SQL, decoded_invoices, scored_invoices, with_decoded, with_scored
from ledgerlens.operators import analytics, audit
from ledgerlens.schemas import SCORED_FIELDS
from ledgerlens.session import work_dir
from ledgerlens.sources import tables

_DAY_SQL = (
    "CASE WHEN regexp_full_match(substr(billing_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
    "THEN TRY_CAST(substr(billing_date, 1, 10) AS DATE) END"
)
_MONTH_SQL = (
    "CASE WHEN regexp_full_match(substr(billing_date, 1, 7), '\\d{4}-\\d{2}') "
    "AND TRY_CAST(substr(billing_date, 1, 7) || '-01' AS DATE) IS NOT NULL THEN substr(billing_date, 1, 7) END"
)
_BILLING_TIME_SQL = (
    "CASE WHEN regexp_full_match(billing_date, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') "
    "THEN TRY_CAST(replace(billing_date, ' ', 'T') AS TIMESTAMP) END"
)


def overbilling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money billed above expected on flagged invoices, per subcontractor."""
    return analytics.overbilling_exposure(scored_invoices(spark, data_dir))


OVERBILLING_EXPOSURE_SQL = with_scored(
    """
SELECT subcontractor_id, count(*) FILTER (WHERE anomaly_score > 0) AS flagged_rows,
       sum(CASE WHEN anomaly_score > 0 AND billed_amount IS NOT NULL AND expected_amount IS NOT NULL
                THEN billed_amount - expected_amount END) AS excess_billed
FROM scored GROUP BY subcontractor_id HAVING count(*) FILTER (WHERE anomaly_score > 0) > 0
"""
)


def duplicate_exposure_by_subcontractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows in duplicate groups and what they bill, per subcontractor."""
    return analytics.duplicate_exposure_by_subcontractor(scored_invoices(spark, data_dir))


DUPLICATE_EXPOSURE_BY_SUBCONTRACTOR_SQL = with_scored(
    DUPLICATES_CTE_SQL
    + """
SELECT subcontractor_id, count(*) AS rows_in_duplicates, sum(billed_amount) AS billed_in_duplicates
FROM scored
WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL
  AND intervention_id IN (SELECT intervention_id FROM dups WHERE intervention_id IS NOT NULL)
GROUP BY subcontractor_id
"""
)


def duplicate_invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice row behind the duplicate report."""
    return analytics.duplicate_invoice_detail(scored_invoices(spark, data_dir))


DUPLICATE_INVOICE_DETAIL_SQL = with_scored(
    DUPLICATES_CTE_SQL
    + """
SELECT s.intervention_id, s.invoice_id, s.subcontractor_id, s.billed_amount, d.invoice_count AS group_size
FROM scored s JOIN dups d ON s.intervention_id IS NOT DISTINCT FROM d.intervention_id
"""
)


def cross_subcontractor_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interventions billed more than once by different subcontractors."""
    return analytics.cross_subcontractor_duplicates(audit.duplicate_invoices(scored_invoices(spark, data_dir)))


CROSS_SUBCONTRACTOR_DUPLICATES_SQL = with_scored(
    DUPLICATES_CTE_SQL + "SELECT * FROM dups WHERE contains(subcontractor_ids, ',')"
)


def daily_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, anomalies, mean score and billed amount per billing day."""
    return analytics.daily_anomaly_trend(scored_invoices(spark, data_dir))


DAILY_ANOMALY_TREND_SQL = with_scored(
    f"""
SELECT {_DAY_SQL} AS billing_day, count(invoice_id) AS invoices,
       count(*) FILTER (WHERE anomaly_score > 0) AS anomalies,
       avg(anomaly_score) AS avg_anomaly_score, sum(billed_amount) AS total_billed
FROM scored GROUP BY 1
"""
)


def subcontractor_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billed and expected totals per subcontractor."""
    return analytics.subcontractor_monthly_billing(scored_invoices(spark, data_dir))


SUBCONTRACTOR_MONTHLY_BILLING_SQL = with_scored(
    f"""
SELECT subcontractor_id, {_MONTH_SQL} AS billing_month, count(invoice_id) AS invoices,
       sum(billed_amount) AS total_billed, sum(expected_amount) AS total_expected
FROM scored GROUP BY 1, 2
"""
)


def zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per contract zone."""
    return analytics.zone_kpis(scored_invoices(spark, data_dir), tables.subcontractors(spark, data_dir))


ZONE_KPIS_SQL = with_scored(
    """
SELECT c.zone, count(DISTINCT c.subcontractor_id) AS subcontractors, count(s.invoice_id) AS total_invoices,
       sum(s.billed_amount) AS total_billed, avg(s.anomaly_score) AS avg_anomaly_score
FROM scored s LEFT JOIN subcontractors c ON s.subcontractor_id = c.subcontractor_id
GROUP BY c.zone
"""
)


def kpi_rollup_zone_subcontractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals by zone and subcontractor, by zone, and the grand total."""
    return analytics.kpi_rollup_zone_subcontractor(scored_invoices(spark, data_dir), tables.subcontractors(spark, data_dir))


KPI_ROLLUP_ZONE_SUBCONTRACTOR_SQL = with_scored(
    """
, joined AS (
  SELECT c.zone, s.subcontractor_id, s.invoice_id, s.billed_amount, s.anomaly_score
  FROM scored s LEFT JOIN subcontractors c ON s.subcontractor_id = c.subcontractor_id
)
SELECT CAST(CASE grouping(zone, subcontractor_id) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       zone, subcontractor_id, count(invoice_id) AS total_invoices, sum(billed_amount) AS total_billed,
       count(*) FILTER (WHERE anomaly_score > 0) AS anomaly_count
FROM joined GROUP BY ROLLUP (zone, subcontractor_id)
"""
)


def subcontractor_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subcontractor's mean anomaly score as a percentile."""
    kpis = audit.subcontractor_kpis(scored_invoices(spark, data_dir))
    return analytics.subcontractor_risk_percentile(kpis, work_dir(spark, "risk-percentile"))


SUBCONTRACTOR_RISK_PERCENTILE_SQL = with_scored(
    KPIS_CTE_SQL
    + """
SELECT subcontractor_id, avg_anomaly_score,
       CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY avg_anomaly_score) END AS risk_percentile
FROM kpis
"""
)


def top_overbilled_invoices(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per subcontractor, the invoices billed furthest above their expected amount."""
    return analytics.top_overbilled_invoices(scored_invoices(spark, data_dir).select(*SCORED_FIELDS), k)


TOP_OVERBILLED_INVOICES_SQL = with_scored(
    f"""
, d AS (
  SELECT DISTINCT {", ".join(SCORED_FIELDS)} FROM scored
  WHERE subcontractor_id IS NOT NULL AND invoice_id IS NOT NULL
    AND billed_amount IS NOT NULL AND expected_amount IS NOT NULL
), ranked AS (
  SELECT subcontractor_id,
         CAST(row_number() OVER (PARTITION BY subcontractor_id ORDER BY billed_amount - expected_amount DESC,
                                 invoice_id ASC NULLS FIRST, intervention_id ASC NULLS FIRST) AS INTEGER) AS rank,
         invoice_id, intervention_id, billed_amount - expected_amount AS excess
  FROM d
)
SELECT * FROM ranked WHERE rank <= 3
"""
)


def first_invoice_per_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received invoice of each intervention and the count of later ones."""
    decoded = decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset", "broker_time"))
    return analytics.first_invoice_per_intervention(decoded)


FIRST_INVOICE_PER_INTERVENTION_SQL = with_decoded(
    """
, ranked AS (
  SELECT intervention_id, invoice_id, partition_id, record_offset,
         row_number() OVER (PARTITION BY intervention_id ORDER BY broker_time, partition_id, record_offset) AS rn,
         count(*) OVER (PARTITION BY intervention_id) AS n
  FROM decoded WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL
)
SELECT intervention_id, invoice_id, partition_id, record_offset, n - 1 AS later_records FROM ranked WHERE rn = 1
"""
)


def billing_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late invoices reach the broker after their billing date, per subcontractor."""
    return analytics.billing_latency_report(decoded_invoices(spark, data_dir, keep=("broker_time",)))


BILLING_LATENCY_REPORT_SQL = with_decoded(
    f"""
, delays AS (
  SELECT subcontractor_id, (epoch_us(broker_time) - epoch_us({_BILLING_TIME_SQL})) / 3.6e9 AS delay FROM decoded
)
SELECT subcontractor_id, count(*) AS records, count(*) FILTER (WHERE delay > 24) AS late_records,
       max(delay) AS max_delay_hours
FROM delays WHERE delay IS NOT NULL GROUP BY subcontractor_id
"""
)


def approx_distinct_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct interventions billed per subcontractor."""
    return analytics.approx_distinct_interventions(scored_invoices(spark, data_dir))


def approx_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of billed amounts per subcontractor."""
    return analytics.approx_billed_quantiles(scored_invoices(spark, data_dir))


def sampled_billing_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Total billed and anomalous share estimated from a random sample of records."""
    scored = scored_invoices(spark, data_dir, keep=("partition_id", "record_offset"))
    return analytics.sampled_billing_estimate(scored, fraction, seed)


def audit_sample_per_subcontractor(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """A random sample of invoice ids per subcontractor for manual audit."""
    return analytics.audit_sample_per_subcontractor(scored_invoices(spark, data_dir), k, seed)
