"""Batch audit jobs: decode, scoring, KPIs, duplicates and dashboard panels.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; reference SQL for DuckDB over the same tables sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.common import (
    DUPLICATES_CTE_SQL,
    KPIS_CTE_SQL,
    decoded_invoices,
    scored_invoices,
    with_decoded,
    with_scored,
)
from ledgerlens.operators import audit, reports
from ledgerlens.schemas import INVOICE_FIELDS, SCORED_FIELDS

_INVOICE_COLS = ", ".join(INVOICE_FIELDS)
_SCORED_COLS = ", ".join(SCORED_FIELDS)


def invoice_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded to the eleven typed invoice fields."""
    return decoded_invoices(spark, data_dir)


INVOICE_MESSAGE_DECODE_SQL = with_decoded(f"SELECT {_INVOICE_COLS} FROM decoded")


def scored_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored invoices: decoded fields, both rule flags and the score."""
    return scored_invoices(spark, data_dir).select(*SCORED_FIELDS)


SCORED_LAKE_ROWS_SQL = with_scored(f"SELECT {_SCORED_COLS} FROM scored")


def lake_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scored records, unparseable ones included."""
    return audit.record_count(scored_invoices(spark, data_dir))


LAKE_RECORD_COUNT_SQL = with_scored("SELECT count(*) AS record_count FROM scored")


def subcontractor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subcontractor KPIs over every scored record."""
    return audit.subcontractor_kpis(scored_invoices(spark, data_dir))


SUBCONTRACTOR_KPIS_SQL = with_scored(KPIS_CTE_SQL + "SELECT * FROM kpis")


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interventions billed two or more times, with their billers and total."""
    return audit.duplicate_invoices(scored_invoices(spark, data_dir))


DUPLICATE_INVOICES_SQL = with_scored(DUPLICATES_CTE_SQL + "SELECT * FROM dups")


def duplicate_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of duplicate groups."""
    return audit.duplicate_count(duplicate_invoices(spark, data_dir))


DUPLICATE_GROUP_COUNT_SQL = with_scored(DUPLICATES_CTE_SQL + "SELECT count(*) AS duplicate_groups FROM dups")


def total_invoices_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard stat: invoices processed, summed from the KPI table."""
    return audit.total_invoices(subcontractor_kpis(spark, data_dir))


TOTAL_INVOICES_PROCESSED_SQL = with_scored(
    KPIS_CTE_SQL + "SELECT CAST(sum(total_invoices) AS BIGINT) AS total FROM kpis"
)


def anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: mean anomaly score per subcontractor, highest first."""
    return reports.anomaly_ranking(subcontractor_kpis(spark, data_dir))


ANOMALY_RANKING_SQL = with_scored(
    KPIS_CTE_SQL
    + "SELECT subcontractor_id, avg_anomaly_score FROM kpis "
    + "ORDER BY avg_anomaly_score DESC NULLS FIRST, subcontractor_id ASC NULLS FIRST"
)


def billed_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: billed and expected totals, most billed first."""
    return reports.billed_vs_expected(subcontractor_kpis(spark, data_dir))


BILLED_VS_EXPECTED_SQL = with_scored(
    KPIS_CTE_SQL
    + "SELECT subcontractor_id, total_billed, total_expected FROM kpis "
    + "ORDER BY round(total_billed, 2) DESC NULLS FIRST, subcontractor_id ASC NULLS FIRST"
)


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: overbilling, wrong-rate and anomaly counts."""
    return reports.anomaly_breakdown(subcontractor_kpis(spark, data_dir))


ANOMALY_BREAKDOWN_SQL = with_scored(
    KPIS_CTE_SQL
    + "SELECT subcontractor_id, overbilling_count, wrong_rate_count, anomaly_count FROM kpis "
    + "ORDER BY anomaly_count DESC NULLS FIRST, subcontractor_id ASC NULLS FIRST"
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: duplicate groups, most often billed first."""
    return reports.duplicate_report(duplicate_invoices(spark, data_dir))


DUPLICATE_REPORT_SQL = with_scored(
    DUPLICATES_CTE_SQL
    + "SELECT intervention_id, invoice_count, subcontractor_ids, total_billed FROM dups "
    + "ORDER BY invoice_count DESC NULLS FIRST, intervention_id ASC NULLS FIRST"
)


def high_risk_subcontractors(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Dashboard table: subcontractors whose mean score reaches the threshold."""
    return reports.high_risk_subcontractors(subcontractor_kpis(spark, data_dir), threshold)


HIGH_RISK_SUBCONTRACTORS_SQL = with_scored(
    KPIS_CTE_SQL
    + "SELECT subcontractor_id, total_invoices, anomaly_count, avg_anomaly_score FROM kpis "
    + "WHERE avg_anomaly_score >= 0.5 "
    + "ORDER BY avg_anomaly_score DESC NULLS FIRST, subcontractor_id ASC NULLS FIRST"
)
