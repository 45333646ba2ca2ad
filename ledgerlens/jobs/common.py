"""Shared loading steps of the jobs: decoded and scored invoices from a table folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.decode import DECODED_INVOICES_SQL, decode_invoices
from ledgerlens.functions.scoring import SCORED_INVOICES_SQL, score_invoices, scoring_rules
from ledgerlens.sources import tables


def decoded_invoices(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every record of ``invoice_events`` decoded to the eleven invoice fields."""
    return decode_invoices(tables.invoice_events(spark, data_dir), keep=keep)


def scored_invoices(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    overbilling_factor: float = 1.15,
    wrong_rate_factor: float = 1.10,
) -> DataFrame:
    """Decoded and scored invoices: the rows the scoring stream lands in the lake."""
    return score_invoices(
        decoded_invoices(spark, data_dir, keep=keep), scoring_rules(overbilling_factor, wrong_rate_factor)
    )


def with_scored(body: str) -> str:
    """Prefix DuckDB reference SQL with the decode and scoring CTEs."""
    return "WITH " + DECODED_INVOICES_SQL.strip() + ",\n" + SCORED_INVOICES_SQL.strip() + "\n" + body.strip()


def with_decoded(body: str) -> str:
    """Prefix DuckDB reference SQL with the decode CTE."""
    return "WITH " + DECODED_INVOICES_SQL.strip() + "\n" + body.strip()


# DuckDB reference text of the KPI aggregate over the ``scored`` CTE.
KPIS_CTE_SQL = """
, kpis AS (
  SELECT subcontractor_id,
         count(invoice_id) AS total_invoices,
         sum(billed_amount) AS total_billed,
         sum(expected_amount) AS total_expected,
         avg(anomaly_score) AS avg_anomaly_score,
         count(*) FILTER (WHERE anomaly_score > 0) AS anomaly_count,
         count(*) FILTER (WHERE is_overbilling) AS overbilling_count,
         count(*) FILTER (WHERE is_wrong_rate) AS wrong_rate_count
  FROM scored GROUP BY subcontractor_id
)
"""

# DuckDB reference text of the duplicate aggregate over the ``scored`` CTE.
DUPLICATES_CTE_SQL = """
, dups AS (
  SELECT intervention_id,
         count(invoice_id) AS invoice_count,
         coalesce(string_agg(DISTINCT subcontractor_id, ',' ORDER BY subcontractor_id), '') AS subcontractor_ids,
         sum(billed_amount) AS total_billed
  FROM scored GROUP BY intervention_id
  HAVING count(invoice_id) >= 2
)
"""
