"""Batch audit aggregates over scored invoices: record count, KPIs, duplicates.

Each aggregate is one ``groupBy().agg()``: Spark combines map-side (partial
aggregation) before the shuffle, so a subcontractor or intervention holding a
large share of all rows costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import BATCH_TIMESTAMP, DUPLICATE_FIELDS, KPI_FIELDS


def record_count(scored: DataFrame) -> DataFrame:
    """One row: every lake record, unparseable ones included."""
    return scored.agg(F.count(F.lit(1)).alias("record_count"))


def kpi_measures() -> list[Column]:
    """The seven per-subcontractor measures, in serving-table order."""
    return [
        F.count("invoice_id").alias("total_invoices"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("expected_amount").alias("total_expected"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomaly_count"),
        F.count_if(F.col("is_overbilling")).alias("overbilling_count"),
        F.count_if(F.col("is_wrong_rate")).alias("wrong_rate_count"),
    ]


def subcontractor_kpis(scored: DataFrame) -> DataFrame:
    """Per exact subcontractor_id (null is a group): counts, sums, mean score.

    ``total_invoices`` counts non-null invoice ids (repeats counted); rows
    without an id still enter the sums, the mean and the flag counts.
    """
    return scored.groupBy("subcontractor_id").agg(*kpi_measures())


def duplicate_invoices(scored: DataFrame, min_count: int = 2) -> DataFrame:
    """Interventions billed ``min_count`` or more times (null intervention_id is a group).

    ``subcontractor_ids`` lists the distinct non-null billers sorted by code
    point and joined with ','; ``total_billed`` sums every row of the group.
    """
    return (
        scored.groupBy("intervention_id")
        .agg(
            F.count("invoice_id").alias("invoice_count"),
            F.collect_set("subcontractor_id").alias("_billers"),
            F.sum("billed_amount").alias("total_billed"),
        )
        .where(F.col("invoice_count") >= min_count)
        .select(
            "intervention_id",
            "invoice_count",
            F.array_join(F.sort_array("_billers"), ",").alias("subcontractor_ids"),
            "total_billed",
        )
    )


def duplicate_count(duplicates: DataFrame) -> DataFrame:
    """One row: the number of duplicate groups (not surplus invoices)."""
    return duplicates.agg(F.count(F.lit(1)).alias("duplicate_groups"))


def total_invoices(kpis: DataFrame) -> DataFrame:
    """Dashboard stat: the KPI table's invoice counts summed; null when it is empty."""
    return kpis.agg(F.sum("total_invoices").cast("bigint").alias("total"))


def stamp_batch(df: DataFrame, at: dt.datetime | None = None, columns=None) -> DataFrame:
    """Order columns as the serving table declares them and add ``batch_timestamp``.

    ``at`` is one value for the whole run; by default the current time, taken
    once on the driver so every row and both tables carry the same stamp.
    """
    if columns is None:
        columns = KPI_FIELDS if "total_invoices" in df.columns else DUPLICATE_FIELDS
    when = at or dt.datetime.now(dt.timezone.utc)
    return df.select(*columns, F.lit(when).cast("timestamp").alias(BATCH_TIMESTAMP))
