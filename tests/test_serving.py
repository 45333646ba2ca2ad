"""Serving tables over JDBC (embedded Derby), the batch audit, merges and history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs.common import scored_invoices
from ledgerlens.operators.audit import duplicate_invoices, subcontractor_kpis
from ledgerlens.plans import incremental
from ledgerlens.schemas import DUPLICATE_FIELDS, KPI_FIELDS

AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _rounded(df, cols):
    return sorted(
        (tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()), key=repr
    )


def test_incremental_merge_equals_full_recompute_and_ignores_replays(spark, sf_small, scratch):
    scored = scored_invoices(spark, sf_small, keep=("partition_id",))
    table = incremental.StateTable(spark, f"{scratch}/kpi", incremental.KPI_STATE_SCHEMA)
    dup_table = incremental.StateTable(spark, f"{scratch}/dup", incremental.DUPLICATE_STATE_SCHEMA)
    parts = sorted(r[0] for r in scored.select("partition_id").distinct().collect())
    for p in parts:
        part = scored.where(F.col("partition_id") == p)
        assert incremental.merge_kpi_increment(table, f"p{p}", part)
        assert incremental.merge_duplicate_increment(dup_table, f"p{p}", part)
    assert not incremental.merge_kpi_increment(table, f"p{parts[0]}", scored.where(F.col("partition_id") == parts[0]))
    assert _rounded(incremental.publish_kpis(table.state()), KPI_FIELDS) == _rounded(subcontractor_kpis(scored), KPI_FIELDS)
    assert _rounded(incremental.publish_duplicates(dup_table.state()), DUPLICATE_FIELDS) == _rounded(
        duplicate_invoices(scored), DUPLICATE_FIELDS
    )


def test_schema_check_fails_on_a_wrong_lake(spark, scratch):
    from ledgerlens.jobs.lake import LakeSchemaError, describe_lake_schema

    # A made-up lake whose score column has the wrong type.
    spark.createDataFrame([("INV1", "1")], "invoice_id string, anomaly_score string").write.parquet(f"{scratch}/bad")
    with pytest.raises(LakeSchemaError):
        describe_lake_schema(spark, f"{scratch}/bad")
    rows = describe_lake_schema(spark, f"{scratch}/bad", fail=False).collect()
    assert [r["matches"] for r in rows] == [True, False]
