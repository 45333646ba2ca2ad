"""Lake and serving jobs: backfill, schema check, day partitions, quarantine,
the batch audit with its serving tables, incremental merges and KPI history.

Serving tables go to an embedded Derby database in the job's working folder;
pass a database server URL to the plan functions to publish elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.jobs.common import (
    DUPLICATES_CTE_SQL,
    KPIS_CTE_SQL,
    decoded_invoices,
    scored_invoices,
    with_decoded,
    with_scored,
)
from ledgerlens.jobs.quality import UNPARSEABLE_SQL
from ledgerlens.jobs.streaming import stream_topic_to_lake
from ledgerlens.operators.audit import duplicate_invoices, subcontractor_kpis
from ledgerlens.operators.reports import preview
from ledgerlens.plans import batch, incremental, repair
from ledgerlens.schemas import BATCH_TIMESTAMP, INVOICE_NUMBER_FIELDS, KPI_FIELDS, SCORED_FIELDS, SCORED_SCHEMA
from ledgerlens.session import work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.lake import columns_missing_somewhere
from ledgerlens.sources.serving import derby_url

# Batch time stamped by the serving jobs unless given.
DEFAULT_BATCH_TIME = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Run times and cut of the two-run KPI history.
HISTORY_RUN_TIMES = (
    dt.datetime(2026, 4, 1, 6, 0, 0, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc),
)
HISTORY_CUT = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_SCORED_COLS = ", ".join(SCORED_FIELDS)


def invoice_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the whole invoice topic history into a fresh lake."""
    wd = work_dir(spark, "backfill")
    return batch.backfill_lake(spark, tables.invoice_events(spark, data_dir), f"{wd}/lake")


INVOICE_SCORING_BACKFILL_SQL = with_scored(f"SELECT {_SCORED_COLS} FROM scored")


class LakeSchemaError(RuntimeError):
    """The lake's columns differ from the scored schema."""


def describe_lake_schema(spark: SparkSession, lake: str, fail: bool = True) -> DataFrame:
    """One row per lake column with its type and whether it matches the scored schema."""
    found = spark.read.option("mergeSchema", "true").parquet(lake).schema  # from the footers of all files
    expected = SCORED_SCHEMA.fields
    absent = columns_missing_somewhere(spark, lake, SCORED_FIELDS)
    fields = found.fields
    if absent:
        # Merged with a file that lacks columns, they come in no certain order.
        fields = sorted(fields, key=lambda f: SCORED_FIELDS.index(f.name) if f.name in SCORED_FIELDS else len(expected))
    rows = []
    for i, field in enumerate(fields):
        want = expected[i] if i < len(expected) else None
        ok = want is not None and want.name == field.name and want.dataType == field.dataType and field.name not in absent
        rows.append((i + 1, field.name, field.dataType.simpleString(), ok))
    if fail and (len(found.fields) != len(expected) or not all(r[3] for r in rows)):
        raise LakeSchemaError(
            f"lake {lake} has columns {found.simpleString()}, of which some files lack {sorted(absent)}; "
            f"expected {SCORED_SCHEMA.simpleString()}"
        )
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, matches boolean")


def lake_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the lake written by the scoring stream has the fourteen scored columns."""
    return describe_lake_schema(spark, stream_topic_to_lake(spark, data_dir))


LAKE_SCHEMA_CHECK_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"(CAST({i + 1} AS INTEGER), '{f.name}', '{f.dataType.simpleString()}', true)" for i, f in enumerate(SCORED_SCHEMA.fields)
) + ") AS t(position, column_name, data_type, matches)"


def lake_partitioned_by_billing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored lake partitioned by billing day and read it back."""
    wd = work_dir(spark, "day-lake")
    batch.write_day_partitioned(scored_invoices(spark, data_dir), f"{wd}/lake")
    return batch.read_day_partitioned(spark, f"{wd}/lake")


LAKE_PARTITIONED_BY_BILLING_DAY_SQL = with_scored(
    f"""
SELECT {_SCORED_COLS},
       CASE WHEN regexp_full_match(substr(billing_date, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN TRY_CAST(substr(billing_date, 1, 10) AS DATE) END AS billing_day
FROM scored
"""
)


def invoice_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record: valid ones go to the lake, the rest to quarantine with a reason."""
    wd = work_dir(spark, "validation")
    decoded = decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset", "broker_time", "value"))
    return batch.validate_and_route(spark, decoded, f"{wd}/classified", f"{wd}/lake", f"{wd}/quarantine")


INVOICE_VALIDATION_QUARANTINE_SQL = with_decoded(
    f"""
, reasons AS (
  SELECT partition_id, record_offset,
         CASE WHEN {UNPARSEABLE_SQL} THEN 'unparseable'
              WHEN invoice_id IS NULL OR intervention_id IS NULL OR subcontractor_id IS NULL THEN 'missing_id'
              WHEN {" OR ".join(f"{n} IS NULL" for n in INVOICE_NUMBER_FIELDS)} THEN 'missing_number'
              WHEN {" OR ".join(f"isnan({n}) OR isinf({n}) OR {n} < 0" for n in INVOICE_NUMBER_FIELDS)} THEN 'bad_number'
              WHEN NOT coalesce(regexp_full_match(billing_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                                AND TRY_CAST(billing_date AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_date'
         END AS reason
  FROM decoded
)
SELECT partition_id, record_offset, reason IS NULL AS is_valid, reason FROM reasons
"""
)


def quarantine_reprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record, then repair the quarantined ones and bring those that are valid now into the lake."""
    wd = work_dir(spark, "reprocessing")
    decoded = decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset", "broker_time", "value"))
    batch.validate_and_route(spark, decoded, f"{wd}/classified", f"{wd}/lake", f"{wd}/quarantine")
    return repair.reprocess_quarantine(spark, f"{wd}/quarantine", f"{wd}/lake").select(
        "partition_id", "record_offset", "reason_before", "reason_after", "invoice_id", "billed_amount", "billing_date"
    )


def _audited(spark: SparkSession, data_dir: str, at: dt.datetime | None) -> tuple[str, DataFrame]:
    """Stream the topic into a new lake, run the audit into a new serving database; (url, summary)."""
    lake = stream_topic_to_lake(spark, data_dir)
    url = derby_url(work_dir(spark, "serving"))
    return url, batch.run_audit(spark, lake, url, at)


def invoice_audit_batch(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The batch entry point: lake in, both serving tables replaced, one summary row out."""
    return _audited(spark, data_dir, at)[1]


def serving_table_read(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The KPI serving table as the batch audit last wrote it."""
    url, _ = _audited(spark, data_dir, at)
    return batch.read_serving_table(spark, url, "subcontractor_kpis")


SERVING_TABLE_READ_SQL = with_scored(
    KPIS_CTE_SQL + "SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS batch_timestamp FROM kpis"
)


def serving_preview(spark: SparkSession, data_dir: str, n: int = 10, table: str = "subcontractor_kpis") -> DataFrame:
    """The first ``n`` rows of a serving table, for a manual check after the batch run."""
    url, _ = _audited(spark, data_dir, DEFAULT_BATCH_TIME)
    stored = batch.read_serving_table(spark, url, table).drop(BATCH_TIMESTAMP)
    key = "subcontractor_id" if table == "subcontractor_kpis" else "intervention_id"
    return preview(stored, n, key)


SERVING_PREVIEW_SQL = with_scored(KPIS_CTE_SQL + "SELECT * FROM kpis ORDER BY subcontractor_id ASC NULLS FIRST LIMIT 10")


def serving_tables_write(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Write both serving tables and return the KPI table."""
    scored = scored_invoices(spark, data_dir)
    kpis, dups = subcontractor_kpis(scored), duplicate_invoices(scored)
    url = derby_url(work_dir(spark, "serving-write"))
    batch.write_serving_tables(spark, kpis, dups, url, at)
    return batch.read_serving_table(spark, url, "subcontractor_kpis")


SERVING_TABLES_WRITE_SQL = SERVING_TABLE_READ_SQL


def month_ranges(start: dt.datetime, end: dt.datetime) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Calendar months (UTC) covering [start, end], as (id, first instant, next month's first instant)."""
    start, end = start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)
    current = dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc)
    ranges = []
    while current <= end:
        following = dt.datetime(current.year + current.month // 12, current.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        ranges.append((current.strftime("%Y-%m"), current, following))
        current = following
    return ranges


def _increments(spark: SparkSession, data_dir: str):
    """Scored records and the monthly broker-time ranges that split them into increments.

    Each increment is a half-open broker_time range, a predicate the Parquet
    scan evaluates itself (row groups outside the month are skipped).
    """
    scored = scored_invoices(spark, data_dir, keep=("broker_time",))
    bounds = tables.invoice_events(spark, data_dir).agg(F.min("broker_time"), F.max("broker_time")).first()
    if bounds[0] is None:
        return scored, []
    return scored, month_ranges(bounds[0], bounds[1])


def _slice(scored: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return scored.where((F.col("broker_time") >= F.lit(start)) & (F.col("broker_time") < F.lit(end)))


def kpi_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI table kept current by merging monthly slices of the lake into stored totals."""
    scored, months = _increments(spark, data_dir)
    table = incremental.StateTable(spark, work_dir(spark, "kpi-state"), incremental.KPI_STATE_SCHEMA)
    for month, start, end in months:
        incremental.merge_kpi_increment(table, f"month={month}", _slice(scored, start, end))
    if months:
        month, start, end = months[0]
        incremental.merge_kpi_increment(table, f"month={month}", _slice(scored, start, end))
    return incremental.publish_kpis(table.state())


KPI_INCREMENTAL_MERGE_SQL = with_scored(KPIS_CTE_SQL + "SELECT * FROM kpis")


def duplicate_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-billing table kept current by merging monthly slices into per-intervention state."""
    scored, months = _increments(spark, data_dir)
    table = incremental.StateTable(spark, work_dir(spark, "duplicate-state"), incremental.DUPLICATE_STATE_SCHEMA)
    for month, start, end in months:
        incremental.merge_duplicate_increment(table, f"month={month}", _slice(scored, start, end))
    if months:
        month, start, end = months[0]
        incremental.merge_duplicate_increment(table, f"month={month}", _slice(scored, start, end))
    return incremental.publish_duplicates(table.state())


DUPLICATE_INCREMENTAL_MERGE_SQL = with_scored(DUPLICATES_CTE_SQL + "SELECT * FROM dups")


def kpi_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[dt.datetime, dt.datetime] = HISTORY_RUN_TIMES,
    cut: dt.datetime = HISTORY_CUT,
) -> DataFrame:
    """KPI history after two runs: records before ``cut`` at the first run time, all at the second."""
    history = f"{work_dir(spark, 'kpi-history')}/history"
    scored = scored_invoices(spark, data_dir, keep=("broker_time",))
    batch.append_kpi_snapshot(scored.where(F.col("broker_time") < F.lit(cut)), history, run_times[0])
    batch.append_kpi_snapshot(scored, history, run_times[1])
    schema = T.StructType(
        [f for f in subcontractor_kpis(scored).schema.fields] + [T.StructField(BATCH_TIMESTAMP, T.TimestampType(), True)]
    )
    return spark.read.schema(schema).parquet(history).select(*KPI_FIELDS, BATCH_TIMESTAMP)


KPI_SNAPSHOT_HISTORY_SQL = with_scored(
    """
, before_cut AS (SELECT * FROM scored WHERE broker_time < TIMESTAMPTZ '2026-04-01 00:00:00+00')
, k1 AS (
  SELECT subcontractor_id, count(invoice_id) AS total_invoices, sum(billed_amount) AS total_billed,
         sum(expected_amount) AS total_expected, avg(anomaly_score) AS avg_anomaly_score,
         count(*) FILTER (WHERE anomaly_score > 0) AS anomaly_count,
         count(*) FILTER (WHERE is_overbilling) AS overbilling_count,
         count(*) FILTER (WHERE is_wrong_rate) AS wrong_rate_count
  FROM before_cut GROUP BY subcontractor_id
)
"""
    + KPIS_CTE_SQL
    + """
SELECT *, TIMESTAMPTZ '2026-04-01 06:00:00+00' AS batch_timestamp FROM k1
UNION ALL
SELECT *, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS batch_timestamp FROM kpis
"""
)
