"""Incremental maintenance of the KPI and duplicate tables.

Instead of recomputing all history, each new slice of the lake is reduced to
partial state (sums and counts per key) and merged into the stored state:
the stored rows and the slice's rows are unioned and re-aggregated per key,
which inserts new keys, updates known ones and treats a null key like any
other. Every merge writes a new state version; a log of merged increment ids
is the commit point, so a replayed increment is skipped and a crashed merge
leaves only an unreferenced version folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.lake import is_missing

LOG_SCHEMA = T.StructType(
    [
        T.StructField("increment_id", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("merged_at", T.TimestampType(), True),
    ]
)

KPI_STATE_SCHEMA = T.StructType(
    [
        T.StructField("subcontractor_id", T.StringType(), True),
        T.StructField("total_invoices", T.LongType(), True),
        T.StructField("billed_sum", T.DoubleType(), True),
        T.StructField("billed_values", T.LongType(), True),
        T.StructField("expected_sum", T.DoubleType(), True),
        T.StructField("expected_values", T.LongType(), True),
        T.StructField("score_sum", T.DoubleType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("anomaly_count", T.LongType(), True),
        T.StructField("overbilling_count", T.LongType(), True),
        T.StructField("wrong_rate_count", T.LongType(), True),
    ]
)

DUPLICATE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("intervention_id", T.StringType(), True),
        T.StructField("invoice_count", T.LongType(), True),
        T.StructField("billers", T.ArrayType(T.StringType()), True),
        T.StructField("billed_sum", T.DoubleType(), True),
        T.StructField("billed_values", T.LongType(), True),
    ]
)


class StateTable:
    """A versioned state table in ``folder`` with a log of merged increments.

    The log is metadata (one row per merged increment); it is read once per
    merge to find the current version and whether the increment is new.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.folder}/merged_increments"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _log_entries(self) -> list:
        return self.log().select("increment_id", "version").collect()

    def current_version(self) -> int | None:
        versions = [row["version"] for row in self._log_entries()]
        return max(versions) if versions else None

    def is_merged(self, increment_id: str) -> bool:
        return any(row["increment_id"] == increment_id for row in self._log_entries())

    def _read_version(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/state/version={version}")

    def state(self) -> DataFrame:
        return self._read_version(self.current_version())

    def merge(self, increment_id: str, merged_state) -> bool:
        """Write ``merged_state(current_state)`` as the next version unless the increment is merged."""
        entries = self._log_entries()
        if any(row["increment_id"] == increment_id for row in entries):
            return False
        current = max((row["version"] for row in entries), default=None)
        version = (current or 0) + 1
        merged_state(self._read_version(current)).write.mode("overwrite").parquet(
            f"{self.folder}/state/version={version}"
        )
        entry = self.spark.createDataFrame([(increment_id, version, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
        entry.write.mode("append").parquet(self.log_path)
        return True


def kpi_partials(scored: DataFrame) -> DataFrame:
    """A slice of the lake reduced to mergeable per-subcontractor state."""
    return scored.groupBy("subcontractor_id").agg(
        F.count("invoice_id").alias("total_invoices"),
        F.sum("billed_amount").alias("billed_sum"),
        F.count("billed_amount").alias("billed_values"),
        F.sum("expected_amount").alias("expected_sum"),
        F.count("expected_amount").alias("expected_values"),
        F.sum("anomaly_score").alias("score_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomaly_count"),
        F.count_if(F.col("is_overbilling")).alias("overbilling_count"),
        F.count_if(F.col("is_wrong_rate")).alias("wrong_rate_count"),
    )


def merge_kpi_state(state: DataFrame, partials: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in KPI_STATE_SCHEMA.fieldNames() if c != "subcontractor_id"]
    merged = state.unionByName(partials).groupBy("subcontractor_id").agg(*sums)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in KPI_STATE_SCHEMA.fields])


def publish_kpis(state: DataFrame) -> DataFrame:
    """The KPI table from merged state: null sums where no value was seen, exact mean."""
    return state.select(
        "subcontractor_id",
        "total_invoices",
        F.when(F.col("billed_values") > 0, F.col("billed_sum")).alias("total_billed"),
        F.when(F.col("expected_values") > 0, F.col("expected_sum")).alias("total_expected"),
        (F.col("score_sum") / F.col("rows")).alias("avg_anomaly_score"),
        "anomaly_count",
        "overbilling_count",
        "wrong_rate_count",
    )


def duplicate_partials(scored: DataFrame) -> DataFrame:
    """A slice of the lake reduced to mergeable per-intervention state."""
    return scored.groupBy("intervention_id").agg(
        F.count("invoice_id").alias("invoice_count"),
        F.collect_set("subcontractor_id").alias("billers"),
        F.sum("billed_amount").alias("billed_sum"),
        F.count("billed_amount").alias("billed_values"),
    )


def merge_duplicate_state(state: DataFrame, partials: DataFrame) -> DataFrame:
    merged = (
        state.unionByName(partials)
        .groupBy("intervention_id")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.array_distinct(F.flatten(F.collect_list("billers"))).alias("billers"),
            F.sum("billed_sum").alias("billed_sum"),
            F.sum("billed_values").alias("billed_values"),
        )
    )
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in DUPLICATE_STATE_SCHEMA.fields])


def publish_duplicates(state: DataFrame, min_count: int = 2) -> DataFrame:
    """The duplicate table from merged state: groups billed ``min_count`` times or more."""
    return state.where(F.col("invoice_count") >= min_count).select(
        "intervention_id",
        "invoice_count",
        F.array_join(F.sort_array("billers"), ",").alias("subcontractor_ids"),
        F.when(F.col("billed_values") > 0, F.col("billed_sum")).alias("total_billed"),
    )


def merge_kpi_increment(table: StateTable, increment_id: str, scored_slice: DataFrame) -> bool:
    """Merge one lake slice into the KPI state; False when it was merged before."""
    return table.merge(increment_id, lambda state: merge_kpi_state(state, kpi_partials(scored_slice)))


def merge_duplicate_increment(table: StateTable, increment_id: str, scored_slice: DataFrame) -> bool:
    """Merge one lake slice into the per-intervention state; False when it was merged before."""
    return table.merge(increment_id, lambda state: merge_duplicate_state(state, duplicate_partials(scored_slice)))
