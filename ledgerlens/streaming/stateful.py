"""Stateful invoice streams: running KPIs, duplicate detection, hourly windows,
redelivery removal, alerts and the contract lookup of work orders.

Aggregating streams run in update mode: each micro-batch emits the groups it
changed, and :func:`write_updates` stores them under ``batch_id=<n>``
(rewritten on replay, so a re-run batch is idempotent). The current value of
each group is its row from the latest batch, see :func:`latest_updates`.
State lives in the checkpoint; for large key spaces configure the RocksDB
state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.decode import billing_time, decode_invoices, empty_value
from ledgerlens.functions.scoring import DEFAULT_RULES, Rule, score_invoices
from ledgerlens.operators.audit import kpi_measures
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.sources.lake import is_missing, lake_sink


def kpi_stream(scored: DataFrame) -> DataFrame:
    """Per-subcontractor KPIs maintained over a scored stream."""
    return scored.groupBy("subcontractor_id").agg(*kpi_measures())


def duplicate_stream(scored: DataFrame, min_count: int = 2) -> DataFrame:
    """Per-intervention billing state; a group is emitted once its second invoice arrives."""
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


def hourly_anomaly_stream(scored: DataFrame, lateness: str | None = None) -> DataFrame:
    """Hourly windows of billing time: invoices, anomalies and amount billed.

    Without ``lateness`` every late row updates its window, however late; with
    it (e.g. ``"30 days"``) window state older than the watermark is dropped.
    """
    rows = scored.withColumn("billing_time", billing_time("billing_date")).where(F.col("billing_time").isNotNull())
    if lateness:
        rows = rows.withWatermark("billing_time", lateness)
    return rows.groupBy(F.window("billing_time", "1 hour").alias("_w")).agg(
        F.count("invoice_id").alias("invoices"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomalies"),
        F.sum("billed_amount").alias("billed"),
    ).select(F.col("_w.start").alias("window_start"), "invoices", "anomalies", "billed")


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Drop records whose payload bytes were seen before (across batches and restarts).

    The state keeps one SHA-256 digest per distinct payload; records with a
    null or empty value are always kept (keyed by their topic position).
    """
    key = F.when(empty_value("value"), F.concat_ws(":", F.lit("pos"), "partition_id", "record_offset")).otherwise(
        F.sha2(F.col("value"), 256)
    )
    return records.withColumn("_payload_key", key).dropDuplicates(["_payload_key"]).drop("_payload_key")


def high_risk_alerts(scored_with_position: DataFrame) -> DataFrame:
    """One alert per scored record that trips both rules."""
    return scored_with_position.where(F.col("anomaly_score") == 1.0).select(
        "partition_id", "record_offset", "invoice_id", "subcontractor_id", "billed_amount", "expected_amount"
    )


def contract_lookup(work: DataFrame, contracts: DataFrame) -> DataFrame:
    """Attach contract rates to streamed work orders from the static contract table."""
    rates = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_contract_id"), "contract_rate").where(
            F.col("_contract_id").isNotNull()
        )
    )
    joined = work.join(rates, work["subcontractor_id"] == rates["_contract_id"], "left")
    return joined.select(*[work[c] for c in work.columns], rates["contract_rate"])


def verified_scores(
    invoices: DataFrame, work: DataFrame, contracts: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Score each invoice by its own claims, and again by its work order's hours and the contract's rate.

    ``invoices`` are decoded records with their topic position, ``work`` work orders; both may be streams.
    They meet by the exact intervention id, whichever comes first. As streams, both
    sides keep their waiting rows for good, since there is no bound on how late the other comes.
    Work orders delivered again count once. Invoices without a work order give no row.
    """
    position = ("partition_id", "record_offset")
    orders = contract_lookup(work.dropDuplicates(["intervention_id"]), contracts).select(
        F.col("intervention_id").alias("_work_id"),
        F.col("real_duration").alias("true_duration"),
        F.col("contract_rate").alias("true_rate"),
    )
    claims = ("billed_duration", "real_duration", "rate_applied", "contract_rate")
    quoted = score_invoices(invoices.where(F.col("intervention_id").isNotNull()), rules)
    quoted = quoted.select(*position, "invoice_id", "intervention_id", *claims, F.col("anomaly_score").alias("quoted_score"))
    matched = quoted.join(orders, quoted["intervention_id"] == orders["_work_id"])
    true = matched.withColumns({"real_duration": F.col("true_duration"), "contract_rate": F.col("true_rate")})
    return score_invoices(true, rules).select(
        *position,
        "invoice_id",
        "intervention_id",
        "true_duration",
        "true_rate",
        "quoted_score",
        F.col("anomaly_score").alias("verified_score"),
    )


def run_verification(
    records: DataFrame,
    work: DataFrame,
    contracts: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream that appends ``verified_scores`` of both topics to ``folder``.

    Restarted on the same checkpoint it goes on with all rows that still wait for their match.
    """
    invoices = decode_invoices(records, keep=("partition_id", "record_offset"))
    return lake_sink(verified_scores(invoices, work, contracts), folder, checkpoint, trigger)


def write_updates(
    updates: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, output_mode: str = "update"
) -> StreamingQuery:
    """Store each micro-batch's changed groups under ``<folder>/batch_id=<n>``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")

    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(store)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_updates(spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current rows of an update stream: each key's row from its latest batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    try:
        stored = spark.read.schema(full).parquet(folder)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
