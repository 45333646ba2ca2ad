"""Bring invoices into the lake that it lacks: those the stream never took in, and repaired ones from quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scoring import DEFAULT_RULES, Rule, score_invoices
from ledgerlens.operators.quality import validation_reason
from ledgerlens.operators.repair import repair_messages, surplus_rows
from ledgerlens.schemas import SCORED_FIELDS
from ledgerlens.session import work_dir
from ledgerlens.sources.lake import add_rows, added_rows, lake_scan
from ledgerlens.streaming.scoring import scored_stream

POSITION = ("partition_id", "record_offset")
_POSITION_SCHEMA = "partition_id int, record_offset long"


def fill_lake_gaps(spark: SparkSession, records: DataFrame, lake: str, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add the scored invoices of ``records`` that the lake lacks, and return them.

    The lake keeps no topic positions, so rows are compared by content: one that the topic yields
    three times and the lake holds once is added twice. Lake rows that the topic no longer holds stay.
    Run it while the scoring stream is stopped and has taken in all it can; later records would come twice.
    A second run adds nothing.
    """
    return add_rows(spark, lake, surplus_rows(scored_stream(records, rules), lake_scan(spark, lake).select(*SCORED_FIELDS)))


def quarantined(spark: SparkSession, quarantine: str, lake: str) -> DataFrame:
    """The quarantined records that were not recovered into the lake yet, each once."""
    recovered = added_rows(spark, lake, _POSITION_SCHEMA).where("record_offset IS NOT NULL")
    return spark.read.parquet(quarantine).dropDuplicates(POSITION).join(recovered, list(POSITION), "left_anti")


def reprocess_quarantine(spark: SparkSession, quarantine: str, lake: str, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Repair the quarantined records, and add those that are valid now to the lake, scored.

    Recovered rows keep their topic position in the lake's files. The same step that shows them to
    readers of the lake takes them out of ``quarantined``, so a run that stops halfway or comes again adds none twice.
    Returns per record its position, the reason before and after repair (null if it is valid now) and the repaired invoice.
    """
    repaired = repair_messages(quarantined(spark, quarantine, lake).withColumnRenamed("reason", "reason_before"))
    path = f"{work_dir(spark, 'repaired')}/rows"
    repaired.withColumn("reason_after", validation_reason()).drop("value").write.parquet(path)
    outcome = spark.read.parquet(path)
    valid = score_invoices(outcome.where(F.col("reason_after").isNull()), rules)
    add_rows(spark, lake, valid.select(*SCORED_FIELDS, *POSITION))
    return outcome
