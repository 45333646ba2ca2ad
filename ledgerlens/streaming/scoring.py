"""The scoring stream: broker records in, scored invoices appended to the lake.

Stateless: one micro-batch is one scan, one projection and one file write,
with no shuffle. Exactly-once output comes from the checkpoint (source
offsets) and the file sink's commit log; restarting on the same checkpoint
resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.functions.scoring import DEFAULT_RULES, Rule, score_invoices
from ledgerlens.schemas import SCORED_FIELDS
from ledgerlens.sources.lake import check_lake_checkpoint, lake_sink


def scored_stream(records: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """Decode and score topic records (batch or streaming) into lake rows."""
    return score_invoices(decode_invoices(records, keep=keep), rules).select(*keep, *SCORED_FIELDS)


def run_scoring(
    spark: SparkSession,
    records: DataFrame,
    lake: str,
    checkpoint: str,
    trigger: dict | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    query_name: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the scoring stream from ``records`` into ``lake``.

    Refuses to start when the lake already holds data and ``checkpoint`` has
    no commits (that pairing would silently skip batches).
    """
    check_lake_checkpoint(spark, lake, checkpoint)
    return lake_sink(scored_stream(records, rules), lake, checkpoint, trigger, query_name, files_per_batch=files_per_batch)


def resume_scoring(
    spark: SparkSession,
    records: DataFrame,
    lake: str,
    checkpoint: str,
    trigger: dict | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Restart the scoring stream on its own checkpoint and lake after a stop."""
    return run_scoring(spark, records, lake, checkpoint, trigger, rules, files_per_batch=files_per_batch)
