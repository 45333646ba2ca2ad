"""Lake compaction between batches of the scoring stream."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens.jobs.common import scored_invoices
from ledgerlens.schemas import SCORED_FIELDS
from ledgerlens.sources import tables
from ledgerlens.sources.lake import compact_lake, lake_scan
from ledgerlens.sources.topic import topic_table_stream
from ledgerlens.streaming.scoring import run_scoring


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SCORED_FIELDS).fillna(-1.0).collect())


def test_readers_see_the_same_rows_and_the_stream_goes_on(spark, sf_small, scratch, monkeypatch):
    topic, lake, checkpoint = (f"{scratch}/{name}" for name in ("topic", "lake", "checkpoint"))
    records = tables.invoice_events(spark, sf_small)

    def take_in(part):
        part.write.mode("append").parquet(topic)
        stream = topic_table_stream(spark, topic, max_files_per_trigger=1)
        run_scoring(spark, stream, lake, checkpoint, {"availableNow": True}).awaitTermination()

    take_in(records.where("record_offset % 3 = 0").repartition(5))
    before = _rows(lake_scan(spark, lake))

    def stop(*_):
        raise InterruptedError("stopped halfway")

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "text", stop)
        with pytest.raises(InterruptedError):
            compact_lake(spark, lake)
    assert _rows(lake_scan(spark, lake)) == before

    counts = compact_lake(spark, lake).first()
    assert counts.files_before >= 5 and counts.files_after == 1
    assert _rows(lake_scan(spark, lake)) == before
    again = compact_lake(spark, lake).first()
    assert (again.files_before, again.files_after) == (1, 1)

    take_in(records.where("record_offset % 3 != 0").repartition(4))
    everything = _rows(scored_invoices(spark, sf_small))
    assert _rows(lake_scan(spark, lake)) == everything
    small = compact_lake(spark, lake, target_bytes=20_000).first()
    assert 2 < small.files_after <= small.files_before
    assert _rows(lake_scan(spark, lake)) == everything
