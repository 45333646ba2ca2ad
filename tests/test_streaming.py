"""The scoring stream: equals the batch result, survives restarts exactly once, guards its lake."""

import time
from collections import Counter
from pathlib import Path

import pytest

from ledgerlens.jobs.common import scored_invoices
from ledgerlens.schemas import SCORED_FIELDS
from ledgerlens.sources import tables
from ledgerlens.sources.lake import StaleLakeError, lake_scan
from ledgerlens.sources.topic import kafka_options, topic_table_stream, write_topic_segments
from ledgerlens.streaming.scoring import resume_scoring, run_scoring

NOW = {"availableNow": True}


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SCORED_FIELDS).fillna(-1.0).collect())


@pytest.fixture(scope="module")
def topic(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic") / "segments")
    write_topic_segments(tables.invoice_events(spark, sf_small), folder, 6)
    return folder


def test_stream_equals_batch(spark, sf_small, topic, scratch):
    q = run_scoring(spark, topic_table_stream(spark, topic, max_files_per_trigger=2), f"{scratch}/lake", f"{scratch}/ck", NOW)
    q.awaitTermination()
    assert _rows(lake_scan(spark, f"{scratch}/lake")) == _rows(scored_invoices(spark, sf_small))


def test_restart_adds_nothing(spark, topic, scratch):
    lake, ck = f"{scratch}/lake", f"{scratch}/ck"
    run_scoring(spark, topic_table_stream(spark, topic, max_files_per_trigger=1), lake, ck, NOW).awaitTermination()
    before = _rows(lake_scan(spark, lake))
    resume_scoring(spark, topic_table_stream(spark, topic, max_files_per_trigger=1), lake, ck, NOW).awaitTermination()
    assert _rows(lake_scan(spark, lake)) == before


@pytest.mark.parametrize("stop_after", [0.0, 0.5])
def test_stop_anywhere_then_resume(spark, sf_small, topic, scratch, stop_after):
    lake, ck = f"{scratch}/lake", f"{scratch}/ck"
    q = run_scoring(spark, topic_table_stream(spark, topic, max_files_per_trigger=1), lake, ck, NOW)
    time.sleep(stop_after)
    q.stop()
    resume_scoring(spark, topic_table_stream(spark, topic, max_files_per_trigger=1), lake, ck, NOW).awaitTermination()
    assert _rows(lake_scan(spark, lake)) == _rows(scored_invoices(spark, sf_small))


def test_new_file_adds_only_its_rows(spark, sf_small, scratch):
    src = Path(scratch) / "incoming"
    records = tables.invoice_events(spark, sf_small)
    records.where("partition_id = 0").write.parquet(str(src / "a"))
    lake, ck = f"{scratch}/lake", f"{scratch}/ck"

    def stream():
        return spark.readStream.schema(records.schema).option("recursiveFileLookup", "true").parquet(str(src))

    run_scoring(spark, stream(), lake, ck, NOW).awaitTermination()
    assert lake_scan(spark, lake).count() == records.where("partition_id = 0").count()
    records.where("partition_id <> 0").write.parquet(str(src / "b"))
    resume_scoring(spark, stream(), lake, ck, NOW).awaitTermination()
    assert lake_scan(spark, lake).count() == records.count()


def test_guard_refuses_old_lake_with_new_checkpoint(spark, topic, scratch):
    lake = f"{scratch}/lake"
    run_scoring(spark, topic_table_stream(spark, topic), lake, f"{scratch}/ck1", NOW).awaitTermination()
    with pytest.raises(StaleLakeError):
        run_scoring(spark, topic_table_stream(spark, topic), lake, f"{scratch}/ck2", NOW)


def test_files_per_batch_bounds_lake_files(spark, topic, scratch):
    q = run_scoring(spark, topic_table_stream(spark, topic), f"{scratch}/lake", f"{scratch}/ck", NOW, files_per_batch=1)
    q.awaitTermination()
    files = [f for f in spark.read.parquet(f"{scratch}/lake").inputFiles() if f.endswith(".parquet")]
    assert len(files) == 1


def test_kafka_batch_bound_option():
    assert kafka_options("broker:9092", max_offsets_per_trigger=50000)["maxOffsetsPerTrigger"] == "50000"


def test_kafka_options():
    opts = kafka_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "invoices",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
