"""Stateful streams across micro-batches and restarts, on small made-up topics."""

import json
import time

from pyspark.sql import functions as F

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.jobs import workorders
from ledgerlens.schemas import INVOICE_FIELDS, TOPIC_SCHEMA
from ledgerlens.sources.lake import lake_scan, lake_sink
from ledgerlens.sources.topic import topic_table_stream
from ledgerlens.streaming import stateful
from ledgerlens.streaming.scoring import scored_stream

NOW = {"availableNow": True}


def _invoice(invoice_id, intervention_id, sub, billed=100.0):
    # Made-up invoice message for the test.
    values = [invoice_id, intervention_id, sub, billed, 100.0, 2.0, 2.0, 50.0, 50.0, "2026-03-01T10:00:00", None]
    return json.dumps(dict(zip(INVOICE_FIELDS, values))).encode()


def _write_segment(spark, folder, name, payloads, first_offset):
    rows = [("invoices", 0, first_offset + i, None, None, p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(1.1)


def test_duplicate_group_emitted_when_second_invoice_arrives(spark, scratch):
    topic = f"{scratch}/topic"
    _write_segment(spark, topic, "s1", [_invoice("A1", "INT1", "S1")], 0)
    _write_segment(spark, topic, "s2", [_invoice("A2", "INT1", "S2"), _invoice("B1", "INT2", "S1")], 1)
    _write_segment(spark, topic, "s3", [_invoice("B2", "INT2", "S1")], 3)
    records = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true"
    ).parquet(topic)
    dups = stateful.duplicate_stream(scored_stream(records))
    stateful.write_updates(dups, f"{scratch}/updates", f"{scratch}/ck", NOW).awaitTermination()
    updates = spark.read.parquet(f"{scratch}/updates")
    first_seen = {r["intervention_id"]: r["b"] for r in updates.groupBy("intervention_id").agg(F.min("batch_id").alias("b")).collect()}
    assert first_seen == {"INT1": 1, "INT2": 2}
    latest = {r["intervention_id"]: (r["invoice_count"], r["subcontractor_ids"]) for r in stateful.latest_updates(spark, f"{scratch}/updates", ["intervention_id"], dups.schema).collect()}
    assert latest == {"INT1": (2, "S1,S2"), "INT2": (2, "S1")}


def test_redeliveries_stay_dropped_across_restarts(spark, scratch):
    topic = f"{scratch}/topic"
    payload = _invoice("A1", "INT1", "S1")
    _write_segment(spark, topic, "s1", [payload, b"", None], 0)

    def run():
        records = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(topic)
        lake_sink(scored_stream(stateful.drop_redeliveries(records)), f"{scratch}/lake", f"{scratch}/ck", NOW).awaitTermination()

    run()
    _write_segment(spark, topic, "s2", [payload, b"", _invoice("A2", "INT2", "S1")], 3)
    run()
    rows = lake_scan(spark, f"{scratch}/lake").collect()
    ids = sorted((r["invoice_id"] or "-") for r in rows)
    assert ids == ["-", "-", "-", "A1", "A2"]


def test_invoice_encoding_job_writes_decodable_messages(spark, sf_small):
    stored = workorders.invoice_event_encoding(spark, sf_small)
    assert stored.columns == ["topic", "value"]
    records = stored.select(
        "topic",
        F.lit(0).alias("partition_id"),
        F.lit(0).cast("long").alias("record_offset"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        "value",
    )
    decoded = sorted(map(repr, map(tuple, decode_invoices(records).collect())))
    priced = sorted(map(repr, map(tuple, workorders.intervention_invoices(spark, sf_small).collect())))
    assert decoded == priced


def test_topic_folder_stream_reads_segments(spark, scratch):
    topic = f"{scratch}/topic"
    _write_segment(spark, topic, "s1", [_invoice("A1", "INT1", "S1")], 0)
    stream = topic_table_stream(spark, f"{topic}/s1")
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out")
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 1
