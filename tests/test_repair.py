"""Repaired invoice messages against a plain reading of the same JSON, and rows brought into a lake beside its stream."""

import json
import re
from collections import Counter

import pytest

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.jobs.common import scored_invoices
from ledgerlens.operators.quality import classify_records
from ledgerlens.operators.repair import repair_messages, surplus_rows
from ledgerlens.plans.repair import fill_lake_gaps, reprocess_quarantine
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_NUMBER_FIELDS, SCORED_FIELDS
from ledgerlens.sources import tables
from ledgerlens.sources.lake import compact_lake, lake_scan
from ledgerlens.sources.topic import topic_table_stream
from ledgerlens.streaming.scoring import run_scoring

ENVELOPE = ("partition_id", "record_offset", "broker_time", "value")


def _rows(df):
    return Counter(tuple("NaN" if x != x else x for x in row) for row in df.select(*SCORED_FIELDS).collect())


def _read(value):
    """The repaired fields of one message, by the standard library."""
    try:
        message = json.loads(value)
    except (TypeError, ValueError):
        message = None
    if isinstance(message, list) and len(message) == 1:
        message = message[0]
    message = message if isinstance(message, dict) else {}
    fields = {}
    for name in INVOICE_FIELDS:
        alike = [key for key in message if key.isascii() and key.lower() == name]
        found = message[name] if name in message else message[alike[0]] if len(alike) == 1 else None
        if name in INVOICE_NUMBER_FIELDS:
            if isinstance(found, str) and found != "NaN":
                found = float(found) if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", found) else None
            found = float(found) if found is not None else None
        elif name == "billing_date" and found:
            found = re.sub(r"^(....-..-..) (?=\d\d:)", r"\1T", found)
            found = re.sub(r"(T\d\d:.*?)(Z|[+-]\d\d:\d\d)$", r"\1", found)
        fields[name] = found if found == found else "NaN"
    return fields


# Made up for the test: messages that are intact, badly written or beyond repair.
GOOD = {
    "invoice_id": "I1", "intervention_id": "W1", "subcontractor_id": "S1", "billed_amount": 20.5, "expected_amount": 20,
    "billed_duration": 2.0, "real_duration": 2.0, "rate_applied": 10.25, "contract_rate": 10.0,
    "billing_date": "2026-03-01T10:00:00.5", "anomaly_type": None,
}
MESSAGES = [
    json.dumps(x)
    for x in (
        GOOD, [GOOD], [GOOD, GOOD], [[GOOD]], [], [None], [json.dumps(GOOD)], {},
        {k.upper(): v for k, v in GOOD.items()},
        {**{k: v for k, v in GOOD.items() if k != "invoice_id"}, "Invoice_Id": "a", "INVOICE_ID": "b"},
        {**GOOD, "INVOICE_ID": "other"}, {**GOOD, "invoice_id": None, "INVOICE_ID": "other"},
        {**GOOD, "billed_amount": "20.50", "rate_applied": "1e1"}, {**GOOD, "billed_amount": " 20"}, {**GOOD, "billed_amount": "020"},
        {**GOOD, "billed_amount": "1,5"}, {**GOOD, "billed_amount": "NaN"}, {**GOOD, "billed_amount": float("nan")},
        {**{k: v for k, v in GOOD.items() if k != "billed_amount"}, "Billed_Amount": "7"},
        {**GOOD, "billing_date": "2026-03-01 10:00:00Z"}, {**GOOD, "billing_date": "2026-03-01T10:00:00.25-05:30"},
        {**GOOD, "billing_date": "1 March 2026"}, {**GOOD, "billing_date": "2026-03-01"}, {**GOOD, "invoice_id": "é \"[x]\"\n"},
        [{**GOOD, "Kind": "x", "invoice_id": "a]"}],
    )
] + [None, "", "[", "null", "7", json.dumps(GOOD)[:-9]]


def _found(repaired):
    return {
        row.record_offset: {name: "NaN" if row[name] != row[name] else row[name] for name in INVOICE_FIELDS} for row in repaired.collect()
    }


def test_repair_reads_what_the_message_says(spark, sf_medium):
    made_up = spark.createDataFrame(
        [(i, None if text is None else bytearray(text.encode())) for i, text in enumerate(MESSAGES)], "record_offset long, value binary"
    )
    assert _found(repair_messages(made_up)) == {i: _read(text) for i, text in enumerate(MESSAGES)}
    records = tables.invoice_events(spark, sf_medium)
    decoded = classify_records(decode_invoices(records, keep=ENVELOPE))
    bad = decoded.where("NOT is_valid AND partition_id = 0").select("record_offset", "value")
    texts = {row.record_offset: row.value for row in bad.collect()}
    assert texts and _found(repair_messages(bad)) == {offset: _read(value) for offset, value in texts.items()}


def test_gaps_are_filled_once_and_the_stream_goes_on(spark, sf_small, scratch):
    topic, lake, checkpoint = (f"{scratch}/{name}" for name in ("topic", "lake", "checkpoint"))
    records = tables.invoice_events(spark, sf_small)

    def take_in(part):
        part.write.mode("append").parquet(topic)
        run_scoring(spark, topic_table_stream(spark, topic), lake, checkpoint, {"availableNow": True}).awaitTermination()

    take_in(records.where("record_offset % 5 = 0"))
    take_in(records.where("record_offset % 5 = 1"))
    compact_lake(spark, lake)
    known = records.where("record_offset % 5 < 4")
    assert fill_lake_gaps(spark, known, lake).count() == known.where("record_offset % 5 > 1").count()
    assert fill_lake_gaps(spark, known, lake).isEmpty()
    take_in(records.where("record_offset % 5 = 4"))
    assert _rows(lake_scan(spark, lake)) == _rows(scored_invoices(spark, sf_small))


def test_surplus_rows_counts_copies(spark):
    rows = [("a", 1.0)] * 7 + [("b", float("nan"))] * 3 + [(None, None)] * 25 + [("c", 2.0)]
    held = [("a", 1.0)] * 2 + [("b", float("nan"))] * 3 + [(None, None)] * 4 + [("d", 2.0)]
    frames = [spark.createDataFrame(x, "k string, x double") for x in (rows, held)]
    found = Counter(tuple(row) for row in surplus_rows(*frames, batch=4).collect())
    assert found == {("a", 1.0): 5, (None, None): 21, ("c", 2.0): 1}
    assert surplus_rows(frames[0].limit(0), frames[1]).isEmpty()
