"""Inputs at the edge of what the jobs allow: failures that keep results, restarts, long values, huge amounts."""

import datetime as dt
import json
from pathlib import Path

import pytest

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.operators.models import anomaly_classifier, labelled_examples
from ledgerlens.operators.quality import payload_schema_drift
from ledgerlens.operators.reconcile import reprice_invoices
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_STRING_FIELDS
from ledgerlens.sources.lake import StaleLakeError, check_lake_checkpoint

AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def records(spark, *invoices):
    """Made-up invoice messages."""
    values = [(json.dumps({**dict.fromkeys(INVOICE_FIELDS), **x}).encode(),) for x in invoices]
    return spark.createDataFrame(values, "value binary")


def test_a_stop_before_the_first_commit_can_go_on(spark, scratch):
    lake, checkpoint = Path(scratch, "lake"), Path(scratch, "checkpoint")
    for folder in (lake, checkpoint / "offsets"):
        folder.mkdir(parents=True)
    (lake / "part-0.parquet").write_text("left by the first batch")
    with pytest.raises(StaleLakeError):
        check_lake_checkpoint(spark, str(lake), str(checkpoint))
    (checkpoint / "offsets" / "0").write_text("v1")
    check_lake_checkpoint(spark, str(lake), str(checkpoint))


def test_very_long_values_are_no_drift(spark):
    invoice = {name: "x" * 500_000 if name == "invoice_id" else "x" for name in INVOICE_STRING_FIELDS}
    assert payload_schema_drift(records(spark, invoice)).collect() == []


def test_amounts_beyond_the_decimal_range_are_findings(spark):
    invoices = decode_invoices(records(spark, {"invoice_id": "a", "intervention_id": "i", "expected_amount": 2e10}))
    work = spark.createDataFrame([("i", "s", 2.0)], "intervention_id string, subcontractor_id string, real_duration double")
    contracts = spark.createDataFrame([("s", 50.0)], "subcontractor_id string, contract_rate double")
    assert [r.expected_amount for r in reprice_invoices(invoices, work, contracts).collect()] == [2e10]


def test_a_class_without_training_rows_does_not_shift_the_others(spark):
    numbers = dict(billed_amount=100.0, expected_amount=100.0, billed_duration=2.0, real_duration=2.0, contract_rate=50.0)
    good = [{**numbers, "rate_applied": 50.0}] * 20
    wrong = [{**numbers, "rate_applied": 90.0, "anomaly_type": "wrong_rate"}] * 20
    rows = labelled_examples(decode_invoices(records(spark, *good, *wrong)))
    predicted = anomaly_classifier().fit(rows).transform(rows)
    assert predicted.where("label_name != predicted_label").count() == 0


def test_a_message_is_parsed_once_whatever_is_filtered(spark):
    decoded = decode_invoices(records(spark, {"invoice_id": "a"}))
    query = decoded.where("invoice_id IS NOT NULL AND billed_amount > expected_amount AND real_duration > 0")
    assert query._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
