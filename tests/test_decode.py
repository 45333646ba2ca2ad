"""Payload edge cases of the decode: each record yields exactly one row."""

import math

from ledgerlens.functions.decode import billing_day, billing_month, billing_time, decode_invoices
from ledgerlens.schemas import TOPIC_SCHEMA

# Made-up payloads for the test, some deliberately malformed.
GOOD = '"invoice_id": "INV1", "intervention_id": "INT1", "subcontractor_id": "SUB1", "billed_amount": 10.5'
CASES = {
    "integer double": ('{"billed_amount": 7}', {"billed_amount": 7.0}),
    "number in text": ('{"intervention_id": 7}', {"intervention_id": "7"}),
    "quoted number": ('{"invoice_id": "I", "billed_amount": "10.5"}', {"invoice_id": "I", "billed_amount": None}),
    "unknown key": ("{" + GOOD + ', "note": "x"}', {"invoice_id": "INV1", "billed_amount": 10.5}),
    "wrong case": ('{"Invoice_ID": "INV1", "intervention_id": "INT1"}', {"invoice_id": None, "intervention_id": "INT1"}),
    "bare NaN": ('{"invoice_id": "I", "billed_amount": NaN}', {"invoice_id": "I", "billed_amount": "nan"}),
    "truncated": ('{"invoice_id": "INV1", "interv', {"invoice_id": None}),
    "plain text": ("producer warning", {"invoice_id": None}),
    "array": ("[{" + GOOD + "}]", {"invoice_id": None}),
    "null text": ("null", {"invoice_id": None}),
    "empty object": ("{}", {"invoice_id": None}),
    "empty": ("", {"invoice_id": None}),
    "accents kept": ('{"subcontractor_id": " sub00001 é"}', {"subcontractor_id": " sub00001 é"}),
}


def test_payload_cases(spark):
    names = list(CASES) + ["null value"]
    records = [("invoices", 0, i, None, None, CASES[n][0].encode() if n in CASES else None) for i, n in enumerate(names)]
    rows = {r["record_offset"]: r for r in decode_invoices(spark.createDataFrame(records, TOPIC_SCHEMA), keep=("record_offset",)).collect()}
    assert len(rows) == len(names)
    for i, name in enumerate(names):
        expected = CASES[name][1] if name in CASES else {"invoice_id": None}
        for field, value in expected.items():
            got = rows[i][field]
            if value == "nan":
                assert got is not None and math.isnan(got), name
            else:
                assert got == value, (name, field, got)


def test_billing_dates(spark):
    texts = [
        "2026-03-14T10:22:31.123456",
        "2026-03-14 10:22:31",
        "2026-03-14T10:22:31+01:00",
        "2026-02-30T10:00:00",
        "garbage",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "billing_date string")
    rows = df.select(
        billing_time("billing_date").alias("t"), billing_day("billing_date").alias("d"), billing_month("billing_date").alias("m")
    ).collect()
    assert rows[0]["t"] is not None and rows[1]["t"] is not None
    assert rows[2]["t"] is None and rows[3]["t"] is None and rows[4]["t"] is None and rows[5]["t"] is None
    assert str(rows[2]["d"]) == "2026-03-14" and rows[3]["d"] is None and rows[4]["d"] is None
    assert rows[3]["m"] == "2026-02" and rows[4]["m"] is None
