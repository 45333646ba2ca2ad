"""Hand-worked invoices through decode, scoring, KPIs, duplicates and panels."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.functions.scoring import score_invoices
from ledgerlens.operators import audit
from ledgerlens.schemas import INVOICE_FIELDS, TOPIC_SCHEMA

# Made-up invoices for the test: (invoice_id, intervention_id, subcontractor_id,
# billed_amount, expected_amount, billed_duration, real_duration, rate_applied,
# contract_rate) and the expected flags and score. None of it is real billing data.
GOLDEN = [
    ("INV1", "INT1", "A", 100, 100, 2.0, 2.0, 50, 50, False, False, 0.0),
    ("INV2", "INT2", "A", 150, 100, 3.0, 2.0, 50, 50, True, False, 0.5),
    ("INV3", "INT3", "B", 140, 100, 2.0, 2.0, 70, 50, False, True, 0.5),
    ("INV4", "INT4", "B", 210, 100, 3.0, 2.0, 70, 50, True, True, 1.0),
    ("INV5", "INT5", "A", 126.5, 100, 2.3, 2.0, 55, 50, False, False, 0.0),
    ("INV6", "INT6", "C", 172.5, 150, 3.45, 3.0, 50, 50, True, False, 0.5),
    ("INV7", "INT7", "C", 140, None, 2.0, None, 70, 50, None, True, 0.5),
    ("INV8", "INT8", "A", 100, None, 2.0, None, 50, 50, None, False, 0.0),
    ("INV9", "INT1", "B", 100, 100, 2.0, 2.0, 50, 50, False, False, 0.0),
    ("INV2", "INT2", "A", 150, 100, 3.0, 2.0, 50, 50, True, False, 0.5),
    (None, "INT3", "B", 140, 100, 2.0, 2.0, 70, 50, False, True, 0.5),
    ("INV10", None, "D", None, None, 1.0, 1.0, 50, 50, False, False, 0.0),
    ("INV11", None, None, 40, 50, 0.8, 1.0, 50, 50, False, False, 0.0),
    "unparseable",
    ("INV12", "INT9", None, 50, 50, 1.0, 1.0, 50, 50, False, False, 0.0),
    ("INV13", "INT9", None, 50, 50, 1.0, 1.0, 50, 50, False, False, 0.0),
]


def _payload(row):
    if row == "unparseable":
        return b"this is not json"
    values = list(row[:9]) + [None, None]
    return json.dumps(dict(zip(INVOICE_FIELDS, values))).encode()


@pytest.fixture(scope="module")
def scored(spark):
    records = [("invoices", 0, i, None, None, _payload(r)) for i, r in enumerate(GOLDEN)]
    df = spark.createDataFrame(records, TOPIC_SCHEMA)
    return score_invoices(decode_invoices(df, keep=("record_offset",))).cache()


def test_flags_and_scores(scored):
    got = {r["record_offset"]: (r["is_overbilling"], r["is_wrong_rate"], r["anomaly_score"]) for r in scored.collect()}
    for i, row in enumerate(GOLDEN):
        expected = (None, None, 0.0) if row == "unparseable" else tuple(row[9:])
        assert got[i] == expected, (i, row)


def test_kpis(scored):
    rows = {r["subcontractor_id"]: r for r in audit.subcontractor_kpis(scored).collect()}
    want = {
        "A": (5, 626.5, 400, 0.2, 2, 2, 0),
        "B": (3, 590, 400, 0.5, 3, 1, 3),
        "C": (2, 312.5, 150, 0.5, 2, 1, 1),
        "D": (1, None, None, 0.0, 0, 0, 0),
        None: (3, 140, 150, 0.0, 0, 0, 0),
    }
    assert set(rows) == set(want)
    for key, values in want.items():
        r = rows[key]
        got = (
            r["total_invoices"],
            r["total_billed"],
            r["total_expected"],
            r["avg_anomaly_score"],
            r["anomaly_count"],
            r["overbilling_count"],
            r["wrong_rate_count"],
        )
        assert got[0] == values[0] and got[4:] == values[4:]
        for g, w in zip(got[1:4], values[1:4]):
            assert (g is None and w is None) or abs(g - w) < 1e-9, (key, got, values)


def test_duplicates(scored):
    rows = {r["intervention_id"]: r for r in audit.duplicate_invoices(scored).collect()}
    assert {k: (r["invoice_count"], r["subcontractor_ids"], r["total_billed"]) for k, r in rows.items()} == {
        "INT1": (2, "A,B", 200.0),
        "INT2": (2, "A", 300.0),
        "INT9": (2, "", 100.0),
        None: (2, "D", 40.0),
    }


def test_total_invoices_null_on_empty(spark, scored):
    empty = audit.subcontractor_kpis(scored.where(F.lit(False)))
    assert audit.total_invoices(empty).first()["total"] is None
