"""Settlement and accruals of a few made-up work orders and invoices."""

import datetime as dt

from ledgerlens.operators.settlement import accrue_unbilled_work, settle_billing
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_SCHEMA

WORK = "intervention_id string, subcontractor_id string, start_time timestamp_ntz, real_duration double"
START = dt.datetime(2026, 1, 31, 20)


def _contracts(spark):
    return spark.createDataFrame([("S1", 10.0), ("S2", None), ("S3", 1e12)], "subcontractor_id string, contract_rate double")


def _invoice(number, work, biller, amount):
    return tuple({"invoice_id": number, "intervention_id": work, "subcontractor_id": biller, "billed_amount": amount}.get(f) for f in INVOICE_FIELDS)


def test_work_is_owed_once_to_the_subcontractor_it_names(spark):
    work = [("W1", "S1", START, 2.0), ("W2", "S2", START, 2.0), ("W3", "S1", START, -2.0), ("W4", "S3", START, 3.0), ("W5", "S1", START, None)]
    invoices = [
        _invoice("a", "W1", "S1", 20.1), _invoice("a", "W1", "S1", 20.1), _invoice("b", "W1", " s1 ", 0.2), _invoice("c", "W1", "S9", 5.0),
        _invoice("d", "W2", "S2", 7.0), _invoice("e", "W3", "S1", 7.0), _invoice("f", "W4", "S3", 3_000_000_000_000.01),
        _invoice("g", "W5", "S1", 1.0), _invoice("h", "none", "S1", 1.0),
    ]
    settled = settle_billing(
        spark.createDataFrame(invoices, INVOICE_SCHEMA), spark.createDataFrame(work + work[:2], WORK), _contracts(spark)
    )
    assert {tuple(row) for row in settled.collect()} == {
        ("W1", "S1", 2, 20.3, 20.0, 0.3), ("W1", "S9", 1, 5.0, 0.0, 5.0), ("W2", "S2", 1, 7.0, None, None), ("W3", "S1", 1, 7.0, 0.0, 7.0),
        ("W4", "S3", 1, 3_000_000_000_000.01, 3e12, 0.01), ("W5", "S1", 1, 1.0, None, None), ("none", "S1", 1, 1.0, 0.0, 1.0),
    }


def test_work_accrues_from_its_end_until_its_first_invoice(spark):
    february, march = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    # W1 ends exactly at the first cutoff, W2 a second later; W3 is invoiced exactly at the second, W4 just before it.
    work = [
        ("W1", "S1", START, 4.0), ("W2", "S1", START + dt.timedelta(seconds=1), 4.0), ("W3", "S2", START, 1.0), ("W4", "S1", START, 1.0),
        ("W5", "S1", START, 0.0), ("W6", "S1", START, float("inf")), ("W7", "S1", START, None), ("W8", "s1", START, 1.0),
    ]
    moment = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    received = [
        ("a", "W3", moment), ("b", "W4", moment), ("c", "W4", moment - dt.timedelta(microseconds=1)), (None, "W1", dt.datetime(2026, 1, 1)),
    ]
    accrued = accrue_unbilled_work(
        spark.createDataFrame(received, "invoice_id string, intervention_id string, broker_time timestamp"),
        spark.createDataFrame(work * 2, WORK), _contracts(spark), (february, march),
    )
    assert {tuple(row) for row in accrued.collect()} == {
        (february, "S1", 2, 0, 50.0), (february, "S2", 1, 1, 0.0), (february, "s1", 1, 1, 0.0),
        (march, "S1", 2, 0, 80.0), (march, "S2", 1, 1, 0.0), (march, "s1", 1, 1, 0.0),
    }
