"""Amounts of any size, and billing dates in any year."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_difference, product_cents
from ledgerlens.operators.oversight import late_invoice_impact


def test_products_and_differences_of_any_size(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (2.675, 1.0, 2.68, 1.675), (1e10, 3.0, 3e10, 9999999997.0), (60042139898.78, 1.0, 60042139898.78, 60042139897.78),
        (1e15, 1e15, 1e30, 0.0), (1e200, 10.0, 1e200 * 10.0, 1e200), (None, 1e10, None, None), (nan, 1.0, None, nan), (inf, 1.0, None, inf),
        (100.02, 100.0, 10002.0, 0.02),
    ]
    frame = spark.createDataFrame([r[:2] for r in rows], "a double, b double")
    got = frame.select(product_cents("a", "b"), exact_difference("a", "b")).collect()
    assert [repr(tuple(r)) for r in got] == [repr(r[2:]) for r in rows]


def test_billing_days_of_distant_years(spark):
    days = ["0001-01-02", "1900-01-01", "2026-03-01", "2038-02-01", "9999-12-30"]
    rows = [(f"{day}T10:00:00", "INV1", 5.0, dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)) for day in days]
    frame = spark.createDataFrame(rows, "billing_date string, invoice_id string, billed_amount double, broker_time timestamp")
    got = late_invoice_impact(frame).select(F.col("billing_day").cast("string"), "late_invoices").collect()
    assert {tuple(r) for r in got} == set(zip(days, [1, 1, 1, 0, 0]))
