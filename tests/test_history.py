"""KPIs of any period from stored summaries, against the exact values; planted shifts and rebilled work."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

from ledgerlens.functions.decode import billing_day
from ledgerlens.jobs.common import scored_invoices
from ledgerlens.jobs.history import PERIODS, period_kpis
from ledgerlens.operators import history
from ledgerlens.schemas import INVOICE_FIELDS


def test_period_kpis_stay_within_their_errors(spark, sf_medium):
    rows = scored_invoices(spark, sf_medium).withColumn("day", billing_day()).where("day IS NOT NULL").collect()
    got = {(r.period_start, r.period_end, r.subcontractor_id): r for r in period_kpis(spark, sf_medium).collect()}
    groups = {}
    for r in rows:
        for a, b in PERIODS:
            if a <= r.day <= b:
                groups.setdefault((a, b, r.subcontractor_id), []).append(r)
    assert got.keys() == groups.keys()
    for key, own in groups.items():
        r, billed = got[key], [x.billed_amount for x in own if x.billed_amount is not None]
        assert r.total_invoices == sum(x.invoice_id is not None for x in own)
        assert r.total_billed is None if not billed else math.isclose(r.total_billed, sum(billed), rel_tol=1e-9) or math.isnan(sum(billed))
        assert r.avg_anomaly_score == sum(x.anomaly_score for x in own) / len(own)
        n = len({x.intervention_id for x in own} - {None})
        assert abs(r.approx_interventions - n) <= (2 if n < 100 else 0.05 * n)
        values = sorted(x for x in billed if not math.isnan(x))
        middle, room = math.ceil(len(values) / 2), 0.01 * len(values)
        if values:
            assert bisect_left(values, r.median_billed) + 1 - room <= middle <= bisect_right(values, r.median_billed) + room
            assert r.median_billed in values
        else:
            assert r.median_billed is None


def test_a_planted_shift_is_found_and_a_steady_score_has_none(spark):
    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("moved", start + dt.timedelta(days=d), 0.5 if d >= 40 else 0.0) for d in range(60) for _ in range(1 + d % 3)]
    rows += [("steady", start + dt.timedelta(days=d), 0.5) for d in range(9)] + [("once", start, 1.0), (None, start, 1.0)]
    found = history.change_days(spark.createDataFrame(rows, "subcontractor_id string, broker_time timestamp, anomaly_score double"))
    assert {tuple(r) for r in found.collect()} == {
        ("moved", dt.date(2026, 2, 10), 0.0, 0.5), ("steady", None, 0.5, 0.5), ("once", None, 1.0, 1.0)
    }


def test_work_billed_again_under_a_new_id_is_found(spark):
    """Work orders and invoices are made up for the test: each job with its copy a few days later."""
    start, jobs = dt.datetime(2026, 3, 1, 8), []
    for i in range(60):
        job = (f"T{i % 5}", "repair", start + dt.timedelta(days=9 * i), 2.0, "Town", "S1")
        jobs += [(f"A{i}", *job), (f"B{i}", job[0], job[1], job[2] + dt.timedelta(hours=168 * (i % 8) / 7), 2.3, " TOWN ", "S2")]
    work = spark.createDataFrame(
        jobs + jobs[:3],
        "intervention_id string, technician_id string, intervention_type string, start_time timestamp_ntz, real_duration double,"
        " location string, subcontractor_id string",
    )
    invoices = [{**dict.fromkeys(INVOICE_FIELDS), "invoice_id": f"I{j[0]}", "intervention_id": j[0], "billed_amount": 10.5} for j in jobs]
    schema = ", ".join(f"{f} {'double' if f in ('billed_amount', 'expected_amount', 'billed_duration', 'real_duration', 'rate_applied', 'contract_rate') else 'string'}" for f in INVOICE_FIELDS)
    decoded = spark.createDataFrame([tuple(x[f] for f in INVOICE_FIELDS) for x in invoices * 2], schema)
    found = {(r.first_id, r.second_id, r.subcontractor_id, r.billed_again) for r in history.rebilled_work(decoded, work).collect()}
    assert found == {(f"A{i}", f"B{i}", "S2", 10.5) for i in range(60)}
