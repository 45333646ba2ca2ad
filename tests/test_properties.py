"""Properties of scoring and the audit aggregates on generated invoices."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.functions.scoring import score_invoices
from ledgerlens.operators.audit import duplicate_invoices, subcontractor_kpis
from ledgerlens.schemas import INVOICE_FIELDS, TOPIC_SCHEMA

# Generated invoices for the test: few ids so keys repeat, and numbers that may
# be null or NaN.
numbers = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))
ids = st.one_of(st.none(), st.sampled_from(["A", "B", "c ", "D"]))
invoice = st.tuples(
    st.one_of(st.none(), st.sampled_from([f"INV{i}" for i in range(6)])),
    st.one_of(st.none(), st.sampled_from([f"INT{i}" for i in range(5)])),
    ids,
    numbers,
    numbers,
    numbers,
    numbers,
    numbers,
    numbers,
)


def _payload(row):
    values = list(row) + ["2026-03-01T10:00:00", None]
    text = json.dumps(dict(zip(INVOICE_FIELDS, values)), allow_nan=True)
    return text.encode()


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else (round(v, 6) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(invoice, min_size=1, max_size=30))
def test_score_and_aggregates(spark, rows):
    records = spark.createDataFrame([("invoices", 0, i, None, None, _payload(r)) for i, r in enumerate(rows)], TOPIC_SCHEMA)
    scored = score_invoices(decode_invoices(records))
    for r in scored.collect():
        fired = sum(1 for flag in (r["is_overbilling"], r["is_wrong_rate"]) if flag)
        assert r["anomaly_score"] == 0.5 * fired
    kpis = subcontractor_kpis(scored)
    assert sum(r["total_invoices"] for r in kpis.collect()) == sum(1 for r in rows if r[0] is not None)
    reshuffled = scored.repartition(7)
    assert _rows(subcontractor_kpis(reshuffled)) == _rows(kpis)
    assert _rows(duplicate_invoices(reshuffled)) == _rows(duplicate_invoices(scored))
