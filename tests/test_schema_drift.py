"""The schema-drift report against a plain-Python analysis of generated payloads."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.jobs.lake import month_ranges
from ledgerlens.operators.quality import payload_schema_drift
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_STRING_FIELDS, TOPIC_SCHEMA

# Generated payloads for the test: the eleven keys in wire order or shuffled,
# some dropped, some extra keys, and values of every JSON type.
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-1000, max_value=1000),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.text(alphabet="abc 1.", max_size=5),
    st.lists(st.integers(), max_size=2),
)
payload = st.tuples(
    st.lists(st.sampled_from(INVOICE_FIELDS), unique=True, max_size=11),
    st.booleans(),
    st.lists(st.sampled_from(["note", "Invoice_ID", "x_"]), unique=True, max_size=2),
    st.lists(values, min_size=14, max_size=14),
)


def _expected(objects):
    issues = Counter()
    for obj in objects:
        for key in obj:
            if key not in INVOICE_FIELDS:
                issues[(key, "unknown_key")] += 1
        for name in INVOICE_FIELDS:
            if name not in obj:
                issues[(name, "missing_key")] += 1
                continue
            v = obj[name]
            if v is None:
                continue
            if name in INVOICE_STRING_FIELDS:
                ok = isinstance(v, str)
            else:
                ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            if not ok:
                issues[(name, "wrong_type")] += 1
    return issues


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=12))
def test_drift_matches_python(spark, generated):
    objects = []
    for keys, canonical, extra, vals in generated:
        keys = [k for k in INVOICE_FIELDS if k in keys] if canonical else keys
        obj = dict(zip(keys + extra, vals))
        objects.append(obj)
    records = [("invoices", 0, i, None, None, json.dumps(o).encode()) for i, o in enumerate(objects)]
    records.append(("invoices", 0, len(records), None, None, b"[1, 2]"))
    got = {
        (r["key_name"], r["issue"]): r["records"]
        for r in payload_schema_drift(spark.createDataFrame(records, TOPIC_SCHEMA)).collect()
    }
    assert got == dict(_expected(objects))


def test_month_ranges_cross_year_end():
    import datetime as dt

    utc = dt.timezone.utc
    ranges = month_ranges(dt.datetime(2025, 11, 20, tzinfo=utc), dt.datetime(2026, 2, 1, tzinfo=utc))
    assert [r[0] for r in ranges] == ["2025-11", "2025-12", "2026-01", "2026-02"]
    assert ranges[1][2] == dt.datetime(2026, 1, 1, tzinfo=utc)
