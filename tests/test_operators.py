"""Laws of the billing operators and brute-force checks of the range join, gaps and clusters."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.functions.encode import encode_interventions, encode_invoices
from ledgerlens.functions.scoring import score_invoices
from ledgerlens.jobs import workorders
from ledgerlens.operators import billing, graph, quality, reconcile
from ledgerlens.operators.audit import duplicate_invoices
from ledgerlens.schemas import INTERVENTIONS_SCHEMA, INVOICE_FIELDS, INVOICE_SCHEMA


def test_injection_laws(spark, sf_small):
    injected = workorders.anomaly_injection(spark, sf_small)
    scored = score_invoices(injected).cache()
    # A planted fault fires its rule whenever the rule's operands exist; work
    # orders of unknown subcontractors (no rate) or without hours give a null flag.
    for label, flag, base in (("overbilling", "is_overbilling", "real_duration"), ("wrong_rate", "is_wrong_rate", "contract_rate")):
        planted = scored.where(F.col("anomaly_type") == label)
        assert planted.where(F.col(base).isNotNull() & ~F.col(flag)).count() == 0
        assert planted.where(F.col(base).isNull() & F.col(flag).isNotNull()).count() == 0
        assert planted.where(F.col(flag)).count() > 0
    total = scored.count()
    labelled = scored.where(F.col("anomaly_type").isNotNull()).count()
    assert 0.15 < labelled / total < 0.25
    again = workorders.anomaly_injection(spark, sf_small)
    assert sorted(map(tuple, again.fillna(-1.0).collect())) == sorted(map(tuple, injected.fillna(-1.0).collect()))


def test_duplicate_injection_law(spark, sf_small):
    out = workorders.duplicate_injection(spark, sf_small)
    labelled = out.where(F.col("anomaly_type") == "duplicate").select("intervention_id").distinct()
    groups = duplicate_invoices(score_invoices(out)).select("intervention_id", "invoice_count")
    joined = labelled.join(groups, "intervention_id", "left")
    assert joined.where(F.col("invoice_count").isNull() | (F.col("invoice_count") < 2)).count() == 0


def test_invoice_encoding_round_trip(spark, sf_small):
    priced = workorders.intervention_invoices(spark, sf_small)
    # Made-up awkward values for the test: binary-inexact doubles, nulls, accents.
    extra = spark.createDataFrame(
        [("INV-x", "INT-x", " sub é ", 0.1 + 0.2, None, 1e-7, 123456.789, None, 2.675, None, "overbilling")], INVOICE_SCHEMA
    )
    rows = priced.unionByName(extra)
    messages = encode_invoices(rows).select(
        F.lit("invoices").alias("topic"),
        F.lit(0).alias("partition_id"),
        F.monotonically_increasing_id().alias("record_offset"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        "value",
    )
    back = decode_invoices(messages)
    want = sorted(map(repr, map(tuple, rows.select(*INVOICE_FIELDS).collect())))
    got = sorted(map(repr, map(tuple, back.collect())))
    assert got == want


def test_intervention_encoding_round_trip(spark, sf_small):
    work = billing.intervention_end_time(spark.read.parquet(f"{sf_small}/interventions.parquet"))
    messages = encode_interventions(work)
    schema = (
        "intervention_id string, subcontractor_id string, technician_id string, intervention_type string, "
        "start_time string, end_time string, real_duration double, location string, status string"
    )
    parsed = messages.select(F.from_json(F.col("value").cast("string"), schema).alias("m")).select("m.*")
    restored = parsed.withColumn("start_time", F.col("start_time").cast("timestamp_ntz")).withColumn(
        "end_time", F.col("end_time").cast("timestamp_ntz")
    )
    cols = ["intervention_id", "subcontractor_id", "technician_id", "intervention_type", "start_time", "end_time", "real_duration", "location", "status"]
    assert sorted(map(repr, map(tuple, restored.select(*cols).collect()))) == sorted(
        map(repr, map(tuple, work.select(*cols).collect()))
    )


def test_end_time_rounds_half_seconds_away_from_zero(spark):
    start = dt.datetime(2026, 1, 1, 8, 0, 0)
    rows = [("a", start, 0.00125), ("b", start, -0.00125), ("c", start, None), ("d", start, 2.5), ("e", start, 1e9), ("f", start, float("nan"))]
    df = spark.createDataFrame(rows, "id string, start_time timestamp_ntz, real_duration double")
    ends = {r["id"]: r["end_time"] for r in billing.intervention_end_time(df).collect()}
    assert ends["a"] == start + dt.timedelta(seconds=5)
    assert ends["b"] == start - dt.timedelta(seconds=5)
    assert ends["c"] is None
    assert ends["d"] == start + dt.timedelta(hours=2, minutes=30)
    assert ends["e"] is None and ends["f"] is None


def _work_rows():
    t0 = dt.datetime(2026, 3, 1, 8, 0, 0)
    h = dt.timedelta(hours=1)
    # Made-up work orders for the test, with odd rows: null, zero and negative
    # hours, equal starts, nested and chained jobs, jobs spanning midnight, and
    # jobs of several weeks that take the long-job path.
    return [
        ("I01", "T1", t0, 2.0),
        ("I02", "T1", t0 + h, 2.0),
        ("I03", "T1", t0 + 2 * h, 1.0),
        ("I04", "T1", t0, 10.0),
        ("I05", "T1", t0, 0.5),
        ("I06", "T1", t0 + 3 * h, None),
        ("I07", "T1", t0 + 3 * h, 0.0),
        ("I08", "T1", t0 + 3 * h, -1.5),
        ("I09", "T2", t0 + 15 * h, 26.5),
        ("I10", "T2", t0 + 40 * h, 0.25),
        ("I11", "T2", t0 + 41 * h + dt.timedelta(minutes=30), 1.0),
        ("I12", "T3", t0, 2.0),
        ("I13", "T3", t0 + 2 * h, 2.0),
        ("I14", "T4", t0, 400.0),
        ("I15", "T4", t0 + 100 * h, 1.0),
        ("I16", "T4", t0 + 100 * h, 500.0),
        ("I17", "T4", t0 - 10 * h, 11.0),
    ]


def test_double_booking_matches_brute_force(spark):
    rows = _work_rows()
    df = spark.createDataFrame(
        [(i, "SUB1", tech, "repair", s, d, "x", "completed") for i, tech, s, d in rows], INTERVENTIONS_SCHEMA
    )
    got = {(r["technician_id"], r["first_id"], r["second_id"], r["overlap_seconds"]) for r in reconcile.technician_double_booking(df).collect()}
    spans = [(i, t, s, s + dt.timedelta(hours=d)) for i, t, s, d in rows if d is not None and d > 0]
    want = set()
    for a, b in itertools.combinations(spans, 2):
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]:
            overlap = (min(a[3], b[3]) - max(a[2], b[2])).total_seconds()
            first, second = sorted([a[0], b[0]])
            want.add((a[1], first, second, int(overlap)))
    assert got == want


def test_offset_gaps_match_brute_force(spark):
    present = {0: [0, 1, 2, 5, 6, 9, 10, 11, 30, 31, 63, 64, 65, 100], 1: [3, 4, 8], 2: [7]}
    df = spark.createDataFrame([(p, o) for p, offs in present.items() for o in offs + offs[:1]], "partition_id int, record_offset long")
    got = {tuple(r) for r in quality.offset_gap_report(df, bucket_size=8).collect()}
    want = set()
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    assert got == want


def test_clusters_match_brute_force(spark, scratch):
    # Made-up billing links for the test: a chain, a star, a pair and a loner.
    links = [("I1", "S5"), ("I1", "S4"), ("I2", "S4"), ("I2", "S3"), ("I3", "S3"), ("I3", "S2"), ("I4", "S9"), ("I4", "S8"),
             ("I4", "S7"), ("I5", "SA"), ("I5", "SB"), ("I6", "SZ"), ("I7", "S2"), ("I7", "S1")]
    scored = spark.createDataFrame([(f"V{i}", iv, s) for i, (iv, s) in enumerate(links)], "invoice_id string, intervention_id string, subcontractor_id string")
    got = {tuple(r) for r in graph.shared_intervention_clusters(scored, f"{scratch}/clusters").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_iv = {}
    for iv, s in links:
        by_iv.setdefault(iv, set()).add(s)
    linked = set()
    for subs in by_iv.values():
        subs = sorted(subs)
        for s in subs[1:]:
            parent[find(s)] = find(subs[0])
        if len(subs) > 1:
            linked.update(subs)
    comps = {}
    for s in linked:
        comps.setdefault(find(s), set()).add(s)
    want = {(s, min(c), len(c)) for c in comps.values() for s in c}
    assert got == want
