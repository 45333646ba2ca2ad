"""Physical plans: scans read only needed columns, aggregates combine map-side,
the contract dimension is broadcast, and no query falls back to Python rows."""

import contextlib
import io

from ledgerlens.jobs import analytics, audit, workorders


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_kpis_read_only_the_payload_and_combine_map_side(spark, sf_small):
    text = _formatted(audit.subcontractor_kpis(spark, sf_small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("struct<value:binary>" in line for line in read_schema)
    assert "partial_count" in text or "partial_sum" in text


def test_contract_join_is_broadcast(spark, sf_small):
    text = _formatted(workorders.intervention_contracts(spark, sf_small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_zone_kpis_aggregate_before_joining(spark, sf_small):
    tree = _formatted(analytics.zone_kpis(spark, sf_small)).split("\n\n")[0]
    join = tree.index("BroadcastHashJoin")
    below = tree[join:]
    # Under the join, the invoice side is a final aggregate over a shuffle of partial aggregates.
    assert below.index("HashAggregate") < below.index("Exchange") < below.index("Scan parquet")


def test_top_k_limits_before_shuffle(spark, sf_small):
    text = _formatted(analytics.top_overbilled_invoices(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_no_python_row_udfs(spark, sf_small):
    for job in (audit.subcontractor_kpis, audit.duplicate_invoices, workorders.technician_double_booking):
        text = _formatted(job(spark, sf_small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_work_order_copies_collapse_before_the_shuffle(spark, sf_small):
    tree = _formatted(workorders.interventions_dedup(spark, sf_small)).split("\n\n")[0]
    exchange = tree.index("Exchange")
    # A final hash aggregate above the shuffle and a partial one below it, with no sort.
    assert "HashAggregate" in tree[:exchange] and "HashAggregate" in tree[exchange:]
    assert "SortAggregate" not in tree


def _analyzed(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=True)
    return buf.getvalue().split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]


def test_broadcast_only_within_the_row_bound(spark):
    from ledgerlens.operators.joins import broadcast_if_small

    dim = spark.range(10).withColumnRenamed("id", "k")
    assert "broadcast" in _analyzed(broadcast_if_small(dim, max_rows=10)).lower()
    assert "broadcast" not in _analyzed(broadcast_if_small(dim, max_rows=9)).lower()
