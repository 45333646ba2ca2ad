"""Approximate, sampled and learned results checked against exact answers."""

import math

from pyspark.sql import functions as F

from ledgerlens.jobs import analytics, models
from ledgerlens.jobs.common import decoded_invoices, scored_invoices


def test_approx_distinct_within_bounds(spark, sf_medium):
    approx = {r[0]: r[1] for r in analytics.approx_distinct_interventions(spark, sf_medium).collect()}
    exact = {
        r[0]: r[1]
        for r in scored_invoices(spark, sf_medium)
        .where(F.col("intervention_id").isNotNull())
        .groupBy("subcontractor_id")
        .agg(F.countDistinct("intervention_id"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 100 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, (key, approx[key], n)


def test_quantiles_within_rank_error(spark, sf_medium):
    got = {r[0]: (r[1], r[2]) for r in analytics.approx_billed_quantiles(spark, sf_medium).collect()}
    values = (
        scored_invoices(spark, sf_medium)
        .where(F.col("billed_amount").isNotNull() & ~F.isnan("billed_amount"))
        .groupBy("subcontractor_id")
        .agg(F.sort_array(F.collect_list("billed_amount")).alias("v"))
        .collect()
    )
    for key, vs in values:
        n = len(vs)
        for q, est in zip((0.5, 0.95), got[key]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (key, est)
            assert min(abs(r - exact_rank) for r in (min(ranks), max(ranks))) <= 0.01 * n + 1e-9, (key, q)


def test_audit_sample_laws(spark, sf_medium):
    sample = analytics.audit_sample_per_subcontractor(spark, sf_medium, k=20, seed=7)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == len(set(rows))
    pairs = (
        scored_invoices(spark, sf_medium)
        .where(F.col("subcontractor_id").isNotNull() & F.col("invoice_id").isNotNull())
        .select("subcontractor_id", "invoice_id")
        .distinct()
    )
    all_pairs = {tuple(r) for r in pairs.collect()}
    assert set(rows) <= all_pairs
    sizes = {r[0]: r[1] for r in pairs.groupBy("subcontractor_id").count().collect()}
    counts = {}
    for s, _ in rows:
        counts[s] = counts.get(s, 0) + 1
    assert counts == {s: min(20, m) for s, m in sizes.items()}
    again = {tuple(r) for r in analytics.audit_sample_per_subcontractor(spark, sf_medium, k=20, seed=7).collect()}
    assert again == set(rows)


def test_sampled_estimate_is_repeatable_and_close(spark, sf_medium):
    first = analytics.sampled_billing_estimate(spark, sf_medium, fraction=0.2, seed=42).first()
    second = analytics.sampled_billing_estimate(spark, sf_medium, fraction=0.2, seed=42).first()
    assert first == second
    exact = scored_invoices(spark, sf_medium).agg(
        F.sum("billed_amount").alias("t"), (F.count_if(F.col("anomaly_score") > 0) / F.count(F.lit(1))).alias("s")
    ).first()
    assert abs(first["est_total_billed"] / exact["t"] - 1) < 0.05
    assert abs(first["est_anomaly_share"] - exact["s"]) < 0.02


def test_classifier_held_out_quality(spark, sf_medium):
    predicted = models.anomaly_type_classifier(spark, sf_medium)
    truth = decoded_invoices(spark, sf_medium, keep=("partition_id", "record_offset")).select(
        "partition_id", "record_offset", F.coalesce("anomaly_type", F.lit("none")).alias("truth")
    )
    rows = predicted.join(truth, ["partition_id", "record_offset"]).collect()
    assert rows and all(r["record_offset"] % 5 == 0 for r in rows)
    accuracy = sum(r["truth"] == r["predicted_label"] for r in rows) / len(rows)
    assert accuracy >= 0.97
    for label in ("overbilling", "wrong_rate"):
        of_label = [r for r in rows if r["truth"] == label]
        assert sum(r["predicted_label"] == label for r in of_label) / len(of_label) >= 0.95


def test_outlier_scores_separate_planted_faults(spark, sf_medium):
    scores = models.billing_outlier_detection(spark, sf_medium)
    truth = decoded_invoices(spark, sf_medium, keep=("partition_id", "record_offset")).select(
        "partition_id", "record_offset", F.coalesce("anomaly_type", F.lit("none")).alias("truth")
    )
    share = {
        r[0]: r[1]
        for r in scores.join(truth, ["partition_id", "record_offset"])
        .groupBy("truth")
        .agg(F.avg(F.col("is_outlier").cast("double")))
        .collect()
    }
    assert share["overbilling"] > 0.8 and share["wrong_rate"] > 0.8 and share["none"] < 0.05
