"""Analytical reports over scored invoices.

Reports keyed by subcontractor aggregate the large invoice table first and
join the small contract dimension afterwards, so a join never sees more than
one row per subcontractor. Per-group top-k uses ``row_number() <= k``, which
Spark plans with a partial group limit before the shuffle, so a subcontractor
holding a large share of invoices sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.decode import billing_day, billing_month, billing_time, ntz_epoch_micros
from ledgerlens.operators.audit import duplicate_invoices
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ordering import with_running_total
from ledgerlens.schemas import INVOICE_FIELDS


def overbilling_exposure(scored: DataFrame) -> DataFrame:
    """Per subcontractor with flagged rows: how many, and billed minus expected on them."""
    flagged = F.col("anomaly_score") > 0
    excess = F.when(
        flagged & F.col("billed_amount").isNotNull() & F.col("expected_amount").isNotNull(),
        F.col("billed_amount") - F.col("expected_amount"),
    )
    return (
        scored.groupBy("subcontractor_id")
        .agg(F.count_if(flagged).alias("flagged_rows"), F.sum(excess).alias("excess_billed"))
        .where(F.col("flagged_rows") > 0)
    )


def duplicate_invoice_detail(scored: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Every scored row of a duplicate group (null-safe on intervention_id), with the group size."""
    dups = duplicates if duplicates is not None else duplicate_invoices(scored)
    groups = dups.select(F.col("intervention_id").alias("_group"), F.col("invoice_count").alias("group_size"))
    joined = scored.join(groups, scored["intervention_id"].eqNullSafe(groups["_group"]), "inner")
    return joined.select("intervention_id", "invoice_id", "subcontractor_id", "billed_amount", "group_size")


def duplicate_exposure_by_subcontractor(scored: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Per subcontractor: its invoice rows inside duplicate groups and what they bill."""
    dups = duplicates if duplicates is not None else duplicate_invoices(scored)
    groups = dups.where(F.col("intervention_id").isNotNull()).select(F.col("intervention_id").alias("_group"))
    rows = scored.where(F.col("invoice_id").isNotNull() & F.col("intervention_id").isNotNull())
    joined = rows.join(groups, rows["intervention_id"] == groups["_group"], "left_semi")
    return joined.groupBy("subcontractor_id").agg(
        F.count(F.lit(1)).alias("rows_in_duplicates"), F.sum("billed_amount").alias("billed_in_duplicates")
    )


def cross_subcontractor_duplicates(duplicates: DataFrame) -> DataFrame:
    """Duplicate groups billed by two or more different subcontractors."""
    return duplicates.where(F.col("subcontractor_ids").contains(","))


def daily_anomaly_trend(scored: DataFrame) -> DataFrame:
    """Per billing day: invoices, anomalies, mean score and billed total."""
    return scored.groupBy(billing_day("billing_date").alias("billing_day")).agg(
        F.count("invoice_id").alias("invoices"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomalies"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.sum("billed_amount").alias("total_billed"),
    )


def subcontractor_monthly_billing(scored: DataFrame) -> DataFrame:
    """Per subcontractor and billing month: invoices, billed and expected totals."""
    return scored.groupBy("subcontractor_id", billing_month("billing_date").alias("billing_month")).agg(
        F.count("invoice_id").alias("invoices"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("expected_amount").alias("total_expected"),
    )


def _per_subcontractor_with_zone(scored: DataFrame, contracts: DataFrame) -> DataFrame:
    """Invoice measures per exact subcontractor_id, then the contract zone attached."""
    per_sub = scored.groupBy("subcontractor_id").agg(
        F.count("invoice_id").alias("total_invoices"),
        F.sum("billed_amount").alias("total_billed"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomaly_count"),
        F.sum("anomaly_score").alias("_score_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    zones = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_matched"), "zone").where(F.col("_matched").isNotNull())
    )
    return per_sub.join(zones, per_sub["subcontractor_id"] == zones["_matched"], "left")


def zone_kpis(scored: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract zone (null for unmatched invoices): subcontractors, invoices, billed, mean score."""
    return _per_subcontractor_with_zone(scored, contracts).groupBy("zone").agg(
        F.count("_matched").alias("subcontractors"),
        F.sum("total_invoices").cast("bigint").alias("total_invoices"),
        F.sum("total_billed").alias("total_billed"),
        (F.sum("_score_sum") / F.sum("_rows")).alias("avg_anomaly_score"),
    )


def kpi_rollup_zone_subcontractor(scored: DataFrame, contracts: DataFrame) -> DataFrame:
    """Subtotals per (zone, subcontractor), per zone and overall, with a level column."""
    per_sub = _per_subcontractor_with_zone(scored, contracts)
    rolled = per_sub.rollup("zone", "subcontractor_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("total_invoices").cast("bigint").alias("total_invoices"),
        F.sum("total_billed").alias("total_billed"),
        F.sum("anomaly_count").cast("bigint").alias("anomaly_count"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(
        level.alias("level"), "zone", "subcontractor_id", "total_invoices", "total_billed", "anomaly_count"
    )


def subcontractor_risk_percentile(kpis: DataFrame, folder: str) -> DataFrame:
    """Each subcontractor's mean score as a percentile: lower-scored share of the others.

    Subcontractors are counted by score, and running totals of these counts over ranges
    of scores give the ranks, so no task orders the whole table. ``folder`` holds the steps.
    """
    scores = kpis.select("subcontractor_id", "avg_anomaly_score")
    scores.write.parquet(f"{folder}/scores")
    scores = kpis.sparkSession.read.schema(scores.schema).parquet(f"{folder}/scores")
    others = F.lit(max(1, scores.count() - 1))
    counts = scores.groupBy("avg_anomaly_score").agg(F.count("*").alias("n"))
    ranks = with_running_total(counts, ["avg_anomaly_score"], f"{folder}/ranks", "n", "lower")
    ranks = ranks.select(F.col("avg_anomaly_score").alias("score"), (F.col("lower") / others).alias("risk_percentile"))
    ranked = scores.join(ranks, F.col("avg_anomaly_score").eqNullSafe(F.col("score")))
    return ranked.select("subcontractor_id", "avg_anomaly_score", "risk_percentile")


def top_overbilled_invoices(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per subcontractor, the ``k`` distinct invoices billed furthest above expected.

    The distinct runs first, over the eleven invoice fields (the flags and
    score are functions of them), and combines identical copies map-side, so a
    heavily redelivered invoice costs one row per map task; the ranking then
    keeps at most ``k`` rows per subcontractor in each task before the shuffle.
    """
    rows = (
        scored.where(
            F.col("subcontractor_id").isNotNull()
            & F.col("invoice_id").isNotNull()
            & F.col("billed_amount").isNotNull()
            & F.col("expected_amount").isNotNull()
        )
        .select(*INVOICE_FIELDS)
        .distinct()
        .select(
            "subcontractor_id",
            "invoice_id",
            "intervention_id",
            (F.col("billed_amount") - F.col("expected_amount")).alias("excess"),
        )
    )
    w = Window.partitionBy("subcontractor_id").orderBy(
        F.desc("excess"), F.asc_nulls_first("invoice_id"), F.asc_nulls_first("intervention_id")
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("subcontractor_id", F.col("rank").cast("int").alias("rank"), "invoice_id", "intervention_id", "excess")


def first_invoice_per_intervention(decoded_with_position: DataFrame) -> DataFrame:
    """Per intervention, the first record received and how many came later."""
    rows = decoded_with_position.where(F.col("invoice_id").isNotNull() & F.col("intervention_id").isNotNull())
    first = F.min(F.struct("broker_time", "partition_id", "record_offset", "invoice_id")).alias("_first")
    return rows.groupBy("intervention_id").agg(first, F.count(F.lit(1)).alias("_n")).select(
        "intervention_id",
        F.col("_first.invoice_id").alias("invoice_id"),
        F.col("_first.partition_id").alias("partition_id"),
        F.col("_first.record_offset").alias("record_offset"),
        (F.col("_n") - 1).alias("later_records"),
    )


def billing_latency_report(decoded_with_broker_time: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per subcontractor: records with a billing time, late ones and the largest delay."""
    delay = (F.unix_micros("broker_time") - ntz_epoch_micros(billing_time("billing_date"))) / F.lit(3.6e9)
    rows = decoded_with_broker_time.select("subcontractor_id", delay.alias("_delay")).where(
        F.col("_delay").isNotNull()
    )
    return rows.groupBy("subcontractor_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_hours).alias("late_records"),
        F.max("_delay").alias("max_delay_hours"),
    )


def approx_distinct_interventions(scored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct interventions billed per subcontractor (HyperLogLog++)."""
    return (
        scored.where(F.col("intervention_id").isNotNull())
        .groupBy("subcontractor_id")
        .agg(F.approx_count_distinct("intervention_id", rsd).cast("double").alias("approx_interventions"))
    )


def approx_billed_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of billed amounts per subcontractor."""
    rows = scored.where(F.col("billed_amount").isNotNull() & ~F.isnan("billed_amount"))
    q = F.percentile_approx("billed_amount", [0.5, 0.95], accuracy)
    return rows.groupBy("subcontractor_id").agg(q.alias("_q")).select(
        "subcontractor_id", F.col("_q")[0].alias("median_billed"), F.col("_q")[1].alias("p95_billed")
    )


def row_draw(seed: int, *cols: str):
    """A repeatable uniform number in [0, 1) from a 64-bit hash of the row's key."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def sampled_billing_estimate(scored_with_position: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Estimate total billed and the anomalous share from a Bernoulli sample.

    Each record enters the sample independently with probability ``fraction``,
    decided by a hash of its topic position, so the sample does not depend on
    partitioning or order.
    """
    sample = scored_with_position.where(row_draw(seed, "partition_id", "record_offset") < F.lit(float(fraction)))
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("billed_amount") / F.lit(float(fraction))).alias("est_total_billed"),
        (F.count_if(F.col("anomaly_score") > 0) / F.count(F.lit(1))).alias("est_anomaly_share"),
    )


def audit_sample_per_subcontractor(scored: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """A uniform random choice of min(k, m) distinct invoice ids per subcontractor.

    Ranking the distinct ids by a seeded hash is a random permutation, so the
    first k are a uniform sample without replacement; the same seed and input
    give the same rows.
    """
    pairs = (
        scored.where(F.col("subcontractor_id").isNotNull() & F.col("invoice_id").isNotNull())
        .select("subcontractor_id", "invoice_id")
        .distinct()
    )
    w = Window.partitionBy("subcontractor_id").orderBy(F.xxhash64(F.lit(seed), "invoice_id"), "invoice_id")
    return pairs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= k).select(
        "subcontractor_id", "invoice_id"
    )
