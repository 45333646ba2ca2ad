"""Checks of invoices against work orders and the contract table.

Invoices and work orders are both large and are joined on intervention_id
with a shuffle join; wherever the result only needs per-intervention totals,
the invoice side is aggregated by intervention_id first (map-side partial
aggregation), so the join sees at most one invoice row per intervention.
The contract table is a small dimension and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.decode import billing_time, ntz_epoch_micros
from ledgerlens.functions.money import exact_difference, product_cents
from ledgerlens.operators.billing import intervention_end_time
from ledgerlens.operators.joins import broadcast_if_small


def _with_ids(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("invoice_id").isNotNull())


def uninvoiced_interventions(work: DataFrame, decoded: DataFrame) -> DataFrame:
    """Work orders whose intervention_id appears on no invoice with an id.

    The billed ids are made distinct first (combined map-side), so an
    intervention billed very many times is one row per map task on the
    build side of the anti join.
    """
    billed = _with_ids(decoded).select("intervention_id").where(F.col("intervention_id").isNotNull()).distinct()
    return work.join(billed, "intervention_id", "left_anti").select(
        "intervention_id", "subcontractor_id", "status", "start_time"
    )


def orphan_invoices(decoded: DataFrame, all_work: DataFrame) -> DataFrame:
    """Invoices naming no known work order (null intervention_id included).

    Known ids are made distinct first, so redelivered copies of a work order
    collapse map-side before the anti join.
    """
    known = all_work.select("intervention_id").where(F.col("intervention_id").isNotNull()).distinct()
    orphans = _with_ids(decoded).join(known, "intervention_id", "left_anti")
    return orphans.groupBy("invoice_id", "intervention_id").agg(
        F.min("subcontractor_id").alias("subcontractor_id"), F.count(F.lit(1)).alias("records")
    )


def failed_interventions_billed(work: DataFrame, decoded: DataFrame) -> DataFrame:
    """Work orders marked failed that were invoiced, with invoice count and amount."""
    per_intervention = (
        _with_ids(decoded)
        .where(F.col("intervention_id").isNotNull())
        .groupBy("intervention_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("billed_amount").alias("total_billed"))
    )
    failed = work.where(F.col("status") == "failed").select("intervention_id", "subcontractor_id")
    return failed.join(per_intervention, "intervention_id", "inner").select(
        "intervention_id", "subcontractor_id", "invoices", "total_billed"
    )


def billed_before_work_end(decoded: DataFrame, work: DataFrame) -> DataFrame:
    """Invoices dated before the end of the work they bill."""
    inv = _with_ids(decoded).select(
        "invoice_id", "intervention_id", billing_time("billing_date").alias("billing_time")
    )
    ends = intervention_end_time(work).select("intervention_id", "end_time")
    return (
        inv.join(ends, "intervention_id", "inner")
        .where(F.col("billing_time") < F.col("end_time"))
        .select("invoice_id", "intervention_id", "billing_time", "end_time")
        .distinct()
    )


# Findings of the reconciliation, in reporting priority.
RECONCILIATION_FINDINGS = ("no_work_order", "other_subcontractor", "hours_differ")


def reconcile_invoices(decoded: DataFrame, work: DataFrame) -> DataFrame:
    """Each invoice against its work order: missing, other biller, or other hours."""
    inv = _with_ids(decoded).where(F.col("intervention_id").isNotNull())
    wo = work.select(
        "intervention_id",
        F.col("subcontractor_id").alias("_wo_sub"),
        F.col("real_duration").alias("_wo_hours"),
        F.lit(True).alias("_matched"),
    )
    joined = inv.join(wo, "intervention_id", "left")
    rank = (
        F.when(F.col("_matched").isNull(), F.lit(0))
        .when(~F.col("subcontractor_id").eqNullSafe(F.col("_wo_sub")), F.lit(1))
        .when(~F.col("real_duration").eqNullSafe(F.col("_wo_hours")), F.lit(2))
    )
    findings = F.array(*[F.lit(f) for f in RECONCILIATION_FINDINGS])
    return (
        joined.select("invoice_id", "intervention_id", rank.alias("_rank"))
        .where(F.col("_rank").isNotNull())
        .groupBy("invoice_id", "intervention_id")
        .agg(F.min("_rank").alias("_rank"))
        .select("invoice_id", "intervention_id", F.element_at(findings, F.col("_rank") + 1).alias("finding"))
    )


def reprice_invoices(decoded: DataFrame, work: DataFrame, contracts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Invoices whose expected amount disagrees with work-order hours × contract rate.

    A gap of at most ``tolerance`` (one cent) is rounding and is compared in
    exact decimal, so binary noise never turns it into a finding.
    """
    inv = (
        _with_ids(decoded)
        .where(F.col("intervention_id").isNotNull())
        .select("invoice_id", "intervention_id", "expected_amount")
        .distinct()
    )
    rates = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_sub"), F.col("contract_rate").alias("_rate")).where(
            F.col("_sub").isNotNull()
        )
    )
    wo = work.select("intervention_id", "subcontractor_id", F.col("real_duration").alias("_hours"))
    priced = wo.join(rates, wo["subcontractor_id"] == rates["_sub"], "left").select(
        "intervention_id", product_cents("_hours", "_rate").alias("repriced_expected")
    )
    joined = inv.join(priced, "intervention_id", "inner")
    difference = exact_difference("expected_amount", "repriced_expected")
    finding = (
        F.col("repriced_expected").isNull()
        | F.col("expected_amount").isNull()
        | F.isnan("expected_amount")
        | (F.abs(difference) > F.lit(tolerance))
    )
    return joined.where(finding).select(
        "invoice_id",
        "intervention_id",
        "expected_amount",
        "repriced_expected",
        difference.alias("difference"),
    )


def contract_start_violations(work: DataFrame, contracts: DataFrame) -> DataFrame:
    """Work started on a calendar date before the subcontractor's contract start."""
    starts = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_sub"), "contract_start_date").where(
            F.col("_sub").isNotNull()
        )
    )
    joined = work.join(starts, work["subcontractor_id"] == starts["_sub"], "inner")
    return joined.where(F.to_date("start_time") < F.col("contract_start_date")).select(
        "intervention_id", "subcontractor_id", "start_time", "contract_start_date"
    )


def contract_rate_mismatches(decoded: DataFrame, contracts: DataFrame) -> DataFrame:
    """Invoices quoting a contract rate other than the contract table's."""
    rates = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_sub"), F.col("contract_rate").alias("table_rate")).where(
            F.col("_sub").isNotNull()
        )
    )
    inv = _with_ids(decoded).select("invoice_id", "subcontractor_id", F.col("contract_rate").alias("invoice_rate"))
    joined = inv.join(rates, inv["subcontractor_id"] == rates["_sub"], "inner")
    return (
        joined.where(
            F.col("invoice_rate").isNotNull() & F.col("table_rate").isNotNull() & (F.col("invoice_rate") != F.col("table_rate"))
        )
        .select("invoice_id", "subcontractor_id", "invoice_rate", "table_rate")
        .distinct()
    )


def subcontractor_id_variants(decoded: DataFrame, contracts: DataFrame) -> DataFrame:
    """Invoice subcontractor ids that miss the contract table only by case or blanks."""
    ids = broadcast_if_small(contracts.select(F.col("subcontractor_id").alias("_sub")).where(F.col("_sub").isNotNull()))
    raw = (
        decoded.where(F.col("subcontractor_id").isNotNull())
        .groupBy(F.col("subcontractor_id").alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    unknown = raw.join(ids, raw["raw_id"] == ids["_sub"], "left_anti")
    canonical = F.upper(F.regexp_replace(F.col("raw_id"), r"^\s+|\s+$", ""))
    return (
        unknown.join(ids, canonical == ids["_sub"], "inner")
        .groupBy("raw_id", "records")
        .agg(F.min("_sub").alias("canonical_id"))
        .select("raw_id", "canonical_id", "records")
    )


def intervention_type_anomalies(scored: DataFrame, work: DataFrame) -> DataFrame:
    """Anomaly counts and mean score per kind of work (null for unmatched invoices)."""
    per_intervention = scored.groupBy("intervention_id").agg(
        F.count("invoice_id").alias("invoices"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomaly_count"),
        F.count_if(F.col("is_overbilling")).alias("overbilling_count"),
        F.sum("anomaly_score").alias("_score_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    types = work.select("intervention_id", "intervention_type")
    joined = per_intervention.join(types, "intervention_id", "left")
    return joined.groupBy("intervention_type").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("anomaly_count").cast("bigint").alias("anomaly_count"),
        F.sum("overbilling_count").cast("bigint").alias("overbilling_count"),
        (F.sum("_score_sum") / F.sum("_rows")).alias("avg_anomaly_score"),
    )


def technician_anomaly_ranking(scored: DataFrame, work: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` technicians by anomalous invoices on their work."""
    per_intervention = (
        scored.where(F.col("intervention_id").isNotNull())
        .groupBy("intervention_id")
        .agg(F.count("invoice_id").alias("invoices"), F.count_if(F.col("anomaly_score") > 0).alias("anomaly_count"))
    )
    joined = per_intervention.join(work.select("intervention_id", "technician_id"), "intervention_id", "inner")
    per_tech = joined.groupBy("technician_id").agg(
        F.sum("invoices").cast("bigint").alias("invoices"), F.sum("anomaly_count").cast("bigint").alias("anomaly_count")
    )
    order = [F.desc("anomaly_count"), F.asc_nulls_first("technician_id")]
    top = per_tech.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "technician_id", "invoices", "anomaly_count"
    )


def technician_double_booking(work: DataFrame, bucket_seconds: int = 3600, max_bucketed_hours: float = 168.0) -> DataFrame:
    """Pairs of one technician's work orders whose [start, end) intervals overlap.

    A range join on time buckets: each job is listed under every bucket its
    interval covers, and matched against the jobs that start in that bucket.
    Two overlapping jobs always meet in the bucket where the later one starts,
    so each pair is found once, on the path of its earlier job, and only jobs
    active in the same hour are compared, never all pairs of a technician.
    Jobs longer than ``max_bucketed_hours`` (rare, and unbounded in length)
    are not exploded into buckets; as the earlier job of a pair they are
    joined directly with the jobs of the same technician that start inside
    them.
    """
    jobs = (
        intervention_end_time(work)
        .where(F.col("real_duration").isNotNull() & (F.col("real_duration") > 0) & ~F.isnan("real_duration"))
        .where(F.col("end_time").isNotNull())
        .select(
            "technician_id",
            "intervention_id",
            ntz_epoch_micros("start_time").alias("_s"),
            ntz_epoch_micros("end_time").alias("_e"),
        )
    )
    step = bucket_seconds * 1_000_000
    long_job = (F.col("_e") - F.col("_s")) > F.lit(int(max_bucketed_hours * 3_600_000_000))

    def side(suffix: str, frame: DataFrame) -> DataFrame:
        return frame.select(
            F.col("technician_id").alias("_tech"),
            F.col("intervention_id").alias(f"_id_{suffix}"),
            F.col("_s").alias(f"_s_{suffix}"),
            F.col("_e").alias(f"_e_{suffix}"),
        )

    covering = side("a", jobs.where(~long_job)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_s_a") / step), F.floor((F.col("_e_a") - 1) / step)))
    )
    starting = side("b", jobs).withColumn("_bucket", F.floor(F.col("_s_b") / step))
    overlaps = (
        (F.col("_id_a") != F.col("_id_b"))
        & (F.col("_s_b") < F.col("_e_a"))
        & ((F.col("_s_a") < F.col("_s_b")) | ((F.col("_s_a") == F.col("_s_b")) & (F.col("_id_a") < F.col("_id_b"))))
    )
    bucketed = covering.join(starting, ["_tech", "_bucket"], "inner").where(overlaps).drop("_bucket")
    long_pairs = side("a", jobs.where(long_job)).join(side("b", jobs), "_tech", "inner").where(overlaps)
    pairs = bucketed.unionByName(long_pairs)
    overlap = (F.least("_e_a", "_e_b") - F.greatest("_s_a", "_s_b")) / 1_000_000
    return pairs.select(
        F.col("_tech").alias("technician_id"),
        F.least("_id_a", "_id_b").alias("first_id"),
        F.greatest("_id_a", "_id_b").alias("second_id"),
        overlap.cast("bigint").alias("overlap_seconds"),
    )
