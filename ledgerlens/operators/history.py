"""Invoices seen over time: work billed twice, what was known when, when behaviour changed, KPIs of any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.decode import billing_day
from ledgerlens.operators.billing import interventions_dedup
from ledgerlens.schemas import INVOICE_FIELDS

# Errors of a distinct count stay within about 2.5 %, those of a rank within 0.5 % of the values.
DISTINCT_PRECISION, QUANTILE_PRECISION = 14, 600

DAY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("billing_day", T.DateType()),
        T.StructField("subcontractor_id", T.StringType()),
        T.StructField("total_invoices", T.LongType()),
        T.StructField("billed_sum", T.DoubleType()),
        T.StructField("billed_values", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("rows", T.LongType()),
        T.StructField("interventions", T.BinaryType()),
        T.StructField("billed", T.BinaryType()),
    ]
)


def rebilled_work(decoded: DataFrame, work: DataFrame, days: int = 7, slack: float = 1.15) -> DataFrame:
    """Pairs of invoiced work orders with different ids that look like one job.

    Both have the technician, the kind of work and the place in common (case and outer blanks
    aside), start at most ``days`` days apart, and the longer one takes at most
    ``slack`` times the hours of the shorter. The second is the one that starts later.

    Work orders meet within spans of ``days`` days, each one those of its own span and the
    next, so the candidates are a technician's jobs of two spans at one place, never all pairs.
    """
    billed = decoded.where(F.col("invoice_id").isNotNull() & F.col("intervention_id").isNotNull()).select(*INVOICE_FIELDS).distinct()
    billed = billed.groupBy("intervention_id").agg(F.round(F.sum("billed_amount"), 2).alias("billed_again"))
    hours, start = F.col("real_duration"), F.col("start_time")
    jobs = (
        interventions_dedup(work)
        .where((hours > 0) & (hours < float("inf")))
        .join(billed, "intervention_id")
        .select(
            "technician_id",
            "intervention_type",
            F.lower(F.trim("location")).alias("place"),
            F.floor(F.datediff(start, F.lit(dt.date(1970, 1, 1))) / days).alias("span"),
            F.struct(start.alias("start"), F.col("intervention_id").alias("id")).alias("job"),
            hours.alias("hours"),
            "subcontractor_id",
            "billed_again",
        )
    )
    first = jobs.select(
        "technician_id",
        "intervention_type",
        "place",
        F.explode(F.array("span", F.col("span") + 1)).alias("span"),
        F.col("job").alias("first"),
        F.col("hours").alias("first_hours"),
    )
    pairs = first.join(jobs, ["technician_id", "intervention_type", "place", "span"]).where(
        (F.col("first") < F.col("job"))
        & (F.col("job.start") <= F.col("first.start") + F.expr(f"INTERVAL {int(days)} DAYS"))
        & (F.greatest("hours", "first_hours") <= F.least("hours", "first_hours") * slack)
    )
    return pairs.select(
        F.col("first.id").alias("first_id"), F.col("job.id").alias("second_id"), "technician_id", "subcontractor_id", "billed_again"
    )


def _receipt_day() -> Column:
    """The UTC day on which the broker received a record, as days since 1970."""
    return F.floor(F.unix_seconds("broker_time") / 86_400)


def risk_at_receipt(scored: DataFrame, risk_threshold: float = 0.5) -> DataFrame:
    """What the KPIs of the midnight (UTC) before each record's arrival said about its subcontractor.

    ``scored`` has the topic position and ``broker_time``. Records are counted by subcontractor and
    day first; running sums over those few rows are the snapshots, and each record looks up its own day.
    """
    rows = scored.withColumn("day", _receipt_day())
    days = rows.groupBy("subcontractor_id", "day").agg(
        F.count("invoice_id").alias("invoices"), F.sum("anomaly_score").alias("score"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("subcontractor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        F.col("subcontractor_id").alias("known_id"),
        F.col("day").alias("known_day"),
        F.coalesce(F.sum("invoices").over(earlier), F.lit(0)).alias("known_invoices"),
        (F.sum("score").over(earlier) / F.sum("n").over(earlier)).alias("known_score"),
    )
    same = F.col("subcontractor_id").eqNullSafe(F.col("known_id")) & (F.col("day") == F.col("known_day"))
    return rows.join(known, same).select(
        "partition_id",
        "record_offset",
        "subcontractor_id",
        "anomaly_score",
        "known_invoices",
        "known_score",
        F.coalesce(F.col("known_score") >= risk_threshold, F.lit(False)).alias("known_high_risk"),
    )


def change_days(scored: DataFrame) -> DataFrame:
    """The day from which each subcontractor's mean anomaly score differs most from before.

    Days are those of the records' arrival (UTC). A day's shift compares the sum of scores before it
    with the share that the overall mean would give, in exact decimals; the earliest of
    equal days wins. Without any shift there is no change day, and both means are the overall one.
    """
    exact = lambda x: F.col(x).cast("decimal(19,2)")
    days = scored.where(F.col("subcontractor_id").isNotNull()).withColumn("day", _receipt_day())
    days = days.groupBy("subcontractor_id", "day").agg(F.sum("anomaly_score").alias("score"), F.count("*").alias("n"))
    own = Window.partitionBy("subcontractor_id")
    earlier = own.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "subcontractor_id",
        "day",
        F.sum("score").over(earlier).alias("a"),
        F.sum("n").over(earlier).alias("n"),
        F.sum("score").over(own).alias("all_a"),
        F.sum("n").over(own).alias("all_n"),
    )
    shift = F.abs(exact("a") * F.col("all_n").cast("decimal(18,0)") - exact("all_a") * F.col("n").cast("decimal(18,0)"))
    most = F.min(F.when(shift > 0, F.struct((-shift).alias("shift"), "day", "a", "n")))
    found = sums.groupBy("subcontractor_id").agg(most.alias("at"), F.first("all_a").alias("all_a"), F.first("all_n").alias("all_n"))
    overall = F.col("all_a") / F.col("all_n")
    return found.select(
        "subcontractor_id",
        F.date_from_unix_date(F.col("at.day").cast("int")).alias("change_day"),
        F.coalesce(F.col("at.a") / F.col("at.n"), overall).alias("score_before"),
        F.when(F.col("at").isNull(), overall)
        .otherwise((F.col("all_a") - F.col("at.a")) / (F.col("all_n") - F.col("at.n")))
        .alias("score_after"),
    )


def day_summaries(scored: DataFrame) -> DataFrame:
    """One small summary for each billing day and subcontractor; see ``merge_day_summaries`` and ``period_kpis``."""
    amount = F.when(~F.isnan("billed_amount"), F.col("billed_amount"))
    summaries = scored.withColumn("billing_day", billing_day()).where("billing_day IS NOT NULL")
    return summaries.groupBy("billing_day", "subcontractor_id").agg(
        F.count("invoice_id").alias("total_invoices"),
        F.sum("billed_amount").alias("billed_sum"),
        F.count(amount).alias("billed_values"),
        F.sum("anomaly_score").alias("score_sum"),
        F.count("*").alias("rows"),
        F.hll_sketch_agg("intervention_id", DISTINCT_PRECISION).alias("interventions"),
        F.kll_sketch_agg_double(amount, QUANTILE_PRECISION).alias("billed"),
    )


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("total_invoices", "billed_sum", "billed_values", "score_sum", "rows")],
        F.hll_union_agg("interventions").alias("interventions"),
        F.kll_merge_agg_double("billed", QUANTILE_PRECISION).alias("billed"),
    )


def merge_day_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of new records merged in, one for each day and subcontractor."""
    return _merged(stored.unionByName(new), "billing_day", "subcontractor_id").select(*DAY_SUMMARY_SCHEMA.fieldNames())


def period_kpis(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Subcontractor KPIs of each period (first and last billing day), from day summaries alone.

    Counts, sums and means are exact. ``approx_interventions`` counts an intervention once, however
    many days it was billed on; ``median_billed`` is one of the billed amounts, near the middle.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods])
    inside = F.filter(spans, lambda x: F.col("billing_day").between(x.period_start, x.period_end))
    rows = _merged(summaries.select("*", F.inline(inside)), "period_start", "period_end", "subcontractor_id")
    return rows.select(
        "period_start",
        "period_end",
        "subcontractor_id",
        "total_invoices",
        F.col("billed_sum").alias("total_billed"),
        (F.col("score_sum") / F.col("rows")).alias("avg_anomaly_score"),
        F.hll_sketch_estimate("interventions").cast("double").alias("approx_interventions"),
        F.when(F.col("billed_values") > 0, F.kll_sketch_get_quantile_double("billed", F.lit(0.5))).alias("median_billed"),
    )
