"""Work-order operators: de-duplication, end times, contract lookup, pricing,
labelled fault injection.

Pricing and injection run on the user's work orders and contract table; the
draws of the injection are hashes of the intervention id, so the result does
not depend on partitioning or row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import as_decimal, product_cents
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schemas import INVOICE_FIELDS


def interventions_dedup(work: DataFrame, columns=None) -> DataFrame:
    """One row per intervention_id (restricted to ``columns`` when given).

    Redelivered copies of a work order are identical, so removing them is a
    ``distinct``: a hash aggregate (no sort) that collapses copies map-side
    before the shuffle, so even a work order delivered a huge number of times
    costs one row per map task. Selecting only the needed columns first keeps
    the scan pruned.
    """
    if columns:
        keep = ["intervention_id", *[c for c in columns if c != "intervention_id"]]
        work = work.select(*keep)
    return work.distinct()


# Range of timestamps that every client can represent (years 1 to 9999).
_FIRST_TIME = "0001-01-01 00:00:00"
_LAST_TIME = "9999-12-31 23:59:59.999999"


def end_time(start: str = "start_time", hours: str = "real_duration") -> Column:
    """start + hours, rounded to the nearest whole second (halves away from zero).

    Null when the hours are null or not finite, or when the end would fall
    outside years 1 to 9999.
    """
    seconds = F.round(as_decimal(hours) * F.lit(3600), 0).cast("long")
    end = F.timestamp_add("SECOND", seconds, F.col(start))
    first = F.lit(_FIRST_TIME).cast("timestamp_ntz")
    last = F.lit(_LAST_TIME).cast("timestamp_ntz")
    return F.when((end >= first) & (end <= last), end)


def intervention_end_time(work: DataFrame) -> DataFrame:
    """Add ``end_time``; null when the duration is null, before the start when negative."""
    return work.withColumn("end_time", end_time())


def attach_contract(work: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add each work order's ``contract_rate`` by exact subcontractor_id; null when none matches.

    The contract table is broadcast after a size check, so the work orders are
    never shuffled; unknown subcontractors keep their row with a null rate.
    """
    rates = broadcast_if_small(
        contracts.select(F.col("subcontractor_id").alias("_contract_id"), "contract_rate").where(
            F.col("_contract_id").isNotNull()
        )
    )
    joined = work.join(rates, work["subcontractor_id"] == rates["_contract_id"], "left")
    return joined.select(*[work[c] for c in work.columns], rates["contract_rate"])


def price_invoices(priced_work: DataFrame, billed_at: dt.datetime) -> DataFrame:
    """One clean invoice per work order: true hours at the contract rate.

    ``priced_work`` is the output of :func:`attach_contract`. Billed and
    expected amounts are real hours × contract rate in exact decimal, rounded
    half up to cents.
    """
    amount = product_cents("real_duration", "contract_rate")
    return priced_work.select(
        F.concat(F.lit("INV-"), F.col("intervention_id")).alias("invoice_id"),
        "intervention_id",
        "subcontractor_id",
        amount.alias("billed_amount"),
        amount.alias("expected_amount"),
        F.col("real_duration").alias("billed_duration"),
        "real_duration",
        F.col("contract_rate").alias("rate_applied"),
        "contract_rate",
        F.lit(billed_at.strftime("%Y-%m-%dT%H:%M:%S")).alias("billing_date"),
        F.lit(None).cast("string").alias("anomaly_type"),
    )


def hash_draw(seed: int, purpose: str, key: str = "intervention_id") -> Column:
    """First 8 hex digits of md5('<seed>:<purpose>:<key>') as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_draw(seed: int, purpose: str, key: str = "intervention_id") -> Column:
    """A repeatable uniform number in [0, 1) derived from :func:`hash_draw`."""
    return hash_draw(seed, purpose, key) / F.lit(2.0**32)


# Labels planted by the injection, in draw order.
ANOMALY_LABELS = ("overbilling", "wrong_rate", "duplicate")


def inject_anomalies(invoices: DataFrame, rate: float = 0.20, seed: int = 42, emit_duplicates: bool = False) -> DataFrame:
    """Plant labelled faults in a share ``rate`` of invoices, reproducibly.

    A chosen row gets one of three equally likely labels: ``overbilling``
    (hours × 1.30-2.00), ``wrong_rate`` (rate × 1.20-1.80) or ``duplicate``
    (values unchanged); its billed amount is then re-priced. With
    ``emit_duplicates`` every ``duplicate`` row is also emitted a second time
    (see :func:`inject_duplicates`), so duplicate detection has real twins.
    """
    chosen = F.col("intervention_id").isNotNull() & (uniform_draw(seed, "pick") < F.lit(float(rate)))
    slot = F.floor(uniform_draw(seed, "label") * 3)
    label = F.when(chosen, F.element_at(F.array(*[F.lit(x) for x in ANOMALY_LABELS]), (slot + 1).cast("int")))
    factor = hash_draw(seed, "factor")
    hours_factor = ((F.lit(130) + factor % 71).cast("decimal(10,0)") / F.lit(100)).cast("decimal(5,2)")
    rate_factor = ((F.lit(120) + factor % 61).cast("decimal(10,0)") / F.lit(100)).cast("decimal(5,2)")
    labelled = invoices.withColumn("_label", label)
    billed_duration = F.when(
        F.col("_label") == "overbilling", product_cents("real_duration", hours_factor)
    ).otherwise(F.col("billed_duration"))
    rate_applied = F.when(
        F.col("_label") == "wrong_rate", product_cents("contract_rate", rate_factor)
    ).otherwise(F.col("rate_applied"))
    out = labelled.withColumn("billed_duration", billed_duration).withColumn("rate_applied", rate_applied)
    out = out.withColumn(
        "billed_amount",
        F.when(F.col("_label").isNotNull(), product_cents("billed_duration", "rate_applied")).otherwise(
            F.col("billed_amount")
        ),
    ).withColumn("anomaly_type", F.coalesce(F.col("_label"), F.col("anomaly_type")))
    injected = out.select(*INVOICE_FIELDS)
    return inject_duplicates(injected) if emit_duplicates else injected


def inject_duplicates(injected: DataFrame, suffix: str = "-D") -> DataFrame:
    """Emit every row, plus a twin of each ``duplicate`` row with ``suffix`` on its invoice id."""
    copies = F.when(F.col("anomaly_type") == "duplicate", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    exploded = injected.withColumn("_copy", F.explode(copies))
    return exploded.withColumn(
        "invoice_id",
        F.when(F.col("_copy") == 1, F.concat(F.col("invoice_id"), F.lit(suffix))).otherwise(F.col("invoice_id")),
    ).select(*INVOICE_FIELDS)


# Allowed hours per kind of work, inclusive.
DURATION_RANGES = {
    "installation": (2.0, 8.0),
    "repair": (1.0, 4.0),
    "maintenance": (1.0, 3.0),
    "audit": (2.0, 6.0),
}


def duration_problems(work: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Work orders with a missing or unknown type, a missing duration or hours out of range."""
    ranges = ranges or DURATION_RANGES
    known = F.col("intervention_type").isin(*ranges.keys())
    low = F.lit(None).cast("double")
    high = F.lit(None).cast("double")
    for kind, (lo, hi) in ranges.items():
        low = F.when(F.col("intervention_type") == kind, F.lit(lo)).otherwise(low)
        high = F.when(F.col("intervention_type") == kind, F.lit(hi)).otherwise(high)
    hours = F.col("real_duration")
    problem = (
        F.when(F.col("intervention_type").isNull() | ~known, F.lit("missing_type"))
        .when(hours.isNull(), F.lit("missing_duration"))
        .when(~((hours >= low) & (hours <= high)), F.lit("out_of_range"))
    )
    return (
        work.select("intervention_id", "intervention_type", "real_duration", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
