"""What is owed for work: settled against what was billed, or accrued while no invoice has come."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decode import ntz_epoch_micros
from ledgerlens.functions.money import exact_difference, product_cents, sum_cents
from ledgerlens.operators.billing import attach_contract, end_time, interventions_dedup
from ledgerlens.schemas import INVOICE_FIELDS


def biller(col: str = "subcontractor_id") -> Column:
    """A subcontractor id in upper case, without blanks around it."""
    return F.upper(F.trim(F.col(col)))


def settle_billing(valid: DataFrame, work: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per work order and biller: number of invoices, ``billed``, ``owed`` and the ``excess`` to claim back.

    ``valid`` holds decoded invoices that passed validation; one that was delivered
    again counts once. A work order is owed to the subcontractor that it names, once,
    at its true hours and contract rate; other billers are owed nothing. ``owed``
    and ``excess`` are null if hours or rate are unknown.
    """
    billed = (
        valid.select(*INVOICE_FIELDS)
        .distinct()
        .groupBy("intervention_id", biller().alias("subcontractor_id"))
        .agg(F.count(F.lit(1)).alias("invoices"), sum_cents("billed_amount").alias("billed"))
    )
    orders = interventions_dedup(work, ("subcontractor_id", "real_duration"))
    value = product_cents("real_duration", "contract_rate")
    owed = attach_contract(orders, contracts).select(
        "intervention_id",
        biller().alias("subcontractor_id"),
        F.struct(F.when(value <= 0, 0.0).otherwise(value).alias("owed")).alias("order"),
    )
    settled = billed.join(owed, ["intervention_id", "subcontractor_id"], "left").withColumn(
        "owed", F.when(F.col("order").isNull(), 0.0).otherwise(F.col("order.owed"))
    )
    return settled.select(
        "intervention_id",
        "subcontractor_id",
        "invoices",
        "billed",
        "owed",
        F.round(exact_difference("billed", "owed"), 2).alias("excess"),
    )


def accrue_unbilled_work(decoded: DataFrame, work: DataFrame, contracts: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Per cutoff and subcontractor: finished work orders without an invoice yet, and their value.

    A cutoff is the first moment (UTC) of its date. ``decoded`` has the invoices with their ``broker_time``;
    only the first receipt for each work order matters, so repeated invoices change nothing. Work orders
    without a known value count as ``unpriced`` and add nothing to ``accrued``.
    """
    received = (
        decoded.where(F.col("invoice_id").isNotNull() & F.col("intervention_id").isNotNull())
        .groupBy("intervention_id")
        .agg(F.min(F.unix_micros("broker_time")).alias("received"))
    )
    finished = (
        interventions_dedup(work, ("subcontractor_id", "start_time", "real_duration"))
        .where((F.col("real_duration") > 0) & (F.col("real_duration") < float("inf")))
        .withColumn("finished", ntz_epoch_micros(end_time()))
    )
    days = F.array(*[F.lit(day) for day in cutoffs])

    def still_open(day: Column) -> Column:
        moment = F.unix_date(day).cast("long") * 86_400_000_000
        return (F.col("finished") <= moment) & (F.col("received").isNull() | (F.col("received") >= moment))

    priced = attach_contract(finished, contracts).withColumn("value", product_cents("real_duration", "contract_rate"))
    waiting = priced.join(received, "intervention_id", "left").select(
        F.explode(F.filter(days, still_open)).alias("cutoff"), "subcontractor_id", "value"
    )
    return waiting.groupBy("cutoff", "subcontractor_id").agg(
        F.count(F.lit(1)).alias("open_work_orders"),
        F.count_if(F.col("value").isNull()).alias("unpriced"),
        F.coalesce(sum_cents("value"), F.lit(0.0)).alias("accrued"),
    )
