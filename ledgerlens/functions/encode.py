"""Encode invoices and work orders as keyless UTF-8 JSON broker messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import INVOICE_FIELDS

# Key order of a work-order message.
INTERVENTION_MESSAGE_FIELDS = (
    "intervention_id",
    "subcontractor_id",
    "technician_id",
    "intervention_type",
    "start_time",
    "end_time",
    "real_duration",
    "location",
    "status",
)
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def publish_events(df: DataFrame, topic: str, fields: Sequence[str] | None = None) -> DataFrame:
    """One message per row: ``topic`` and a UTF-8 JSON object with explicit nulls.

    Timestamps are written as zone-less ISO text to the second; every other
    value keeps its JSON type, and doubles keep their shortest exact form.
    """
    fields = list(fields or df.columns)
    parts = []
    for name in fields:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            parts.append(F.date_format(F.col(name), ISO_SECONDS).alias(name))
        else:
            parts.append(F.col(name))
    json = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), json.cast("binary").alias("value"))


def encode_invoices(invoices: DataFrame, topic: str = "invoices") -> DataFrame:
    """Invoice rows as messages with exactly the eleven invoice keys."""
    return publish_events(invoices, topic, INVOICE_FIELDS)


def encode_interventions(work_with_end: DataFrame, topic: str = "interventions") -> DataFrame:
    """Work orders (with computed end time) as messages with nine keys."""
    return publish_events(work_with_end, topic, INTERVENTION_MESSAGE_FIELDS)
