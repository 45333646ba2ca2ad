"""Repairs of badly written invoice messages, and the rows that one table holds more often than another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decode import decode_invoices
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_NUMBER_FIELDS

_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
_UNUSUAL_NUMBER = r'^"?(NaN|-?Infinity)"?$'
_DATE_WITH_BLANK_OR_ZONE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:\d{2})?$"


def repair_messages(records: DataFrame) -> DataFrame:
    """Decode records whose content is intact but badly written; the eleven invoice fields replace any of the same name.

    - An array that holds one object is read as that object.
    - A missing key takes the value of the only other key that equals it apart from ASCII case.
    - Quoted numbers count as numbers in the number fields.
    - In ``billing_date``, a blank before the time becomes T, and a zone after it is dropped.

    Everything else is decoded as usual, so no value is invented.
    """
    kept = [c for c in records.columns if c not in INVOICE_FIELDS]
    text = F.col("value").cast("string")
    lone_object = F.size(F.from_json(text, "array<map<string,string>>")) == 1
    opened = F.when(lone_object, F.regexp_replace(text, r"(?s)^\s*\[(.*)\]\s*$", "$1")).otherwise(text)
    envelope = F.struct(*kept).alias("_envelope")
    decoded = decode_invoices(records.select(envelope, opened.alias("value")), keep=("_envelope", "value"))
    entries = F.map_entries(F.from_json("value", "map<string,string>"))
    return decoded.withColumn("_entries", entries).select("_envelope.*", *[_repaired(name).alias(name) for name in INVOICE_FIELDS])


def _repaired(name: str) -> Column:
    """The field as decoded or, where that gives nothing, as the message's own entries allow."""
    exact = F.filter("_entries", lambda e: e["key"] == name)
    alike = F.filter("_entries", lambda e: F.translate(e["key"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") == name)
    only_one = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
    # Of a repeated key the last value counts, as in decoding.
    found = F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))).when(only_one, F.try_element_at(alike, F.lit(-1)))
    written = found["value"]
    if name in INVOICE_NUMBER_FIELDS:
        number = F.when(written.rlike(_NUMBER), written).when(
            written.rlike(_UNUSUAL_NUMBER), F.regexp_replace(written, '"', "")
        )
        return F.coalesce(F.col(name), number.try_cast("double"))
    value = F.coalesce(F.col(name), written)
    return F.regexp_replace(value, _DATE_WITH_BLANK_OR_ZONE, "$1T$2") if name == "billing_date" else value


def surplus_rows(rows: DataFrame, held: DataFrame, batch: int = 10_000) -> DataFrame:
    """Each row of ``rows`` as many times as it occurs there more often than in ``held``.

    Rows are the same if all columns are; null equals null and NaN equals NaN. Equal rows are counted
    before the shuffle, and written out again ``batch`` at a time, so no task holds all copies of a frequent row.
    """
    counted = reduce(
        DataFrame.unionByName, (side.select("*", F.lit(n).cast("long").alias("_n")) for side, n in ((rows, 1), (held, -1)))
    )
    missing = counted.groupBy(*rows.columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    batches = missing.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(batch).cast("long"))))
    copies = F.sequence(F.col("_from"), F.least(F.col("_n"), F.col("_from") + (batch - 1)))
    return batches.withColumn("_copy", F.explode(copies)).select(*rows.columns)
