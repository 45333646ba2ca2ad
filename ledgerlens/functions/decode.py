"""Decode broker records into typed invoices, and read invoice dates.

The decode never rejects a record: a payload that is not a JSON object gives
a row of eleven nulls, so record counts stay exact downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_SCHEMA

JSON_COL = "json"
INVOICE_STRUCT = "invoice"

# A billing date is zone-less ISO text: date, 'T' or one blank, time, optional fraction.
BILLING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# Stricter form required of valid lake records: 'T' separator only.
STRICT_BILLING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"


def decode_payload(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Read the message bytes as UTF-8 text; keep only ``keep`` of the envelope."""
    return df.select(*keep, F.col(col).cast("string").alias(JSON_COL))


def parse_invoices(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the JSON text permissively against the fixed eleven-field schema."""
    return df.select(*keep, F.from_json(F.col(JSON_COL), INVOICE_SCHEMA).alias(INVOICE_STRUCT))


def flatten_invoices(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the parsed struct's fields to top-level columns."""
    return df.select(*keep, *[F.col(f"{INVOICE_STRUCT}.{name}").alias(name) for name in INVOICE_FIELDS])


def decode_invoices(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records of the invoices topic -> the eleven typed invoice fields (plus ``keep``).

    The parsed struct is unpacked by a generator. Filters on the fields cannot
    move below it, where each would parse the JSON text once more.
    """
    parsed = F.array(F.from_json(F.col(JSON_COL), INVOICE_SCHEMA))
    return decode_payload(records, keep=keep).select(*keep, F.inline_outer(parsed))


def all_fields_null(prefix: str = "") -> Column:
    """True when every one of the eleven decoded fields is null."""
    cond = None
    for name in INVOICE_FIELDS:
        c = F.col(f"{prefix}{name}").isNull()
        cond = c if cond is None else cond & c
    return cond


def empty_value(col: str = "value") -> Column:
    """True for a missing or zero-length message value."""
    return F.col(col).isNull() | (F.length(F.col(col)) == 0)


def billing_time(col: str | Column = "billing_date", pattern: str = BILLING_TIME_PATTERN) -> Column:
    """Billing date text as a zone-less timestamp; null for any other form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(pattern),
        F.regexp_replace(c, " ", "T").try_cast("timestamp_ntz"),
    )


def billing_day(col: str = "billing_date") -> Column:
    """The first ten characters of the billing date as a date, or null."""
    head = F.substring(F.col(col), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def billing_month(col: str = "billing_date") -> Column:
    """The first seven characters of the billing date when they read as yyyy-MM."""
    head = F.substring(F.col(col), 1, 7)
    return F.when(
        head.rlike(r"^\d{4}-\d{2}$") & F.concat(head, F.lit("-01")).try_cast("date").isNotNull(),
        head,
    )


def ntz_epoch_micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


# DuckDB text of the decode, used as reference SQL by the tests: one row per
# record with the eleven fields read as from_json reads them (numbers in text
# fields become their text, quoted numbers in number fields become null,
# a bare NaN stays NaN, anything but a JSON object gives all nulls).
DECODED_INVOICES_SQL = r"""
decoded_raw AS (
  SELECT partition_id, record_offset, broker_time, value,
         regexp_replace(try(decode(value)), '(:\s*)NaN(\s*[,}])', '\1"__NaN__"\2', 'g') AS txt
  FROM invoice_events
), decoded_obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM decoded_raw
), decoded AS (
  SELECT partition_id, record_offset, broker_time, value,
         replace(j->>'$.invoice_id', '__NaN__', 'NaN') AS invoice_id,
         replace(j->>'$.intervention_id', '__NaN__', 'NaN') AS intervention_id,
         replace(j->>'$.subcontractor_id', '__NaN__', 'NaN') AS subcontractor_id,
         {numbers},
         replace(j->>'$.billing_date', '__NaN__', 'NaN') AS billing_date,
         replace(j->>'$.anomaly_type', '__NaN__', 'NaN') AS anomaly_type
  FROM decoded_obj
)
""".replace(
    "{numbers}",
    ",\n         ".join(
        f"CASE WHEN json_type(j, '$.{n}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(j->>'$.{n}' AS DOUBLE) "
        f"WHEN json_type(j, '$.{n}') = 'VARCHAR' AND j->>'$.{n}' IN ('NaN', '__NaN__') THEN 'NaN'::DOUBLE "
        f"END AS {n}"
        for n in (
            "billed_amount",
            "expected_amount",
            "billed_duration",
            "real_duration",
            "rate_applied",
            "contract_rate",
        )
    ),
)
