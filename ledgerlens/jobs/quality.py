"""Data-quality jobs over the raw invoice topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.common import decoded_invoices, with_decoded
from ledgerlens.operators import quality
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_NUMBER_FIELDS, INVOICE_STRING_FIELDS
from ledgerlens.sources import tables

ENVELOPE = ("partition_id", "record_offset", "broker_time", "value")
_ALL_NULL_SQL = " AND ".join(f"{f} IS NULL" for f in INVOICE_FIELDS)
UNPARSEABLE_SQL = f"(value IS NULL OR octet_length(value) = 0 OR ({_ALL_NULL_SQL}))"


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_invoices(spark, data_dir, keep=ENVELOPE)


def corrupt_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and unparseable records per broker partition and day."""
    return quality.corrupt_message_report(_decoded(spark, data_dir))


CORRUPT_MESSAGE_REPORT_SQL = with_decoded(
    f"""
SELECT partition_id, CAST(timezone('UTC', broker_time) AS DATE) AS broker_date, count(*) AS records,
       count(*) FILTER (WHERE {UNPARSEABLE_SQL}) AS unparseable
FROM decoded GROUP BY 1, 2
"""
)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice messages delivered more than once with identical bytes."""
    return quality.redelivered_messages(_decoded(spark, data_dir))


REDELIVERED_MESSAGES_SQL = with_decoded(
    """
SELECT first(partition_id ORDER BY partition_id, record_offset) AS first_partition_id,
       first(record_offset ORDER BY partition_id, record_offset) AS first_record_offset,
       first(invoice_id) AS invoice_id, count(*) AS copies
FROM decoded WHERE invoice_id IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""
)


def invoice_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids reused for different invoices."""
    return quality.invoice_id_collisions(_decoded(spark, data_dir))


INVOICE_ID_COLLISIONS_SQL = with_decoded(
    """
SELECT invoice_id, count(DISTINCT value) AS payloads, count(*) AS records,
       count(DISTINCT intervention_id) AS interventions
FROM decoded WHERE invoice_id IS NOT NULL
GROUP BY invoice_id HAVING count(DISTINCT value) >= 2
"""
)


def amount_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose amounts do not equal hours times rate."""
    return quality.amount_arithmetic_check(_decoded(spark, data_dir))


AMOUNT_ARITHMETIC_CHECK_SQL = with_decoded(
    """
, gaps AS (
  SELECT partition_id, record_offset, invoice_id,
         billed_amount - billed_duration * rate_applied AS billed_gap,
         expected_amount - real_duration * contract_rate AS expected_gap
  FROM decoded
)
SELECT * FROM gaps
WHERE coalesce(isnan(billed_gap) OR abs(billed_gap) > 0.01, false)
   OR coalesce(isnan(expected_gap) OR abs(expected_gap) > 0.01, false)
"""
)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets in each partition of the invoice topic."""
    return quality.offset_gap_report(tables.invoice_events(spark, data_dir))


OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT partition_id, record_offset FROM invoice_events),
p AS (
  SELECT partition_id, record_offset AS nxt,
         lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS prev
  FROM o
)
SELECT partition_id, prev + 1 AS gap_start, nxt - 1 AS gap_end, nxt - prev - 1 AS missing
FROM p WHERE nxt - prev > 1
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice payloads with unknown keys, missing keys or wrongly typed values."""
    return quality.payload_schema_drift(tables.invoice_events(spark, data_dir))


def _drift_checks() -> str:
    parts = []
    for name in INVOICE_FIELDS:
        if name in INVOICE_STRING_FIELDS:
            ok = f"json_type(j, '$.{name}') = 'VARCHAR'"
        else:
            ok = f"json_type(j, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
        parts.append(
            f"SELECT '{name}' AS key_name, CASE WHEN NOT list_contains(json_keys(j), '{name}') THEN 'missing_key' "
            f"WHEN json_type(j, '$.{name}') <> 'NULL' AND NOT ({ok}) THEN 'wrong_type' END AS issue FROM o"
        )
    return "\n  UNION ALL\n  ".join(parts)


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH t AS (
  SELECT regexp_replace(try(decode(value)), '(:\\s*)(-?Infinity|NaN)(\\s*[,}}])', '\\1 0\\3', 'g') AS txt
  FROM invoice_events
), o AS (
  SELECT txt::JSON AS j FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
), issues AS (
  SELECT k AS key_name, 'unknown_key' AS issue FROM o, unnest(json_keys(j)) AS u(k)
  WHERE k NOT IN ({", ".join(f"'{n}'" for n in INVOICE_FIELDS)})
  UNION ALL
  {_drift_checks()}
)
SELECT key_name, issue, count(*) AS records FROM issues WHERE issue IS NOT NULL GROUP BY key_name, issue
"""


def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaNs of each decoded invoice field over the whole topic."""
    return quality.field_null_profile(decoded_invoices(spark, data_dir))


FIELD_NULL_PROFILE_SQL = with_decoded(
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS field, count(*) AS rows, count(*) FILTER (WHERE {n} IS NULL) AS null_rows, "
        + (f"count(*) FILTER (WHERE isnan({n}))" if n in INVOICE_NUMBER_FIELDS else "CAST(0 AS BIGINT)")
        + " AS nan_rows FROM decoded"
        for n in INVOICE_FIELDS
    )
)
