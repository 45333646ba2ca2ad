"""Data-quality reports on the raw invoice topic.

Payload identity uses the SHA-256 digest of the message bytes, so shuffles
carry 32 bytes per record instead of the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.decode import STRICT_BILLING_TIME_PATTERN, all_fields_null, billing_time, empty_value
from ledgerlens.schemas import INVOICE_FIELDS, INVOICE_NUMBER_FIELDS, INVOICE_STRING_FIELDS


def payload_digest(col: str = "value") -> Column:
    return F.sha2(F.col(col), 256)


def unparseable(prefix: str = "") -> Column:
    """A record with no usable payload: null or empty value, or all eleven fields null."""
    return empty_value("value") | all_fields_null(prefix)


def validation_reason() -> Column:
    """The first failed check of a decoded record, null when it passes."""
    ids = F.col("invoice_id").isNull() | F.col("intervention_id").isNull() | F.col("subcontractor_id").isNull()
    missing = None
    bad = None
    for name in INVOICE_NUMBER_FIELDS:
        c = F.col(name)
        m = c.isNull()
        b = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))) | (c < 0)
        missing = m if missing is None else missing | m
        bad = b if bad is None else bad | b
    date_ok = F.coalesce(F.col("billing_date").rlike(STRICT_BILLING_TIME_PATTERN), F.lit(False)) & billing_time(
        "billing_date", STRICT_BILLING_TIME_PATTERN
    ).isNotNull()
    return (
        F.when(unparseable(), F.lit("unparseable"))
        .when(ids, F.lit("missing_id"))
        .when(missing, F.lit("missing_number"))
        .when(bad, F.lit("bad_number"))
        .when(~date_ok, F.lit("bad_date"))
    )


def classify_records(decoded_with_envelope: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed check) and ``is_valid`` to decoded records."""
    return decoded_with_envelope.withColumn("reason", validation_reason()).withColumn(
        "is_valid", F.col("reason").isNull()
    )


def corrupt_message_report(decoded_with_envelope: DataFrame) -> DataFrame:
    """Records and unparseable records per broker partition and UTC broker date."""
    broker_date = F.date_from_unix_date(F.floor(F.unix_micros("broker_time") / F.lit(86_400_000_000)).cast("int"))
    return decoded_with_envelope.groupBy("partition_id", broker_date.alias("broker_date")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(unparseable()).alias("unparseable")
    )


def redelivered_messages(decoded_with_envelope: DataFrame) -> DataFrame:
    """Payloads delivered more than once with identical bytes, with their first position."""
    rows = decoded_with_envelope.where(F.col("invoice_id").isNotNull())
    return (
        rows.groupBy(payload_digest().alias("_digest"))
        .agg(
            F.min(F.struct("partition_id", "record_offset")).alias("_first"),
            F.first("invoice_id").alias("invoice_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("_first.partition_id").alias("first_partition_id"),
            F.col("_first.record_offset").alias("first_record_offset"),
            "invoice_id",
            "copies",
        )
    )


def invoice_id_collisions(decoded_with_envelope: DataFrame) -> DataFrame:
    """Invoice ids carried by two or more different payloads."""
    per_payload = (
        decoded_with_envelope.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id", payload_digest().alias("_digest"), "intervention_id")
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    return (
        per_payload.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.sum("_records").cast("bigint").alias("records"),
            F.count_distinct("intervention_id").alias("interventions"),
        )
        .where(F.col("payloads") >= 2)
    )


def amount_arithmetic_check(decoded_with_envelope: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Records whose amounts differ from hours × rate by more than ``tolerance``."""
    billed_gap = F.col("billed_amount") - F.col("billed_duration") * F.col("rate_applied")
    expected_gap = F.col("expected_amount") - F.col("real_duration") * F.col("contract_rate")
    rows = decoded_with_envelope.select(
        "partition_id", "record_offset", "invoice_id", billed_gap.alias("billed_gap"), expected_gap.alias("expected_gap")
    )

    def failing(c: str) -> Column:
        return F.coalesce(F.isnan(c) | (F.abs(F.col(c)) > tolerance), F.lit(False))

    return rows.where(failing("billed_gap") | failing("expected_gap"))


def offset_gap_report(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets, per partition.

    Offsets are split into fixed ranges; consecutive offsets are paired inside
    each (partition, range) with a window, and across ranges by pairing each
    range's first offset with the previous non-empty range's last one. No task
    ever holds more than one range of one partition.
    """
    offsets = records.select("partition_id", "record_offset").distinct()
    offsets = offsets.withColumn("_bucket", F.floor(F.col("record_offset") / F.lit(bucket_size)))
    inner_w = Window.partitionBy("partition_id", "_bucket").orderBy("record_offset")
    inner = offsets.select(
        "partition_id", F.lag("record_offset").over(inner_w).alias("_prev"), F.col("record_offset").alias("_next")
    ).where(F.col("_prev").isNotNull())
    ranges = offsets.groupBy("partition_id", "_bucket").agg(
        F.min("record_offset").alias("_lo"), F.max("record_offset").alias("_hi")
    )
    across_w = Window.partitionBy("partition_id").orderBy("_bucket")
    across = ranges.select(
        "partition_id", F.lag("_hi").over(across_w).alias("_prev"), F.col("_lo").alias("_next")
    ).where(F.col("_prev").isNotNull())
    pairs = inner.unionByName(across)
    return pairs.where(F.col("_next") - F.col("_prev") > 1).select(
        "partition_id",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_prev") - 1).alias("missing"),
    )


# JSON type names of a well-formed invoice field, as schema_of_variant reports them.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
# Grammar of a well-formed payload: a flat JSON object with exactly the eleven
# keys in wire order, text values as JSON strings, numbers as JSON numbers
# (or NaN), any value possibly null.
# Possessive, so that the length of a value does not grow the matcher's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER = r"(?:-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity)"
WELL_FORMED_PAYLOAD = (
    r"^\s*\{"
    + ",".join(
        rf'\s*"{name}"\s*:\s*(?:{_JSON_STRING if name in INVOICE_STRING_FIELDS else _JSON_NUMBER}|null)\s*'
        for name in INVOICE_FIELDS
    )
    + r"\}\s*$"
)


def payload_schema_drift(records: DataFrame) -> DataFrame:
    """Counts of unknown keys, missing keys and wrongly typed values in JSON-object payloads.

    Payloads matching :data:`WELL_FORMED_PAYLOAD` cannot drift and skip the
    detailed check; the others are parsed as variants and every top-level key
    is checked. A bare NaN (which the decoder accepts as a number) is replaced
    by a number token before that parse, so it counts as a number.
    """
    raw = F.col("value").cast("string")
    suspect = records.select(raw.alias("_raw")).where(
        F.col("_raw").isNotNull() & ~F.col("_raw").rlike(WELL_FORMED_PAYLOAD)
    )
    text = F.regexp_replace(F.col("_raw"), r"(:\s*)(-?Infinity|NaN)(\s*[,}])", "$1 0$3")
    parsed = suspect.select(text.alias("_text")).select("_text", F.try_parse_json("_text").alias("_v")).where(
        F.col("_v").isNotNull() & F.json_object_keys("_text").isNotNull()
    )
    issues = []
    known = list(INVOICE_FIELDS)
    keys = F.json_object_keys("_text")
    unknown = F.filter(keys, lambda k: ~k.isin(*known))
    issues.append(F.transform(unknown, lambda k: F.struct(k.alias("key_name"), F.lit("unknown_key").alias("issue"))))
    for name in known:
        kind = F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{name}", "variant"))
        present = F.array_contains(keys, F.lit(name))
        if name in INVOICE_STRING_FIELDS:
            wrong = kind != F.lit("STRING")
        else:
            wrong = ~kind.rlike(_NUMBER_TYPES)
        issue = F.when(~present, F.lit("missing_key")).when(present & (kind != "VOID") & wrong, F.lit("wrong_type"))
        issues.append(
            F.when(issue.isNotNull(), F.array(F.struct(F.lit(name).alias("key_name"), issue.alias("issue")))).otherwise(
                F.array().cast("array<struct<key_name:string,issue:string>>")
            )
        )
    exploded = parsed.select(F.explode(F.flatten(F.array(*issues))).alias("_i"))
    return exploded.groupBy(F.col("_i.key_name").alias("key_name"), F.col("_i.issue").alias("issue")).agg(
        F.count(F.lit(1)).alias("records")
    )


def field_null_profile(decoded: DataFrame) -> DataFrame:
    """Per invoice field: decoded rows, null rows and NaN rows, from one scan."""
    measures = [F.count(F.lit(1)).alias("_rows")]
    for name in INVOICE_FIELDS:
        measures.append(F.count_if(F.col(name).isNull()).alias(f"_null_{name}"))
        if name in INVOICE_NUMBER_FIELDS:
            measures.append(F.count_if(F.isnan(name)).alias(f"_nan_{name}"))
        else:
            measures.append(F.lit(0).cast("bigint").alias(f"_nan_{name}"))
    totals = decoded.agg(*measures)
    per_field = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col("_rows").alias("rows"),
                F.col(f"_null_{name}").alias("null_rows"),
                F.col(f"_nan_{name}").alias("nan_rows"),
            )
            for name in INVOICE_FIELDS
        ]
    )
    return totals.select(F.explode(per_field).alias("_f")).select("_f.*")
