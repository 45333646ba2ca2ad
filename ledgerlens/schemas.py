"""Schemas and column orders shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of an invoice message, in wire order.
INVOICE_STRING_FIELDS = ("invoice_id", "intervention_id", "subcontractor_id", "billing_date", "anomaly_type")
INVOICE_NUMBER_FIELDS = (
    "billed_amount",
    "expected_amount",
    "billed_duration",
    "real_duration",
    "rate_applied",
    "contract_rate",
)
INVOICE_FIELDS = (
    "invoice_id",
    "intervention_id",
    "subcontractor_id",
    "billed_amount",
    "expected_amount",
    "billed_duration",
    "real_duration",
    "rate_applied",
    "contract_rate",
    "billing_date",
    "anomaly_type",
)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in INVOICE_NUMBER_FIELDS else T.StringType(), True)
        for name in INVOICE_FIELDS
    ]
)

# The scored lake: the invoice fields, two rule flags and the score.
SCORE_FIELDS = ("is_overbilling", "is_wrong_rate", "anomaly_score")
SCORED_FIELDS = INVOICE_FIELDS + SCORE_FIELDS
SCORED_SCHEMA = T.StructType(
    list(INVOICE_SCHEMA.fields)
    + [
        T.StructField("is_overbilling", T.BooleanType(), True),
        T.StructField("is_wrong_rate", T.BooleanType(), True),
        T.StructField("anomaly_score", T.DoubleType(), True),
    ]
)

# Broker records of the invoices topic as stored in a table.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition_id", T.IntegerType(), True),
        T.StructField("record_offset", T.LongType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

INTERVENTION_FIELDS = (
    "intervention_id",
    "subcontractor_id",
    "technician_id",
    "intervention_type",
    "start_time",
    "real_duration",
    "location",
    "status",
)
INTERVENTIONS_SCHEMA = T.StructType(
    [
        T.StructField("intervention_id", T.StringType(), True),
        T.StructField("subcontractor_id", T.StringType(), True),
        T.StructField("technician_id", T.StringType(), True),
        T.StructField("intervention_type", T.StringType(), True),
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("real_duration", T.DoubleType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

SUBCONTRACTORS_SCHEMA = T.StructType(
    [
        T.StructField("subcontractor_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("contract_rate", T.DoubleType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("contract_start_date", T.DateType(), True),
    ]
)

# Serving tables, in their declared column order.
KPI_FIELDS = (
    "subcontractor_id",
    "total_invoices",
    "total_billed",
    "total_expected",
    "avg_anomaly_score",
    "anomaly_count",
    "overbilling_count",
    "wrong_rate_count",
)
DUPLICATE_FIELDS = ("intervention_id", "invoice_count", "subcontractor_ids", "total_billed")
BATCH_TIMESTAMP = "batch_timestamp"

# The serving tables' declared columns; each may be null.
SERVING_LAYOUT = {
    "subcontractor_kpis": {
        "subcontractor_id": "varchar(50)",
        "total_invoices": "bigint",
        "total_billed": "double",
        "total_expected": "double",
        "avg_anomaly_score": "double",
        "anomaly_count": "bigint",
        "overbilling_count": "bigint",
        "wrong_rate_count": "bigint",
        "batch_timestamp": "timestamp",
    },
    "duplicate_invoices": {
        "intervention_id": "varchar(50)",
        "invoice_count": "bigint",
        "subcontractor_ids": "text",
        "total_billed": "double",
        "batch_timestamp": "timestamp",
    },
}

# Column types for creating the serving tables over JDBC, where they differ from Spark's own choice.
SERVING_COLUMN_TYPES = {
    "subcontractor_kpis": "subcontractor_id VARCHAR(50)",
    "duplicate_invoices": "intervention_id VARCHAR(50)",
}


def ddl(schema: T.StructType) -> str:
    """Render a schema as a Spark DDL string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
