"""Readers for the input tables: broker records, work orders, contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import INTERVENTIONS_SCHEMA, SUBCONTRACTORS_SCHEMA, TOPIC_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def invoice_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the invoices topic: position, broker time and JSON bytes."""
    return read_table(spark, folder, "invoice_events", TOPIC_SCHEMA)


def interventions(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders as delivered (redelivered copies included)."""
    return read_table(spark, folder, "interventions", INTERVENTIONS_SCHEMA)


def subcontractors(spark: SparkSession, folder: str) -> DataFrame:
    """The contract dimension: one row per subcontractor."""
    return read_table(spark, folder, "subcontractors", SUBCONTRACTORS_SCHEMA)
