"""Broker topics as sources and sinks: Kafka, or Parquet folders of records.

Both produce frames in the record layout of ``TOPIC_SCHEMA`` (topic,
partition_id, record_offset, broker_time, msg_key, value), so decode and
scoring do not care where the records come from. Replaying a stored topic
through the file source is how history is re-run and how streams are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import TOPIC_SCHEMA


def kafka_options(
    servers: str,
    topic: str = "invoices",
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    extra: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict:
    """Options of the Kafka source: one topic; a new query skips the backlog
    unless ``starting`` says otherwise; lost offsets do not stop the stream;
    ``max_offsets_per_trigger`` bounds the records of one micro-batch."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def from_kafka_layout(df: DataFrame) -> DataFrame:
    """Rename Kafka's record columns to the topic-table layout."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str = "invoices",
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    extra: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the topic's records (needs the spark-sql-kafka package)."""
    options = kafka_options(servers, topic, starting, fail_on_data_loss, extra, max_offsets_per_trigger)
    reader = spark.readStream.format("kafka").options(**options)
    return from_kafka_layout(reader.load())


def topic_table_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema=TOPIC_SCHEMA,
) -> DataFrame:
    """A stream of stored topic records: Parquet files under ``folder`` matching ``file_glob``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the work
    of one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder of files."""
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """Stream the table ``<data_dir>/<name>.parquet``, stored as one file or as a folder of files.

    A file stream source watches folders, so a table stored as a single file
    is streamed from its parent folder with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_single_file(spark, path):
        return topic_table_stream(spark, data_dir, f"{name}.parquet", max_files_per_trigger, schema)
    return topic_table_stream(spark, path, "*.parquet", max_files_per_trigger, schema)


def write_topic_segments(records: DataFrame, folder: str, segments: int) -> None:
    """Store topic records as ``segments`` files ordered by broker time.

    A range partitioning on (broker_time, partition_id, record_offset) gives
    each file a contiguous slice of the topic. A replay through
    :func:`topic_table_stream` with one file per trigger reads a slice per
    micro-batch, in the order in which the files were finished.
    """
    (
        records.repartitionByRange(segments, "broker_time", "partition_id", "record_offset")
        .sortWithinPartitions("broker_time", "partition_id", "record_offset")
        .write.mode("errorifexists")
        .parquet(folder)
    )


def write_messages_to_kafka(messages: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish (topic, value) rows to Kafka; ``topic`` overrides the rows' topic column."""
    writer = messages.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def write_messages_to_folder(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Store (topic, value) rows as a Parquet folder of records."""
    messages.select("topic", "value").write.mode(mode).parquet(folder)
