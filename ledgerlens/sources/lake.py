"""The scored invoice lake: an append-only Parquet folder written by a stream.

Readers go through the sink's commit log (``_spark_metadata``), so files of a
micro-batch that never committed are invisible and a restarted stream neither
loses nor repeats rows.

Compaction copies the committed small files into few large ones below
``_compacted``, with the list of files that each copy replaces. Readers take the
copies and the files that no list names. The stream's own log stays as it is.
Rows added beside the stream lie there too, with a list that names no file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlens.schemas import SCORED_SCHEMA
from ledgerlens.session import scoped_conf


def lake_scan(spark: SparkSession, path: str, schema=SCORED_SCHEMA) -> DataFrame:
    """Every committed row of the lake, read with the declared scored schema."""
    committed = spark.read.schema(schema).parquet(path)
    copies, replaced = _compacted(spark, path)
    if not copies:
        return committed
    return spark.read.schema(schema).parquet(*copies, *_not_in(committed.inputFiles(), replaced))


def compact_lake(spark: SparkSession, path: str, target_bytes: int = 512 << 20, schema=SCORED_SCHEMA) -> DataFrame:
    """Copy the lake's small files into files of about ``target_bytes``, for all readers that use ``lake_scan``.

    Only files that came since the last compaction are read. The copy counts from the
    moment when the list of the files it replaces is complete; one that
    stops before that is ignored. The scoring stream may go on meanwhile, but only one
    compaction at a time. The replaced files stay, since the stream's log names
    them. Returns one row: ``files_before`` and ``files_after``, the numbers of files that readers open.
    """
    before = len(lake_scan(spark, path, schema).inputFiles())
    files = _not_in(spark.read.schema(schema).parquet(path).inputFiles(), _compacted(spark, path)[1])
    if len(files) > 1:
        copy = f"{path.rstrip('/')}/_compacted/{uuid.uuid4().hex}"
        # One task reads, and writes as one file, as many small files as make up the target.
        packed = {
            "spark.sql.files.maxPartitionBytes": str(target_bytes),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
        }
        with scoped_conf(spark, packed):
            spark.read.schema(schema).parquet(*files).write.parquet(f"{copy}/rows")
        names = spark.createDataFrame([(_name(file),) for file in files], "value string")
        names.coalesce(1).write.text(f"{copy}/replaced")
    after = len(lake_scan(spark, path, schema).inputFiles())
    return spark.createDataFrame([(before, after)], "files_before long, files_after long")


def add_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add rows to the lake beside its stream, for all readers that use ``lake_scan``; returns the rows added.

    Readers see all of them or, if the run stops before its end, none. The stream's
    log and checkpoint stay as they are. Columns beyond the lake's own are stored for ``added_rows``.
    """
    added = f"{path.rstrip('/')}/_compacted/{uuid.uuid4().hex}"
    rows.write.parquet(f"{added}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{added}/rows")
    if not stored.isEmpty():
        spark.createDataFrame([("",)], "value string").coalesce(1).write.text(f"{added}/replaced")
    return stored


def added_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """These columns of all rows that ``add_rows`` brought in, and null for compacted ones."""
    copies, _ = _compacted(spark, path)
    return spark.read.schema(schema).parquet(*copies) if copies else spark.createDataFrame([], schema)


def _compacted(spark: SparkSession, path: str) -> tuple[list[str], set[str]]:
    """The folders of all complete copies, and the names of the files that they replace."""
    try:
        listed = spark.read.text(f"{path.rstrip('/')}/_compacted/*/replaced")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return [], set()
    rows = listed.select("value", F.input_file_name().alias("list")).collect()
    copies = sorted({row["list"].rsplit("/", 2)[0] for row in rows})
    return [f"{copy}/rows" for copy in copies], {row["value"] for row in rows}


def _name(file: str) -> str:
    return file.rsplit("/", 1)[-1]


def _not_in(files: Sequence[str], replaced: set[str]) -> list[str]:
    return [file for file in files if _name(file) not in replaced]


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def columns_missing_somewhere(spark: SparkSession, path: str, columns: Sequence[str]) -> set[str]:
    """Which of these columns at least one file of the lake lacks."""
    wanted = F.array(*map(F.lit, columns))
    missing = columns_by_file(spark, path).select(F.explode(F.array_except(wanted, "columns")).alias("column"))
    return {row.column for row in missing.distinct().collect()}


def columns_by_file(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``columns`` of each Parquet file of a lake; the footers are read where the tasks run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column("path").to_pylist():
                store, name = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                with store.open_input_file(name) as file:
                    found.append(parquet.read_schema(file).names)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.list_(pa.string()))], ["path", "columns"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return files.mapInArrow(read, "path string, columns array<string>")


def has_files(spark: SparkSession, path: str, glob: str = "*", recursive: bool = True) -> bool:
    """True when ``path`` exists and holds at least one (non-hidden) file matching ``glob``."""
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true" if recursive else "false")
            .load(path)
            .select("path")
        )
        return listing.limit(1).count() > 0
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False


def lake_has_data(spark: SparkSession, lake: str) -> bool:
    """True when the lake holds a file sink commit log or Parquet files at its top level.

    Only the small ``_spark_metadata`` folder and the top level are listed,
    never the whole lake.
    """
    root = lake.rstrip("/")
    return has_files(spark, f"{root}/_spark_metadata") or has_files(spark, root, "*.parquet", recursive=False)


class StaleLakeError(RuntimeError):
    """A non-empty lake paired with a fresh checkpoint would silently skip batches."""


def check_lake_checkpoint(spark: SparkSession, lake: str, checkpoint: str) -> None:
    """Refuse a lake that already holds data when its checkpoint is new.

    The file sink skips batch ids already present in the lake's log, so a new
    checkpoint over an old lake would drop the first batches of the new run.
    """
    # A stop within the first batch leaves planned offsets without a commit; that run goes on.
    started = any(has_files(spark, f"{checkpoint.rstrip('/')}/{log}") for log in ("offsets", "commits"))
    if lake_has_data(spark, lake) and not started:
        raise StaleLakeError(
            f"lake {lake} already holds data but checkpoint {checkpoint} is new; "
            "use the lake's own checkpoint or a fresh lake folder"
        )


def lake_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append a streaming frame to a Parquet folder, committing through ``checkpoint``.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``; the
    default is Spark's as-fast-as-possible micro-batches. ``files_per_batch``
    merges each micro-batch into at most that many files (no shuffle), so
    frequent small batches from many broker partitions do not flood the lake
    with small files.
    """
    if files_per_batch:
        stream = stream.coalesce(files_per_batch)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)
