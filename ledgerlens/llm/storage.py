"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import work_dir

# The folders made since each unfinished ``settled`` began, the innermost last.
_made: list[list[str]] = []


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below the session's shared checkpoint folder; ``settled`` deletes it."""
    path = work_dir(spark, purpose)
    if _made:
        _made[-1].append(path)
    return path


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    The table cuts the lineage: losing an executor never repeats the steps
    before it, and values drawn once (row numbers) stay as they are. Lazy
    results may still read the table when this function's caller returns, so
    it stays until the work around it is ``settled``.
    """
    spark: SparkSession = df.sparkSession
    path = f"{scratch_dir(spark, purpose)}/table"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``build`` returns, then delete all tables that were stored on the way to it."""
    _made.append([])
    try:
        result = build()
        path = f"{work_dir(spark, purpose)}/table"
        result.write.option("compression", "zstd").parquet(path)
    finally:
        for folder in _made.pop():
            own = spark._jvm.org.apache.hadoop.fs.Path(folder)
            own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
    if _made:
        _made[-1].append(path.removesuffix("/table"))
    return spark.read.schema(result.schema).parquet(path)
