"""Running totals over a whole table in one order, without bringing it into one task.

The rows are sorted into ranges. Each task adds up its own range, and the totals
of the ranges before it, one number for each task, are added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, order: list[str], folder: str, weight: str | None = None, column: str = "before") -> DataFrame:
    """Add ``column``: how many rows come before each one in ``order``, or the sum of their ``weight``.

    ``order`` should tell all rows apart; equal rows get different totals and
    go to one task. ``weight`` is a column of whole numbers, never null. The sorted ranges are
    stored under ``folder``, so a lost executor does not deal them again.
    """
    spark = rows.sparkSession
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["_range int", "_within long"])
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_added_up(weight), schema)
    placed.write.parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)
    size = F.lit(1) if weight is None else F.col(weight)
    totals = sorted(tuple(r) for r in placed.groupBy("_range").agg(F.max(F.col("_within") + size)).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    earlier = spark.createDataFrame([(r, start) for (r, _), start in zip(totals, starts)], "_range int, _start long")
    return placed.join(F.broadcast(earlier), "_range").select(
        *rows.columns, (F.col("_start") + F.col("_within")).alias(column)
    )


def _added_up(weight: str | None):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.ones(batch.num_rows, np.int64)
            if weight is not None:
                sizes = batch.column(weight).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(sizes)
            columns = [*batch.columns, pa.array(np.full(batch.num_rows, own, np.int32)), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_range", "_within"])
            total = int(ends[-1]) if len(ends) else total

    return add
