"""Exact top-k search by inner product, block at a time.

The vectors are packed into blocks of neighbouring rows. A block knows the
largest and smallest value of each component, and these give the highest score that a query
could reach in it. Each query visits blocks in the order of that bound and
stops once the bound is below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

BLOCK_ROWS = 512
# One task compares so many blocks of vectors with so many blocks of queries.
VECTOR_BLOCKS, QUERY_BLOCKS = 16, 16

_BLOCK = "block long, ids binary, width int, parts binary"
_FOUND = "query_id long, vec_id long, score long"
_EXACT = float(2**53)
_LONG = 2**63 - 1


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have an id and a vector. Components become ``floor(scale *
    x)``, so scores are whole numbers; one beyond 64 bits becomes the nearest
    long. A query never finds rows with its own id. Ties go to the smaller
    id. Rows with a null id, a null vector, or a null or non-finite component take no part. A shorter vector
    counts as filled up with zeros.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    Vector and query blocks meet in a grid, one task for each cell, so neither side has to fit anywhere whole.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    blocks = stored(vectors.select(*columns).mapInArrow(_packed(scale), _BLOCK), "vector-blocks")
    asked = stored(queries.select(*columns).mapInArrow(_packed(scale), _BLOCK), "query-blocks")
    rows, slices = 1 + blocks.count() // VECTOR_BLOCKS, 1 + asked.count() // QUERY_BLOCKS
    place = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("slice", place(slices)).withColumn("row", every(rows))
    right = blocks.withColumn("row", place(rows)).withColumn("slice", every(slices))
    cells = left.groupBy("row", "slice").cogroup(right.groupBy("row", "slice"))
    found = cells.applyInArrow(_search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _packed(scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                ids, parts = _whole_numbers(batch.slice(begin, BLOCK_ROWS), scale)
                if len(ids):
                    row = [number, ids.tobytes(), parts.shape[1], parts.tobytes()]
                    names = ["block", "ids", "width", "parts"]
                    types = [pa.int64(), pa.binary(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)
                    number += 1

    return pack


def _whole_numbers(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled components of the rows that take part."""
    batch = batch.filter(pc.and_(pc.is_valid(batch.column("id")), pc.is_valid(batch.column("vector"))))
    vectors = batch.column("vector")
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    parts = np.zeros((len(sizes), int(sizes.max(initial=0))))
    parts[np.arange(parts.shape[1]) < sizes[:, None]] = np.floor(values * scale)
    good = np.isfinite(parts).all(axis=1)
    return batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[good], parts[good]


def _blocks(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    opened = []
    for x in sorted(table.to_pylist(), key=lambda x: x["block"]):
        ids = np.frombuffer(x["ids"], np.int64)
        opened.append((ids, np.frombuffer(x["parts"], np.float64).reshape(len(ids), x["width"])))
    return opened


def _search(k: int):
    def search(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        out = [_top(ids, parts, _blocks(blocks), k) for ids, parts in _blocks(asked)]
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])

    return search


def _top(ids: np.ndarray, queries: np.ndarray, blocks: list, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` rows of these blocks for each query: query ids, row ids and scores."""
    if not blocks:
        return (np.zeros(0, np.int64),) * 3
    width = max(queries.shape[1], *(parts.shape[1] for _, parts in blocks))
    queries = _wide(queries, width)
    blocks = [(own, _wide(parts, width)) for own, parts in blocks]
    high = np.stack([parts.max(axis=0) for _, parts in blocks])
    low = np.stack([parts.min(axis=0) for _, parts in blocks])
    reach = np.abs(queries).max(initial=0) * max(np.abs(high).max(initial=0), np.abs(low).max(initial=0)) * width
    if reach >= _EXACT:
        # Beyond the whole numbers that doubles hold exactly: slow, but right.
        queries, high, low = (_python_ints(x) for x in (queries, high, low))
        blocks = [(own, _python_ints(parts)) for own, parts in blocks]
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    if bounds.dtype == object:
        bounds = np.clip(bounds, -_LONG - 1, _LONG)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple]] = [[] for _ in ids]  # of (-score, row id), best first
    for turn in range(len(blocks)):
        for b in np.unique(visits[:, turn]):
            asking = np.flatnonzero(visits[:, turn] == b)
            asking = [i for i in asking if len(best[i]) < k or bounds[i, b] >= -best[i][-1][0]]
            if not asking:
                continue
            own, parts = blocks[b]
            scores = queries[asking] @ parts.T
            if scores.dtype == object:
                scores = np.clip(scores, -_LONG - 1, _LONG)
            for i, row in zip(asking, scores):
                good = own != ids[i]
                if len(best[i]) == k:
                    good &= (row >= -best[i][-1][0]).astype(bool)
                near = np.flatnonzero(good)
                near = near[np.lexsort((own[near], -row[near]))[:k]]
                best[i] = sorted(best[i] + [(-row[j], own[j]) for j in near])[:k]
    found = [(query, row, int(-score)) for query, top in zip(ids, best) for score, row in top]
    return tuple(np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _wide(parts: np.ndarray, width: int) -> np.ndarray:
    return np.pad(parts, ((0, 0), (0, width - parts.shape[1])))


def _python_ints(values: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in values], object).reshape(values.shape)
