"""Find near-duplicate vectors by sorting them along random projections.

Each pass hashes every vector to the signs of its projections on random
directions and sorts the vectors by these bits. Similar vectors agree in many
bits, so they tend to stand next to each other. Every pass cuts the order into
cells of neighbours, and all vectors of a cell are compared. Vectors that agree in
the leading bits are compared even if they stand in different cells, so a dense group is never cut.

The number of passes follows from the number of vectors and the recall asked for.
A pair that several passes find counts once: both vectors carry their places
in all passes, which tell whether an earlier pass has compared them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ledgerlens.llm.storage import scratch_dir, stored
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.ordering import with_running_total


CELL_ROWS = 1024
KEY_BITS = 60


def plan_passes(vectors: int, threshold: float, recall: float, cell_rows: int = CELL_ROWS) -> tuple[int, int]:
    """How many passes, and how many leading bits bind vectors together in each.

    With so many bits, as many vectors as fit in a cell agree in them if the
    vectors point in all directions. A pair at the threshold then meets in
    some pass with at least the chance ``recall``.
    """
    bits = min(KEY_BITS, max(0, math.ceil(math.log2(max(vectors, 1) / cell_rows))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return (1 if meet == 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))), bits


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    cell_rows: int = CELL_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more, computed in doubles.

    Returns for each row the id, ``n_links`` (other rows linked directly, exact
    copies included), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept``, true if that is its own id. Linked pairs are never
    below the threshold; pairs at it are found with the chance ``recall``, closer ones more often.

    A vector that is null, empty, zero, or has a null or non-finite component
    links with nothing. A shorter vector counts as filled up with zeros. Rows
    without an id are left out; rows that repeat an id are vectors of their own.
    """
    kind = vectors.schema[vector_column].dataType
    number = "<f4" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "<f8"
    given = vectors.where(F.col(id_column).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    rows = stored(given.mapInArrow(_packed(number), "row long, id long, digest binary, vector binary"), "vectors")
    # Equal vectors are one node from here on, named after one of their rows.
    same = rows.where("digest IS NOT NULL").groupBy("digest")
    same = stored(same.agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("least")), "distinct-vectors")
    nodes = rows.join(same.select("node", "copies"), rows["row"] == F.col("node")).select("node", "copies", "vector")
    nodes = stored(nodes, "vector-nodes")

    count = nodes.count()
    passes, bits = plan_passes(count, threshold, recall, cell_rows)
    places = _places(nodes, count, passes, bits, cell_rows, number)
    met = nodes.join(places, "node").withColumn("place", F.explode("places"))
    met = met.withColumn("with", F.explode(F.sequence("place.first", "place.last")))
    met = met.select(
        "node",
        "copies",
        "vector",
        F.col("place.pass").alias("pass"),
        F.col("place.cell").alias("cell"),
        F.least("place.cell", "with").alias("low"),
        F.greatest("place.cell", "with").alias("high"),
        F.col("places.cell").alias("cells"),
        F.col("places.lead").alias("leads"),
    )
    compared = met.groupBy("pass", "low", "high").applyInArrow(_compare(threshold, number), "node long, other long, links long")
    compared = stored(compared, "vector-links")

    ties = compared.where("other IS NOT NULL").select(F.col("node").alias("src"), F.col("other").alias("dst"))
    members = connected_components(ties, scratch_dir(vectors.sparkSession, "vector-classes"))
    members = same.select("node", "least").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    labels = same.join(members.select("node", "component"), "node").join(least, "component").join(links, "node", "left")
    labels = labels.select("digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    labelled = rows.select("id", "digest").join(stored(labels, "vector-labels"), "digest", "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _places(nodes: DataFrame, count: int, passes: int, bits: int, cell_rows: int, number: str) -> DataFrame:
    """For each node, by pass: its cell, its leading bits, and the first and last cell with these bits."""
    keys = nodes.select("node", "vector").mapInArrow(_keys(passes, number), "node long, keys array<long>")
    keys = keys.select("node", F.posexplode("keys").alias("pass", "key"))
    ordered = with_running_total(keys, ["pass", "key", "node"], f"{scratch_dir(nodes.sparkSession, 'vector-order')}/table")
    cells = ordered.select(
        "node",
        "pass",
        F.floor((F.col("before") - F.col("pass") * F.lit(count)) / cell_rows).alias("cell"),
        F.shiftright("key", KEY_BITS - bits).alias("lead"),
    )
    runs = cells.groupBy("pass", "lead").agg(F.min("cell").alias("first"), F.max("cell").alias("last"))
    # A table of its own, so that a very long run can be split over tasks in the join.
    runs = stored(runs.where("first < last"), "vector-runs")
    placed = cells.join(runs, ["pass", "lead"], "left").select(
        "node",
        F.struct(
            "pass", "cell", "lead", F.coalesce("first", "cell").alias("first"), F.coalesce("last", "cell").alias("last")
        ).alias("place"),
    )
    return placed.groupBy("node").agg(F.sort_array(F.collect_list("place")).alias("places"))


def _packed(number: str):
    """The components of each vector that can link as bytes, with a digest; null for the others."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64)
            packed = []
            for part in np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []:
                # Adding zero turns -0.0 into 0.0; zeros at the end make no difference.
                filled = np.flatnonzero(part)
                good = len(filled) and np.isfinite(part).all()
                packed.append((part[: filled[-1] + 1] + 0.0).astype(number).tobytes() if good else None)
            digests = [x and hashlib.blake2b(x, digest_size=16).digest() for x in packed]
            columns = [batch.column("row"), batch.column("id"), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "digest", "vector"])

    return pack


def _matrix(packed: pa.Array | pa.ChunkedArray, number: str) -> np.ndarray:
    """Vectors as rows of doubles, each scaled by a power of two so that products stay finite."""
    parts = packed.to_pylist()
    size, width = np.dtype(number).itemsize, max(map(len, parts), default=0)
    out = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in parts), number).reshape(len(parts), width // size).astype(np.float64)
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, initial=0))[1][:, None])


def _keys(passes: int, number: str):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
        planes = np.zeros((0, passes * KEY_BITS))
        for batch in batches:
            vectors = _matrix(batch.column("vector"), number)
            if vectors.shape[1] > len(planes):
                # The same seed gives the same directions for the components that all have.
                planes = np.random.default_rng(11).standard_normal((vectors.shape[1], passes * KEY_BITS))
            signs = vectors @ planes[: vectors.shape[1]] > 0
            keys = (signs.reshape(-1, KEY_BITS) @ weights).astype(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, passes, dtype=np.int32), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "keys"])

    return hashed


def _compare(threshold: float, number: str):
    """Compare the vectors of one cell, or of two cells with each other.

    Returns for each vector how many rows it is newly linked with, and one node
    that ties it to the others it is connected with.
    """

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        own, low, high = (x.as_py() for x in key)
        nodes, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        vectors = _matrix(cell.column("vector"), number)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        side = cell.column("cell").to_numpy()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        close = vectors[left] @ vectors[right].T >= threshold * norms[left][:, None] * norms[right]
        a, b = (x[i] for x, i in zip((left, right), np.nonzero(close)))
        if low == high:
            a, b = a[a < b], b[a < b]
        for name in ("cells", "leads"):
            places = pc.list_flatten(cell.column(name)).to_numpy().reshape(len(nodes), -1)[:, :own]
            new = ~(places[a] == places[b]).any(axis=1)
            a, b = a[new], b[new]
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        label = np.arange(len(nodes))
        while True:
            lower = label.copy()
            np.minimum.at(lower, a, label[b])
            np.minimum.at(lower, b, label[a])
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        tied = label != np.arange(len(nodes))
        found = links > 0
        columns = [nodes[found], pa.array(nodes[label], mask=~tied).filter(pa.array(found)), links[found]]
        return pa.table([pa.array(x, pa.int64()) if isinstance(x, np.ndarray) else x for x in columns], names=["node", "other", "links"])

    return compare
