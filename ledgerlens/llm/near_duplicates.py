"""Join documents whose word 5-grams overlap: MinHash bands, then exact verification.

Each text gets several sequences of minimum hashes. Texts meet if they share the
beginning of a sequence, a band. Its length is the same for all texts: the longest for which the
chance that a pair at the similarity threshold shares some band, and then passes the
comparison of signatures, reaches the target recall.

Texts in the same band are compared by their signatures, and the plausible
pairs only tie texts into groups. Within a group the exact sets decide. Large
nodes and groups are split into blocks that meet in a grid of tasks, and a
task never sends pairs, only one link for each text it has tied and how many it found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import scratch_dir, stored
from ledgerlens.llm.words import NOT_ALPHANUMERIC, find_words, gathered, run_hashes
from ledgerlens.operators.graph import connected_components


TREES, DEPTH = 10, 6
# How far below the threshold the share of equal minimum hashes may lie.
SIGNATURE_MARGIN = 0.25
# A cell of the grid holds two blocks, each of so many texts, or so many shingles in all.
GRID_ROWS, GRID_SHINGLES = 1024, 1 << 19
_PIECE_BYTES = 2 << 20
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature_loss(threshold: float) -> float:
    """The chance that the signatures of a pair at the threshold agree too little to be compared further."""
    n, least = TREES * DEPTH, threshold - SIGNATURE_MARGIN
    return sum(math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1) if k < least * n)


def prefix_depth(threshold: float, recall: float) -> int:
    """The longest prefix by which pairs at the threshold are found, in at least one tree, with this chance."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES - signature_loss(threshold) >= recall:
            return depth
    return 1


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.999,
    shingle: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``shingle`` consecutive words have a Jaccard similarity of ``threshold`` or more.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. A text of fewer words counts as one shingle. A null text or
    one without words is like no other.

    Returns the rows of ``documents`` as the struct ``document`` with
    ``class_id`` (the smallest id among all documents that links connect),
    ``n_links`` (how many other rows are similar to this one, exact copies included) and
    ``is_first``, true for one row of each class: the one with the smallest id.
    Rows that repeat an id are documents of their own.
    """
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(text_column).cast("string").alias("text"),
            F.struct(*[c for c in documents.columns if c != text_column]).alias("others"),
            F.col(text_column).alias("original"),
        ),
        "near-documents",
    )
    texts = rows.select("row", "text")
    signed = stored(texts.mapInArrow(_signatures(shingle), "row long, digest binary, signature binary"), "signatures")
    # Texts with equal sets are one from here on, named after one of their rows.
    same = signed.groupBy("digest").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    nodes = signed.join(same, [signed["row"] == same["node"]], "left_semi").select(F.col("row").alias("node"), "signature")

    tied = _ties(nodes, prefix_depth(threshold, recall), threshold)
    groups = connected_components(tied, scratch_dir(texts.sparkSession, "near-ties"))
    members = groups.join(same.select("node", "copies"), "node").select("node", "component", "copies")
    members = members.join(texts, members["node"] == texts["row"]).select("node", "component", "copies", "text")
    sets = members.mapInArrow(_sets(shingle), "node long, component long, copies long, shingles binary, size long")
    compared = _in_grid(stored(sets, "near-sets"), "component", F.sum("size") / GRID_SHINGLES).mapInArrow(
        _by_cell(_verify(threshold)), "node long, other long, links long"
    )
    compared = stored(compared, "near-links")
    links = compared.where("other IS NOT NULL").select(F.col("node").alias("src"), F.col("other").alias("dst"))
    classes = connected_components(links, scratch_dir(texts.sparkSession, "near-classes"))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))

    by_node = same.join(classes, "node", "left").join(counts, "node", "left")
    labels = signed.select("row", "digest").join(by_node, "digest")
    labels = labels.select(
        "row",
        F.coalesce("component", "node").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    labels = rows.select("row", "id").join(labels, "row", "left").withColumn("class", F.coalesce("class", "row"))
    first = labels.groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    )
    labels = labels.join(first, "class").select(
        "row",
        F.col("first.id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("first.row") == F.col("row")).alias("is_first"),
    )
    fields = [F.col("original" if c == text_column else f"others.{c}").alias(c) for c in documents.columns]
    return rows.join(labels, "row").select(F.struct(*fields).alias("document"), "class_id", "n_links", "is_first")


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where those of each text begin and end."""
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, counts = words.hashes(), words.counts
    runs = run_hashes(hashes, size)
    own = words.text_of_word()
    inside = own[: len(runs)] == own[size - 1 :]
    few = np.flatnonzero((counts > 0) & (counts < size))
    single = np.array([run_hashes(hashes[words.first[i] : words.first[i + 1]], counts[i])[0] for i in few], np.uint64)
    values = np.concatenate([runs[inside], single])
    owners = np.concatenate([own[: len(runs)][inside], few])
    order = np.argsort(owners, kind="stable")
    return values[order], np.searchsorted(owners[order], np.arange(len(counts) + 1))


def _signatures(size: int):
    """For each text that has words: a digest of its set of shingles, and its minimum hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", _PIECE_BYTES):
            values, ends = _shingles(batch.column("text"), size)
            full = np.flatnonzero(np.diff(ends))
            lowest = np.zeros((len(full), len(_MULTIPLIERS)), "<u4")
            for i, multiplier in enumerate(_MULTIPLIERS if len(full) else ()):
                lowest[:, i] = np.minimum.reduceat(values * multiplier, ends[full]) >> np.uint64(32)
            sets = (np.unique(values[ends[i] : ends[i + 1]]).tobytes() for i in full)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(full)),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([x.tobytes() for x in lowest], pa.binary()),
                ],
                names=["row", "digest", "signature"],
            )

    return sign


def _sets(size: int):
    """The sorted set of shingles of each text, as bytes, in the place of the text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", _PIECE_BYTES):
            values, ends = _shingles(batch.column("text"), size)
            sets = [np.unique(values[a:b]) for a, b in zip(ends, ends[1:])]
            columns = [batch.column(c) for c in ("node", "component", "copies")]
            columns += [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "component", "copies", "shingles", "size"])

    return hashed


def _ties(nodes: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Links that tie texts together whose signatures allow the threshold."""
    prefixes = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda tree: F.xxhash64(tree, F.substring("signature", tree * DEPTH * 4 + 1, F.lit(depth * 4))),
    )
    leaves = nodes.select("node", "signature", F.explode(prefixes).alias("leaf"))
    shared = leaves.groupBy("leaf").count().where("count > 1").select("leaf")
    candidates = leaves.join(shared, "leaf").select("node", "leaf", "signature")
    cells = _in_grid(candidates, "leaf").mapInArrow(_by_cell(_tie(threshold - SIGNATURE_MARGIN)), "src long, dst long")
    return cells.distinct()


def _in_grid(df: DataFrame, key: str, blocks: Column | None = None) -> DataFrame:
    """Bring the rows of each key together, in cells of bounded size.

    ``blocks`` may ask for more blocks than the number of rows does. The rows of a frequent key are dealt into blocks by their node, and each
    pair of blocks is a cell. Adds ``low`` and ``high``, the cell's blocks, and ``block``,
    the row's own. Rows come sorted by cell.
    """
    by_rows = F.count("*") / GRID_ROWS
    wanted = by_rows if blocks is None else F.greatest(by_rows, blocks)
    sizes = df.groupBy(key).agg(F.ceil(wanted).cast("int").alias("blocks"))
    dealt = df.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    dealt = dealt.withColumnRenamed(key, "key").drop("other", "blocks")
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def _by_cell(step: Callable[[pa.Table, np.ndarray | None], Iterator[pa.RecordBatch]]):
    """Call ``step`` with the rows of each cell, and which of them are in its first block if there are two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("key", "low", "high")])
            cuts = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(begin, end - begin)
                if held and any(held[-1].column(c)[0] != part.column(c)[0] for c in ("key", "low", "high")):
                    yield from close(held)
                    held = []
                held.append(part)
        if held:
            yield from close(held)

    def close(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        if table.num_rows > 1:
            low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
            yield from step(table, None if low == high else table.column("block").to_numpy() == low)

    return run


def _pairs_to_try(n: int, first: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two sides to compare: the cell's blocks, or all rows twice."""
    every = np.arange(n)
    return (every, every) if first is None else (every[first], every[~first])


def _joined(n: int, alike: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` rows the smallest row it is connected with; ``alike(rows)`` marks the rows next to any of them."""
    label = np.full(n, -1)
    for start in range(n):
        if label[start] < 0:
            label[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(alike(edge) & (label < 0))
                label[edge] = start
    return label


def _neighbours(n: int, left: np.ndarray, right: np.ndarray, close: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Turn the matrix of close pairs into a function from rows to the rows next to them."""
    full = np.zeros((n, n), bool)
    full[np.ix_(left, right)] = close
    full |= full.T
    return lambda rows: full[rows].any(axis=0)


def _tie(least: float):
    def tie(cell: pa.Table, first: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        nodes = cell.column("node").to_numpy()
        signed = np.frombuffer(b"".join(cell.column("signature").to_pylist()), "<u4").reshape(len(nodes), -1)
        left, right = _pairs_to_try(len(nodes), first)
        agree = np.zeros((len(left), len(right)), np.uint8)
        for minimum in signed.T:
            agree += minimum[left, None] == minimum[right]
        label = _joined(len(nodes), _neighbours(len(nodes), left, right, agree >= least * signed.shape[1]))
        tied = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[label[tied]])], names=["src", "dst"])

    return tie


def _verify(threshold: float):
    """Compare the exact sets of a cell: a link that ties each text to its class, and how many documents each is similar to."""

    def verify(cell: pa.Table, first: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        nodes, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        n = len(nodes)
        sizes = cell.column("size").to_numpy()
        values = np.frombuffer(b"".join(cell.column("shingles").to_pylist()), np.uint64)
        order = np.argsort(values, kind="stable")
        owners, values = np.repeat(np.arange(n, dtype=np.int32), sizes)[order], values[order]
        terms = np.cumsum(np.append(0, values[1:] != values[:-1]), dtype=np.int32) if len(values) else np.zeros(0, np.int32)
        shared = np.bincount(terms) > 1
        place = np.cumsum(shared) - 1
        keep = shared[terms]
        terms, owners = place[terms[keep]], owners[keep]
        left, right = _pairs_to_try(n, first)
        common = np.zeros((len(left), len(right)), np.float32)
        # So many shingles at a time that the matrix of texts and shingles stays small.
        width = max(1, (2 << 20) // n)
        for begin in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(terms, [begin, begin + width])
            holds = np.zeros((n, width), np.float32)
            holds[owners[a:b], terms[a:b] - begin] = 1
            common += holds[left] @ holds[right].T
        close = common >= threshold * (sizes[left, None] + sizes[right] - common) - 1e-3
        if first is None:
            np.fill_diagonal(close, False)
        links = np.zeros(n, np.int64)
        links[left] += close @ copies[right]
        if first is not None:
            links[right] += copies[left] @ close
        label = _joined(n, _neighbours(n, left, right, close))
        other = pa.array(nodes[label], mask=label == np.arange(n))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), other, pa.array(links)], names=["node", "other", "links"])

    return verify
