"""Remove word passages that also occur elsewhere, found through difference-cover anchors.

A window of 35 words is repeated when the same words also start at another
place. Hashing every window of a corpus would move several bytes for each of
its words. A difference cover avoids that: of every ``PERIOD`` positions only
those in ``COVER`` are anchors, and for any two places in any two documents
some shift below ``PERIOD`` makes both of them anchors. The words behind such an
anchor are hashed. A repeated window therefore holds an anchor whose hash is
found again elsewhere, and only windows around such anchors are extended:
hashed as a whole and compared.

Documents are packed into blocks, and a block sends each distinct hash once.
However often a passage occurs, its hash arrives at most once from each block,
and never are two copies paired.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import WHITE_SPACE, Words, find_words, gathered, run_hashes

# A perfect difference set: every shift below 21 is the difference of two of its members.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
BLOCK_BYTES = 8 << 20
# One task compares the hashes of about so many bytes of text.
PART_BYTES = 32 << 20

_HASHES = "part int, block long, hashes binary"
_SHARED = "part int, block long, shared binary"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Documents without the words of any window that starts at more than one place.

    Words are runs of non-blank characters (ASCII white space separates them).
    Every copy of a repeated window goes, also within one document, and
    windows are judged on the input, not on what is left. ``window`` is at
    least 22 words, so that an anchor with two words or more fits in.

    Returns one row for each row of ``documents``: its id, ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by one space.
    A null text has no words. Repeated rows are copies of each other, so they
    lose all their windows. Other columns are not read.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words, not {window}")
    blocks = _blocks(documents, id_column, text_column)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    parts = 1 + total // PART_BYTES
    anchors = blocks.mapInArrow(_task(_anchor_hashes, window, parts), _HASHES)
    anchored = blocks.join(_found_elsewhere(anchors, "anchors"), "block", "left")
    windows = anchored.mapInArrow(_task(_window_hashes, window, parts), _HASHES)
    repeated = anchored.join(_found_elsewhere(windows, "windows"), "block", "left")
    schema = T.StructType(
        [
            T.StructField(id_column, documents.schema[id_column].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return repeated.mapInArrow(_task(_kept_words, window, parts), schema)


def _blocks(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Store the documents as blocks: one row for several whole documents, as compressed Arrow data."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in gathered(batches, "text", BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            columns = [pa.array([x]) for x in (number, batch.nbytes, sink.getvalue().to_pybytes())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "n_bytes", "documents"])
            number += 1

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return stored(texts.mapInArrow(pack, "block long, n_bytes long, documents binary"), "blocks", "none")


def _task(step: Callable, window: int, parts: int):
    """Run ``step`` on each block's documents and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                documents = pa.ipc.open_stream(block.pop("documents")).read_all()
                words = find_words(documents.column("text"), WHITE_SPACE)
                yield from step(block, documents, words, window, parts)

    return run


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors that lie in one document, and the hashes of the words behind them."""
    length = window - PERIOD + 1
    runs = run_hashes(hashes, length)
    # The cover counts from each document's first word.
    own = words.text_of_word()
    at = np.arange(len(runs))
    chosen = np.zeros(PERIOD, bool)
    chosen[list(COVER)] = True
    at = at[chosen[(at - words.first[own[: len(runs)]]) % PERIOD] & (own[: len(runs)] == own[length - 1 :])]
    return at, runs[at]


def _windows(words: Words, hashes: np.ndarray, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all windows that hold one of these anchors."""
    runs = run_hashes(hashes, window)
    own = words.text_of_word()
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(change, anchors + 1, -1)
    at = np.flatnonzero(np.cumsum(change)[: len(runs)] > 0)
    at = at[own[at] == own[at + window - 1]]
    return at, runs[at]


def _send(block: int, hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Each distinct hash once, in order, cut into ranges that the same task compares for all blocks."""
    distinct = np.unique(hashes)
    part = _part(distinct, parts)
    ends = np.searchsorted(part, np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(full, pa.int32()),
            pa.array([block] * len(full), pa.int64()),
            pa.array([distinct[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
        ],
        names=["part", "block", "hashes"],
    )


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _found_elsewhere(hashes: DataFrame, name: str) -> DataFrame:
    """For each block, which of its hashes other blocks have too: a bit for each, in the order sent."""

    def compare(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        order = np.argsort(values := np.concatenate(sent), kind="stable")
        same = np.concatenate([[False], values[order[1:]] == values[order[:-1]], [False]])
        shared = np.zeros(len(values), bool)
        shared[order] = same[1:] | same[:-1]
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(shared, cuts)]
        return table.select(["part", "block"]).append_column("shared", pa.array(bits, pa.binary()))

    shared = hashes.groupBy("part").applyInArrow(compare, _SHARED)
    # A block has one row for each part, so a group here is as small as the block's own hashes.
    return stored(shared.groupBy("block").agg(F.collect_list(F.struct("part", "shared")).alias(name)), name)


def _repeated(at: np.ndarray, hashes: np.ndarray, shared: list[dict] | None, parts: int) -> np.ndarray:
    """Those positions whose hash occurs twice in the block or also in another block."""
    distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count > 1
    ends = np.searchsorted(_part(distinct, parts), np.arange(parts + 1))
    for x in shared or ():
        begin, end = ends[x["part"]], ends[x["part"] + 1]
        again[begin:end] |= np.unpackbits(np.frombuffer(x["shared"], np.uint8), count=end - begin).astype(bool)
    return at[again[place]]


def _anchor_hashes(block: dict, documents: pa.Table, words: Words, window: int, parts: int):
    return _send(block["block"], _anchors(words, words.hashes(), window)[1], parts)


def _window_hashes(block: dict, documents: pa.Table, words: Words, window: int, parts: int):
    hashes = words.hashes()
    anchors = _repeated(*_anchors(words, hashes, window), block["anchors"], parts)
    return _send(block["block"], _windows(words, hashes, window, anchors)[1], parts)


def _kept_words(block: dict, documents: pa.Table, words: Words, window: int, parts: int):
    hashes = words.hashes()
    anchors = _repeated(*_anchors(words, hashes, window), block["anchors"], parts)
    starts = _repeated(*_windows(words, hashes, window, anchors), block["windows"], parts)
    change = np.zeros(len(hashes) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    texts = []
    for i, text in enumerate(documents.column("text").to_pylist()):
        own = (text or "").encode().split()
        if left[i + 1] - left[i] < len(own):
            own = itertools.compress(own, kept[words.first[i] : words.first[i + 1]])
        texts.append(b" ".join(own))
    yield pa.RecordBatch.from_arrays(
        [
            documents.column("id").combine_chunks(),
            pa.array(words.counts, pa.int64()),
            pa.array(words.counts - np.diff(left), pa.int64()),
            pa.array(texts, pa.binary()).cast(pa.string()),
        ],
        names=["id", "n_words", "n_removed", "kept_text"],
    )
