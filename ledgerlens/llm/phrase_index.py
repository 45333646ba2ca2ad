"""Find benchmark text in training documents with a distributed positional inverted index.

The index is a stored table with one row for each segment, a group of whole
documents: its distinct terms in order, and for each term the positions where
it stands. Looking phrases up is a pass over the segments without a shuffle.
Within a segment, a phrase starts from the shortest position list among its
terms and keeps the positions that the other lists, shifted by their offset in
the phrase, confirm.

Words are runs of ASCII letters and digits and all non-ASCII characters, with
A-Z lower-cased. Texts that are null or empty have no words. Documents are
rows: repeated rows and repeated ids each get a result of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import NOT_ALPHANUMERIC, find_words, gathered

SEGMENT_BYTES = 6 << 20
# Phrases are sent to the executors in slices of at most so many bytes of text.
SLICE_BYTES = 16 << 20

_SPANS = "array<struct<start:int,end:int>>"


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positions of every term of every document; returns the index table."""
    id_type = documents.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("n_words", T.ArrayType(T.LongType())),
            T.StructField("terms", T.BinaryType()),
            T.StructField("ends", T.BinaryType()),
            T.StructField("steps", T.BinaryType()),
        ]
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return stored(texts.mapInArrow(_segments, schema), "phrase-index")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in gathered(batches, "text", SEGMENT_BYTES):
        words = find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        ends = np.append(np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, len(ranked)) if len(ranked) else order
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([words.counts], pa.list_(pa.int64())),
                pa.array([ranked[ends - 1].tobytes()], pa.binary()),
                pa.array([ends.astype("<u4").tobytes()], pa.binary()),
                # Steps between positions are small for common terms, so they compress well.
                pa.array([np.diff(order.astype("<u4"), prepend=np.uint32(0)).tobytes()], pa.binary()),
            ],
            names=["segment", "ids", "n_words", "terms", "ends", "steps"],
        )
        number += 1


def phrase_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Where runs of ``window`` words of an item occur in the indexed documents.

    An item of fewer words is one run; an item without words has none. With
    ``slop`` 0 the run must occur exactly. Otherwise each of its words may
    stand up to ``slop`` words before or after its place in the run, within
    the same document.

    Returns one row for each document and item that match: ``segment`` and
    ``place`` (the document's row in the index), ``item_id``, and ``spans`` of
    matched word positions, joined where they touch. Items that share an id
    are matched one by one. The items are looked up in slices of bounded size,
    so neither the driver nor an executor holds a large benchmark whole.
    """
    item_type = items.schema[id_column].dataType
    chosen = items.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))
    chosen = chosen.where(F.length("text") > 0)
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("place", T.IntegerType()),
            T.StructField("item_id", item_type),
            T.StructField("spans", T._parse_datatype_string(_SPANS)),
        ]
    )
    found = None
    for number in range(slices):
        part = chosen if slices == 1 else chosen.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == number)
        matches = index.drop("ids").mapInArrow(_lookup(part.toArrow(), window, slop, schema), schema)
        found = matches if found is None else found.unionAll(matches)
    return found


def _lookup(items: pa.Table, window: int, slop: int, schema: T.StructType):
    """The task function that looks one slice of items up in segments."""
    words = find_words(items.column("text"), NOT_ALPHANUMERIC, lower=True)
    hashes, ids = words.hashes(), items.column("item_id").combine_chunks()
    runs: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[int]] = {}
    for i, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(window, end - begin)
        for at in range(begin, end - length + 1) if length else ():
            runs.setdefault(length, []).append(hashes[at : at + length])
            owners.setdefault(length, []).append(i)
    phrases = {length: (np.array(rows), np.array(owners[length])) for length, rows in runs.items()}
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row)
                places, items_found, spans = [], [], []
                for (place, item), found in sorted(segment.search(phrases, slop).items()):
                    places.append(place)
                    items_found.append(item)
                    spans.append([{"start": int(a), "end": int(b)} for a, b in _joined(found)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["segment"]] * len(places), pa.int64()),
                        pa.array(places, pa.int32()),
                        ids.take(pa.array(items_found, pa.int64())),
                        pa.array(spans, spans_type),
                    ],
                    names=schema.names,
                )

    return look_up


class _Segment:
    """One row of the index, opened for lookups."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], np.uint32).astype(np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        steps = np.frombuffer(row["steps"], np.uint32)
        self.positions = np.cumsum(steps, dtype=np.uint32).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(row["n_words"] or [], dtype=np.int64)]).astype(np.int64)

    def search(self, phrases: dict, slop: int) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Spans of matched words by document and item, relative to the document's first word."""
        found: dict[tuple[int, int], list[tuple[int, int]]] = {}
        if not len(self.terms):
            return found
        for length, (runs, owners) in phrases.items():
            at = np.minimum(np.searchsorted(self.terms, runs), len(self.terms) - 1)
            for i in np.flatnonzero((self.terms[at] == runs).all(axis=1)):
                starts, documents = self._starts(at[i], slop)
                for start, place in zip(starts - self.first[documents], documents):
                    words = self.first[place + 1] - self.first[place]
                    span = (max(0, start - slop), min(start + length + slop, words))
                    found.setdefault((int(place), int(owners[i])), []).append(span)
        return found

    def _starts(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a run with these terms starts, and their documents."""
        rarest, *others = np.argsort(self.ends[terms] - self.begins[terms], kind="stable")
        starts = self._places(terms[rarest])
        documents = np.searchsorted(self.first, starts, side="right") - 1
        if slop:
            # A word away from its place stands for each start that allows it.
            both = np.stack([np.repeat(documents, 2 * slop + 1), (starts[:, None] + np.arange(-slop, slop + 1)).ravel()])
            documents, starts = np.unique(both, axis=1)
        starts = starts - rarest
        for offset in others:
            if not len(starts):
                break
            own = self._places(terms[offset])
            low = np.maximum(starts + offset - slop, self.first[documents])
            high = np.minimum(starts + offset + slop, self.first[documents + 1] - 1)
            kept = np.searchsorted(own, low) < np.searchsorted(own, high, side="right")
            starts, documents = starts[kept], documents[kept]
        return starts, documents

    def _places(self, term: int) -> np.ndarray:
        return self.positions[self.begins[term] : self.ends[term]]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in as few spans as possible."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How much benchmark text each document holds.

    Returns one row for each row of ``documents``: its id, ``n_words``,
    ``n_hit`` (words inside any match), ``item_ids`` (the matching items' ids
    as sorted strings, each once; an item without id marks words but is not
    listed) and ``contaminated``. Other columns of the inputs are not read.
    An empty benchmark leaves every document clean.
    """
    index = build_index(documents, id_column, text_column)
    matches = phrase_matches(index, benchmark, window, slop)
    # Spans in order of their start: each adds what lies beyond the furthest end so far.
    hit = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    hits = matches.groupBy("segment", "place").agg(
        hit.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("place", "row"))
    return (
        rows.join(hits, ["segment", "place"], "left")
        .select(
            F.col("row.ids").alias(id_column),
            F.col("row.n_words").alias("n_words"),
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
