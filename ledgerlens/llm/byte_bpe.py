"""Byte-level BPE: encode texts by a rank file and decode the ids again.

Spark splits the texts into words, and each distinct word of a batch of
documents is encoded once: its bytes are folded, merging in each step the
neighbouring pieces whose concatenation has the lowest rank. No step shuffles.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Unicode defines it; Java and Python each have a class of their own.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+"
).replace("SPACE", _SPACE)
_PYTHON_SPLIT = regex.sub(r"\\x\{([0-9a-f]+)\}", lambda m: chr(int(m[1], 16)), SPLIT)

# Scanning all pairs takes time that grows with the square of a word's length, so longer ones use a queue.
_LONG_WORD = 64
# A task encodes documents of about so many words at a time, which bounds its memory.
_WORDS_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a file with a base64 piece and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def encode(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_tokens`` and ``ids``: its text's token ids as little-endian unsigned 32-bit integers.

    ``ranks`` holds all 256 single bytes. No special tokens are recognised or
    added. A null or empty text has no tokens. Other columns are not read.
    """
    id_type = documents.schema[id_column].dataType
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Characters that this Java does not know yet may be letters for newer Unicode tables.
    words = F.when(~text.rlike(r"\p{Cn}"), F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0)))
    split = documents.select(F.col(id_column).alias("id"), text.alias("text"), words.alias("words"))
    split = split.withColumn("text", F.when(F.col("words").isNull(), F.col("text")))
    schema = T.StructType(
        [
            T.StructField(id_column, id_type),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return split.mapInArrow(_token_ids(ranks), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of the tokens in ``ids_column``, joined. Null ids give null."""
    pieces = pa.array([piece for piece, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.large_binary())
    order = np.array(sorted(ranks.values()))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = []
            for ids in batch.column(ids_column):
                if not ids.is_valid:
                    decoded.append(None)
                    continue
                own = pieces.take(pa.array(np.searchsorted(order, np.frombuffer(ids.as_buffer(), "<u4"))))
                decoded.append(own.buffers()[2].to_pybytes() if len(own) else b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=names)

    names = [*encoded.columns, "decoded"]
    return encoded.mapInArrow(join, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def _token_ids(ranks: dict[bytes, int]):
    """The task function that encodes each distinct word once and puts the tokens in the order of each document."""
    python_split = regex.compile(_PYTHON_SPLIT)

    def encode_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, texts = batch.column("words"), batch.column("text")
            if words.null_count:
                own = [x.as_py() if x.is_valid else python_split.findall(texts[i].as_py()) for i, x in enumerate(words)]
                words = pa.array(own, pa.list_(pa.string()))
            coded = words.flatten().dictionary_encode()
            merged = [merge_word(word, ranks) for word in coded.dictionary.cast(pa.binary()).to_pylist()]
            tokens = pa.array(merged, pa.list_(pa.uint32())).take(coded.indices)
            sizes = pc.list_value_length(tokens).to_numpy(zero_copy_only=False)
            last = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
            ends = np.append(0, np.cumsum(sizes, dtype=np.int64))[np.append(0, last)]
            flat = tokens.flatten().to_numpy().astype("<u4")
            ids = [flat[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column("id"), pa.array(np.diff(ends), pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "ids"])

    return encode_batch


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole documents with about ``_WORDS_AT_ONCE`` words, or a single longer one."""
    for batch in batches:
        # A text that Spark did not split has at most as many words as bytes.
        sizes = pc.coalesce(pc.list_value_length(batch.column("words")), pc.binary_length(batch.column("text")))
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // _WORDS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word."""
    if len(word) > _LONG_WORD:
        return _merge_long_word(word, ranks)
    none = 1 << 32
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        pieces[at] += pieces.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(pieces[at] + pieces[at + 1], none)
        if at:
            pairs[at - 1] = ranks.get(pieces[at - 1] + pieces[at], none)
    return [ranks[piece] for piece in pieces]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with the possible merges in a queue by rank and place."""
    after = list(range(1, len(word) + 1))  # where the piece that starts here ends
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and (middle := after[start]) < len(word):
            rank = ranks.get(word[start : after[middle]])
            if rank is not None:
                heapq.heappush(queue, (rank, start, middle, after[middle]))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if after[start] == middle and after[middle] == end:
            after[start], after[middle] = end, -1
            if end < len(word):
                before[end] = start
            offer(before[start])
            offer(start)
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids
