"""Words of many texts at once: where they stand in the UTF-8 bytes, and 64-bit hashes of words and word runs.

The functions work on the Arrow columns that Spark hands to a task. A hash
collision between two given word runs has a chance of 2^-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes outside words; bytes from 0x80 on belong to words in both tables.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Words longer than this are hashed one by one.
_LONG_WORD = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ (x >> np.uint64(32))) * _STEP


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes and length."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        out = _mixed(lengths.astype(np.uint64) + np.uint64(1))
        live = np.flatnonzero(lengths <= _LONG_WORD)
        for at in range(0, _LONG_WORD, 8):
            live = live[lengths[live] > at] if at else live
            if not len(live):
                break
            part = eight[self.starts[live] + at] & keep[np.minimum(lengths[live] - at, 8)]
            out[live] = _mixed(out[live] ^ part)
        for i in np.flatnonzero(lengths > _LONG_WORD):
            word = self.data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), np.uint64)[0]
        return out


def find_words(texts: pa.Array, outside: bytes, lower: bool = False) -> Words:
    """Words of each text: the longest runs of bytes that are not in ``outside``. A null has none.

    ``lower`` turns A-Z into a-z first and leaves all other letters alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    # A line feed after each text keeps the words of neighbours apart.
    nothing, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, line_feed)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), empty, empty, np.zeros(1, np.int64))
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    table = np.ones(256, np.uint8)
    letters = np.arange(256, dtype=np.uint8)
    if lower:
        letters[0x41:0x5B] += 0x20
        data = letters[data]
    table[list(outside)] = 0
    inside = np.zeros(len(data) + 1, np.uint8)
    np.take(table, data, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets - offsets[0]))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values; the result is ``length - 1`` shorter."""
    size = max(0, len(hashes) - length + 1)
    out, covered, part, width = None, 0, hashes, 1
    while covered < length:
        if length & width:
            piece = part[covered : covered + size]
            out = piece if out is None else _mixed(out * _STEP + piece)
            covered += width
        if covered < length:
            part = _mixed(part[:-width] * _STEP + part[width:]) if len(part) > width else part[:0]
            width *= 2
    return out


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece hold ``max_bytes`` or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        begin = 0
        while begin < len(sizes):
            room = np.searchsorted(np.cumsum(sizes[begin:]), max_bytes, side="right")
            end = begin + max(1, int(room))
            yield batch.slice(begin, end - begin)
            begin = end


def gathered(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Like ``pieces``, and join small batches up to the same size."""
    held: list[pa.RecordBatch] = []
    size = 0
    for piece in pieces(batches, column, max_bytes):
        own = pc.sum(pc.binary_length(piece.column(column))).as_py() or 0
        if held and size + own > max_bytes:
            yield _joined(held)
            held, size = [], 0
        held.append(piece)
        size += own
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
