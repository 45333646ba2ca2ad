"""Digests of long ordered lists, computed piece by piece in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_sha256(pieces: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """SHA-256, as lowercase hex, of the pieces of each key, joined in the order of ``order``.

    ``key`` and ``piece`` are never null. Returns ``key`` and ``sha256``. A key's pieces pass
    through one task, since each byte of such a digest depends on those before it, but only one batch of them is held.
    """
    kind = pieces.schema[key].dataType.simpleString()
    dealt = pieces.select(key, order, piece).repartition(key).sortWithinPartitions(key, order)
    return dealt.select(key, piece).mapInArrow(_joined(separator.encode()), f"{key} {kind}, sha256 string")


def _joined(separator: bytes):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and own == key:
                    digest.update(separator)
                else:
                    if digest is not None:
                        keys.append(key)
                        digests.append(digest.hexdigest())
                    key, digest = own, hashlib.sha256()
                digest.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(digests, pa.string())], names=[batch.schema.names[0], "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.types[0]), pa.array([digest.hexdigest()])], names=[batch.schema.names[0], "sha256"])

    return join
