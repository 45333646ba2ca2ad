"""Byte-level BPE against an independent encoder, and back to the same bytes."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerlens.llm import byte_bpe as operator
from ledgerlens.llm.byte_bpe import decode, encode, read_ranks
from ledgerlens.llm.queries import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_an_independent_encoder(spark, ranks, encoder):
    rng = random.Random(4)
    # Made up for the test: letters, marks, digits and white space of several scripts, some of them recent.
    parts = ["they're", "'S", " ", "  ", "\n\n", "\t", "\x1c", "\x85", " ", "　", "été", "é", "ß", "漢字", "١٢", "½", "🙂", "\U0001df00", "\U00031350", "x" * 30, "<|endoftext|>", "!?", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", "", "".join(rng.choice("etaoinsh") for _ in range(3000)), "ab" * 400, "z" * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS ids")
    got = decode(encode(frame.repartition(3), ranks), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encode_ordinary(text), repr(text)
        assert row.n_tokens == len(row.ids) // 4
        assert bytes(row.decoded) == text.encode()
    assert decode(encode(frame.limit(0), ranks), ranks).collect() == []


def test_job_on_the_sample_tables(spark, sf_small, encoder):
    want = []
    for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect():
        ids = encoder.encode_ordinary(row.text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (row.text or "").encode()))
        want.append((row.doc_id, len(ids), *digests))
    assert sorted(map(tuple, byte_bpe(spark, sf_small).collect())) == sorted(want)


def test_batches_cut_into_small_parts_give_the_same_ids(ranks, encoder, monkeypatch):
    monkeypatch.setattr(operator, "_WORDS_AT_ONCE", 5)
    texts = ["one two", "", "a b c d e f g h i", "x", "not split by Spark", " y z"]
    words = [None if i == 4 else encoder.decode_batch([[t] for t in encoder.encode_ordinary(text)]) for i, text in enumerate(texts)]
    columns = [pa.array(range(6)), pa.array([t if i == 4 else None for i, t in enumerate(texts)]), pa.array(words, pa.list_(pa.string()))]
    batch = pa.RecordBatch.from_arrays(columns, names=["id", "text", "words"])
    parts = list(operator._token_ids(ranks)(iter([batch, batch.slice(0, 0)])))
    assert len(parts) > 2
    ids = [np.frombuffer(x, "<u4").tolist() for part in parts for x in part.column("ids").to_pylist()]
    assert ids == [encoder.encode_ordinary(text) for text in texts]
