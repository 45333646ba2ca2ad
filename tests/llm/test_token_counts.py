"""Token counts against the library's own count of the whole text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.queries import token_counts
from ledgerlens.llm.token_counts import count_tokens, encode_long

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: strings at which a cut could change the tokens.
PARTS = ["they're", " ", "  \n", "été", "é", "<|endoftext|>", "<|startoftext|>", "12345", "!!!", "'", "re", "İ", "漢字", "x" * 40, " "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_tokens_of_the_whole_text(name):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{name}")
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 150)))
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((50, 5), (90, 30), (200, 40)):
            assert encode_long(tokenizer, text, chunk, overlap) == whole
    long_word = " a b" * 40 + "c" * 900 + " d" * 300 + "e" * 2000
    assert encode_long(tokenizer, long_word, 100, 10) == tokenizer.encode(long_word, add_special_tokens=False).ids
    blank = "a" * 3000
    assert encode_long(tokenizer, blank, 100, 10) == tokenizer.encode(blank, add_special_tokens=False).ids


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "é é"), (3, "one two " * 30_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS id")
    got = count_tokens(frame, f"{FOLDER}/word_bpe_49k.json").collect()
    want = [(1, 0, 0), (1, 0, 0), (None, 0, 0), (2, 5, 2), (3, 240_000, 60_000)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert count_tokens(frame.limit(0), f"{FOLDER}/word_bpe_49k.json").count() == 0


def test_job_on_the_sample_tables(spark, sf_small):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    want = [(d.doc_id, len((d.text or "").encode()), n := count(d.text), n > 2048) for d in docs]
    assert sorted(map(tuple, token_counts(spark, sf_small).collect())) == sorted(want)
