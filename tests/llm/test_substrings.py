"""Passage removal against a plain count of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import substrings
from ledgerlens.llm.queries import substring_dedup
from ledgerlens.llm.substrings import COVER, PERIOD, remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(docs, window):
    own = [WORD.findall(text or "") for _, text in docs]
    seen = Counter(tuple(w[i : i + window]) for w in own for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(docs, own):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def test_the_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("window", [22, 35])
def test_matches_a_plain_count(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "PART_BYTES", 20_000)
    rng = random.Random(window)
    words = lambda n: [rng.choice(["é", "b,", "C", "d e", "of"]) + str(rng.randint(0, 99)) for _ in range(n)]
    shared = [words(n) for n in (window - 1, window, window + 1, 50, 90)]
    docs = []
    for i in range(60):
        text = words(rng.randint(0, 40)) + rng.choice(shared) + words(rng.randint(0, 40)) + rng.choice([[], *shared])
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    docs += [docs[3], docs[3], (None, "a"), (5, None), (5, ""), (6, "on " * 300), (7, "x " * window), (8, "y" * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS block").repartition(5)
    got = remove_repeated_passages(frame, window).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_on_the_sample_tables(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in expected(docs, 35)]
    assert sorted(map(tuple, substring_dedup(spark, sf_small).collect())) == sorted(want)
