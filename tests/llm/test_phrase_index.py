"""Benchmark decontamination against a plain search over the words."""

import hashlib
import random
import re

import pytest

from ledgerlens.llm.phrase_index import build_index, contamination, phrase_matches
from ledgerlens.llm.queries import benchmark_decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def expected(docs, items, window):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            length = min(window, len(item))
            runs = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
            for at in range(len(own) - length + 1):
                if tuple(own[at : at + length]) in runs:
                    hit.update(range(at, at + length))
                    found.add(item_id)
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(own), len(hit), ids, bool(hit)))
    return sorted(out, key=repr)


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c9", "é", "the"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(None, "the a the a"), (7, None), (7, ""), (3, "x-y " * 50), (3, "x-y " * 50)]
    items = [(i, text(rng.choice([1, 3, 4, 6, 9]))) for i in range(12)]
    items += [(4, "x y x y x"), (None, "y x y x"), (90, None), (91, "...")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = contamination(frame, spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, 4)


def test_near_phrases_allow_moved_words(spark):
    texts = ["one two big three", "three two one", "one", "two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    index = build_index(docs.coalesce(1))
    found = lambda slop: sorted(r.place for r in phrase_matches(index, items, slop=slop).collect())
    assert found(0) == []
    assert found(1) == [0]
    assert found(2) == [0, 1]


@pytest.mark.parametrize("n_docs, n_items", [(0, 2), (2, 0)])
def test_empty_tables(spark, n_docs, n_items):
    docs = spark.createDataFrame([(1, "a b", 5), (2, "c", 6)][:n_docs], "doc_id long, text string, segment int")
    items = spark.createDataFrame([(1, "a"), (2, "b")][:n_items], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, items).collect()] == [False] * n_docs


def test_job_on_the_sample_tables(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    want = [
        (d, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bad)
        for d, n, hit, ids, bad in expected(docs, items, 10)
    ]
    got = benchmark_decontamination(spark, sf_small).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert any(r.contaminated for r in got)
