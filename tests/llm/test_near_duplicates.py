"""Near duplicates against the exact similarity of all pairs."""

import math
import random
import re

import pytest

from ledgerlens.llm import near_duplicates as near
from ledgerlens.llm.queries import ngram_jaccard_join

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(docs, threshold=0.8):
    sets = []
    for _, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    alike = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(docs)))
    for _ in docs:
        for i, others in enumerate(alike):
            for j in others:
                label[i] = label[j] = min(label[i], label[j])
    smallest = {}
    for (doc_id, _), own in zip(docs, label):
        smallest.setdefault(own, []).append(doc_id)
    smallest = {k: min((x for x in ids if x is not None), default=None) for k, ids in smallest.items()}
    return sorted([(d, smallest[own], len(a)) for (d, _), own, a in zip(docs, label, alike)], key=repr)


def found(frame):
    got = near.near_duplicates(frame)
    assert got.where("is_first").count() == got.select("class_id").distinct().count()
    return sorted([(r.document.doc_id, r.class_id, r.n_links) for r in got.collect()], key=repr)


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near.prefix_depth(0.8, 0.5) > near.prefix_depth(0.8, 0.999) >= 2
    assert near.prefix_depth(0.1, 0.999) == 1


@pytest.mark.parametrize("grid_rows, grid_shingles", [(7, 1 << 19), (1024, 300), (1024, 1 << 19)])
def test_matches_all_pairs(spark, monkeypatch, grid_rows, grid_shingles):
    monkeypatch.setattr(near, "GRID_ROWS", grid_rows)
    monkeypatch.setattr(near, "GRID_SHINGLES", grid_shingles)
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    docs = []
    for _ in range(12):
        base = words(rng.randint(40, 120))
        for _ in range(rng.choice([1, 2, 5, 30])):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = words(1)[0]
            docs.append((len(docs), " ".join(own)))
    docs += [(1000, None), (1001, ""), (1002, "Two words"), (1003, "two, WORDS"), (1004, "..."), (1005, "a b c d e"), (1005, "a b c d e")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS id").repartition(4)
    assert found(frame) == expected(docs)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_job_on_the_sample_tables(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, ngram_jaccard_join(spark, sf_small).collect()), key=repr) == expected(docs)


def test_recall_counts_the_comparison_of_signatures():
    n, least = near.TREES * near.DEPTH, 0.8 - near.SIGNATURE_MARGIN
    too_different = sum(math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(n + 1) if k < least * n)
    no_band = (1 - 0.8 ** near.prefix_depth(0.8, 0.999)) ** near.TREES
    assert no_band + too_different <= 0.001
