"""Exact top-k against all scores."""

import math
import random

import pytest

from ledgerlens.llm import top_k
from ledgerlens.llm.queries import exact_top_k_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def expected(rows, queries, k):
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda rows: [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and good(v)]
    out = []
    for q, a in whole(queries):
        score = lambda b: max(min(sum(x * y for x, y in zip(a, b)), 2**63 - 1), -(2**63))
        scores = sorted((-score(b), i) for i, b in whole(rows) if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 2.0**18, 2.0**40])
def test_matches_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 7)
    monkeypatch.setattr(top_k, "VECTOR_BLOCKS", 5)
    monkeypatch.setattr(top_k, "QUERY_BLOCKS", 1)
    rng = random.Random(3)
    # Eighths are exact as floats; few values make many ties.
    rows = [(i, [size * rng.randint(-3, 3) / 8 for _ in range(4)]) for i in range(150)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [math.nan] * 4), (203, [math.inf] * 4), (204, []), (205, [size])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)
    got = top_k.exact_top_k(frame, frame.where("vec_id % 5 = 0"), k=4)
    assert sorted(map(tuple, got.collect())) == expected(rows, [r for r in rows if r[0] % 5 == 0], 4)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], 1), (1, [2.0], 1)], SCHEMA)
    assert [tuple(r) for r in top_k.exact_top_k(frame, frame.where("vec_id = 0")).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert top_k.exact_top_k(frame.limit(0), frame).collect() == []
    assert top_k.exact_top_k(frame, frame.limit(0)).collect() == []


def test_job_on_the_sample_tables(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    got = exact_top_k_neighbours(spark, sf_small)
    assert sorted(map(tuple, got.collect())) == expected(rows, [r for r in rows if r[0] % 100 == 0], 10)
