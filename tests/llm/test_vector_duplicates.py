"""Near-duplicate vectors against the cosines of all pairs."""

import math

import numpy as np
import pytest

from ledgerlens.llm.vector_duplicates import near_duplicate_vectors, plan_passes

SCHEMA = "vec_id long, embedding array<double>, links string"


def expected(rows, threshold=0.9):
    """(id, number of links, smallest connected id) of every row, by comparing all pairs."""
    width = max(len(v or []) for _, v in rows)
    good = [v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    full = np.array([[*v, *[0.0] * (width - len(v))] if ok else [0.0] * width for (_, v), ok in zip(rows, good)])
    full /= np.where(np.array(good), np.abs(full).max(axis=1), 1)[:, None]  # or huge and tiny values have no norm
    norms = np.sqrt((full * full).sum(axis=1))
    close = (full @ full.T >= threshold * norms[:, None] * norms) & np.array(good)[:, None] & np.array(good)
    np.fill_diagonal(close, False)
    least = np.array([i for i, _ in rows])
    for _ in rows:
        least = np.minimum(least, np.where(close, least, np.iinfo(np.int64).max).min(axis=1))
    return sorted((i, int(n), int(c)) for (i, _), n, c in zip(rows, close.sum(axis=1), least))


def found(frame, **options):
    got = near_duplicate_vectors(frame, **options).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    return sorted((r.vec_id, r.n_links, r.component_id) for r in got)


def planted(seed=2, groups=12):
    """Random vectors, some of them with exact copies, near ones, and one large group."""
    rng = np.random.default_rng(seed)
    vectors = list(rng.standard_normal((150, 16)))
    for size in [*range(1, groups), 120]:
        centre = rng.standard_normal(16)
        vectors += [centre + 0.1 * rng.standard_normal(16) for _ in range(size)] + [centre] * 3
    return [(i, [float(x) for x in vectors[j]]) for i, j in enumerate(rng.permutation(len(vectors)))]


def test_one_cell_holds_all_pairs(spark):
    rows = planted()
    odd = [None, [], [0.0] * 16, [None, 1.0], [math.nan, 1.0], [math.inf], [1e200, 0.0], [1e200], [-0.0, 1e-300], [0.0, 5e-300]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [rows[0]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert found(frame) == expected(rows)


def test_many_cells_find_nearly_all_pairs(spark):
    rows = planted()
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got, all_pairs = found(frame, cell_rows=16), expected(rows)
    # A pair that several passes find is counted once, so no row has more links than there are.
    assert all(a[1] <= b[1] for a, b in zip(got, all_pairs))
    assert sum(n for _, n, _ in got) >= 0.97 * sum(n for _, n, _ in all_pairs)
    assert sum(a == b for a, b in zip(got, all_pairs)) >= 0.95 * len(rows)


def test_more_vectors_take_more_passes():
    assert plan_passes(1000, 0.9, 0.99) == (1, 0)
    chances = []
    for rows in (10**4, 10**6, 10**8):
        passes, bits = plan_passes(rows, 0.9, 0.99)
        chances.append(1 - (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** passes)
    assert min(chances) >= 0.99


def test_no_rows_and_rows_without_id(spark):
    frame = spark.createDataFrame([(None, [1.0], "x")], SCHEMA)
    assert found(frame) == []
    assert found(spark.createDataFrame([(3, None, "x")], SCHEMA)) == [(3, 0, 3)]


@pytest.mark.parametrize("kind, one", [("array<float>", 1.0), ("array<int>", 1)])
def test_other_number_types(spark, kind, one):
    frame = spark.createDataFrame([(0, [one, one]), (1, [2 * one, 2 * one]), (2, [-one, one])], f"vec_id long, embedding {kind}")
    assert found(frame) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]
