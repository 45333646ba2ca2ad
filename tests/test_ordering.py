"""Running totals over a whole table against sums in Python."""

import random

from ledgerlens.operators.ordering import with_running_total


def test_places_and_weighted_totals(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "b", "c"]), i, rng.randint(0, 9)) for i in range(500)]
    frame = spark.createDataFrame(rows, "name string, id long, size int").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    places = with_running_total(frame, ["name", "id"], f"{scratch}/places").collect()
    assert sorted(map(tuple, places), key=lambda r: r[3]) == [(*r, i) for i, r in enumerate(ordered)]
    sums = {r["id"]: r["before"] for r in with_running_total(frame, ["name", "id"], f"{scratch}/sums", "size").collect()}
    assert sums == {r[1]: sum(x[2] for x in ordered[:i]) for i, r in enumerate(ordered)}


def test_empty_table(spark, scratch):
    assert with_running_total(spark.range(0), ["id"], f"{scratch}/none").collect() == []
