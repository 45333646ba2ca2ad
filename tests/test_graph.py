"""Connected components on long chains, stars and random links."""

import random

from ledgerlens.operators.graph import connected_components


def test_a_shuffled_chain_of_two_thousand_is_one_component(spark, scratch):
    names = [f"n{i:05d}" for i in range(2000)]
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    got = connected_components(edges, scratch).collect()
    assert len(got) == 2000
    assert {r.component for r in got} == {"n00000"}


def test_random_links_match_a_plain_search(spark, scratch):
    rng = random.Random(2)
    pairs = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(260)] + [(500, i) for i in range(501, 560)]
    label = {n: n for pair in pairs for n in pair}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(pairs, "src long, dst long"), scratch).collect()
    assert sorted(map(tuple, got)) == sorted((n, label[n]) for n in linked)
