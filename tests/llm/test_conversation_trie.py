"""The conversation trie against counting all beginnings. All turns here are made up for the test."""

import hashlib
import random

import pytest

from ledgerlens.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids=()):
    """All nodes, from each conversation's list of turns."""
    turns = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    has_children = {node[:-1] for node in members if node}
    out = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        words = lambda text: len(text.translate(dict.fromkeys(range(9, 14), " ")).split(" ")) - text.translate(dict.fromkeys(range(9, 14), " ")).split(" ").count("")
        saved = sum((len(members[x]) - 1) * words(x[-1][1]) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in own if paths[c] == node)))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(x[:-1] == node for x in below if x),
            sum(x not in has_children for x in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def found(*args, **options):
    return sorted(map(tuple, prefix_trie(*args, **options).collect()), key=repr)


@pytest.mark.parametrize("seed, block_turns", [(1, 1 << 16), (2, 1), (3, 7), (4, 40)])
def test_matches_counting(spark, seed, block_turns):
    rng = random.Random(seed)
    texts = ["Hi there.", "Hi  there.\n", "", None, "a b\tc d"]
    rows = [
        (conv, rng.choice([turn, turn, None]) if turn == 0 else turn, rng.choice(["user", "user", "assistant", None]), rng.choice(texts[: 2 + conv % 4]), "x")
        for conv in range(80)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [rows[0], (None, 0, "user", "No id.", "x"), *[(200 + i, 0, "user", "Hi there.", "x") for i in range(30)]]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in (0, 500, 501, 500)], "conv_id long")
    assert found(frame, ids, block_turns=block_turns) == expected(rows, [0, 500, 501])
    if block_turns == 7:
        assert found(frame, block_turns=7) == expected(rows)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(4,)], "conv_id long")) == expected([], [4])
