"""Conversation repair against a search through all edits. All turns here are made up for the test."""

import itertools
import random
import re
from functools import lru_cache

import pytest

from ledgerlens.llm.conversation_repair import cheapest_repair, repair_conversations

FULL = {"u": "user", "a": "assistant"}


def searched(codes):
    """(cost, audit) of the cheapest edits, by trying every edit at every turn."""
    follows = {"": "usE", "s": "u", "u": "a", "a": "uE"}

    @lru_cache(None)
    def go(at, last, inserted):
        ways = [(0, "")] if at == len(codes) and "E" in follows[last] else []
        after = [x for x in follows[last] if x in "ua"]
        if inserted < 3:
            ways += [(c + 2, "I" + audit) for x in after for c, audit in [go(at, x, inserted + 1)]]
        if at < len(codes):
            ways += [(c + 3, "D" + audit) for c, audit in [go(at + 1, last, 0)]]
            if codes[at] != "-":
                own, extra = codes[at].lower(), int(codes[at].isupper())
                ways += [(c + extra, "K" + audit) for x in follows[last] if x == own for c, audit in [go(at + 1, x, 0)]]
                ways += [(c + extra + 2, "R" + audit) for x in after for c, audit in [go(at + 1, x, 0)]]
        return min(ways, default=(10**9, ""))

    return go(0, "", 0)


def test_every_short_conversation():
    for n in range(6):
        for codes in itertools.product("uasoUS-", repeat=n):
            codes = "".join(codes)
            assert cheapest_repair(codes)[:2] == searched(codes), codes


def test_long_conversations():
    rng = random.Random(4)
    for weights in ([5, 5, 1, 1, 1, 1, 1, 1], [1] * 8, [9, 0, 1, 0, 0, 0, 0, 0]):
        for _ in range(60):
            codes = "".join(rng.choices("uasoUAS-", weights, k=rng.randint(10, 120)))
            assert cheapest_repair(codes)[:2] == searched(codes), codes


def expected(rows):
    """Audit and repaired turns of one conversation, from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    codes, seen, counts = "", set(), dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in rows:
        last = re.findall("[^\x20\x09-\x0d]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        code = role[:1] if role[:1] in ("u", "a", "s") else "o"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = searched(codes)
    repaired, left = [], iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        start = "" if not repaired else repaired[-1][0][:1]
        if edit != "D":
            repaired.append((row[1] if edit == "K" else FULL["a" if start == "u" else "u"], row[2]))
    return (gaps, *counts.values(), illegal, cost, audit), repaired


@pytest.mark.parametrize("seed", [1, 2])
def test_audits_and_repaired_turns(spark, seed):
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hello.", "So be it!", "And then", "", " \t\n", None, "Why? \n", "x" * 9000]
    rows = [
        (conv, rng.choice([None, *range(9)]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts), "extra")
        for conv in range(60)
        for _ in range(rng.randint(1, 9))
    ]
    rows += [rows[0], (None, 1, "user", "No id.", "extra")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    audits, turns = repair_conversations(frame)
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: (tuple(r)[1:8], repaired.get(r.conv_id, [])) for r in audits.collect()}
    by_id = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            by_id.setdefault(conv, []).append((turn, role, text))
    assert got == {conv: expected(own) for conv, own in by_id.items()}


def test_no_conversations(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.collect() == [] and turns.collect() == []
