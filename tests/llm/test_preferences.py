"""Preference formatting on small made-up conversations."""

import random

from ledgerlens.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, split int"


def formatted(spark, chosen, rejected, **options):
    frames = [spark.createDataFrame([(*r, 0) for r in rows], SCHEMA) for rows in (chosen, rejected)]
    rows = format_preferences(*frames, header="[%s]", end=".", **options).collect()
    side = lambda segments: [(s.text, s.train) for s in segments]
    return {(r.conv_id, r.part): (r.prompt, side(r.chosen), side(r.rejected)) for r in rows}


def test_common_turns_become_the_prompt_once(spark):
    # Made-up chat turns.
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "so")]
    got = formatted(
        spark, [*start, (1, 3, "assistant", "good")], [*start, start[0], (1, 3, "assistant", "bad"), (1, 4, "user", "oh")]
    )
    assert got == {
        (1, 0): (
            "[user]hi.[assistant]yes.[user]so.",
            [("[assistant]", False), ("good.", True)],
            [("[assistant]", False), ("bad.", True), ("[user]", False), ("oh.", False)],
        )
    }


def test_odd_conversations(spark):
    # Made-up chat turns: equal pairs, a missing partner, nulls, and a turn after a difference that agrees again.
    chosen = [(1, 0, "user", "a"), (2, 0, "user", "b"), (3, None, None, None), (3, 0, "x", "1"), (3, 1, "x", "2"), (None, 0, "user", "c")]
    rejected = [(1, 0, "user", "a"), (3, None, None, None), (3, 0, "x", "0"), (3, 1, "x", "2")]
    got = formatted(spark, chosen, rejected)
    assert got[1, 0] == ("[user]a.", [], [])
    assert got[2, 0] == ("", [("[user]", False), ("b.", False)], [])
    assert got[3, 0][0] == "[user]."
    assert [t for t, _ in got[3, 0][1]] == ["[x]", "1.", "[x]", "2."]
    assert [t for t, _ in got[3, 0][2]] == ["[x]", "0.", "[x]", "2."]
    assert len(got) == 3
    assert formatted(spark, [], []) == {}


def test_long_conversations_span_rows_around_the_split(spark):
    # Made-up chat turns.
    turns = [(1, i, "user", str(i)) for i in range(13)]
    got = formatted(spark, turns, turns[:7], turns_per_row=4)
    assert {part: prompt for (_, part), (prompt, _, _) in got.items()} == {
        -1: "[user]0.[user]1.[user]2.", 0: "[user]3.[user]4.[user]5.[user]6.", 1: ""
    }
    assert {part: len(chosen) for (_, part), (_, chosen, _) in got.items()} == {-1: 0, 0: 8, 1: 4}


def _by_hand(chosen, rejected):
    """The pairs of conversations with whole prompts, one at a time."""
    pairs = {}
    for conv in {row[0] for row in chosen + rejected}:
        sides = [sorted({row[1:] for row in rows if row[0] == conv}) for rows in (chosen, rejected)]
        split = min((turn for turn, *_ in set(sides[0]) ^ set(sides[1])), default=99)
        prompt = "".join(f"[{role}]{text}." for turn, role, text in sides[0] if turn < split)
        completions = [
            [piece for turn, role, text in side if turn >= split for piece in ((f"[{role}]", False), (f"{text}.", role == "assistant"))]
            for side in sides
        ]
        pairs[conv, 0] = (prompt, *completions)
    return pairs


def test_random_pairs_equal_those_made_by_hand(spark):
    # Made-up chat turns, with repeated rows and several rows of one turn.
    rng = random.Random(3)
    chosen, rejected = (
        [(conv, rng.randint(0, 5), rng.choice(["user", "assistant"]), rng.choice("ab")) for conv in range(40) for _ in range(rng.randint(1, 6))]
        for _ in range(2)
    )
    rejected += [row for row in chosen if row[0] % 2 and row[1] < 4]
    chosen += [row for row in rejected if row[0] % 2 and row[1] < 4]
    assert formatted(spark, chosen, rejected) == _by_hand(chosen, rejected)
