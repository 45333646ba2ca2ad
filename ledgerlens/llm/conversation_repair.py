"""Repair the turn structure of conversations at the lowest cost.

A sound conversation is empty, or alternates between user and assistant,
starting with a user and ending with an assistant, perhaps after one system
turn. Each conversation is aligned, by edit distance, to such sequences of every length that can
be cheapest. All lengths share one matrix, filled from the last turn
backwards, since sequences of all lengths end alike. A band of the matrix is enough: columns
that cost clearly more than the best one so far cannot be part of a cheapest repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# A turn to delete; other turns are the initial of their role, or OTHER, as a capital if truncated.
FAULTY, OTHER = "-", "o"
_BLANKS = r"[\x20\x09-\x0D]"
_PLAN = "array<struct<source:long,role:string>>"


def numbered_turns(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of each conversation with their ``place`` from 0: by turn, null first, ties by role and text.

    A null role or text is empty. Rows without a conversation id are left out.
    """
    turns = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.withColumn("place", F.row_number().over(order).cast("long") - 1)


def audit_structure(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and its cheapest repair.

    ``turns`` come from ``numbered_turns``. The first fault of a turn counts: ``blank`` (nothing
    but white space), ``duplicate`` (an earlier turn has its role and text) or ``truncated``
    (the last character that is not white space is none of ``.!?``). ``gaps``
    counts missing turn numbers, ``illegal`` neighbours that may not follow each other.

    The edits are Keep, Rerole (to user or assistant, costs 2), Delete (3; blank
    turns and duplicates have to go) and Insert (an empty turn, 2). A truncated
    turn that stays costs 1. ``audit`` has the initials of the edits in order, and of several cheapest audits the
    first in ASCII order; ``plan`` lists the repaired turns, with the place of
    the original or null, and the new role or null. A conversation's audit is made in one task, from one character for each turn.
    """
    place = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    truncated = ~F.col("text").rlike(rf"[.!?]{_BLANKS}*\z")
    fault = F.when(blank, "blank").when(seen, "duplicate").when(truncated, "truncated").otherwise("")
    pair = F.concat(F.lag(initial).over(place), initial)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    code = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    checked = turns.withColumns({"fault": fault, "illegal": ~pair.isin("su", "ua", "au")})
    count = lambda condition: F.count(F.when(condition, 1))
    facts = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x.code), "").alias("codes"),
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.schema.fields[:-1])
    return facts.mapInArrow(_aligned, f"{fields}, cost long, audit string, plan {_PLAN}")


def apply_repairs(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``role`` and ``text`` of each turn."""
    edits = audits.select("conv_id", F.posexplode("plan").alias("new_place", "edit"))
    edits = edits.select(F.col("conv_id").alias("conv"), "new_place", F.col("edit.source").alias("source"), F.col("edit.role").alias("new_role"))
    found = edits.join(turns, (F.col("conv") == F.col("conv_id")) & (F.col("source") == F.col("place")), "left")
    return found.select(
        F.col("conv").alias("conv_id"),
        F.col("new_place").cast("long").alias("place"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation and its repaired turns; see ``audit_structure`` and ``apply_repairs``."""
    turns = stored(numbered_turns(conversations, id_column), "conversation-turns")
    audits = stored(audit_structure(turns), "conversation-audits")
    return audits, apply_repairs(turns, audits)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plans = pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())]))
    known = lru_cache(1 << 12)(cheapest_repair)
    for batch in batches:
        # Short conversations have few patterns, so most need no alignment of their own.
        repairs = [(known if len(codes) < 64 else cheapest_repair)(codes) for codes in batch.column("codes").to_pylist()]
        columns = [*batch.columns[:-1], pa.array([r[0] for r in repairs], pa.int64()), pa.array([r[1] for r in repairs], pa.string())]
        planned = pa.array([[{"source": s, "role": r} for s, r in plan] for _, _, plan in repairs], plans)
        yield pa.RecordBatch.from_arrays([*columns, planned], names=[*batch.schema.names[:-1], "cost", "audit", "plan"])


def cheapest_repair(codes: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and plan of the first cheapest repair of turns given by their codes."""
    rows, system = _cost_rows(codes)
    even = {left: cost for left, cost in rows[0].items() if left % 2 == 0}
    best = min([*even.values(), system[0]])
    # All ways that share the audit so far, as how many turns are still to come; -1: also a system turn.
    states = {left for left, cost in even.items() if cost == best} | ({-1} if system[0] == best else set())
    at, audit, plan = 0, [], []
    while at < len(codes) or 0 not in states:
        letter, states, role = _next_edit(codes, rows, system, at, states)
        audit.append(letter)
        if letter != "D":
            plan.append((None if letter == "I" else at, None if letter == "K" else role))
        at += letter != "I"
    return best, "".join(audit), plan


def _wanted(left: int) -> str:
    """The initial of the turn that comes when ``left`` turns are still to come."""
    return "u" if left % 2 == 0 else "a"


def _cost_rows(codes: str) -> tuple[list[dict[int, int]], list[float]]:
    """For each place the lowest cost of the rest, by the number of turns still to come, and if a system turn comes first.

    A column is left out if it costs over 3 more than the best of its row.
    It is never needed: a way that leads to it becomes cheaper by going on from the best
    column instead, after one inserted turn, or after deleting the system turn before it.
    """
    row, system = _banded({0: 0}), [float("inf")] * (len(codes) + 1)
    rows = [row]
    for at in range(len(codes) - 1, -1, -1):
        code, later = codes[at], row
        row = {left: cost + DELETE for left, cost in later.items()}
        system[at] = system[at + 1] + DELETE
        if code != FAULTY:
            extra = TRUNCATED if code.isupper() else 0
            for left, cost in later.items():
                cost += extra + (0 if code.lower() == _wanted(left + 1) else REROLE)
                row[left + 1] = min(cost, row.get(left + 1, cost))
            if code.lower() == "s":
                system[at] = min([system[at], *[c + extra for left, c in later.items() if left % 2 == 0 and left]])
        row = _banded(row)
        rows.append(row)
    return rows[::-1], system


def _banded(row: dict[int, int]) -> dict[int, int]:
    limit = min(row.values()) + DELETE
    for left in sorted(row):
        cost = row[left] + INSERT
        # Two inserted turns already cost more than the limit allows.
        if cost <= limit and cost < row.get(left + 1, cost + 1):
            row[left + 1] = cost
    return {left: cost for left, cost in row.items() if cost <= limit}


def _next_edit(codes: str, rows: list, system: list, at: int, states: set[int]) -> tuple[str, set[int], str | None]:
    """The first letter, in ASCII order, by which a cheapest way goes on from any of the states."""
    here, after = rows[at], rows[at + 1] if at < len(codes) else {}
    if after:
        deleted = {s for s in states if (system[at + 1] if s < 0 else after.get(s, -DELETE - 1)) + DELETE == (system[at] if s < 0 else here[s])}
        if deleted:
            return "D", deleted, None
    inserted = {s - 1 for s in states if s > 0 and here.get(s - 1, -INSERT - 1) + INSERT == here[s]}
    if inserted:
        return "I", inserted, ROLES[_wanted(min(inserted) + 1)]
    extra, own = (TRUNCATED if codes[at].isupper() else 0), codes[at].lower()
    kept = {s - 1 for s in states if s > 0 and own == _wanted(s) and after.get(s - 1, -extra - 1) + extra == here[s]}
    if -1 in states and own == "s":
        kept |= {left for left, cost in after.items() if left % 2 == 0 and left and cost + extra == system[at]}
    if kept:
        return "K", kept, None
    changed = {s - 1 for s in states if s > 0 and after.get(s - 1, -extra - REROLE - 1) + extra + REROLE == here[s]}
    return "R", changed, ROLES[_wanted(min(changed) + 1)]
