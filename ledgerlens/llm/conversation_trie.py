"""The trie of shared conversation beginnings.

The distinct conversations are sorted turn by turn, so those with a common beginning stand
together. Blocks of this order are worked on apart. In a block the
lengths of the beginnings that neighbours share form a list. For each of them,
a table of minima over ranges of 1, 2, 4 ... entries gives, by binary search
to the left and to the right, the conversations that share this beginning. A
beginning that reaches over a block's edge is found in each block, and its parts are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.conversation_repair import numbered_turns
from ledgerlens.llm.digests import ordered_sha256
from ledgerlens.llm.storage import scratch_dir, stored
from ledgerlens.operators.ordering import with_running_total


# A block holds so many turns, and at least one conversation.
BLOCK_TURNS = 1 << 16
_COUNTS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_TYPES = {"depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "ends": pa.string()} | {c: pa.int64() for c in _COUNTS}
_NODE = "depth long, node binary, parent binary, ends string, " + ", ".join(f"{c} long" for c in _COUNTS)


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning (a list of turns, each a role and a text) of any conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by number, null first, ties by role and text; a null role or text is empty. ``ids`` may name further
    conversations (``conv_id``) that have no turns. Rows without a conversation id are left out.

    A node's members are the conversations that begin with it. Returns
    ``conv_id`` (the smallest member), ``depth`` (turns, 0 for the root),
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children below it, itself included),
    ``saved_tokens`` (words that need not be computed again if all shared
    beginnings in the subtree are kept: each node's last text, once for each
    member but one) and ``ends_sha256`` (of the ascending ids of members that end here, joined by commas).

    The list of turn digests of one conversation has to fit into a task, 16 bytes for each turn.
    """
    turns = numbered_turns(conversations).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "place",
            F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 32)).alias("digest"),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ).alias("turn"),
    )
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        every = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = every.join(paths, "conv_id", "full")
    none = F.from_json(F.lit("[]"), paths.schema["turns"].dataType)
    paths = paths.select("conv_id", F.coalesce("turns", none).alias("turns"))
    paths = paths.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))
    paths = stored(paths.withColumn("whole", F.sha2(F.array_join(F.transform("path", F.hex), ""), 256)), "conversation-paths")

    ends = ordered_sha256(paths.withColumn("piece", F.col("conv_id").cast("string")), "whole", "conv_id", "piece", ",")
    distinct = paths.groupBy("whole").agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv_id").alias("least")
    )
    distinct = distinct.join(ends.withColumnRenamed("sha256", "ends"), "whole").withColumn("size", F.size("path") + 1)
    folder = f"{scratch_dir(conversations.sparkSession, 'conversation-order')}/table"
    ordered = with_running_total(distinct.drop("whole"), ["path"], folder, "size")

    block = lambda total: F.floor(total / block_turns)
    own, following = block(F.col("before")), block(F.col("before") + F.col("size"))
    # The last conversation of a block also goes to the next one, for comparison with its first.
    dealt = ordered.withColumn("block", F.explode(F.array_distinct(F.array(own, following)))).withColumn("guest", F.col("block") != own)
    parts = dealt.groupBy("block").applyInArrow(_nodes_of_block, _NODE)
    nodes = parts.groupBy("depth", "node").agg(
        F.min("parent").alias("parent"),
        F.max("ends").alias("ends"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _COUNTS[1:]],
    )
    nodes = stored(nodes, "conversation-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "parent"], "left").select(
        "conv_id", "depth", "parent_conv_id", *_COUNTS[1:], F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def _nodes_of_block(block: pa.Table) -> pa.Table:
    """The beginnings of a block's conversations, with what this block adds to their counts."""
    block = block.sort_by("before")
    paths, guest = block.column("path").to_pylist(), block.column("guest").to_pylist()
    before = paths.pop(0) if guest[0] else None
    block = block.slice(len(guest) - len(paths))
    if not paths:
        # The order's last conversation ended just before this block.
        return pa.table({k: pa.array([], v) for k, v in _TYPES.items()})
    n, sizes = len(paths), np.array([len(p) for p in paths])
    # How many turns each conversation shares with the one before it; -1 if there is none.
    shared = np.array([_common(a, b) for a, b in zip([before, *paths], paths)])
    inside = np.append(shared, -1)
    inside[0] = -1
    first, last, depth = _intervals(inside, sizes)

    copies, least = block.column("copies").to_numpy(), block.column("least").to_numpy()
    words = [np.append(0, np.cumsum(w, dtype=np.int64)) for w in block.column("words").to_pylist()]
    starts = np.cumsum([0, *map(len, words[:-1])])
    words = np.concatenate(words)
    up_to = lambda row, turns: words[starts[row] + np.maximum(turns, 0)]
    rows = np.arange(n)
    total = up_to(rows, sizes)
    summed = lambda x: np.append(0, np.cumsum(x))
    members, spoken, fresh = summed(copies), summed(copies * total), summed(total - up_to(rows, shared))
    # Conversations that only continue the one before them: that one is no leaf.
    continues = shared == np.append(-2 if before is None else len(before), sizes[:-1])
    continued = summed(continues)

    is_old = shared[first] >= depth
    n_convs = members[last + 1] - members[first]
    distinct_words = fresh[last + 1] - fresh[first + 1] + total[first] - up_to(first, np.maximum(shared[first], depth - 1))
    saved = spoken[last + 1] - spoken[first] - n_convs * up_to(first, depth - 1) - distinct_words
    leaves = last - first + 1 - (continued[last + 1] - continued[first + 1]) - (is_old & continues[first])
    # Each child starts at a conversation that shares exactly the node with the one before, or at the node's first.
    by_depth = np.sort((shared + 1) * (n + 1) + rows)
    bound = lambda row: np.searchsorted(by_depth, (depth + 1) * (n + 1) + row)
    children = bound(last + 1) - bound(first) + (~is_old & (sizes[first] > depth))
    smallest = _minima(least)
    level = np.frexp(last - first + 1)[1] - 1
    conv_id = np.minimum(smallest[level, first], smallest[level, last + 1 - (1 << level)])

    names, chain = [], [b""]
    for path, common in zip(paths, inside):
        chain = chain[: max(common, 0) + 1]
        for turn in path[len(chain) - 1 :]:
            chain.append(hashlib.blake2b(chain[-1] + turn, digest_size=16).digest())
        names.append(chain)
    own_ends = block.column("ends").to_pylist()
    columns = [
        depth,
        [names[i][d] for i, d in zip(first, depth)],
        [names[i][d - 1] if d else None for i, d in zip(first, depth)],
        [own_ends[i] if sizes[i] == d else None for i, d in zip(first, depth)],
        *(conv_id, n_convs, children, leaves, saved),
    ]
    return pa.table({k: pa.array(x, v) for (k, v), x in zip(_TYPES.items(), columns)})


def _common(a: list[bytes] | None, b: list[bytes]) -> int:
    """How many turns two conversations share at their beginning."""
    if a is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _minima(values: np.ndarray) -> np.ndarray:
    """Row k, column i: the smallest of the 2**k values from i on (of fewer at the end)."""
    levels = [values]
    while 1 << len(levels) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1], np.append(levels[-1][half:], levels[-1][-half:])))
    return np.array(levels)


def _intervals(shared: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, last row and depth of every distinct beginning.

    ``shared[i]`` is how many turns row i shares with row i - 1; -1 before the first and after the last row.
    """
    n, smallest = len(sizes), _minima(shared)
    at = np.arange(1, n)
    wanted, first, last = shared[at], at - 1, at.copy()
    for level in range(len(smallest) - 1, -1, -1):
        step = 1 << level
        further = first - step
        first = np.where((further >= 0) & (smallest[level, np.maximum(further + 1, 0)] >= wanted), further, first)
        further = last + step
        last = np.where((further < n) & (smallest[level, np.minimum(last + 1, n)] >= wanted), further, last)
    # Several rows may lead to the same beginning.
    _, once = np.unique(np.stack([first, wanted]), axis=1, return_index=True)
    alone = np.arange(n)
    first, last = np.append(first[once], alone), np.append(last[once], alone)
    deepest = np.append(wanted[once], sizes)
    # Every depth that no larger group of rows shares belongs to these rows.
    above = np.maximum(shared[first], shared[last + 1])
    count = deepest - above
    group = np.repeat(np.arange(len(first)), count)
    depth = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count) + above[group] + 1
    return first[group], last[group], depth
