"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations start with become one prompt. What follows
in each becomes a completion, in segments marked for training or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A result row covers so many turn numbers on each side of the split, so even an endless conversation has rows of bounded size.
TURNS_PER_ROW = 1024


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id_column: str = "conv_id",
    header: str = "<|%s|>\n",
    end: str = "<|end|>\n",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """One prompt and two completions for each pair of conversations with the same id.

    Both tables have the id, ``turn``, ``role`` and ``text``; other columns are not read.
    The common prefix ends before the first turn number at which the two
    conversations differ. A completion is a list of segments (``text``,
    ``train``): only what an assistant says, with its end mark, is trained.

    Returns the id, ``part``, ``prompt``, ``chosen`` and ``rejected``. Part 0 has the prompt with the
    completions that follow it. Only where one of them covers more than ``turns_per_row`` turn numbers,
    the earlier turns of the prompt are in parts -1, -2 and so on, and the later ones of the completions in 1, 2 and so on. A pair without a
    difference has a prompt and empty completions; a conversation without a
    partner has no prompt. Repeated rows count once. Different rows of one
    turn are ordered by role and text. A null turn comes before all
    others, a null role is written as ``user`` and a null text as empty. Rows without id are left out.
    """
    turns = None
    for table, side in ((chosen, "chosen"), (rejected, "rejected")):
        own = table.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("pair"),
            F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
            F.coalesce("role", F.lit("user")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            *[F.lit(side == name).alias(f"in_{name}") for name in ("chosen", "rejected")],
        )
        turns = own if turns is None else turns.unionByName(own)
    # A message that both sides have is one row from here on.
    messages = turns.groupBy("pair", "turn", "role", "text").agg(
        *[F.max(f"in_{name}").alias(f"in_{name}") for name in ("chosen", "rejected")]
    )
    differs = F.col("in_chosen") != F.col("in_rejected")
    first_difference = F.min(F.when(differs, F.col("turn")))
    splits = messages.groupBy("pair").agg(F.coalesce(first_difference, F.max("turn") + 1).alias("split"))
    shared = F.col("turn") < F.col("split")
    # The turns next to the split count as 0 on both sides of it.
    distance = F.when(shared, F.col("turn") - F.col("split") + 1).otherwise(F.col("turn") - F.col("split"))
    trained = F.col("role") == "assistant"
    opening = F.format_string(header, "role")
    messages = messages.join(splits, "pair").select(
        "pair",
        (distance / turns_per_row).cast("long").alias("part"),
        F.struct("turn", "role", "text").alias("place"),
        shared.alias("shared"),
        "in_chosen",
        "in_rejected",
        F.concat(opening, "text", F.lit(end)).alias("rendered"),
        F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat("text", F.lit(end)).alias("text"), trained.alias("train")),
        ).alias("segments"),
    )

    def in_order(condition, column: str):
        found = F.array_sort(F.collect_list(F.when(condition, F.struct("place", column))))
        return F.transform(found, lambda x: x[column])

    return messages.groupBy(F.col("pair").alias(id_column), "part").agg(
        F.array_join(in_order(F.col("shared"), "rendered"), "").alias("prompt"),
        F.flatten(in_order(~F.col("shared") & F.col("in_chosen"), "segments")).alias("chosen"),
        F.flatten(in_order(~F.col("shared") & F.col("in_rejected"), "segments")).alias("rejected"),
    )
