"""Join helpers: a size-checked broadcast for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor: a contract table is a few
# thousand rows; past this bound the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    large table; beyond the bound the frame is returned unchanged and Spark
    plans a shuffle join (adaptive execution may still broadcast it).
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim
