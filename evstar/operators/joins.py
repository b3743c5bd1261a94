"""Lookups of dimension ids and insert-if-absent appends.

Dimensions are broadcast only when their row count is known to be below a
bound; otherwise the join is left to the planner (sort-merge, with adaptive
execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension at or below this many rows is shipped to every task.  Its texts are held to about
# 250 characters a row by the warehouse's length rules, so that is 50 MB at most.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, rows: int | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when its row count (given, or counted) is at most ``max_rows``."""
    n = dim.count() if rows is None else rows
    return F.broadcast(dim) if n <= max_rows else dim


def insert_if_absent(new: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet; a key holding NULL is always new."""
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    stored = existing.select(*key).where(has_key).distinct()
    fresh = new.where(has_key).join(stored, key, "left_anti")
    return fresh.unionByName(new.where(~has_key))
