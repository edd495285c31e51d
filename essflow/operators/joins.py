"""Joining a large table with a small, derived one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.session import ensure_checkpoint_dir

# Rows a derived side may hold to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def join_small(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``large`` with a derived ``small`` side, broadcasting it only when its size is proven.

    The small side is materialised with a reliable checkpoint (in the session's shared
    checkpoint folder) and counted. Within ``max_rows`` it is broadcast and the large
    side is not shuffled at all; beyond it the join is a shuffle join, where adaptive
    execution splits skewed keys.
    """
    ensure_checkpoint_dir(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return large.join(F.broadcast(fixed), on, how)
    return large.join(fixed, on, how)


def fix_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Materialise a derived side once and say whether it is small enough to broadcast."""
    ensure_checkpoint_dir(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    return fixed, fixed.count() <= max_rows
