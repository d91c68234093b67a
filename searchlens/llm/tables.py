"""Choosing how small written tables reach the tasks of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of at most this many narrow rows (about 50 MB) go to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of a few short columns for broadcast, if it is
    small; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
