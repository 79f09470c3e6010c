"""Broadcast of small lookup tables, behind a proven row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup that is copied to every executor: short code
# and name rows, a few megabytes at most.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The lookup marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on any
    table. A larger lookup is left to Spark: a sort-merge join on the key, or
    a broadcast that adaptive execution picks from the real size at run time.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
