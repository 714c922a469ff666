"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a derived side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[Column] | list[str] | str,
    how: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it if it is.

    ``small`` is counted first (it is an aggregate, so counting reads only
    the few columns it needs); beyond ``max_rows`` the join is left to the
    planner (sort-merge with adaptive skew splitting), so a side that grows
    with the data never overwhelms executor memory.  The side is not cached:
    a cached plan would be served again for the same path after its files
    change, e.g. a log that grows by one folder per micro-batch.  When the
    session names a checkpoint folder the side is checkpointed there
    instead, so it is computed once and survives lost executors.
    """
    small = materialized(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def materialized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder, if it has one."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str) -> DataFrame:
    """Join to a fixed lookup table (country codes, currency events).

    Lookup tables do not grow with the feeds, so they are always broadcast.
    """
    return big.join(F.broadcast(lookup), on, how)
