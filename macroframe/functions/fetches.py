"""Fetch-aware selection: keep only the rows of each area's latest fetch.

Every landed feed holds the same observation many times, once per fetch, and
later fetches revise earlier ones.  The current view of an area is the set of
rows of the latest fetch holding it, ordered by landing time and then by
fetch id (some fetches land late, so ids alone do not order them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.sources.joins import join_small


# The fetch order (landing time, then id) packed into one fixed-width
# decimal: microseconds * 10^20 + (id + 2^63).  The id part is always in
# [0, 10^20), so comparing the packed numbers compares (time, id) pairs, and
# max() over it runs as a hash aggregate instead of a sort.
_ID_SHIFT = 2**63
_ID_SPAN = 10**20
_PACKED = "decimal(38,0)"

#: Marks a table as holding each area's latest fetch only.
CURRENT = "_current"


def _dec(n: int):
    return F.lit(str(n)).cast(_PACKED)


def fetch_order(fetch_col: str = "fetch_id", time_col: str = "fetched_at"):
    """Packed, totally ordered (landing time, fetch id) key."""
    micros = F.unix_micros(F.col(time_col)).cast(_PACKED)
    shifted = F.col(fetch_col).cast(_PACKED) + _dec(_ID_SHIFT)
    return micros * _dec(_ID_SPAN) + shifted


def fetch_id_of(order):
    """The fetch id held in a packed fetch order."""
    return (F.pmod(order, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("long")


def latest_fetch_per_area(
    df: DataFrame,
    area_cols: Sequence[str],
    fetch_col: str = "fetch_id",
    time_col: str = "fetched_at",
) -> DataFrame:
    """One row per area: the fetch id of its latest fetch."""
    return df.groupBy(*area_cols).agg(
        fetch_id_of(F.max(fetch_order(fetch_col, time_col))).alias("_latest_fetch")
    )


def keep_latest_fetch(
    df: DataFrame,
    area_cols: Sequence[str],
    fetch_col: str = "fetch_id",
    time_col: str = "fetched_at",
    where=None,
) -> DataFrame:
    """Rows of ``df`` that belong to the latest fetch of their area.

    The latest fetch per area is found with a partial (map-side combined)
    aggregate, so a hot area never lands in one task; the rows are then kept
    with a semi join on (area, fetch).  The per-area table is broadcast when
    its measured size allows it; otherwise the join shuffles and adaptive
    execution splits skewed partitions.  Areas may be null and still match.

    ``where`` filters the rows to keep without changing which fetch is
    latest: the latest fetch is still found over all of an area's rows, but
    the filter runs before the join (and reaches the Parquet scan), so rows
    that would be dropped anyway are never joined or parsed.

    A table with the column ``CURRENT`` is only filtered.
    """
    kept = df if where is None else df.where(where)
    if CURRENT in df.columns:
        return kept.drop(CURRENT)
    keys = [f"_area{i}" for i in range(len(area_cols))]
    latest = latest_fetch_per_area(df, area_cols, fetch_col, time_col).select(
        *[F.col(c).alias(k) for c, k in zip(area_cols, keys)], "_latest_fetch"
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(area_cols, keys)]
    cond.append(F.col(fetch_col) == F.col("_latest_fetch"))
    return join_small(kept, latest, cond, "left_semi")
