"""Point-in-time panels and the changes between two of them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.plans import panel as P
from macroframe.schemas import PANEL_KEY
from macroframe.sources.landed import Landed, utc


def panel_as_of(spark: SparkSession, root: str, cutoff: _dt.datetime) -> DataFrame:
    """The panel as it stood from fetches landed up to ``cutoff``.

    Every feed is cut to ``fetched_at <= cutoff`` (a filter pushed into the
    scans); lookups are used whole; the last reportable year is the
    cutoff's calendar year and every row is stamped with the cutoff.
    """
    cutoff = utc(cutoff)
    landed = Landed(spark, root, cutoff=cutoff)
    params = P.PanelParams(as_of_year=cutoff.year, ingested_at=cutoff)
    return P.build_panel(landed, params)


def diff_panels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed (value, value_usd or value_rebased)
    between two panels; nulls compare equal and numbers exactly."""
    cols = ["value", "value_usd", "value_rebased"]
    a = old.select(*PANEL_KEY, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"old_{c}") for c in cols])
    b = new.select(*PANEL_KEY, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"new_{c}") for c in cols])
    j = a.join(b, PANEL_KEY, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *PANEL_KEY, "change",
        "old_value", "new_value", "old_value_usd", "new_value_usd", "old_value_rebased", "new_value_rebased",
    )


def panel_changes(spark: SparkSession, root: str, t1: _dt.datetime, t2: _dt.datetime) -> DataFrame:
    """Panel keys added, removed or changed between two cutoffs."""
    return diff_panels(panel_as_of(spark, root, t1), panel_as_of(spark, root, t2))
