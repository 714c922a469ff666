"""The spread of landed values over time, from summaries that are stored once per fetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import is_finite, parse_decimal
from macroframe.sources.panel_store import PanelStore, new_run_id

#: Values that a sketch keeps, for ranks that are off by about a thousandth.
SKETCH_SIZE = 2000
#: What each feed measures, and its values.
MEASURES = {
    "wb_records": ("indicator.id", "value"),
    "fao_price_rows": ("item_code", "value"),
    "bis_price_rows": ("unit_measure", "obs_value"),
    "ilo_wage_rows": ("classif1", "obs_value"),
    "ilo_sector_rows": ("classif2", "obs_value"),
}
SUMMARY = ["feed", "measure", "month"]


def utc_month(time: str) -> Column:
    """The first day of a time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def fetch_summaries(landed, known: DataFrame | None = None) -> DataFrame:
    """Number and sketch of the finite values of every fetch and measure, but for ``known`` fetches."""
    parts = []
    for feed, (measure, value) in MEASURES.items():
        rows = landed.table(feed)
        number = parse_decimal(value) if dict(rows.dtypes)[value] == "string" else F.when(is_finite(value), F.col(value))
        rows = rows.select(F.lit(feed).alias("feed"), "fetch_id", F.col(measure).cast("string").alias("measure"), utc_month("fetched_at").alias("month"), number.alias("value"))
        if known is not None:
            rows = rows.join(known.where(F.col("feed") == feed).select("fetch_id"), "fetch_id", "left_anti").select(*rows.columns)
        parts.append(rows.where("value is not null"))
    values = reduce(DataFrame.unionByName, parts)
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    return values.groupBy(*SUMMARY, "fetch_id").agg(F.count("*").alias("rows"), sketch)


def refresh_summaries(landed, store: PanelStore, fingerprint: str) -> DataFrame:
    """Store summaries of fetches that have none yet, late ones too, and return all of them."""
    base, run_id = store.current(fingerprint), new_run_id()
    stored = store.read_part(base, "summaries") if base else None
    found = fetch_summaries(landed, stored.select("feed", "fetch_id").distinct() if base else None)
    fresh = store.write_part(run_id, "fresh", found)
    if base and fresh.isEmpty():
        return stored
    summaries = store.write_part(run_id, "summaries", stored.unionByName(fresh) if base else fresh)
    store.commit(run_id, "summaries", fingerprint, summaries.count())
    return summaries


def value_profile(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile of each feed's measures, per month and over all months so far.

    A jump shows a feed that has changed its unit or scale.  Reads summaries
    only: a few for each fetch, however many rows it has.
    """
    size = F.lit(SKETCH_SIZE)
    monthly = summaries.groupBy(*SUMMARY).agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    so_far = Window.partitionBy("feed", "measure").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = monthly.withColumns({"rows_to_date": F.sum("rows").over(so_far), "all": F.kll_merge_agg_double("sketch", size).over(so_far)})
    at = lambda sketch, share, name: F.kll_sketch_get_quantile_double(sketch, F.lit(share)).alias(name)
    return monthly.select(
        *SUMMARY, "rows", at("sketch", 0.5, "p50"), at("sketch", 0.95, "p95"), "rows_to_date", at("all", 0.5, "p50_to_date"), at("all", 0.95, "p95_to_date")
    )
