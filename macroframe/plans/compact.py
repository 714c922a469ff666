"""Compacted feeds: copies without superseded fetches.

A feed is scanned twice: once for the fetches that hold each of its areas,
once for the rows to keep.  Everything else, such as the log of applied
fetches, comes from the small table of areas and fetches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroframe.functions import strip_space
from macroframe.functions.fetches import CURRENT, fetch_id_of, fetch_order
from macroframe.schemas import FETCHED_FEEDS
from macroframe.sources.landed import Landed, table_path


def feed_areas(feed: str) -> list[Column]:
    """What a new fetch of ``feed`` supersedes as a whole."""
    if feed == "wb_records":
        return [F.col("indicator.id"), F.col("countryiso3code")]
    if feed == "fao_price_rows":
        return [F.col("area_code")]
    return [F.col("ref_area") if feed == "bis_price_rows" else strip_space("ref_area")]


def area_fetches(rows: DataFrame, feed: str) -> DataFrame:
    """``area``, ``fetch_id``, ``fetched_at``, ``landed`` (its order) and ``rows`` of every area in every fetch.

    ``area`` is a struct, so areas with null parts are equal like others.
    """
    area = F.struct(*(c.alias(f"part{k}") for k, c in enumerate(feed_areas(feed))))
    return rows.groupBy(area.alias("area"), "fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.max(fetch_order()).alias("landed"), F.count(F.lit(1)).alias("rows")
    )


def latest_fetches(held: DataFrame) -> DataFrame:
    """``area`` and ``fetch_id`` of each area's latest fetch, from ``area_fetches``."""
    return held.groupBy("area").agg(fetch_id_of(F.max("landed")).alias("fetch_id"))


def compact(landed: Landed, target: str) -> tuple[Landed, dict[str, DataFrame]]:
    """Write each feed's current rows under ``target``, a new folder.

    Returns the landed tables with the compacted feeds in place of the whole
    ones, and each feed's ``area_fetches``.  Rows stay as they are, repeats
    included, and so do the landed tables.  The feeds don't depend on one
    another, so their jobs run side by side.
    """
    spark = landed.spark

    def compact_feed(feed: str) -> DataFrame:
        rows, path = landed.table(feed).drop(CURRENT), f"{target}/fetches/{feed}"
        area_fetches(rows, feed).write.parquet(path)
        held = spark.read.parquet(path)
        latest = latest_fetches(held).select(F.col("area").alias("_area"), F.col("fetch_id").alias("_latest"))
        area = F.struct(*(c.alias(f"part{k}") for k, c in enumerate(feed_areas(feed))))
        kept = rows.join(latest, (area == F.col("_area")) & (F.col("fetch_id") == F.col("_latest")), "left_semi")
        kept.write.parquet(table_path(target, feed))
        return held

    with ThreadPoolExecutor(len(FETCHED_FEEDS)) as pool:
        fetches = dict(zip(FETCHED_FEEDS, pool.map(compact_feed, FETCHED_FEEDS), strict=True))
    return Landed(spark, landed.root, landed.cutoff, feeds=target), fetches


def kept_rows(fetches: dict[str, DataFrame]) -> DataFrame:
    """Per feed and fetch: its landed ``rows`` and those that compacting keeps."""
    parts = []
    for feed, held in fetches.items():
        latest = latest_fetches(held).select("area", F.col("fetch_id").alias("latest"))
        kept = F.when(F.col("fetch_id") == F.col("latest"), F.col("rows")).otherwise(0)
        per_fetch = held.join(latest, "area").groupBy("fetch_id").agg(F.sum("rows").alias("rows"), F.sum(kept).alias("kept_rows"))
        parts.append(per_fetch.select(F.lit(feed).alias("feed"), "fetch_id", "rows", "kept_rows"))
    return reduce(DataFrame.unionByName, parts)
