"""Areas whose next fetch is overdue, reported while feed rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.operators.reports import FEEDS, feed_area
from macroframe.streaming.latest_fetch import read_log, read_table_stream, run_log_stream

#: Usual intervals without a fetch after which an area is overdue.
PATIENCE = 3
MIN_FETCHES = 3
LOG = "area string, fetch_id long, first timestamp, last timestamp"
DAY = 86_400_000_000


def overdue_areas(log: DataFrame, patience: float = PATIENCE) -> DataFrame:
    """Areas of one feed that have waited longer than ``patience`` times their usual interval.

    The time is that of the feed's latest row, never the clock, so the result
    depends on what has arrived and not on when or in which order.  Areas with
    fewer than three fetches have no usual interval yet.
    """
    first, last = (F.unix_micros(c) for c in ("first", "last"))
    areas = log.groupBy("area").agg(F.count_distinct("fetch_id").alias("fetches"), F.min("first").alias("first"), F.max("last").alias("last"))
    now = log.agg(F.max("last").alias("now"))
    gaps = F.col("fetches") - 1
    waited = (F.unix_micros("now") - last) * gaps > patience * (last - first)
    overdue = areas.where(F.col("fetches") >= MIN_FETCHES).crossJoin(F.broadcast(now)).where(waited)  # one row: the feed's time
    return overdue.select("area", "fetches", F.col("last").alias("last_fetched_at"), ((last - first) / DAY / gaps).alias("usual_days"))


def report_changes(log: DataFrame, epoch_id: int, patience: float = PATIENCE) -> DataFrame:
    """Areas that an epoch made overdue, and reports that it ended (``overdue`` is false)."""
    now, before = overdue_areas(log, patience), overdue_areas(log.where(F.col("epoch") < epoch_id), patience)
    both = now.select("area", F.lit(1).alias("change")).union(before.select("area", F.lit(-1)))
    changed = both.groupBy("area").agg(F.sum("change").alias("change")).where("change != 0")
    return changed.select("area", (F.col("change") > 0).alias("overdue"))


def run_overdue_stream(spark: SparkSession, root: str, work: str, patience: float = PATIENCE, max_files: int | None = None) -> DataFrame:
    """Read all five feeds as streams and return the areas that are overdue in the end.

    Each epoch's reports, and those it withdraws as a fetch has arrived, are written
    to ``<work>/<feed>/changes/epoch=<n>``.  A stopped stream goes on where it was:
    the log keeps one row per area and fetch of each epoch, and counts each fetch once.
    """
    found = []
    for feed in FEEDS:
        log_path = f"{work}/{feed}/log"

        def reduced(batch: DataFrame, feed: str = feed) -> DataFrame:
            return batch.groupBy(feed_area(feed).alias("area"), "fetch_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))

        def report(_: DataFrame, epoch_id: int, feed: str = feed, log_path: str = log_path) -> None:
            changes = report_changes(read_log(spark, log_path, f"{LOG}, epoch int"), epoch_id, patience)
            changes.write.mode("overwrite").parquet(f"{work}/{feed}/changes/epoch={epoch_id}")

        run_log_stream(spark, read_table_stream(spark, root, feed, max_files), reduced, log_path, f"{work}/{feed}/checkpoint", report)
        overdue = overdue_areas(read_log(spark, log_path, LOG), patience)
        found.append(overdue.select(F.lit(feed).alias("feed"), *overdue.columns))
    return reduce(DataFrame.unionByName, found)
