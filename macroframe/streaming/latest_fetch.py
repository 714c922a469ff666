"""Streams whose result counts only each area's latest fetch.

Landed rows arrive in any order and fetches may land late, so a running
aggregate cannot simply add rows up: a newer fetch must replace an area's
earlier contribution and an older one must not change anything.  Each
micro-batch is therefore reduced to partial aggregates keyed by area and
fetch (landing time and id, packed into one orderable number) and written
to a log table, one folder per epoch.  The current result is a batch query
over that log: per area keep the partial aggregates of its latest fetch,
then combine them.  Partial aggregates are small (one row per area, fetch
and year), and the log never needs rewriting.

Exactly once: the stream's checkpoint records which files each epoch read,
and an epoch's folder is overwritten when a stopped stream replays it, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from macroframe.functions.fetches import fetch_order
from macroframe.schemas import TABLES
from macroframe.sources.joins import join_small
from macroframe.sources.landed import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landed table as a file stream with its fixed schema.

    A table landed as a folder streams its files; a table landed as one file
    streams that file from its parent folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root.rstrip("/"))


def with_fetch_order(df: DataFrame) -> DataFrame:
    return df.withColumn("fetch_order", fetch_order())


def run_log_stream(
    spark: SparkSession,
    source: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    log_path: str,
    checkpoint: str,
    on_epoch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Run the stream until every available file is read.

    ``reduce_batch`` turns one micro-batch into partial aggregates with an
    ``area`` and a ``fetch_order`` column; they are written to
    ``<log_path>/epoch=<n>``.  ``on_epoch`` then sees the epoch's rows.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        part = reduce_batch(batch)
        target = f"{log_path.rstrip('/')}/epoch={epoch_id}"
        part.write.mode("overwrite").parquet(target)
        if on_epoch is not None:
            on_epoch(spark.read.parquet(target), epoch_id)

    query = (
        source.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """All partial aggregates written so far (empty before the first epoch)."""
    try:
        return spark.read.schema(schema).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_contributions(log: DataFrame, area_cols: list[str]) -> DataFrame:
    """Log rows of each area's latest fetch."""
    keys = [f"_a{i}" for i in range(len(area_cols))]
    latest = log.groupBy(*area_cols).agg(F.max("fetch_order").alias("_latest")).select(
        *[F.col(c).alias(k) for c, k in zip(area_cols, keys)], "_latest"
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(area_cols, keys)]
    cond.append(F.col("fetch_order") == F.col("_latest"))
    return join_small(log, latest, cond, "left_semi")
