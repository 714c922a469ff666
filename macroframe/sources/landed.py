"""Read landed feed and lookup tables with their fixed schemas."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.functions.fetches import CURRENT
from macroframe.schemas import FETCHED_FEEDS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of one landed table under ``root`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landed table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name)).select(*TABLES[name].names)


@dataclass
class Landed:
    """The landed tables under one root folder, optionally cut at a time.

    ``cutoff`` restricts every feed to rows fetched at or before it, which
    rebuilds results as they stood then.  Lookup tables are always whole.
    ``feeds`` is the folder of the feeds' compacted copies, if they are to
    be read instead.
    """

    spark: SparkSession
    root: str
    cutoff: object | None = None
    feeds: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.feeds and name in FETCHED_FEEDS:
                df = read_table(self.spark, self.feeds, name).withColumn(CURRENT, F.lit(True))
            else:
                df = read_table(self.spark, self.root, name)
            if self.cutoff is not None and (name in FETCHED_FEEDS or name == "oecd_messages"):
                df = df.where(F.col("fetched_at") <= _ts(self.cutoff))
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)


def utc(value: _dt.datetime) -> _dt.datetime:
    """A datetime as an aware UTC time (naive values are taken as UTC), so
    literals mean the same instant whatever the session's time zone."""
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = utc(value)
    return F.lit(value).cast("timestamp")
