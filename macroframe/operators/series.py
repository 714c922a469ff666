"""Series arithmetic over an entity x year table: rebasing, sparsity, gaps,
coverage and common start years.

A series is the rows sharing ``keys`` (country and indicator by default),
with an integer year axis and gaps left as they are.  Windows partition by
the series keys, so one window partition never holds more rows than the
series has years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import rnd, safe_div

SERIES_KEYS = ("country_code", "indicator_type")
DEFAULT_BASE_YEAR = 2016
DEFAULT_MIN_POINTS = 3


def index_to(value, base, digits: int = 2):
    """``round(value / base * 100, digits)``; null when base is null or 0."""
    return rnd(safe_div(value, base) * F.lit(100.0), digits)


def rebase_fixed_year(
    df: DataFrame,
    base_year: int = DEFAULT_BASE_YEAR,
    keys: Sequence[str] = SERIES_KEYS,
    value_col: str = "value",
    out_col: str = "value_rebased",
) -> DataFrame:
    """Index every series to ``base_year = 100``; rows before it are kept.

    Null throughout a series whose base-year row is missing or 0.
    """
    w = Window.partitionBy(*keys)
    base = F.max(F.when(F.col("year") == base_year, F.col(value_col))).over(w)
    return df.withColumn(out_col, index_to(F.col(value_col), base))


def rebase_first_year(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value_col: str = "value",
    out_col: str = "index_value",
) -> DataFrame:
    """Index every series to its own earliest year = 100 (null if that base is 0)."""
    w = Window.partitionBy(*keys)
    base = F.min_by(F.col(value_col), F.col("year")).over(w)
    return df.withColumn(out_col, index_to(F.col(value_col), base))


def drop_sparse_series(
    df: DataFrame,
    indicator: str = "monthly_wage",
    min_points: int = DEFAULT_MIN_POINTS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Remove the ``indicator`` rows of series with fewer than ``min_points``
    rows; the country's other indicators stay."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    flagged = df.withColumn("_points", n)
    sparse = (F.col("indicator_type") == indicator) & (F.col("_points") < min_points)
    return flagged.where(~sparse).drop("_points")


def sparse_series(wages: DataFrame, min_points: int = DEFAULT_MIN_POINTS) -> DataFrame:
    """Countries whose wage series has fewer than ``min_points`` rows, with
    the row count and the years in ascending order."""
    return (
        wages.where(F.length("country_code") == 3)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("wage_rows"), F.array_sort(F.collect_list("year")).alias("years"))
        .where(F.col("wage_rows") < min_points)
    )


def series_coverage(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows, span and missing years inside the span of every series, with
    the number of rows that have a USD value and a rebased value."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("value_usd").alias("usd_rows"),
            F.count("value_rebased").alias("rebased_rows"),
        )
        .withColumn(
            "missing_years",
            (F.col("last_year") - F.col("first_year") + 1).cast("long") - F.col("rows"),
        )
        .select(*keys, "rows", "first_year", "last_year", "missing_years", "usd_rows", "rebased_rows")
    )


def series_gaps(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every year missing strictly inside a series' span, with the nearest
    present years on either side."""
    w = Window.partitionBy(*keys).orderBy("year")
    steps = df.select(*keys, "year").withColumn("next_year", F.lead("year").over(w))
    holes = steps.where(F.col("next_year") - F.col("year") > 1)
    return holes.select(
        *keys,
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("gap_year"),
        F.col("year").alias("prev_year"),
        "next_year",
    ).select(*keys, F.col("gap_year").alias("year"), "prev_year", "next_year")


def series_by_country(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Nest each series as a year-ordered list of (year, value, value_usd)."""
    points = F.array_sort(F.collect_list(F.struct("year", "value", "value_usd")))
    return (
        df.groupBy(*keys)
        .agg(points.alias("series"))
        .withColumn("points", F.size("series"))
    )


def latest_first_year(rows: DataFrame) -> DataFrame:
    """Per country, the latest of its indicators' first years."""
    firsts = rows.groupBy("country_code", "indicator_type").agg(F.min("year").alias("first_year"))
    return firsts.groupBy("country_code").agg(
        F.max("first_year").alias("base_year"),
        F.count(F.lit(1)).alias("indicators"),
    )


def earliest_common_year(rows: DataFrame, group: Sequence[str] = ("indicator_type",),
                         entity: str = "country_code") -> DataFrame:
    """Per group, the earliest year in which every entity of the group has a
    row (relational division); null when no year has all of them."""
    group = list(group)
    pairs = rows.select(*group, entity, "year").distinct()
    totals = pairs.groupBy(*group).agg(F.countDistinct(entity).alias("countries"))
    per_year = pairs.groupBy(*group, "year").agg(F.count(F.lit(1)).alias("_present"))
    full = per_year.join(totals, group).where(F.col("_present") == F.col("countries"))
    first_full = full.groupBy(*group).agg(F.min("year").alias("base_year"))
    return totals.join(first_full, group, "left").select(*group, "countries", "base_year")


def yoy_changes(panel: DataFrame) -> DataFrame:
    """Change of every panel value on the year just before, in percent.

    Null where the series has no row for that year or its value is 0, so no
    change spans a gap.
    """
    before = panel.select("country_code", "indicator_type", (F.col("year") + 1).alias("year"), F.col("value").alias("prev_value"))
    change = (safe_div(F.col("value"), F.col("prev_value")) - 1) * 100
    joined = panel.join(before, ["country_code", "indicator_type", "year"], "left")
    return joined.select("country_code", "indicator_type", "year", "value", "prev_value", change.alias("change_pct"))
