"""Estimates of panel values that aren't published yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import is_finite
from macroframe.operators.series import SERIES_KEYS

#: Four of five estimates are to lie between the bounds.
LOW_SHARE, HIGH_SHARE = 0.1, 0.9
#: The same bounds of a normal distribution, in mean absolute errors: for indicators without past errors.
USUAL_BOUND = 1.6
#: Logarithms whose exponentials are ordinary doubles.
LARGEST_LOG = 700.0


def panel_nowcast(panel: DataFrame, as_of_year: int = 2026, recent: int = 5, least_years: int = 6) -> DataFrame:
    """Every series' missing years up to ``as_of_year``, and a test on its last known year.

    A series goes on at the mean yearly growth of its last ``recent`` changes.
    Its bounds come from how far such estimates were off before: errors are
    measured in the series' own mean error, and an indicator's series share the
    tenth and ninetieth percentile.  They widen with the years ahead like those
    of a random walk whose drift is estimated.

    Rows of kind ``forecast`` have no ``actual``.  Those of kind ``test``
    estimate the series' last year from the years before alone; no series' last
    year takes part in the percentiles.  Only finite values above 0 count, and
    series with fewer than ``least_years`` of them are left out.
    """
    series = Window.partitionBy(*SERIES_KEYS)
    in_order = series.orderBy("year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(column: str) -> Column:
        return F.lag(column).over(in_order)

    rows = panel.where(is_finite("value") & (F.col("value") > 0)).select(*SERIES_KEYS, "year", "value", F.ln("value").alias("level"))
    steps = (
        rows.withColumn("ahead", F.col("year") - before("year"))
        .withColumn("pace", (F.col("level") - before("level")) / F.col("ahead"))
        .withColumn("growth", F.avg("pace").over(in_order.rowsBetween(1 - recent, Window.currentRow)))
        .withColumn("error", F.col("ahead") * (F.col("pace") - before("growth")) / spread(F.col("ahead"), recent))
        .withColumn("mean_error", F.avg(F.abs("error")).over(so_far))
        .withColumn("known", F.struct("year", "level", "growth", "mean_error"))
        .withColumn("known_before", before("known"))
        .withColumn("is_last", F.col("year") == F.max("year").over(series))
        .withColumn("n_years", F.count("*").over(series))
        .where(F.col("n_years") >= least_years)
    )
    relative = F.col("error") / F.nullif("known_before.mean_error", F.lit(0.0))
    bounds = steps.where(~F.col("is_last")).groupBy("indicator_type").agg(
        F.percentile_approx(relative, LOW_SHARE, 10_000).alias("low"), F.percentile_approx(relative, HIGH_SHARE, 10_000).alias("high")
    )
    test = F.struct(F.lit("test").alias("kind"), "year", F.col("value").alias("actual"), F.col("known_before").alias("known"))
    years = F.when(F.col("year") < as_of_year, F.sequence(F.col("year") + 1, F.lit(as_of_year)))
    forecasts = F.transform(
        F.coalesce(years, F.array().cast("array<int>")),
        lambda year: F.struct(F.lit("forecast").alias("kind"), year.alias("year"), F.lit(None).cast("double").alias("actual"), F.col("known").alias("known")),
    )
    wanted = steps.where("is_last").select(*SERIES_KEYS, F.explode(F.concat(F.array(test), forecasts)).alias("row")).select(*SERIES_KEYS, "row.*")
    ahead = F.col("year") - F.col("known.year")
    middle = F.col("known.level") + ahead * F.col("known.growth")
    width = spread(ahead, recent) * F.col("known.mean_error")
    low = F.least(F.coalesce("low", F.lit(-USUAL_BOUND)), F.lit(0.0))
    high = F.greatest(F.coalesce("high", F.lit(USUAL_BOUND)), F.lit(0.0))
    return wanted.join(F.broadcast(bounds), "indicator_type", "left").select(
        *SERIES_KEYS, "year", "kind", value_of(middle).alias("estimate"), value_of(middle + low * width).alias("low"),
        value_of(middle + high * width).alias("high"), "actual",
    )


def spread(ahead: Column, recent: int) -> Column:
    """How much larger errors are so many years ahead, for a drift estimated from ``recent`` changes."""
    return F.sqrt(ahead + ahead * ahead / recent)


def value_of(level: Column) -> Column:
    return F.exp(F.greatest(F.lit(-LARGEST_LOG), F.least(F.lit(LARGEST_LOG), level)))
