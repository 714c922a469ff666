"""Periods of steady growth: where a series changes the pace at which it grows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import is_finite
from macroframe.operators.series import SERIES_KEYS

#: Sums of squares that differ by less are equal, whatever the order of additions.
EQUAL = 1e-12


def best_periods(changes: list[float], penalty: float) -> list[int]:
    """Where each period begins if ``changes`` are cut at the least cost.

    A period costs ``penalty`` and the squared differences from its mean.  Of
    equal costs, the fewest periods win, then the earliest cuts.  Goes from the
    end to the start: the best cut of a rest doesn't depend on what is before.
    """
    size = len(changes)
    best: list[tuple[float, int, int]] = [(0.0, 0, size)] * (size + 1)  # cost, periods, where the next begins
    for start in range(size - 1, -1, -1):
        mean = squares = 0.0
        chosen = None
        for end in range(start + 1, size + 1):
            difference = changes[end - 1] - mean
            mean += difference / (end - start)
            squares += difference * (changes[end - 1] - mean)
            cost, periods = squares + penalty + best[end][0], best[end][1] + 1
            if chosen is None or cost < chosen[0] - EQUAL or (cost <= chosen[0] + EQUAL and periods < chosen[1]):
                chosen = (cost, periods, end)
        best[start] = chosen
    begins, start = [], 0
    while start < size:
        begins.append(start)
        start = best[start][2]
    return begins


def yearly_changes(panel: DataFrame) -> DataFrame:
    """Logarithm of each value over that of the calendar year before, where both are above 0."""
    before = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    rows = panel.where(is_finite("value") & (F.col("value") > 0)).select(*SERIES_KEYS, "year", "value")
    previous = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("value").over(before))
    # A difference of logarithms can't overflow, as the ratio could.
    changes = rows.withColumn("change", F.ln("value") - F.ln(previous))
    return changes.where("change is not null").select(*SERIES_KEYS, "year", "change")


def growth_regimes(panel: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Every series' periods of steady growth, with the mean yearly change of each.

    The greater ``penalty``, the fewer periods.  Years without a value in the year
    before have no change and are skipped, so a period can span a gap; series
    without changes have no periods.  A series is cut as a whole by one task,
    which holds its years only.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year", ignore_index=True)
        begins = best_periods(series["change"].tolist(), penalty)
        period = series.index.isin(begins).cumsum()
        found = series.groupby(period).agg(first_year=("year", "min"), last_year=("year", "max"), changes=("year", "size"), mean_change=("change", "mean"))
        return found.assign(**series.loc[0, list(SERIES_KEYS)])[[*SERIES_KEYS, *found.columns]]

    schema = "country_code string, indicator_type string, first_year int, last_year int, changes long, mean_change double"
    return yearly_changes(panel).groupBy(*SERIES_KEYS).applyInPandas(cut, schema)
