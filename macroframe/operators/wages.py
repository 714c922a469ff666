"""Wages that can be compared: linked surveys of one country, and levels between countries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.functions import exact_mean
from macroframe.operators import feeds as FD
from macroframe.operators.currency import redenominate


def survey_years(ilo_wage_rows: DataFrame, redenominations: DataFrame) -> DataFrame:
    """Each survey's (``source``) mean wage per country and year, in today's currency unit."""
    rows = FD.ilo_parsed(ilo_wage_rows, F.expr(FD.PRIMARY_WAGES)).where("v > 0")
    annual = rows.groupBy("country_code", "source", "year").agg(exact_mean("v").alias("value"))
    return redenominate(annual, redenominations, digits=None)


def link_surveys(surveys: dict[str, dict[int, float]]) -> dict[int, tuple[float, str, float]]:
    """``wage``, ``source`` and ``link`` of each year, from each survey's values by year.

    The survey with most years comes first.  Then, as long as one shares a year
    with the series, the one that shares most is scaled to its level and fills the years that
    it lacks.  Ties go to the smallest name.
    """
    rest = dict(sorted(surveys.items()))
    first = max(rest, key=lambda source: len(rest[source]))
    series = {year: (value, first, 1.0) for year, value in rest.pop(first).items()}
    while rest:
        source = max(rest, key=lambda source: len(rest[source].keys() & series.keys()))
        values = rest.pop(source)
        if not (shared := sorted(values.keys() & series.keys())):
            break
        link = float(np.exp(np.mean([np.log(series[year][0]) - np.log(values[year]) for year in shared])))
        series |= {year: (value * link, source, link) for year, value in values.items() if year not in series}
    return series


def linked_wages(ilo_wage_rows: DataFrame, redenominations: DataFrame) -> DataFrame:
    """One wage series per country, from surveys that differ in level.

    Averaging surveys makes a series jump whenever one comes or goes.  Here each
    is scaled by ``link``, its mean ratio to the series in the years that both
    have.  Surveys that never share a year stay out.  A country's annual means,
    not its rows, are held by one task.
    """

    def link(country: pd.DataFrame) -> pd.DataFrame:
        surveys = {source: dict(zip(own["year"], own["value"], strict=True)) for source, own in country.groupby("source")}
        rows = [(country["country_code"].iloc[0], year, *found) for year, found in sorted(link_surveys(surveys).items())]
        return pd.DataFrame(rows, columns=["country_code", "year", "wage", "source", "link"])

    annual = survey_years(ilo_wage_rows, redenominations).where("source is not null")
    return annual.groupBy("country_code").applyInPandas(link, "country_code string, year int, wage double, source string, link double")


def connected(countries: np.ndarray, sectors: np.ndarray) -> np.ndarray:
    """A group number for each country; countries with a common sector share it, also by way of others."""
    group = np.arange(countries.max() + 1)
    while True:
        lowest = np.full(sectors.max() + 1, len(group))
        np.minimum.at(lowest, sectors, group[countries])
        following = group.copy()
        np.minimum.at(following, countries, lowest[sectors])
        if (following == group).all():
            return group
        group = following


def wage_levels(ilo_sector_rows: DataFrame) -> DataFrame:
    """How high each country's wages are, like for like, though countries report different sectors.

    For each year, the logarithm of a sector's wage is a country's effect plus
    the sector's, fitted by least squares.  ``level`` is the country's effect as a percentage of
    the mean of its group: the ``group_countries`` that common sectors connect.
    A year's means per country and sector are held by one task.
    """
    wanted = (F.col("classif2") == FD.PPP_CURRENCY) & (F.col("sex") == FD.SEX_TOTAL) & (F.col("classif1") != FD.SECTOR_TOTAL)
    rows = FD.ilo_parsed(ilo_sector_rows, wanted).where("v > 0")
    cells = rows.groupBy("country_code", F.col("classif1").alias("sector"), "year").agg(exact_mean("v").alias("wage"))

    def fit(year: pd.DataFrame) -> pd.DataFrame:
        country, names = pd.factorize(year["country_code"], sort=True)
        sector, sectors = pd.factorize(year["sector"], sort=True)
        effects = np.zeros((len(year), len(names) + len(sectors)))
        effects[np.arange(len(year)), country] = effects[np.arange(len(year)), len(names) + sector] = 1
        fitted = pd.Series(np.linalg.lstsq(effects, np.log(year["wage"]), rcond=None)[0][: len(names)])
        group = fitted.groupby(connected(country, sector))
        return pd.DataFrame({
            "country_code": names,
            "year": year["year"].iloc[0],
            "level": 100 * np.exp(fitted - group.transform("mean")),
            "sectors": np.bincount(country),
            "group_countries": group.transform("size"),
        })

    return cells.groupBy("year").applyInPandas(fit, "country_code string, year int, level double, sectors long, group_countries long")


def gender_pay_gap(ilo_sector_rows: DataFrame) -> DataFrame:
    """How much less women earn than men, as a percentage of men's wages, per country, sector and year.

    Men and women are compared within one survey only, and each survey that has
    both weighs the same.  Negative where women earn more.
    """
    wanted = (F.col("classif2") == FD.CURRENCY_LCU) & F.col("sex").isin(FD.SEX_MALE, FD.SEX_FEMALE)
    men, women = (exact_mean(F.when(F.col("sex") == sex, F.col("v"))) for sex in (FD.SEX_MALE, FD.SEX_FEMALE))
    keys = ["country_code", F.col("classif1").alias("sector"), "year"]
    surveys = FD.ilo_parsed(ilo_sector_rows, wanted).groupBy(*keys, "source").agg(men.alias("men"), women.alias("women"))
    gaps = surveys.where("men > 0 and women is not null").withColumn("gap", (F.col("men") - F.col("women")) / F.col("men") * 100)
    return gaps.groupBy("country_code", "sector", "year").agg(exact_mean("gap").alias("gap_pct"), F.count("*").alias("surveys"))
