"""Feed parsing: landed rows to per-source annual or monthly records.

Each function reads one landed table (already scanned with its fixed
schema), keeps only the current rows of every area (its latest fetch),
parses and filters them, and returns records in the shape the panel build
consumes.  Aggregations group by country and year, so partial aggregation
collapses even a hot reporting area before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroframe.functions import (
    clean_code,
    exact_decimal,
    exact_mean,
    is_finite,
    is_number,
    parse_decimal,
    parse_int,
    rnd,
    strip_space,
)
from macroframe.functions.fetches import keep_latest_fetch, latest_fetch_per_area
from macroframe.operators.countries import map_iso2, map_m49
from macroframe.sources.joins import join_small, materialized

# World Bank indicator ids read by the panel.
WB_CPI = "FP.CPI.TOTL"
WB_FX = "PA.NUS.FCRF"
# FAOSTAT item code of the food consumer price index (2015 = 100).
FAO_FOOD_CPI_ITEM = 23013
# BIS selection: quarterly, nominal, index 2010 = 100.
BIS_FREQ = "Q"
BIS_NOMINAL = "N"
BIS_INDEX_UNIT = "628"
BIS_INDICATOR = "Residential property price index (2010=100)"
# ILOSTAT codes.
SEX_TOTAL, SEX_MALE, SEX_FEMALE = "SEX_T", "SEX_M", "SEX_F"
CURRENCY_LCU = "CUR_TYPE_LCU"
SECTOR_TOTAL = "ECO_SECTOR_TOTAL"
# Rows of each ILOSTAT table that the panel's wages come from.
PRIMARY_WAGES = f"sex = '{SEX_TOTAL}' and classif1 = '{CURRENCY_LCU}'"
SECTOR_WAGES = f"classif1 = '{SECTOR_TOTAL}' and classif2 = '{CURRENCY_LCU}' and sex in ('{SEX_TOTAL}', '{SEX_MALE}', '{SEX_FEMALE}')"

DEFAULT_AS_OF_YEAR = 2026


# ---------------------------------------------------------------- World Bank


def _wb_current(wb_records: DataFrame, indicator_id: str) -> DataFrame:
    """Current records of one indicator with a non-empty economy code."""
    rows = wb_records.where(
        (F.col("indicator.id") == indicator_id)
        & F.col("countryiso3code").isNotNull()
        & (F.col("countryiso3code") != "")
    ).withColumn("_indicator_id", F.col("indicator.id"))
    return keep_latest_fetch(rows, ["_indicator_id", "countryiso3code"])


def wb_cpi_feed(wb_records: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """One CPI value (2010 = 100) per economy and year, 1980 to ``as_of_year``.

    Only each economy's latest fetch counts; repeated records collapse and
    conflicting records keep the greatest value.
    """
    year = parse_int("date")
    cur = _wb_current(wb_records, WB_CPI).where(
        is_number("value") & year.between(1980, as_of_year)
    )
    # Greatest value first; among equal values, records with a name win.
    best = F.max(
        F.struct(
            F.col("value").alias("cpi_total"),
            F.col("country.value").isNotNull().alias("has_name"),
            F.col("country.value").alias("country_name"),
            F.col("indicator.value").isNotNull().alias("has_indicator"),
            F.col("indicator.value").alias("indicator"),
            F.col("indicator.id").alias("indicator_id"),
        )
    )
    return (
        cur.groupBy(F.col("countryiso3code").alias("country_code"), year.alias("year"))
        .agg(best.alias("b"))
        .select("country_code", "b.country_name", "year", "b.cpi_total", "b.indicator", "b.indicator_id")
    )


def wb_fx_feed(wb_records: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """One exchange rate (local currency units per USD) per economy and year.

    Years 1960 to ``as_of_year``; rates of 0 are kept; conflicting records
    keep the greatest rate.  Rates are as landed, before euro conversion.
    """
    year = parse_int("date")
    cur = _wb_current(wb_records, WB_FX).where(
        is_number("value") & year.between(1960, as_of_year)
    )
    best = F.max(
        F.struct(
            F.col("value").alias("exchange_rate"),
            F.col("country.value").isNotNull().alias("has_name"),
            F.col("country.value").alias("country_name"),
        )
    )
    return (
        cur.groupBy(F.col("countryiso3code").alias("country_code"), year.alias("year"))
        .agg(best.alias("b"))
        .select("country_code", "b.country_name", "year", "b.exchange_rate")
    )


# ------------------------------------------------------------------- FAOSTAT


def fao_current(fao_price_rows: DataFrame, where=None) -> DataFrame:
    """FAOSTAT rows of each area's latest fetch (found over all items),
    optionally only those matching ``where``."""
    return keep_latest_fetch(fao_price_rows, ["area_code"], where=where)


def fao_food_cpi_feed(fao_price_rows: DataFrame, item_code: int = FAO_FOOD_CPI_ITEM) -> DataFrame:
    """Monthly food CPI records keyed by the cleaned M49 code.

    One row per kept landed row (repeats and all months stay).  The code is
    stripped of white space and quotes (null gives ''); no mapping to other
    codes happens here.
    """
    return (
        fao_current(fao_price_rows, (F.col("item_code") == item_code) & is_number("value"))
        .select(
            F.coalesce(clean_code("area_code_m49"), F.lit("")).alias("country_code"),
            strip_space("area").alias("country_name"),
            "year",
            "months_code",
            F.col("value").alias("cpi_food"),
            strip_space("item").alias("indicator"),
            F.lit("FAOSTAT").alias("source"),
        )
    )


def fao_food_cpi_with_area(fao_price_rows: DataFrame, item_code: int = FAO_FOOD_CPI_ITEM) -> DataFrame:
    """``fao_food_cpi_feed`` rows with the FAO ``area_code`` kept."""
    return (
        fao_current(fao_price_rows, (F.col("item_code") == item_code) & is_number("value"))
        .select(
            "area_code",
            F.coalesce(clean_code("area_code_m49"), F.lit("")).alias("country_code"),
            strip_space("area").alias("country_name"),
            "year",
            "months_code",
            F.col("value").alias("cpi_food"),
            strip_space("item").alias("indicator"),
            F.lit("FAOSTAT").alias("source"),
        )
    )


def fao_items_annual(fao_price_rows: DataFrame) -> DataFrame:
    """Annual mean of every price item per FAO area (months and repeats count)."""
    return (
        fao_current(fao_price_rows)
        .where(is_number("value"))
        .groupBy("area_code", "item_code", "year")
        .agg(
            exact_mean("value").alias("value"),
            F.countDistinct("months_code").alias("months"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def food_cpi_annual(food_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Annual food CPI per alpha-3 country from monthly food CPI records.

    M49 codes match the lookup as integers; unmatched rows are dropped.  The
    value is the unweighted mean over all months and repeats; the name is the
    smallest non-empty name among the rows, else ''.
    """
    mapped = map_m49(food_rows, "country_code", country_codes, "inner")
    return mapped.groupBy(F.col("iso3").alias("country_code"), "year").agg(
        F.coalesce(F.min(F.nullif(F.col("country_name"), F.lit(""))), F.lit("")).alias("country_name"),
        exact_mean("cpi_food").alias("value"),
    ).select("country_code", "country_name", "year", "value")


# ----------------------------------------------------------------------- BIS

_BIS_YEAR = r"([0-9]{4})"


def index_mean(total: Column, quarters: Column, infinite: Column) -> Column:
    """Mean of ``quarters`` values to two decimals, from the exact sum of finite and the sum of infinite ones."""
    return F.coalesce(infinite, F.round(total / quarters, 2).cast("double"))


def bis_house_price_feed(
    bis_price_rows: DataFrame,
    country_codes: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Annual nominal house price index (2010 = 100) per alpha-3 country.

    Current rows only; the year is the first run of four digits in the
    period, so partial years and odd period texts still count; the mean of
    the quarters is rounded to two decimals.  Alpha-2 areas map through the
    lookup with case kept (``NA`` is Namibia, not a missing value).
    """
    wanted = (
        (F.col("freq") == BIS_FREQ)
        & (F.col("value") == BIS_NOMINAL)
        & (F.col("unit_measure") == BIS_INDEX_UNIT)
        & is_number("obs_value")
        & F.col("time_period").rlike(_BIS_YEAR)
    )
    cur = keep_latest_fetch(bis_price_rows, ["ref_area"], where=wanted)
    rows = cur.select(
        strip_space("ref_area").alias("_area"),
        F.regexp_extract("time_period", _BIS_YEAR, 1).cast("int").alias("year"),
        "obs_value",
    ).where(F.col("year").between(1980, as_of_year + 1))
    # Average per area first: the lookup then meets one row per area-year.
    # The mean is taken in exact decimal arithmetic, so a mean that lands on
    # a rounding tie rounds the same way whatever the summation order.
    finite = F.when(is_finite("obs_value"), exact_decimal("obs_value"))
    infinite = F.when(~is_finite("obs_value"), F.col("obs_value"))
    annual = rows.groupBy("_area", "year").agg(index_mean(F.sum(finite), F.count("*"), F.sum(infinite)).alias("_index"))
    mapped = map_iso2(annual, "_area", country_codes, "inner")
    return mapped.select(
        F.col("iso3").alias("country_code"),
        F.col("iso2_name").alias("country_name"),
        "year",
        F.col("_index").alias("housing_price_index"),
        F.lit(BIS_INDICATOR).alias("indicator"),
        F.lit("BIS").alias("source"),
    )


# ------------------------------------------------------------------- ILOSTAT


def ilo_parsed(rows: DataFrame, where=None) -> DataFrame:
    """Current ILOSTAT rows that parse, with ``country_code``, ``year``, ``v``.

    The area is the trimmed ``ref_area``; its latest fetch is found over all
    its rows before any filter.  A row parses when the trimmed area, time and
    value are non-empty, the time is an integer and the value a finite
    decimal number (``'nan'``, ``'..'`` and ``'1,234.5'`` do not).
    """
    keyed = rows.withColumn("country_code", strip_space("ref_area"))
    return ilo_values(keep_latest_fetch(keyed, ["country_code"], where=where))


def ilo_values(rows: DataFrame) -> DataFrame:
    """The ILOSTAT rows that parse, with ``year`` and ``v``; ``country_code`` is given."""
    return (
        rows.withColumn("year", parse_int("time"))
        .withColumn("v", parse_decimal("obs_value"))
        .where((F.col("country_code") != "") & F.col("year").isNotNull() & F.col("v").isNotNull())
    )


def sex_fallback(parsed: DataFrame, keys: list) -> DataFrame:
    """Mean of total-sex values, else the mean of the male and female means."""
    sex = F.col("sex")
    total = exact_mean(F.when(sex == SEX_TOTAL, F.col("v")))
    male = exact_mean(F.when(sex == SEX_MALE, F.col("v")))
    female = exact_mean(F.when(sex == SEX_FEMALE, F.col("v")))
    agg = parsed.where(sex.isin(SEX_TOTAL, SEX_MALE, SEX_FEMALE)).groupBy(*keys).agg(
        total.alias("_t"), male.alias("_m"), female.alias("_f")
    )
    wage = F.coalesce(F.col("_t"), (F.col("_m") + F.col("_f")) / 2)
    return (
        agg.withColumn("gross_wage", wage)
        .where(F.col("gross_wage").isNotNull())
        .withColumn("is_fallback", F.col("_t").isNull())
        .drop("_t", "_m", "_f")
    )


def wage_sex_fallback(ilo_sector_rows: DataFrame) -> DataFrame:
    """Annual total-sector local-currency wage per country from sector rows."""
    parsed = ilo_parsed(ilo_sector_rows, F.expr(SECTOR_WAGES))
    return sex_fallback(parsed, ["country_code", "year"]).select(
        "country_code", "year", "gross_wage", "is_fallback"
    )


def ilo_sector_wages(ilo_sector_rows: DataFrame) -> DataFrame:
    """Annual local-currency wage per country, economic sector and year."""
    wanted = (F.col("classif2") == CURRENCY_LCU) & F.col("sex").isin(SEX_TOTAL, SEX_MALE, SEX_FEMALE)
    parsed = ilo_parsed(ilo_sector_rows, wanted)
    return sex_fallback(parsed, ["country_code", F.col("classif1").alias("sector"), "year"]).select(
        "country_code", "sector", "year", "gross_wage", "is_fallback"
    )


def ilo_primary_wages(ilo_wage_rows: DataFrame) -> DataFrame:
    """Total-sex local-currency rows of the primary table, repeats kept."""
    return (
        ilo_parsed(ilo_wage_rows, F.expr(PRIMARY_WAGES))
        .select("country_code", "year", F.col("v").alias("gross_wage"))
    )


def ilo_wage_feed(ilo_wage_rows: DataFrame, ilo_sector_rows: DataFrame) -> DataFrame:
    """Monthly wage records in local currency from both ILOSTAT tables.

    Primary rows pass one for one; the sector table gives one record per
    area and year (total sex, else the male/female fallback).
    """
    def shape(df: DataFrame, origin: str) -> DataFrame:
        return df.select(
            "country_code",
            F.lit("").alias("country_name"),
            "year",
            "gross_wage",
            F.lit(origin).alias("origin"),
            F.lit("LCU").alias("currency"),
            F.lit("ILOSTAT").alias("source"),
        )

    return shape(ilo_primary_wages(ilo_wage_rows), "primary").unionByName(
        shape(wage_sex_fallback(ilo_sector_rows), "sector")
    )


def wage_dedup_mean(wage_feed: DataFrame) -> DataFrame:
    """One wage per country and year: each primary record and the sector
    record weigh the same in an unweighted mean.  No rounding."""
    return wage_feed.groupBy("country_code", "year").agg(exact_mean("gross_wage").alias("value"))


# ---------------------------------------------------------------------- OECD

OECD_UNIT = "USD_PPP"


def sdmx_observations(oecd_messages: DataFrame) -> DataFrame:
    """Every non-null observation of every landed SDMX-JSON message."""
    from macroframe.sources.sdmx import decode_messages

    return (
        decode_messages(oecd_messages)
        .where(F.col("obs_value").isNotNull())
        .select(
            "message_id",
            "series_key",
            F.col("ref_area_id").alias("ref_area"),
            F.col("unit_measure_id").alias("unit_measure"),
            F.col("time_name").alias("time_period"),
            "obs_value",
        )
    )


def oecd_wage_feed(oecd_messages: DataFrame, unit: str = OECD_UNIT) -> DataFrame:
    """Average annual wage in USD at purchasing power parity per country and year.

    Each area's observations come only from the latest message holding a
    series for it, even if that series has no observations.  Which message
    that is shows in the series keys, so observations of superseded messages
    are never decoded.  Series are kept when their unit is ``unit``, or all
    of them when the message has no unit dimension; time values must be
    non-zero whole years.
    """
    from macroframe.sources.sdmx import decode_messages, series_areas

    areas = series_areas(oecd_messages).where(F.col("ref_area_id").isNotNull())
    latest = materialized(latest_fetch_per_area(areas, ["ref_area_id"], "message_id"))
    latest = latest.select(F.col("ref_area_id").alias("_area"), "_latest_fetch")
    holds = F.col("message_id") == F.col("_latest_fetch")
    obs = decode_messages(join_small(oecd_messages, latest, holds, "left_semi"))
    cur = join_small(obs, latest, holds & (F.col("ref_area_id") == F.col("_area")), "left_semi")
    year_ok = F.col("time_name").rlike(r"^[0-9]+$")
    unit_ok = ~F.col("has_unit_measure") | (F.col("unit_measure_id") == unit)
    kept = cur.where(
        F.col("obs_value").isNotNull() & year_ok & unit_ok
    ).withColumn("year", F.col("time_name").try_cast("int")).where(
        F.col("year").isNotNull() & (F.col("year") != 0)
    )
    return kept.groupBy(F.col("ref_area_id").alias("country_code"), "year").agg(
        F.min("ref_area_name").alias("country_name"),
        exact_mean("obs_value").alias("avg_annual_wage_usd"),
    ).select(
        "country_code",
        "country_name",
        "year",
        "avg_annual_wage_usd",
        F.lit("USD").alias("currency"),
        F.lit("Average").alias("measure"),
    )


PPP_CURRENCY = "CUR_TYPE_PPP"


def world_wages_ppp(oecd_feed: DataFrame, ilo_wage_rows: DataFrame) -> DataFrame:
    """One annual wage series in PPP dollars per country.

    Countries that the OECD covers in any year keep its series, gaps
    included; others get twelve times their mean ILOSTAT monthly wage.
    """
    oecd = oecd_feed.select("country_code", "year", F.col("avg_annual_wage_usd").alias("annual_wage"), F.lit("OECD").alias("source"))
    monthly = ilo_parsed(ilo_wage_rows, (F.col("sex") == SEX_TOTAL) & (F.col("classif1") == PPP_CURRENCY))
    annual = monthly.groupBy("country_code", "year").agg((12 * exact_mean("v")).alias("annual_wage"))
    covered = oecd_feed.select("country_code").distinct()
    backup = annual.join(covered, "country_code", "left_anti").withColumn("source", F.lit("ILOSTAT"))
    return oecd.unionByName(backup).where(F.length("country_code") == 3)
