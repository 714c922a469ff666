"""Streaming food CPI, house price and wage aggregates per country.

Each job streams a landed table (or two), logs per-epoch partial sums per
area and fetch, and returns the current annual result, which after the
whole table has been read equals the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.functions import add_parts, clean_code, exact_decimal, is_finite, is_number, parse_decimal, parse_int, parts_total, strip_space, sum_parts
from macroframe.operators import feeds as FD
from macroframe.operators.countries import map_iso2, map_m49
from macroframe.sources.landed import Landed
from macroframe.streaming.latest_fetch import (
    current_contributions,
    read_log,
    read_table_stream,
    run_log_stream,
    with_fetch_order,
)

# ------------------------------------------------------------------ food CPI

#: A sum whose parts add up exactly, so batches can be combined in any order.
SUM = "struct<whole: decimal(38,0), rest: decimal(38,18), large: double>"
FOOD_LOG = f"area string, fetch_order decimal(38,0), country_code string, year int, s {SUM}, n long, name string"


def reduce_food_batch(batch: DataFrame, item_code: int = FD.FAO_FOOD_CPI_ITEM) -> DataFrame:
    """Per area, fetch, cleaned M49 code and year: sum and count of food CPI
    values and the smallest non-empty name.  Groups of other items stay
    (with count 0) so the log also records which fetches hold the area."""
    food = (F.col("item_code") == item_code) & is_number("value")
    rows = with_fetch_order(batch).withColumn("_food", food)
    name = F.nullif(strip_space("area"), F.lit(""))
    return rows.groupBy(
        F.col("area_code").cast("string").alias("area"),
        "fetch_order",
        F.when(F.col("_food"), F.coalesce(clean_code("area_code_m49"), F.lit(""))).alias("country_code"),
        F.when(F.col("_food"), F.col("year")).alias("year"),
    ).agg(
        add_parts(sum_parts(F.when(F.col("_food"), F.col("value")))).alias("s"),
        F.count(F.when(F.col("_food"), F.lit(1))).alias("n"),
        F.min(F.when(F.col("_food"), name)).alias("name"),
    )


def food_result(log: DataFrame, country_codes: DataFrame) -> DataFrame:
    cur = current_contributions(log, ["area"]).where(F.col("n") > 0)
    mapped = map_m49(cur, "country_code", country_codes, "inner")
    return mapped.groupBy(F.col("iso3").alias("country_code"), "year").agg(
        F.coalesce(F.min("name"), F.lit("")).alias("country_name"),
        (parts_total(add_parts("s")) / F.sum("n")).alias("value"),
    ).select("country_code", "country_name", "year", "value")


def food_changes(log: DataFrame, epoch_id: int, country_codes: DataFrame) -> DataFrame:
    """Country-years whose result differs from that before the epoch; removed ones have a null value.

    Only the countries of areas that the epoch touched are worked out.
    """
    mapped = map_m49(log.select("area", "country_code", "epoch").distinct(), "country_code", country_codes, "inner")
    touched = log.where(F.col("epoch") == epoch_id).select("area").distinct()
    countries = mapped.join(touched, "area", "left_semi").select("iso3").distinct()
    areas = mapped.join(countries, "iso3", "left_semi").select("area").distinct()
    rows = log.join(areas, "area", "left_semi")
    now = food_result(rows, country_codes)
    before = food_result(rows.where(F.col("epoch") < epoch_id), country_codes)
    changed = now.exceptAll(before)
    removed = before.join(now, ["country_code", "year"], "left_anti").withColumn("value", F.lit(None).cast("double"))
    return changed.unionByName(removed)


def run_food_cpi_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """Stream FAOSTAT rows and return current annual food CPI per country.

    After each epoch the country-years that it changed are written, with
    their new values, to ``<work>/changes/epoch=<n>``; a null value means
    that the country-year is gone.
    """
    codes = Landed(spark, root).country_codes
    log_path = f"{work}/log"

    def emit_changes(epoch_rows: DataFrame, epoch_id: int) -> None:
        changes = food_changes(read_log(spark, log_path, FOOD_LOG), epoch_id, codes)
        changes.write.mode("overwrite").parquet(f"{work}/changes/epoch={epoch_id}")

    source = read_table_stream(spark, root, "fao_price_rows", max_files)
    run_log_stream(spark, source, reduce_food_batch, log_path, f"{work}/checkpoint", emit_changes)
    return food_result(read_log(spark, log_path, FOOD_LOG), codes)


# --------------------------------------------------------------- house price

HOUSE_LOG = "area string, fetch_order decimal(38,0), year int, s decimal(38,10), n long, infinite double"


def reduce_house_batch(batch: DataFrame) -> DataFrame:
    """Per area, fetch and year: sum and count of nominal index quarters."""
    ok = (
        (F.col("freq") == FD.BIS_FREQ)
        & (F.col("value") == FD.BIS_NOMINAL)
        & (F.col("unit_measure") == FD.BIS_INDEX_UNIT)
        & is_number("obs_value")
        & F.coalesce(F.col("time_period").rlike("[0-9]{4}"), F.lit(False))
    )
    year = F.regexp_extract("time_period", "([0-9]{4})", 1).try_cast("int")
    rows = with_fetch_order(batch).withColumn("_ok", ok)
    return rows.groupBy(
        F.col("ref_area").alias("area"),
        "fetch_order",
        F.when(F.col("_ok"), year).alias("year"),
    ).agg(
        F.sum(F.when(F.col("_ok") & is_finite("obs_value"), exact_decimal("obs_value"))).cast("decimal(38,10)").alias("s"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("n"),
        F.sum(F.when(F.col("_ok") & ~is_finite("obs_value"), F.col("obs_value"))).alias("infinite"),
    )


def house_result(log: DataFrame, country_codes: DataFrame, as_of_year: int = FD.DEFAULT_AS_OF_YEAR) -> DataFrame:
    cur = current_contributions(log, ["area"]).where((F.col("n") > 0) & F.col("year").between(1980, as_of_year + 1))
    annual = cur.groupBy(strip_space("area").alias("_area"), "year").agg(
        FD.index_mean(F.sum("s"), F.sum("n"), F.sum("infinite")).alias("_index")
    )
    mapped = map_iso2(annual, "_area", country_codes, "inner")
    return mapped.select(
        F.col("iso3").alias("country_code"),
        F.col("iso2_name").alias("country_name"),
        "year",
        F.col("_index").alias("housing_price_index"),
        F.lit(FD.BIS_INDICATOR).alias("indicator"),
        F.lit("BIS").alias("source"),
    )


def run_house_price_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """Stream BIS rows and return the current annual index per country."""
    codes = Landed(spark, root).country_codes
    log_path = f"{work}/log"
    source = read_table_stream(spark, root, "bis_price_rows", max_files)
    run_log_stream(spark, source, reduce_house_batch, log_path, f"{work}/checkpoint")
    return house_result(read_log(spark, log_path, HOUSE_LOG), codes)


# --------------------------------------------------------------------- wages

PRIMARY_LOG = f"area string, fetch_order decimal(38,0), year int, s {SUM}, n long"
SECTOR_LOG = f"area string, fetch_order decimal(38,0), year int, st {SUM}, nt long, sm {SUM}, nm long, sf {SUM}, nf long"


def _ilo_rows(batch: DataFrame) -> DataFrame:
    rows = with_fetch_order(batch).withColumn("area", strip_space("ref_area"))
    year = parse_int("time")
    value = parse_decimal("obs_value")
    ok = (F.col("area") != "") & year.isNotNull() & value.isNotNull()
    return rows.withColumn("_ok", ok).withColumn("_year", year).withColumn("_v", value)


def reduce_primary_batch(batch: DataFrame) -> DataFrame:
    """Per area, fetch and year: sum and count of total-sex LCU wages."""
    rows = _ilo_rows(batch)
    keep = F.col("_ok") & (F.col("sex") == FD.SEX_TOTAL) & (F.col("classif1") == FD.CURRENCY_LCU)
    return rows.groupBy("area", "fetch_order", F.when(keep, F.col("_year")).alias("year")).agg(
        add_parts(sum_parts(F.when(keep, F.col("_v")))).alias("s"),
        F.count(F.when(keep, F.lit(1))).alias("n"),
    )


def reduce_sector_batch(batch: DataFrame) -> DataFrame:
    """Per area, fetch and year: sums and counts by sex of total-sector LCU wages."""
    rows = _ilo_rows(batch)
    keep = F.col("_ok") & (F.col("classif1") == FD.SECTOR_TOTAL) & (F.col("classif2") == FD.CURRENCY_LCU)
    aggs = []
    for sex, tag in ((FD.SEX_TOTAL, "t"), (FD.SEX_MALE, "m"), (FD.SEX_FEMALE, "f")):
        hit = keep & (F.col("sex") == sex)
        aggs += [add_parts(sum_parts(F.when(hit, F.col("_v")))).alias(f"s{tag}"), F.count(F.when(hit, F.lit(1))).alias(f"n{tag}")]
    return rows.groupBy("area", "fetch_order", F.when(keep, F.col("_year")).alias("year")).agg(*aggs)


def wage_result(primary_log: DataFrame, sector_log: DataFrame) -> DataFrame:
    """Mean of a country's primary records and its sector record, per year."""
    primary = current_contributions(primary_log, ["area"]).where(F.col("n") > 0)
    sector = current_contributions(sector_log, ["area"]).where(F.col("year").isNotNull())
    by_sex = [F.try_divide(parts_total(add_parts(f"s{tag}")), F.sum(f"n{tag}")) for tag in ("t", "m", "f")]
    wage = F.coalesce(by_sex[0], (by_sex[1] + by_sex[2]) / 2)
    sector = sector.groupBy("area", "year").agg(wage.alias("wage")).where(F.col("wage").isNotNull())
    records = primary.select("area", "year", "s", "n").union(sector.select("area", "year", sum_parts("wage"), F.lit(1)))
    return records.groupBy(F.col("area").alias("country_code"), "year").agg((parts_total(add_parts("s")) / F.sum("n")).alias("value"))


def run_wage_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """Stream both ILOSTAT tables and return the current annual wage per country."""
    p_log, s_log = f"{work}/primary/log", f"{work}/sector/log"
    run_log_stream(spark, read_table_stream(spark, root, "ilo_wage_rows", max_files), reduce_primary_batch,
                   p_log, f"{work}/primary/checkpoint")
    run_log_stream(spark, read_table_stream(spark, root, "ilo_sector_rows", max_files), reduce_sector_batch,
                   s_log, f"{work}/sector/checkpoint")
    return wage_result(read_log(spark, p_log, PRIMARY_LOG), read_log(spark, s_log, SECTOR_LOG))
