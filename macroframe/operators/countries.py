"""Country-code dimensions and mappings.

The feeds identify countries four ways: ISO 3166 alpha-3 (World Bank,
ILOSTAT), alpha-2 (BIS), UN M49 numbers (FAOSTAT) and free-text names.  The
``country_codes`` lookup holds one row per alpha-3 code with its alpha-2 and
M49 codes and three name lists.  Every mapping here is a small derived table
joined by broadcast, because the lookup does not grow with the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.functions import clean_code, digits_key, strip_space
from macroframe.sources.joins import join_lookup


def country_name_dim(country_codes: DataFrame) -> DataFrame:
    """Alpha-3 code to display name; overrides win over the M49 list.

    A code gets a name from ``override_name`` if set, else from ``m49_name``
    when it also has an M49 code.  Codes with neither give no row.  Names are
    kept exactly as stored.
    """
    name = F.coalesce(
        F.col("override_name"),
        F.when(F.col("m49").isNotNull(), F.col("m49_name")),
    )
    return (
        country_codes.select("iso3", name.alias("name"))
        .where(F.col("name").isNotNull())
    )


def m49_lookup(country_codes: DataFrame) -> DataFrame:
    """M49 integer key to alpha-3 code (smallest code when several share it)."""
    return (
        country_codes.select(digits_key("m49").alias("m49_key"), "iso3")
        .where(F.col("m49_key").isNotNull())
        .groupBy("m49_key")
        .agg(F.min("iso3").alias("iso3"))
    )


def m49_exact_lookup(country_codes: DataFrame) -> DataFrame:
    """M49 text, compared exactly, to alpha-3 code (smallest when several)."""
    return (
        country_codes.where(F.col("m49").isNotNull())
        .groupBy("m49")
        .agg(F.min("iso3").alias("iso3"))
    )


def iso2_lookup(country_codes: DataFrame) -> DataFrame:
    """Alpha-2 code to alpha-3 code and display name.

    When several rows share an alpha-2 code the smallest alpha-3 wins, and
    the name is that row's ``iso2_name``, else the alpha-3 code itself.
    """
    best = F.min(F.struct("iso3", "iso2_name"))
    return (
        country_codes.where(F.col("iso2").isNotNull())
        .groupBy("iso2")
        .agg(best.alias("b"))
        .select(
            "iso2",
            F.col("b.iso3").alias("iso3"),
            F.coalesce(F.col("b.iso2_name"), F.col("b.iso3")).alias("iso2_name"),
        )
    )


def map_m49(df: DataFrame, code_col: str, country_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``iso3`` for an M49 code column, matching codes as integers."""
    keyed = df.withColumn("_m49_key", digits_key(code_col))
    lookup = m49_lookup(country_codes).withColumnRenamed("m49_key", "_m49_key")
    return join_lookup(keyed, lookup, "_m49_key", how).drop("_m49_key")


def map_iso2(df: DataFrame, code: str, country_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``iso3`` and ``iso2_name`` for an alpha-2 code column (exact text)."""
    lookup = iso2_lookup(country_codes).withColumnRenamed("iso2", "_iso2")
    joined = join_lookup(df, lookup, F.col(code) == F.col("_iso2"), how)
    return joined.drop("_iso2")


def m49_to_iso3(fao_price_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every M49 code text seen in the FAOSTAT feed, resolved two ways.

    ``iso3`` matches the cleaned code as an integer (``'040'`` equals
    ``'40'``); ``exact_iso3`` matches the cleaned text exactly.
    """
    codes = (
        fao_price_rows.select(F.col("area_code_m49").alias("raw_code"))
        .where(F.col("raw_code").isNotNull())
        .distinct()
        .withColumn("clean_code", clean_code("raw_code"))
    )
    by_int = map_m49(codes, "clean_code", country_codes, "left")
    exact = m49_exact_lookup(country_codes).select(
        F.col("m49").alias("_exact"), F.col("iso3").alias("exact_iso3")
    )
    return join_lookup(by_int, exact, F.col("clean_code") == F.col("_exact"), "left").select(
        "raw_code", "clean_code", "iso3", "exact_iso3"
    )


def m49_to_name(fao_price_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every M49 code text seen in the FAOSTAT feed with its country's name, else the cleaned code."""
    codes = fao_price_rows.select(F.col("area_code_m49").alias("raw_code")).where("raw_code is not null").distinct()
    codes = codes.withColumn("clean_code", clean_code("raw_code")).withColumn("_key", digits_key("clean_code"))
    named = country_codes.where(F.col("m49_name") != "").groupBy(digits_key("m49").alias("_key"))
    names = named.agg(F.min_by("m49_name", "iso3").alias("_name"))
    return join_lookup(codes, names, "_key", "left").select("raw_code", "clean_code", F.coalesce("_name", "clean_code").alias("name"))


def iso2_to_iso3(bis_price_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every BIS area code resolved to an alpha-3 code and a display name.

    The area is trimmed and upper-cased before matching; ``NA`` (Namibia) is
    an ordinary code.  The name is the lookup's alpha-2 name, else the
    alpha-3 code, else null.
    """
    areas = (
        bis_price_rows.select("ref_area")
        .distinct()
        .withColumn("_probe", F.upper(strip_space("ref_area")))
    )
    mapped = map_iso2(areas, "_probe", country_codes, "left")
    return mapped.select("ref_area", "iso3", F.col("iso2_name").alias("name"))


def fill_country_name(df: DataFrame, name_dim: DataFrame) -> DataFrame:
    """Replace a null or empty ``country_name`` from the name dimension, else ''."""
    dim = name_dim.select(F.col("iso3").alias("_dim_code"), F.col("name").alias("_dim_name"))
    joined = join_lookup(df, dim, F.col("country_code") == F.col("_dim_code"), "left")
    name = F.coalesce(F.nullif(F.col("country_name"), F.lit("")), F.col("_dim_name"), F.lit(""))
    return joined.withColumn("country_name", name).drop("_dim_code", "_dim_name")


def three_letter_codes(df: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Keep rows whose code has exactly three characters (drops ``XM`` etc.)."""
    return df.where(F.length(code_col) == 3)


def unmapped_codes(landed, country_codes: DataFrame) -> DataFrame:
    """Feed area codes that resolve to no three-letter country code.

    Rows are counted per code first (a map-side combined aggregate), so only
    the distinct codes meet the lookup.  A code counts as mapped when it
    reaches a lookup row whose alpha-3 code has three characters: World Bank
    and ILOSTAT codes by equality with alpha-3, FAOSTAT codes by M49 integer
    value, BIS codes by upper-cased alpha-2.
    """
    countries = country_codes.where(F.length("iso3") == 3)

    def counted(df: DataFrame, feed: str, code) -> DataFrame:
        return (
            df.select(code.alias("code"))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("feed", F.lit(feed))
        )

    iso3 = countries.select(F.col("iso3").alias("_k"))
    wb = counted(landed.wb_records, "wb_records", F.coalesce(F.col("countryiso3code"), F.lit("")))
    wb = join_lookup(wb, iso3, F.col("code") == F.col("_k"), "left_anti")

    ilo = []
    for name in ("ilo_wage_rows", "ilo_sector_rows"):
        c = counted(landed.table(name), name, strip_space("ref_area"))
        ilo.append(join_lookup(c, iso3, F.col("code") == F.col("_k"), "left_anti"))

    fao = counted(landed.fao_price_rows, "fao_price_rows", clean_code("area_code_m49"))
    fao_keys = m49_lookup(countries).select(F.col("m49_key").alias("_k"))
    fao = join_lookup(fao, fao_keys, digits_key("code") == F.col("_k"), "left_anti")

    bis = counted(landed.bis_price_rows, "bis_price_rows", strip_space("ref_area"))
    iso2 = countries.where(F.col("iso2").isNotNull()).select(F.col("iso2").alias("_k")).distinct()
    bis = join_lookup(bis, iso2, F.upper(F.col("code")) == F.col("_k"), "left_anti")

    out = wb
    for part in [*ilo, fao, bis]:
        out = out.unionByName(part)
    return out.select("feed", "code", "rows")
