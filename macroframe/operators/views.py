"""Dashboard views over the stored panel: one country across indicators,
one indicator across countries, and the choice lists with their labels.

Each view is written for any number of countries at once: a single-country
view is the general one filtered first, so precomputing every country is
one distributed job instead of a loop.  Windows partition by country (or by
country and indicator), so a window partition never exceeds one country's
rows; group-wide facts (base years, USD availability) are small aggregates
joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroframe.operators.series import earliest_common_year, index_to

# Display labels of the panel's indicator codes.
INDICATOR_LABELS = {
    "cpi": "CPI",
    "food_cpi": "Food CPI",
    "monthly_wage": "Monthly Wage",
    "housing_price_index": "Housing Price Index",
}

SCAN_COLUMNS = ["country_code", "country_name", "year", "value", "value_usd", "indicator_type"]


def panel_scan(panel: DataFrame) -> DataFrame:
    """Rows with a value, projected to the columns the views use."""
    return panel.where(F.col("value").isNotNull()).select(*SCAN_COLUMNS)


def ordered_rows(scan: DataFrame) -> DataFrame:
    """The scan's rows with their ``position`` from 1, by country, year and indicator.

    Positions run within each country and start behind those of the
    countries before it, so no task orders the whole panel.
    """
    sizes = scan.groupBy("country_code").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("country_code").rowsBetween(Window.unboundedPreceding, -1)  # one row per country
    before = sizes.select("country_code", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("country_code").orderBy("year", "indicator_type"))
    return scan.join(before, "country_code").select((F.col("_before") + within).alias("position"), *scan.columns)


def indicator_label(code: Column | str, default_to_code: bool = False) -> Column:
    """Display label of an indicator code; unknown codes give null, or the
    code itself when ``default_to_code``."""
    code = F.col(code) if isinstance(code, str) else code
    pairs = [x for k, v in INDICATOR_LABELS.items() for x in (F.lit(k), F.lit(v))]
    label = F.try_element_at(F.create_map(*pairs), code)
    return F.coalesce(label, code) if default_to_code else label


def country_directory(scan: DataFrame) -> DataFrame:
    """One display name per country: the name on its row with the smallest
    indicator code, then the smallest year.  The name may be '' or null."""
    first = F.min_by(F.col("country_name"), F.struct("indicator_type", "year"))
    return scan.groupBy("country_code").agg(first.alias("country_name"))


def country_label(directory: DataFrame, code_col: str = "country_code") -> DataFrame:
    """``(code, label)`` where label is ``code — name`` ('' when unnamed)."""
    return directory.select(
        F.col("country_code").alias("_dir_code"),
        F.col("country_name").alias("_dir_name"),
    )


def _with_label(df: DataFrame, directory: DataFrame) -> DataFrame:
    names = country_label(directory)
    joined = df.join(names, F.col("country_code") == F.col("_dir_code"), "left")
    label = F.concat(F.col("country_code"), F.lit(" — "), F.coalesce(F.col("_dir_name"), F.lit("")))
    return joined.withColumn("country_label", label).drop("_dir_code", "_dir_name")


def distinct_options(scan: DataFrame, directory: DataFrame) -> DataFrame:
    """The country and indicator choices offered to a user, with labels."""
    countries = _with_label(scan.select("country_code").distinct(), directory).select(
        F.lit("country").alias("kind"),
        F.col("country_code").alias("code"),
        F.col("country_label").alias("label"),
    )
    indicators = scan.select(F.col("indicator_type").alias("code")).distinct().select(
        F.lit("indicator").alias("kind"), "code", indicator_label("code", True).alias("label")
    )
    return countries.unionByName(indicators)


def _codes_frame(spark: SparkSession, codes: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(codes, DataFrame):
        return codes.select(F.col(codes.columns[0]).alias("country_code")).distinct()
    return spark.createDataFrame([(c,) for c in dict.fromkeys(codes)], "country_code string")


def _years(df: DataFrame, start_year: int | None, end_year: int | None) -> DataFrame:
    if start_year is not None:
        df = df.where(F.col("year") >= start_year)
    if end_year is not None:
        df = df.where(F.col("year") <= end_year)
    return df


def country_views(rows: DataFrame, use_usd: bool = False) -> DataFrame:
    """The country view for every country in ``rows`` at once.

    Per country: when ``use_usd`` and any of its rows has a USD value, only
    rows with one are kept and measured in USD, else in local terms.  Then
    the base year is the latest of the indicators' first kept years, and
    every indicator is indexed to its own value in that year (null when it
    has no row there or the base is 0).
    """
    by_country = Window.partitionBy("country_code")
    by_series = Window.partitionBy("country_code", "indicator_type")
    if use_usd:
        has_usd = F.max(F.col("value_usd").isNotNull().cast("int")).over(by_country) == 1
        rows = (
            rows.withColumn("_usd", has_usd)
            .where(~F.col("_usd") | F.col("value_usd").isNotNull())
            .withColumn("measure", F.when(F.col("_usd"), F.col("value_usd")).otherwise(F.col("value")))
            .drop("_usd")
        )
    else:
        rows = rows.withColumn("measure", F.col("value"))
    rows = rows.withColumn("_first", F.min("year").over(by_series))
    rows = rows.withColumn("base_year", F.max("_first").over(by_country))
    base = F.max(F.when(F.col("year") == F.col("base_year"), F.col("measure"))).over(by_series)
    return rows.withColumn("index_value", index_to(F.col("measure"), base)).select(
        "country_code",
        "indicator_type",
        indicator_label("indicator_type").alias("indicator_label"),
        "year",
        "measure",
        "base_year",
        "index_value",
    )


def country_view(
    scan: DataFrame,
    country: str,
    start_year: int | None = None,
    end_year: int | None = None,
    use_usd: bool = False,
) -> DataFrame:
    """One country's indicators over a year range, rebased to the latest
    first year among them.  Years default to the country's whole range."""
    rows = _years(scan.where(F.col("country_code") == country), start_year, end_year)
    return country_views(rows, use_usd)


def compare_groups(
    rows: DataFrame,
    directory: DataFrame,
    group: Sequence[str] = ("indicator_type",),
    use_usd: bool = False,
) -> DataFrame:
    """Cross-country comparison within every group (indicator) at once.

    The base year of a group is the earliest year in which every country
    with a kept row has a row; it is chosen before the USD filter.  Then,
    when ``use_usd`` and any row of the group has a USD value, only rows with
    one are kept and measured in USD.  Each country is indexed to its own
    measure in the base year (null if that row is absent, dropped, or 0).
    """
    group = list(group)
    bases = earliest_common_year(rows, group).select(*group, "base_year")
    rows = rows.join(bases, group, "left")
    if use_usd:
        flags = rows.groupBy(*group).agg(F.bool_or(F.col("value_usd").isNotNull()).alias("_usd"))
        rows = (
            rows.join(flags, group, "left")
            .where(~F.col("_usd") | F.col("value_usd").isNotNull())
            .withColumn("measure", F.when(F.col("_usd"), F.col("value_usd")).otherwise(F.col("value")))
            .drop("_usd")
        )
    else:
        rows = rows.withColumn("measure", F.col("value"))
    by_series = Window.partitionBy(*group, "country_code")
    base = F.max(F.when(F.col("year") == F.col("base_year"), F.col("measure"))).over(by_series)
    rows = rows.withColumn("index_value", index_to(F.col("measure"), base))
    return _with_label(rows, directory).select(
        *group, "country_code", "year", "country_label", "measure", "base_year", "index_value"
    )


def compare_countries(
    scan: DataFrame,
    indicator_type: str,
    countries: Iterable[str] | DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    use_usd: bool = False,
    directory: DataFrame | None = None,
) -> DataFrame:
    """One indicator across chosen countries, rebased to the earliest year
    all of them report.  ``countries`` is a list of codes or a DataFrame whose
    first column holds them; repeats count once."""
    directory = directory if directory is not None else country_directory(scan)
    chosen = _codes_frame(scan.sparkSession, countries)
    rows = scan.where(F.col("indicator_type") == indicator_type).join(
        F.broadcast(chosen) if not isinstance(countries, DataFrame) else chosen,
        "country_code",
        "left_semi",
    )
    rows = _years(rows, start_year, end_year)
    return compare_groups(rows, directory, ["indicator_type"], use_usd).drop("indicator_type")


def compare_all_countries(
    scan: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    use_usd: bool = False,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Every indicator compared across all countries reporting it."""
    directory = directory if directory is not None else country_directory(scan)
    return compare_groups(_years(scan, start_year, end_year), directory, ["indicator_type"], use_usd)


def missing_countries(
    scan: DataFrame,
    indicator_type: str,
    countries: Iterable[str] | DataFrame,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Requested countries with no row of the indicator in any year."""
    directory = directory if directory is not None else country_directory(scan)
    chosen = _codes_frame(scan.sparkSession, countries)
    present = scan.where(F.col("indicator_type") == indicator_type).select("country_code")
    absent = chosen.join(present, "country_code", "left_anti")
    return _with_label(absent, directory).select("country_code", "country_label")


def selection_bounds(
    scan: DataFrame,
    countries: list[str] | None = None,
    indicators: list[str] | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """First and last year of each selected country and indicator, and whether USD values exist.

    The years ignore ``start_year`` and ``end_year``; ``has_usd`` looks only
    between them.
    """
    if countries is not None:
        scan = scan.where(F.col("country_code").isin(countries))
    if indicators is not None:
        scan = scan.where(F.col("indicator_type").isin(indicators))
    shown = F.col("value_usd").isNotNull()
    if start_year is not None:
        shown &= F.col("year") >= start_year
    if end_year is not None:
        shown &= F.col("year") <= end_year

    def bounds(kind: str, column: str) -> DataFrame:
        years = (F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.bool_or(shown).alias("has_usd"))
        return scan.groupBy(F.lit(kind).alias("kind"), F.col(column).alias("code")).agg(*years)

    return bounds("country", "country_code").unionByName(bounds("indicator", "indicator_type"))
