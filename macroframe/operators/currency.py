"""Currency corrections: euro conversion of old rates, redenominations of
wages, and conversion of panel values to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import rnd, safe_div
from macroframe.sources.joins import join_lookup


def in_todays_currency(rates: DataFrame, euro_adoptions: DataFrame) -> DataFrame:
    """``rates`` with each ``exchange_rate`` in the currency that its country has today.

    Rates of euro countries before their adoption year are divided by the
    fixed number of old units per euro.  No rounding; rates of 0 are kept.
    """
    euro = euro_adoptions.select(
        F.col("country_code").alias("_eu_code"), "adoption_year", "units_per_eur"
    )
    joined = join_lookup(rates, euro, F.col("country_code") == F.col("_eu_code"), "left")
    before = F.col("adoption_year").isNotNull() & (F.col("year") < F.col("adoption_year"))
    rate = F.when(before, F.try_divide(F.col("exchange_rate"), F.col("units_per_eur"))).otherwise(
        F.col("exchange_rate")
    )
    return joined.withColumn("exchange_rate", rate).select(*rates.columns)


def fx_table(fx_feed: DataFrame, euro_adoptions: DataFrame) -> DataFrame:
    """Exchange rate in today's currency per country and year."""
    return in_todays_currency(fx_feed.select("country_code", "year", "exchange_rate"), euro_adoptions)


def redenomination_events(redenominations: DataFrame) -> DataFrame:
    """One row per country: its events as an array sorted by switch year.

    Repeated rows of one (country, switch year) are copies and count once.
    """
    return (
        redenominations.dropDuplicates(["country_code", "switch_year"])
        .groupBy("country_code")
        .agg(F.array_sort(F.collect_list(F.struct("switch_year", "factor"))).alias("events"))
    )


def redenominate(
    wages: DataFrame,
    redenominations: DataFrame,
    value_col: str = "value",
    digits: int | None = 4,
) -> DataFrame:
    """Express wages in each country's current currency unit.

    For a listed country the value is divided, in switch-year order, by the
    factor of every event whose switch year is after the row's year (the
    switch year itself is already in the new unit), then rounded to
    ``digits`` decimals; every wage row of a listed country is rounded, even
    with no division; ``digits=None`` rounds none.  The divisions run one after another in floating
    point, so factors whose product exceeds any integer type stay exact.
    Rows of other countries are left untouched.
    """
    events = redenomination_events(redenominations).withColumnRenamed("country_code", "_rd_code")
    joined = join_lookup(wages, events, F.col("country_code") == F.col("_rd_code"), "left")
    later = F.filter(F.col("events"), lambda e: F.col("year") < e["switch_year"])
    divided = F.aggregate(later, F.col(value_col).cast("double"), lambda acc, e: acc / e["factor"])
    value = F.when(F.col("events").isNull(), F.col(value_col)).otherwise(divided if digits is None else rnd(divided, digits))
    return joined.withColumn(value_col, value).drop("_rd_code", "events")


def to_usd(panel: DataFrame, fx: DataFrame, digits: int = 4) -> DataFrame:
    """Add ``value_usd = round(value / rate, digits)`` for every indicator.

    The rate is the same country's in the same year; no rate or a rate of 0
    gives null.  Both sides are annual tables, so this join stays small.
    """
    rates = fx.select(
        F.col("country_code").alias("_fx_code"), F.col("year").alias("_fx_year"), "exchange_rate"
    )
    joined = panel.join(
        rates,
        (F.col("country_code") == F.col("_fx_code")) & (F.col("year") == F.col("_fx_year")),
        "left",
    )
    usd = rnd(safe_div(F.col("value"), F.col("exchange_rate")), digits)
    return joined.withColumn("value_usd", usd).drop("_fx_code", "_fx_year", "exchange_rate")


def euro_fx_continuity(fx_feed: DataFrame, fx: DataFrame, euro_adoptions: DataFrame) -> DataFrame:
    """Exchange rates on both sides of each euro adoption, after conversion.

    ``ratio = rate_at / rate_before`` should be ordinary when the old rates
    were converted correctly.
    """
    def rate_at(df: DataFrame, offset: int, name: str) -> DataFrame:
        return df.select(
            F.col("country_code").alias(f"_{name}_code"),
            (F.col("year") + F.lit(-offset)).alias(f"_{name}_year"),
            F.col("exchange_rate").alias(name),
        )

    out = euro_adoptions.select("country_code", "adoption_year", "units_per_eur")
    for df, offset, name in ((fx_feed, -1, "raw_before"), (fx, -1, "rate_before"), (fx, 0, "rate_at")):
        side = rate_at(df, offset, name)
        out = out.join(
            side,
            (F.col("country_code") == F.col(f"_{name}_code"))
            & (F.col("adoption_year") == F.col(f"_{name}_year")),
            "left",
        ).drop(f"_{name}_code", f"_{name}_year")
    return out.withColumn("ratio", safe_div(F.col("rate_at"), F.col("rate_before")))


def redenomination_check(panel: DataFrame, fx: DataFrame, redenominations: DataFrame) -> DataFrame:
    """Wages, rates and USD wages either side of every redenomination event."""
    events = redenominations.dropDuplicates(["country_code", "switch_year"]).select(
        "country_code", "switch_year", "factor"
    )
    wages = panel.where(F.col("indicator_type") == "monthly_wage")
    out = events
    for offset, tag in ((-1, "before"), (0, "at")):
        w = wages.select(
            F.col("country_code").alias("_w_code"),
            (F.col("year") - F.lit(offset)).alias("_w_year"),
            F.col("value").alias(f"wage_{tag}"),
            F.col("value_usd").alias(f"usd_{tag}"),
        )
        r = fx.select(
            F.col("country_code").alias("_r_code"),
            (F.col("year") - F.lit(offset)).alias("_r_year"),
            F.col("exchange_rate").alias(f"fx_{tag}"),
        )
        out = (
            out.join(w, (F.col("country_code") == F.col("_w_code")) & (F.col("switch_year") == F.col("_w_year")), "left")
            .drop("_w_code", "_w_year")
            .join(r, (F.col("country_code") == F.col("_r_code")) & (F.col("switch_year") == F.col("_r_year")), "left")
            .drop("_r_code", "_r_year")
        )
    return out.select(
        "country_code",
        "switch_year",
        "factor",
        "wage_before",
        "wage_at",
        safe_div(F.col("wage_at"), F.col("wage_before")).alias("wage_ratio"),
        "fx_before",
        "fx_at",
        "usd_before",
        "usd_at",
    )


def fx_gaps(rates: DataFrame, panel: DataFrame) -> DataFrame:
    """Years without a rate between two years of a country that have one.

    ``panel_rows`` counts the panel's rows of that country and year, which
    have no value in USD.
    """
    following = F.lead("year").over(Window.partitionBy("country_code").orderBy("year"))
    spans = rates.select("country_code", "year").distinct().select("country_code", F.col("year").alias("prev_year"), following.alias("next_year"))
    missing = F.explode(F.sequence(F.col("prev_year") + 1, F.col("next_year") - 1))
    gaps = spans.where(F.col("next_year") > F.col("prev_year") + 1).select("country_code", missing.alias("year"), "prev_year", "next_year")
    held = panel.groupBy("country_code", "year").agg(F.count(F.lit(1)).alias("panel_rows"))
    return gaps.join(held, ["country_code", "year"], "left").fillna(0, "panel_rows")


def latest_earlier(rows: DataFrame, others: DataFrame, keys: list[str], at: str, other: str, max_age: int) -> DataFrame:
    """``rows`` with a struct ``found``: the latest of ``others`` at or before ``at``, at most ``max_age`` earlier.

    ``found`` holds its ``at`` and its column ``other``, which must not be null;
    it is null where there is none.  Both tables are sorted together once per
    key, so no row is paired with all earlier ones.
    """
    own = rows.select(*keys, at, F.struct(*rows.columns).alias("_row"), F.lit(None).cast(others.schema[other].dataType).alias(other))
    given = others.select(*keys, at, F.lit(None).cast(own.schema["_row"].dataType).alias("_row"), other)
    # Others of the same time come first: their _row is null.
    so_far = Window.partitionBy(*keys).orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col(other).isNotNull(), F.struct(at, other)), ignorenulls=True).over(so_far)
    joined = given.unionByName(own).withColumn("found", last).where(F.col("_row").isNotNull())
    recent = F.when(F.col(f"found.{at}") >= F.col(at) - max_age, F.col("found"))
    return joined.select("_row.*", recent.alias("found"))


def usd_from_latest_rate(panel: DataFrame, rates: DataFrame, max_age: int = 3, digits: int = 4) -> DataFrame:
    """Every panel row in US dollars, priced at its year's rate or the latest one before.

    ``rate_year`` says which year's rate that is.  Rates of 0 don't count, nor do
    rates more than ``max_age`` years older than the row or those of later
    years; without one, the rate and ``value_usd`` are null.
    """
    values = panel.select("country_code", "indicator_type", "year", "value")
    priced = latest_earlier(values, rates.where("exchange_rate != 0"), ["country_code"], "year", "exchange_rate", max_age)
    rate = F.col("found.exchange_rate")
    return priced.select(*values.columns, F.col("found.year").alias("rate_year"), rate.alias("exchange_rate"), rnd(safe_div(F.col("value"), rate), digits).alias("value_usd"))
