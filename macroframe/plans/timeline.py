"""Every past state of the panel in one table, so a past panel is a filter.

An area's figures hold from the landing of one fetch to that of its next.
Sums over such spans are followed through time: each span adds its part when
it starts and takes it back when it ends, exactly.  Values, exchange rates,
base values and the length of wage series change at times of their own; per
panel row, these changes are put in one order, and rows that follow with the
same numbers are joined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import add_parts, clean_code, exact_decimal, is_number, parse_int, rnd, safe_div, strip_space, sum_parts
from macroframe.functions.fetches import fetch_order
from macroframe.operators import currency as X
from macroframe.operators import feeds as FD
from macroframe.operators.countries import map_iso2, map_m49
from macroframe.operators.series import DEFAULT_BASE_YEAR, DEFAULT_MIN_POINTS, index_to
from macroframe.plans.build import landed_fetches
from macroframe.plans.refresh import affected_countries, restrict
from macroframe.schemas import FETCHED_FEEDS, LOOKUPS, PANEL_KEY
from macroframe.sources.panel_store import PanelStore, new_run_id

RATE = "rate"
#: Numbers that differ by less, relative to their size, are the same.
SAME = 1e-9
SERIES_YEAR = ["indicator_type", "country_code", "year"]
#: An exact sum and how many values it has; infinite ones are only counted.
SUMS = ("whole", "rest", "n", "up", "down")


def fetch_spans(rows: DataFrame, area: list[str]) -> DataFrame:
    """``valid_from`` and ``valid_to`` of each area's fetches; fetches replaced at once are left out."""
    fetches = rows.groupBy(*area, "fetch_id").agg(F.min("fetched_at").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*area).orderBy(fetch_order("fetch_id", "valid_from")))
    spans = fetches.withColumn("valid_to", following)
    return spans.where("valid_to is null or valid_to > valid_from")


def with_spans(rows: DataFrame, spans: DataFrame, area: list[str]) -> DataFrame:
    """``rows`` with the span of their area's fetch; null areas match."""
    renamed = spans.select(*[F.col(a).alias(f"_{a}") for a in [*area, "fetch_id"]], "valid_from", "valid_to")
    same = [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in [*area, "fetch_id"]]
    return rows.join(renamed, same).drop(*[f"_{a}" for a in [*area, "fetch_id"]])


def sums_of(parts: Column, n: Column) -> list[Column]:
    """The columns ``SUMS`` from a sum in parts."""
    large = parts["large"]
    finite = F.when(F.abs(large) < 1e37, large).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    return [
        (F.coalesce(parts["whole"], zero) + F.coalesce(finite, zero)).cast("decimal(38,0)").alias("whole"),
        F.coalesce(parts["rest"], F.lit(0)).cast("decimal(38,18)").alias("rest"),
        n.cast("long").alias("n"),
        F.when(large >= 1e37, 1).otherwise(0).cast("long").alias("up"),
        F.when(large <= -1e37, 1).otherwise(0).cast("long").alias("down"),
    ]


def world_bank_spans(wb_records: DataFrame) -> DataFrame:
    """CPI and exchange rates of each fetch, visible from the year that they are for."""
    indicator, area = F.col("indicator.id"), ["indicator_type", "country_code"]
    named = F.when(indicator == FD.WB_CPI, "cpi").when(indicator == FD.WB_FX, RATE)
    rows = wb_records.select(named.alias("indicator_type"), F.col("countryiso3code").alias("country_code"), "fetch_id", "fetched_at", parse_int("date").alias("year"), "value")
    rows = rows.where("indicator_type is not null and country_code != ''")
    first = F.when(F.col("indicator_type") == RATE, 1960).otherwise(1980)
    annual = rows.where(is_number("value") & F.col("year").between(first, 9000)).groupBy(*area, "fetch_id", "year").agg(F.max("value").alias("value"))
    return with_spans(annual, fetch_spans(rows, area), area).select(*SERIES_YEAR, "valid_from", "valid_to", F.col("year").alias("visible"), *sums_of(sum_parts("value"), F.lit(1)))


def food_spans(fao_price_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    rows = fao_price_rows.where((F.col("item_code") == FD.FAO_FOOD_CPI_ITEM) & is_number("value"))
    annual = rows.groupBy("area_code", "fetch_id", clean_code("area_code_m49").alias("m49"), "year").agg(add_parts(sum_parts("value")).alias("s"), F.count("*").alias("n"))
    mapped = map_m49(annual, "m49", country_codes).withColumns({"country_code": F.col("iso3"), "indicator_type": F.lit("food_cpi")})
    spans = with_spans(mapped, fetch_spans(fao_price_rows, ["area_code"]), ["area_code"])
    return spans.select(*SERIES_YEAR, "valid_from", "valid_to", F.lit(None).cast("int").alias("visible"), *sums_of(F.col("s"), F.col("n")))


def house_price_spans(bis_price_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """House prices of each fetch, visible from the year before the one that they are for.

    Summed as the decimals that they are written as, so that means round like the feed's.
    """
    wanted = (F.col("freq") == FD.BIS_FREQ) & (F.col("value") == FD.BIS_NOMINAL) & (F.col("unit_measure") == FD.BIS_INDEX_UNIT)
    year = F.regexp_extract("time_period", "([0-9]{4})", 1).try_cast("int")
    rows = bis_price_rows.where(wanted & is_number("obs_value")).withColumn("year", year).where("year between 1980 and 9000")
    finite = F.when(F.abs("obs_value") < 1e27, exact_decimal("obs_value"))
    whole = finite.cast("decimal(28,0)")
    parts = F.struct(whole.cast("decimal(38,0)").alias("whole"), (finite - whole).cast("decimal(38,18)").alias("rest"), F.when(finite.isNull(), F.col("obs_value")).alias("large"))
    annual = rows.groupBy("ref_area", "fetch_id", "year").agg(add_parts(parts).alias("s"), F.count("*").alias("n"))
    mapped = map_iso2(annual.withColumn("_area", strip_space("ref_area")), "_area", country_codes)
    mapped = mapped.withColumns({"country_code": F.col("iso3"), "indicator_type": F.lit("housing_price_index")})
    spans = with_spans(mapped, fetch_spans(bis_price_rows, ["ref_area"]), ["ref_area"])
    return spans.select(*SERIES_YEAR, "valid_from", "valid_to", (F.col("year") - 1).alias("visible"), *sums_of(F.col("s"), F.col("n")))


def wage_spans(landed) -> DataFrame:
    """Wages of each fetch of both tables: all primary records, and one sector record."""
    area, out = ["country_code"], None
    for name in ("ilo_wage_rows", "ilo_sector_rows"):
        rows = landed.table(name).withColumn("country_code", strip_space("ref_area"))
        primary = name == "ilo_wage_rows"
        parsed = FD.ilo_values(rows.where(FD.PRIMARY_WAGES if primary else FD.SECTOR_WAGES))
        keys = ["country_code", "fetch_id", "year"]
        if primary:
            annual = parsed.groupBy(*keys).agg(add_parts(sum_parts("v")).alias("s"), F.count("*").alias("n"))
        else:
            annual = FD.sex_fallback(parsed, keys).select(*keys, sum_parts("gross_wage").alias("s"), F.lit(1).alias("n"))
        spans = with_spans(annual, fetch_spans(rows, area), area).withColumn("indicator_type", F.lit("monthly_wage"))
        spans = spans.select(*SERIES_YEAR, "valid_from", "valid_to", F.lit(None).cast("int").alias("visible"), *sums_of(F.col("s"), F.col("n")))
        out = spans if out is None else out.unionByName(spans)
    return out


def followed(spans: DataFrame) -> DataFrame:
    """The ``value`` of each series and year from each time ``at`` which it changes; null where there is none."""
    new_year = F.make_timestamp(F.col("visible"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    spans = spans.withColumn("valid_from", F.greatest("valid_from", new_year)).where("valid_to is null or valid_to > valid_from")
    starts = spans.select(*SERIES_YEAR, F.col("valid_from").alias("at"), *SUMS)
    ends = spans.where("valid_to is not null").select(*SERIES_YEAR, F.col("valid_to").alias("at"), *[(-F.col(c)).alias(c) for c in SUMS])
    changes = starts.union(ends).groupBy(*SERIES_YEAR, "at").agg(*[F.sum(c).alias(c) for c in SUMS])
    so_far = Window.partitionBy(*SERIES_YEAR).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select(*SERIES_YEAR, "at", *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    # Sums of index points fit 18 digits, which leaves room for their decimals.
    index = F.round((F.col("whole").try_cast("decimal(18,0)") + F.col("rest").cast("decimal(19,18)")) / F.col("n").cast("decimal(10,0)"), 2).cast("double")
    mean = (F.col("whole").cast("double") + F.col("rest").cast("double")) / F.col("n")
    infinite = F.when(F.col("up") > 0, float("inf")).otherwise(0.0) - F.when(F.col("down") > 0, float("inf")).otherwise(0.0)
    value = F.when((F.col("up") > 0) | (F.col("down") > 0), infinite).when(F.col("indicator_type") == "housing_price_index", index).otherwise(mean)
    values = held.select(*SERIES_YEAR, "at", F.when(F.col("n") > 0, value).alias("value"))
    # Most fetches repeat what the one before them had.
    before = F.lag(F.struct("value")).over(Window.partitionBy(*SERIES_YEAR).orderBy("at"))
    changed = F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before")["value"])
    return values.withColumn("before", before).where(changed).drop("before")


def panel_states(landed) -> DataFrame:
    """``valid_from``, ``valid_to`` and the numbers of every state of every panel row.

    States that only a later year brings into view are there already; ``up_to`` cuts them off.
    """
    codes = landed.country_codes
    spans = world_bank_spans(landed.wb_records).unionByName(food_spans(landed.fao_price_rows, codes))
    spans = spans.unionByName(house_price_spans(landed.bis_price_rows, codes)).unionByName(wage_spans(landed))
    values = followed(spans.where(F.length("country_code") == 3))
    rates = values.where(F.col("indicator_type") == RATE).withColumnRenamed("value", "exchange_rate")
    rates = X.in_todays_currency(rates, landed.euro_adoptions).select("country_code", "year", "at", "exchange_rate")
    wages = F.col("indicator_type") == "monthly_wage"
    other = values.where(~wages & (F.col("indicator_type") != RATE))
    values = other.unionByName(X.redenominate(values.where(wages), landed.redenominations).select(*other.columns))

    # How many years the wage series has, from each time on.
    held = F.col("value").isNotNull().cast("int")
    before = F.coalesce(F.lag(held).over(Window.partitionBy("country_code", "year").orderBy("at")), F.lit(0))
    years = values.where(wages).withColumn("change", held - before).groupBy("country_code", "at").agg(F.sum("change").alias("change"))
    points = F.sum("change").over(Window.partitionBy("country_code").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    years = years.select("country_code", "at", F.lit("monthly_wage").alias("indicator_type"), points.cast("double").alias("points"))

    keys = values.select(*SERIES_YEAR).distinct()
    base = values.where(F.col("year") == DEFAULT_BASE_YEAR).select("indicator_type", "country_code", "at", F.col("value").alias("base"))
    changes = {
        "value": values,
        "exchange_rate": rates.join(keys, ["country_code", "year"]),
        "base": base.join(keys, ["indicator_type", "country_code"]),
        "points": years.join(keys, ["indicator_type", "country_code"]),
    }
    events = None
    for name, rows in changes.items():
        boxed = {other: F.struct(name) if other == name else F.lit(None).cast(f"struct<{other}: double>") for other in changes}
        rows = rows.select(*SERIES_YEAR, "at", *[column.alias(f"_{other}") for other, column in boxed.items()])
        events = rows if events is None else events.unionByName(rows)
    at_once = events.groupBy(*SERIES_YEAR, "at").agg(*[F.max(f"_{name}").alias(f"_{name}") for name in changes])
    in_order = Window.partitionBy(*SERIES_YEAR).orderBy("at")
    known = at_once.select(*SERIES_YEAR, "at", *[F.last(f"_{name}", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))[name].alias(name) for name in changes])

    present = F.col("value").isNotNull() & (~wages | (F.col("points") >= DEFAULT_MIN_POINTS))
    numbers = {"value": F.col("value"), "value_usd": rnd(safe_div(F.col("value"), F.col("exchange_rate")), 4), "value_rebased": index_to(F.col("value"), F.col("base"))}
    states = known.select(*SERIES_YEAR, "at", F.when(present, F.struct(*[c.alias(name) for name, c in numbers.items()])).alias("state"))
    previous = F.lag("state").over(in_order)
    same = F.col("state").isNull() == previous.isNull()
    for name in numbers:
        a, b = F.col("state")[name], previous[name]
        same = same & (a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b)), F.lit(False)))
    changed = states.withColumn("same", same).where("not same").drop("same")
    spans = changed.withColumn("valid_to", F.lead("at").over(in_order)).where("state is not null")
    return spans.select(*PANEL_KEY, F.col("at").alias("valid_from"), "valid_to", "state.*")


def up_to(states: DataFrame, last: _dt.datetime | Column) -> DataFrame:
    """The states that began by ``last``; those that hold then have no ``valid_to``."""
    last = last if isinstance(last, Column) else F.lit(last).cast("timestamp")
    return states.where(F.col("valid_from") <= last).withColumn("valid_to", F.when(F.col("valid_to") <= last, F.col("valid_to")))


def panel_at(history: DataFrame, time: _dt.datetime) -> DataFrame:
    """The panel's keys and numbers as they were at ``time``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def refresh_history(landed, store: PanelStore, fingerprint: str) -> DataFrame:
    """Write the panel's history, or bring the stored one up to date, and return it.

    Only countries that new fetches touch are worked out again, from all of their
    fetches, so late ones change past states too.  A changed lookup table
    touches all.  Nothing is visible to readers before it is complete.
    """
    base, run_id = store.current(fingerprint), new_run_id()
    landed_now = store.write_part(run_id, "applied", landed_fetches(landed))
    if base:
        new = landed_now.join(store.read_part(base, "applied"), ["feed", "fetch_id"], "left_anti")
    if not base or not new.where(F.col("feed").isin(*LOOKUPS)).isEmpty():
        states = panel_states(landed)
    else:
        countries = store.write_part(run_id, "affected", affected_countries(landed, new))
        fresh = panel_states(restrict(landed, countries)).join(countries, "country_code", "left_semi")
        states = store.read_part(base, "history").join(countries, "country_code", "left_anti").unionByName(fresh)
    history = store.write_part(run_id, "history", states)
    store.commit(run_id, "history", fingerprint, history.count())
    last = landed_now.where(F.col("feed").isin(*FETCHED_FEEDS)).agg(F.max("fetched_at")).first()[0]
    return up_to(history, last)
