"""Reports over the panel and the landed feeds: headline counts, coverage,
quality checks, fetch manifests and distributions.

Reports that scan the feeds aggregate with map-side combining first (per
fetch, per area or per code) and only then combine, so no area, fetch or
code ever has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroframe.functions import clean_code, is_number, parse_int, safe_div, strip_space
from macroframe.functions.fetches import fetch_order, keep_latest_fetch
from macroframe.sources.joins import join_lookup, materialized
from macroframe.sources.sdmx import is_valid_json

FEEDS = ("wb_records", "fao_price_rows", "bis_price_rows", "ilo_wage_rows", "ilo_sector_rows")


# --------------------------------------------------------------- panel-level


def panel_overview(panel: DataFrame) -> DataFrame:
    """Rows, countries, indicators and year span; zeros for an empty panel."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("country_code").alias("countries"),
        F.countDistinct("indicator_type").alias("indicators"),
        F.coalesce(F.min("year"), F.lit(0)).alias("first_year"),
        F.coalesce(F.max("year"), F.lit(0)).alias("last_year"),
    )


def indicator_breakdown(panel: DataFrame) -> DataFrame:
    """Rows and distinct countries per indicator."""
    return panel.groupBy("indicator_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("country_code").alias("countries"),
    )


def usd_value_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of USD values per indicator and year.

    ``percentile_approx`` with the given accuracy keeps rank errors below
    ``n / accuracy``; the row count is exact.
    """
    q = F.percentile_approx("value_usd", [0.25, 0.5, 0.75], accuracy)
    return (
        panel.where(F.col("value_usd").isNotNull())
        .groupBy("indicator_type", "year")
        .agg(F.count(F.lit(1)).alias("countries"), q.alias("_q"))
        .select(
            "indicator_type",
            "year",
            "countries",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)


# ---------------------------------------------------------------- World Bank


def _wb_observations(wb_records: DataFrame) -> DataFrame:
    return wb_records.withColumn("_year", parse_int("date")).where(
        F.col("countryiso3code").isNotNull() & (F.col("countryiso3code") != "") & F.col("_year").isNotNull()
    )


def unique_key_violations(wb_records: DataFrame) -> DataFrame:
    """Current World Bank keys (indicator, economy, year) held by more than
    one record, with the number of distinct non-null values among them."""
    keyed = wb_records.withColumn("_indicator_id", F.col("indicator.id"))
    cur = keep_latest_fetch(keyed, ["_indicator_id", "countryiso3code"])
    rows = _wb_observations(cur)
    return (
        rows.groupBy(
            F.col("_indicator_id").alias("indicator_id"),
            F.col("countryiso3code").alias("country_code"),
            F.col("_year").alias("year"),
        )
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("value").alias("distinct_values"))
        .where(F.col("records") > 1)
    )


def value_revisions(wb_records: DataFrame) -> DataFrame:
    """World Bank observations whose value changed between fetches.

    Fetches are ordered by landing time, then id.  The first value is the
    one in the earliest fetch, the current value the one in the latest
    (the greatest when a fetch holds several).  Every step is a hash
    aggregate over numbers: first one row per observation and fetch, then
    per observation with the packed fetch order, and the distinct values
    from one row per observation and value.
    """
    rows = _wb_observations(wb_records).where(is_number("value")).select(
        F.col("indicator.id").alias("indicator_id"),
        F.col("countryiso3code").alias("country_code"),
        F.col("_year").alias("year"),
        "fetch_id",
        "fetched_at",
        "value",
    )
    key = ["indicator_id", "country_code", "year"]
    per_fetch = rows.groupBy(*key, "fetch_id").agg(
        F.max("value").alias("value"),
        F.min("fetched_at").alias("fetched_at"),
    ).withColumn("_order", fetch_order())
    per_obs = per_fetch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("value", "_order").alias("first_value"),
        F.max_by("value", "_order").alias("current_value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    values = rows.select(*key, "value").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("distinct_values")
    ).where(F.col("distinct_values") > 1)
    values = values.select(*[F.col(c).alias(f"_{c}") for c in key], "distinct_values")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return per_obs.join(values, same).select(
        *key, "fetches", "distinct_values", "first_value", "current_value", "first_fetched_at", "last_fetched_at"
    )


# ------------------------------------------------------------- feed manifests


def feed_area(feed: str):
    """The area expression of one feed's rows."""
    if feed == "wb_records":
        return F.col("countryiso3code")
    if feed == "fao_price_rows":
        return F.col("area_code").cast("string")
    if feed == "bis_price_rows":
        return F.col("ref_area")
    return strip_space("ref_area")


def landed_records(landed) -> DataFrame:
    """Every record of the five feeds in one shape, with its area, period and value; repeats stay."""
    shapes = {
        "wb_records": ("countryiso3code", "country.value", "date", "value", None),
        "fao_price_rows": ("area_code_m49", "area", "year", "value", None),
        "bis_price_rows": ("ref_area", None, "time_period", "obs_value", None),
        "ilo_wage_rows": ("ref_area", None, "time", None, "obs_value"),
        "ilo_sector_rows": ("ref_area", None, "time", None, "obs_value"),
    }

    def text(column: str | None):
        return F.nullif(F.col(column).cast("string"), F.lit("")) if column else F.lit(None).cast("string")

    parts = []
    for feed, (area, name, period, value, value_text) in shapes.items():
        number = F.col(value) if value else F.lit(None).cast("double")
        parts.append(landed.table(feed).select(
            F.lit(feed).alias("feed"), "fetch_id", "fetched_at", text(area).alias("area"), text(name).alias("area_name"),
            text(period).alias("period"), number.alias("value"), text(value_text).alias("value_text"),
        ))
    return reduce(DataFrame.unionByName, parts)


def feed_freshness(landed) -> DataFrame:
    """Per feed and area: number of fetches and first/last landing time."""
    parts = []
    for feed in FEEDS:
        df = landed.table(feed)
        per_fetch = df.groupBy(feed_area(feed).alias("area"), "fetch_id").agg(
            F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
        )
        parts.append(
            per_fetch.groupBy("area")
            .agg(
                F.count(F.lit(1)).alias("fetches"),
                F.min("_first").alias("first_fetched_at"),
                F.max("_last").alias("last_fetched_at"),
            )
            .withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "area", "fetches", "first_fetched_at", "last_fetched_at")


def fetch_manifest(landed) -> DataFrame:
    """One line per landed fetch: time, rows, areas, repeated rows, lateness.

    Repeated rows are found by a 128-bit digest of all columns (nulls compare
    equal), so only the digest is shuffled.  A fetch is late when one of the
    same feed with a smaller id landed after it.
    """
    parts = []
    for feed in FEEDS:
        df = landed.table(feed)
        digest = F.unhex(F.md5(F.to_json(F.struct(*df.columns))))
        distinct_rows = df.groupBy("fetch_id", feed_area(feed).alias("_area"), digest.alias("_digest")).agg(
            F.min("fetched_at").alias("_at"), F.count(F.lit(1)).alias("_n")
        )
        per_area = distinct_rows.groupBy("fetch_id", "_area").agg(
            F.min("_at").alias("_at"),
            F.sum("_n").alias("_rows"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        per_fetch = per_area.groupBy("fetch_id").agg(
            F.min("_at").alias("fetched_at"),
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("areas"),
            F.sum("_distinct").alias("_distinct"),
        )
        parts.append(per_fetch.withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    late = F.coalesce(F.col("_latest_before") > F.col("fetched_at"), F.lit(False))
    return with_latest_before(materialized(out)).select(
        "feed",
        "fetch_id",
        "fetched_at",
        F.col("rows").cast("long").alias("rows"),
        F.col("areas").cast("long").alias("areas"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        late.alias("late"),
    )


def with_latest_before(fetches: DataFrame, ranges: int = 200) -> DataFrame:
    """``fetches`` with the greatest ``fetched_at`` among smaller ids of the same feed.

    Each feed's ids are cut into ranges with about as many fetches each.  The
    running maximum goes over one range, and over the ranges before it.
    """
    cuts = F.percentile_approx("fetch_id", [k / ranges for k in range(1, ranges)], 10 * ranges)
    ranged = join_lookup(fetches, fetches.groupBy("feed").agg(cuts.alias("_cuts")), "feed", "inner").withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut <= F.col("fetch_id")))
    )
    running = lambda window: F.max("fetched_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    whole = ranged.groupBy("feed", "_range").agg(F.max("fetched_at").alias("fetched_at"))
    whole = whole.select("feed", "_range", running(Window.partitionBy("feed").orderBy("_range")).alias("_ranges_before"))
    inside = ranged.withColumn("_inside", running(Window.partitionBy("feed", "_range").orderBy("fetch_id")))
    joined = join_lookup(inside, whole, ["feed", "_range"], "inner")  # a row per feed and range
    return joined.select(*fetches.columns, F.greatest("_inside", "_ranges_before").alias("_latest_before"))


# -------------------------------------------------------------- data quality


def _trimmed_nonempty(c):
    t = strip_space(c)
    return t.isNotNull() & (t != "")


def quarantine_reasons(feed: str):
    """``(reason, predicate)`` pairs marking malformed rows of one feed.

    Blank or null values are missing, not malformed.
    """
    if feed == "wb_records":
        bad_date = _trimmed_nonempty("date") & parse_int("date").isNull()
        return [("bad_date", bad_date)]
    if feed == "fao_price_rows":
        code = clean_code("area_code_m49")
        bad = F.col("area_code_m49").isNull() | ~F.coalesce(code.rlike(r"^[0-9]+$"), F.lit(False))
        return [("bad_m49", bad)]
    if feed == "bis_price_rows":
        return [
            ("bad_period", ~F.coalesce(F.col("time_period").rlike(r"[0-9]{4}"), F.lit(False))),
            ("nan_value", F.coalesce(F.isnan("obs_value"), F.lit(False))),
        ]
    if feed in ("ilo_wage_rows", "ilo_sector_rows"):
        from macroframe.functions import parse_decimal

        t = strip_space("time")
        bad_time = F.coalesce(t == "", F.lit(True)) | parse_int("time").isNull()
        bad_value = _trimmed_nonempty("obs_value") & parse_decimal("obs_value").isNull()
        return [("bad_time", bad_time), ("bad_value", bad_value)]
    if feed == "oecd_messages":
        return [("bad_json", ~F.coalesce(is_valid_json(F.col("body")), F.lit(False)))]
    raise ValueError(f"unknown feed {feed}")


QUARANTINE_FEEDS = FEEDS + ("oecd_messages",)


def quarantined_rows(df: DataFrame, feed: str) -> DataFrame:
    """The malformed rows of one feed, each with one row per reason."""
    reasons = quarantine_reasons(feed)
    tagged = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in reasons]),
        lambda r: r.isNotNull(),
    )
    return df.withColumn("_reasons", tagged).where(F.size("_reasons") > 0).withColumn(
        "reason", F.explode("_reasons")
    ).drop("_reasons")


def feed_quarantine(landed) -> DataFrame:
    """Malformed landed rows counted per feed, fetch and reason."""
    parts = []
    for feed in QUARANTINE_FEEDS:
        df = landed.table(feed)
        fetch = "message_id" if feed == "oecd_messages" else "fetch_id"
        reasons = quarantine_reasons(feed)
        tagged = F.filter(
            F.array(*[F.when(pred, F.lit(name)) for name, pred in reasons]),
            lambda r: r.isNotNull(),
        )
        counted = (
            df.select(F.col(fetch).alias("fetch_id"), F.explode(tagged).alias("reason"))
            .groupBy("fetch_id", "reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("feed", F.lit(feed))
        )
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "fetch_id", "reason", "rows")


def observation_keys() -> dict:
    """The columns that identify one observation in each feed."""
    return {
    "wb_records": [F.col("indicator.id"), F.col("countryiso3code"), F.col("date")],
    "fao_price_rows": [F.col("area_code"), F.col("item_code"), F.col("year"), F.col("months_code")],
    "bis_price_rows": [F.col("ref_area"), F.col("value"), F.col("unit_measure"), F.col("time_period")],
    "ilo_wage_rows": [strip_space("ref_area"), F.col("source"), F.col("sex"), F.col("classif1"), strip_space("time")],
    "ilo_sector_rows": [
        strip_space("ref_area"), F.col("source"), F.col("sex"), F.col("classif1"), F.col("classif2"),
        strip_space("time"),
    ],
    }


def approx_feed_cardinality(landed, rsd: float = 0.007) -> DataFrame:
    """Exact row count and approximate distinct observation keys per feed.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    pass with no shuffle of the rows.  ``rsd`` is the sketch's standard
    error; 0.007 keeps a 2% error bound more than three standard errors away.
    """
    parts = []
    for feed, keys in observation_keys().items():
        key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
        parts.append(
            landed.table(feed).agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct(key, rsd).alias("distinct_keys"),
            ).withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "rows", "distinct_keys")


# ---------------------------------------------------------------------- OECD


def oecd_series_coverage(oecd_feed: DataFrame) -> DataFrame:
    """Per country of the OECD wage feed: records and year span."""
    return oecd_feed.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def first_year_cohorts(coverage: DataFrame, sample_size: int = 10) -> DataFrame:
    """Countries grouped by the year their series starts, naming the first
    ``sample_size`` codes of each cohort in code-point order."""
    w = Window.partitionBy("first_year").orderBy("country_code")
    ranked = coverage.withColumn("_rank", F.row_number().over(w))
    sample = F.array_join(
        F.array_sort(F.collect_list(F.when(F.col("_rank") <= sample_size, F.col("country_code")))), ", "
    )
    return ranked.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("countries"), sample.alias("sample")
    ).withColumn("has_more", F.col("countries") > sample_size)


def oecd_vs_ilo_wages(oecd: DataFrame, panel: DataFrame) -> DataFrame:
    """OECD annual wages (USD at purchasing power parity) beside twelve ILOSTAT months in USD."""
    ilo = panel.where((F.col("indicator_type") == "monthly_wage") & F.col("value_usd").isNotNull())
    ilo = ilo.select("country_code", "year", F.col("value_usd").alias("ilo_monthly_usd"), (12 * F.col("value_usd")).alias("ilo_annual_usd"))
    both = oecd.select("country_code", "year", F.col("avg_annual_wage_usd").alias("oecd_annual_usd_ppp")).join(ilo, ["country_code", "year"])
    return both.withColumn("ratio", F.when(F.col("ilo_annual_usd") != 0, F.col("oecd_annual_usd_ppp") / F.col("ilo_annual_usd")))


def wages_vs_prices(panel: DataFrame) -> DataFrame:
    """Wages since the base year against consumer, food and house prices; above 100 wages grew faster."""
    def rebased(indicator: str):
        return F.max(F.when(F.col("indicator_type") == indicator, F.col("value_rebased")))

    prices = {"vs_cpi": "cpi", "vs_food_cpi": "food_cpi", "vs_housing": "housing_price_index"}
    per_year = panel.groupBy("country_code", "year").agg(
        rebased("monthly_wage").alias("_wage"), *[rebased(indicator).alias(name) for name, indicator in prices.items()]
    )
    ratios = [(safe_div(F.col("_wage"), F.col(name)) * 100).alias(name) for name in prices]
    return per_year.where(F.col("_wage").isNotNull()).select("country_code", "year", *ratios)


def currency_break_candidates(
    panel: DataFrame, redenominations: DataFrame, euro_adoptions: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Years in which a country's wage in USD is ``threshold`` times its last one, or that part of it.

    ``known_event`` tells whether a redenomination or the euro came between.
    """
    by_year = Window.partitionBy("country_code").orderBy("year")
    wages = panel.where((F.col("indicator_type") == "monthly_wage") & (F.col("value_usd") > 0))
    pairs = wages.select(
        "country_code", "year", F.lag("year").over(by_year).alias("prev_year"),
        F.lag("value_usd").over(by_year).alias("prev_value_usd"), "value_usd",
    ).withColumn("ratio", F.col("value_usd") / F.col("prev_value_usd"))
    breaks = pairs.where((F.col("ratio") >= threshold) | (F.col("ratio") <= 1 / threshold))
    events = redenominations.select("country_code", F.col("switch_year").alias("event")).union(
        euro_adoptions.select("country_code", "adoption_year")
    )
    years = events.groupBy("country_code").agg(F.collect_set("event").alias("_events"))
    between = F.exists("_events", lambda event: (event > F.col("prev_year")) & (event <= F.col("year")))
    known = F.coalesce(between, F.lit(False)).alias("known_event")
    return join_lookup(breaks, years, "country_code", "left").select(*pairs.columns, known)


def panel_completeness(panel: DataFrame) -> DataFrame:
    """How full the panel is, at every level from single series and decade to the whole.

    A level is any choice of indicator, country and decade; columns outside it
    are null.  ``possible`` is how many rows there would be if each indicator
    that fits had every country and year that fit, of those that the panel has at all.
    """
    keys = ["indicator_type", "country_code", "decade"]
    rows = panel.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    country = F.col("country_code").alias("_country")  # the cube empties its own columns
    levels = rows.select("*", country).cube(*keys).agg(
        F.grouping_id().alias("_level"), F.count("*").alias("rows"), F.count("value_usd").alias("usd_rows"), F.count_distinct("_country").alias("countries")
    )
    whole = rows.agg(*[F.count_distinct(c).alias(f"_all_{c}") for c in ("indicator_type", "country_code", "year")])
    decades = rows.groupBy(F.col("decade").alias("_decade")).agg(F.count_distinct("year").alias("_years"))
    joined = levels.where("rows > 0").crossJoin(F.broadcast(whole)).join(decades, F.col("decade") == F.col("_decade"), "left")
    outside = lambda bit: F.col("_level").bitwiseAND(F.lit(bit)) != 0
    indicators = F.when(outside(4), F.col("_all_indicator_type")).otherwise(1)
    countries = F.when(outside(2), F.col("_all_country_code")).otherwise(1)
    possible = indicators * countries * F.when(outside(1), F.col("_all_year")).otherwise(F.col("_years"))
    return joined.select(*keys, "rows", "usd_rows", "countries", possible.alias("possible"), (100 * F.col("rows") / possible).alias("filled_pct"))
