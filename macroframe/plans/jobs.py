"""Named jobs: every query of the library as a function of a Spark session
and the folder holding the landed tables.

Each job reads ``<root>/<table>.parquet`` with fixed schemas and returns a
DataFrame.  Jobs over "the panel" read the latest stored panel and build it
only if there is none; ``incremental_panel_refresh`` applies what has landed
since.  The store lives under the Spark conf ``spark.macroframe.store`` when
set, else under ``spark.checkpoint.dir``, in a sub-folder per source root.

Jobs that need a choice a user would make (a country, an indicator, a
cutoff) take it from the module constants below, or derive it from the
tables themselves, so that every job runs over whole tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.operators import countries as C
from macroframe.operators import currency as X
from macroframe.operators import feeds as FD
from macroframe.operators import nowcast as N
from macroframe.operators import regimes as G
from macroframe.operators import reports as R
from macroframe.operators import series as S
from macroframe.operators import views as V
from macroframe.operators import wages as W
from macroframe.operators.search import fao_area_search as _search
from macroframe.operators.search import fao_area_search_many as _search_many
from macroframe.plans import panel as P
from macroframe.plans.build import RULES_VERSION, build_fingerprint, run_build
from macroframe.plans.compact import compact, kept_rows
from macroframe.sources.landed import Landed
from macroframe.sources.panel_store import PanelStore, new_run_id

STORE_CONF = "spark.macroframe.store"

# Choices for the jobs that answer one user question.
COMPARE_INDICATOR = "cpi"           # compare CPI across the euro-area countries
MISSING_INDICATOR = "monthly_wage"  # which redenominating countries lack wages
AS_OF_CUTOFF = _dt.datetime(2024, 6, 30)
CHANGES_FROM = _dt.datetime(2023, 12, 31)
CHANGES_TO = _dt.datetime(2025, 12, 31)


# ------------------------------------------------------------------- store


def store_path(spark: SparkSession, root: str) -> str:
    """The panel store used for the tables under ``root``."""
    base = spark.conf.get(STORE_CONF, None)
    if not base and (shared := spark.conf.get("spark.checkpoint.dir", None)):
        base = shared.rstrip("/") + "/macroframe"
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {STORE_CONF} to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/macroframe"
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def panel_store(spark: SparkSession, root: str) -> PanelStore:
    return PanelStore(spark, store_path(spark, root))


def current_run(spark: SparkSession, root: str, params: P.PanelParams | None = None) -> str:
    """Run id of the latest stored panel for this code and these parameters.

    Only a store without one is built; no feed is read otherwise.
    """
    params = params or P.PanelParams()
    store = panel_store(spark, root)
    fp = build_fingerprint(root, params)
    return store.current(fp) or run_build(Landed(spark, root), store, params, fp)


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    store = panel_store(spark, root)
    return store.read_part(current_run(spark, root), "panel")


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return V.panel_scan(stored_panel(spark, root))


# ------------------------------------------------------------- lookups


def country_name_dim(spark: SparkSession, root: str) -> DataFrame:
    return C.country_name_dim(Landed(spark, root).country_codes)


def m49_to_iso3(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return C.m49_to_iso3(L.fao_price_rows, L.country_codes)


def m49_to_name(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return C.m49_to_name(L.fao_price_rows, L.country_codes)


def iso2_to_iso3(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return C.iso2_to_iso3(L.bis_price_rows, L.country_codes)


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return C.unmapped_codes(L, L.country_codes)


# ---------------------------------------------------------------- feeds


def wb_cpi_feed(spark: SparkSession, root: str) -> DataFrame:
    return FD.wb_cpi_feed(Landed(spark, root).wb_records)


def wb_fx_feed(spark: SparkSession, root: str) -> DataFrame:
    return FD.wb_fx_feed(Landed(spark, root).wb_records)


def fx_table(spark: SparkSession, root: str) -> DataFrame:
    return P.fx_rates(Landed(spark, root), FD.DEFAULT_AS_OF_YEAR)


def euro_fx_continuity(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    raw = FD.wb_fx_feed(L.wb_records)
    return X.euro_fx_continuity(raw, X.fx_table(raw, L.euro_adoptions), L.euro_adoptions)


def value_revisions(spark: SparkSession, root: str) -> DataFrame:
    return R.value_revisions(Landed(spark, root).wb_records)


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return R.unique_key_violations(Landed(spark, root).wb_records)


def fao_food_cpi_feed(spark: SparkSession, root: str) -> DataFrame:
    return FD.fao_food_cpi_feed(Landed(spark, root).fao_price_rows)


def fao_items_annual(spark: SparkSession, root: str) -> DataFrame:
    return FD.fao_items_annual(Landed(spark, root).fao_price_rows)


def food_cpi_annual(spark: SparkSession, root: str) -> DataFrame:
    return P.food_cpi(Landed(spark, root))


def fao_area_search(spark: SparkSession, root: str) -> DataFrame:
    """Search by the M49 code of the food CPI area with the smallest FAO number."""
    L = Landed(spark, root)
    candidates = FD.fao_food_cpi_with_area(L.fao_price_rows)
    first = candidates.agg(F.min_by("country_code", F.struct("area_code", "country_code")).alias("t")).first()
    return _search(candidates, (first["t"] if first else None) or "")


def fao_area_search_many(spark: SparkSession, root: str) -> DataFrame:
    """Search by every M49 code and name in the country lookup."""
    L = Landed(spark, root)
    texts = F.explode(F.array("m49", "m49_name", "override_name")).alias("term")
    terms = L.country_codes.select(texts).where("term is not null")
    return _search_many(FD.fao_food_cpi_with_area(L.fao_price_rows), terms)


def bis_house_price_feed(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return FD.bis_house_price_feed(L.bis_price_rows, L.country_codes)


def ilo_wage_feed(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return FD.ilo_wage_feed(L.ilo_wage_rows, L.ilo_sector_rows)


def wage_sex_fallback(spark: SparkSession, root: str) -> DataFrame:
    return FD.wage_sex_fallback(Landed(spark, root).ilo_sector_rows)


def ilo_sector_wages(spark: SparkSession, root: str) -> DataFrame:
    return FD.ilo_sector_wages(Landed(spark, root).ilo_sector_rows)


def wage_dedup_mean(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return FD.wage_dedup_mean(FD.ilo_wage_feed(L.ilo_wage_rows, L.ilo_sector_rows))


def redenominate(spark: SparkSession, root: str) -> DataFrame:
    return P.wage_series(Landed(spark, root)).select("country_code", "year", "value")


def sparse_wage_series(spark: SparkSession, root: str) -> DataFrame:
    return S.sparse_series(P.wage_series(Landed(spark, root)))


def oecd_wage_feed(spark: SparkSession, root: str) -> DataFrame:
    return FD.oecd_wage_feed(Landed(spark, root).oecd_messages)


def sdmx_observations(spark: SparkSession, root: str) -> DataFrame:
    return FD.sdmx_observations(Landed(spark, root).oecd_messages)


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.oecd_series_coverage(FD.oecd_wage_feed(Landed(spark, root).oecd_messages))


def first_year_cohorts(spark: SparkSession, root: str) -> DataFrame:
    coverage = R.oecd_series_coverage(FD.oecd_wage_feed(Landed(spark, root).oecd_messages))
    return R.first_year_cohorts(coverage)


# ------------------------------------------------------ feed operations


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Counts of malformed rows; the rows themselves go to the store's
    quarantine tables, one per feed."""
    from macroframe.sources.quarantine import quarantine_counts, write_quarantine

    target = f"{panel_store(spark, root).path}/quarantine/{new_run_id()}"
    write_quarantine(Landed(spark, root), target)
    return quarantine_counts(spark, target)


def compact_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of the feeds without superseded fetches; return what each fetch keeps."""
    _, fetches = compact(Landed(spark, root), f"{panel_store(spark, root).path}/compacted/{new_run_id()}")
    return kept_rows(fetches)


def landed_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spread of landed values by month, after adding summaries of new fetches."""
    from macroframe.plans.value_profile import refresh_summaries, value_profile

    store = PanelStore(spark, f"{panel_store(spark, root).path}/value_profile")
    return value_profile(refresh_summaries(Landed(spark, root), store, build_fingerprint(root, P.PanelParams())))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    return R.feed_freshness(Landed(spark, root))


def fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    return R.fetch_manifest(Landed(spark, root))


def approx_feed_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_feed_cardinality(Landed(spark, root))


# ---------------------------------------------------------------- panel


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build, check, audit and publish the panel; return the stored rows."""
    L = Landed(spark, root)
    params = P.PanelParams()
    store = panel_store(spark, root)
    run = run_build(L, store, params, build_fingerprint(root, params))
    return store.read_part(run, "panel")


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    return panel_store(spark, root).read_part(current_run(spark, root), "audit")


def panel_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root)


def incremental_panel_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored panel up to date with the landed fetches and lookups."""
    from macroframe.plans.refresh import refresh_panel

    params = P.PanelParams()
    store = panel_store(spark, root)
    current_run(spark, root, params)
    run = refresh_panel(Landed(spark, root), store, params, build_fingerprint(root, params))
    return store.read_part(run, "panel")


def panel_as_of(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.plans.history import panel_as_of as _as_of

    return _as_of(spark, root, AS_OF_CUTOFF)


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of the panel, brought up to date with the landed fetches."""
    from macroframe.plans.timeline import refresh_history

    store = PanelStore(spark, f"{panel_store(spark, root).path}/history")
    return refresh_history(Landed(spark, root), store, build_fingerprint(root, P.PanelParams()))


def panel_changes(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.plans.history import panel_changes as _changes

    return _changes(spark, root, CHANGES_FROM, CHANGES_TO)


def panel_document_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored panel as documents and return what was written."""
    from macroframe.sources.documents import export_panel_documents

    target = f"{panel_store(spark, root).path}/documents/{new_run_id()}"
    return export_panel_documents(stored_panel(spark, root), "json", {"path": target})


def ordered_panel_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the panel's valued rows so that files in name order hold them in reading order."""
    path = f"{panel_store(spark, root).path}/ordered/{new_run_id()}"
    V.ordered_rows(_scan(spark, root)).orderBy("position").write.parquet(path)
    return spark.read.parquet(path)


def panel_overview(spark: SparkSession, root: str) -> DataFrame:
    return R.panel_overview(stored_panel(spark, root))


def indicator_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.indicator_breakdown(stored_panel(spark, root))


def panel_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return S.series_coverage(stored_panel(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return S.series_gaps(stored_panel(spark, root))


def series_by_country(spark: SparkSession, root: str) -> DataFrame:
    return S.series_by_country(stored_panel(spark, root))


def usd_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.usd_value_quantiles(stored_panel(spark, root))


def redenomination_check(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return X.redenomination_check(stored_panel(spark, root), P.fx_rates(L, FD.DEFAULT_AS_OF_YEAR),
                                  L.redenominations)


def panel_yoy_changes(spark: SparkSession, root: str) -> DataFrame:
    return S.yoy_changes(stored_panel(spark, root))


def fx_gaps(spark: SparkSession, root: str) -> DataFrame:
    rates = P.fx_rates(Landed(spark, root), FD.DEFAULT_AS_OF_YEAR)
    return X.fx_gaps(rates, stored_panel(spark, root))


def usd_from_latest_rate(spark: SparkSession, root: str) -> DataFrame:
    rates = P.fx_rates(Landed(spark, root), FD.DEFAULT_AS_OF_YEAR)
    return X.usd_from_latest_rate(stored_panel(spark, root), rates)


def gender_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    return W.gender_pay_gap(Landed(spark, root).ilo_sector_rows)


def panel_completeness(spark: SparkSession, root: str) -> DataFrame:
    return R.panel_completeness(stored_panel(spark, root))


def linked_wages(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return W.linked_wages(L.ilo_wage_rows, L.redenominations)


def wage_levels(spark: SparkSession, root: str) -> DataFrame:
    return W.wage_levels(Landed(spark, root).ilo_sector_rows)


def growth_regimes(spark: SparkSession, root: str) -> DataFrame:
    return G.growth_regimes(stored_panel(spark, root))


def panel_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return N.panel_nowcast(stored_panel(spark, root))


def oecd_vs_ilo_wages(spark: SparkSession, root: str) -> DataFrame:
    return R.oecd_vs_ilo_wages(FD.oecd_wage_feed(Landed(spark, root).oecd_messages), stored_panel(spark, root))


def world_wages_ppp(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return FD.world_wages_ppp(FD.oecd_wage_feed(L.oecd_messages), L.ilo_wage_rows)


def wages_vs_prices(spark: SparkSession, root: str) -> DataFrame:
    return R.wages_vs_prices(stored_panel(spark, root))


def currency_break_candidates(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return R.currency_break_candidates(stored_panel(spark, root), L.redenominations, L.euro_adoptions)


def selection_bounds(spark: SparkSession, root: str) -> DataFrame:
    return V.selection_bounds(_scan(spark, root))


# ---------------------------------------------------------------- views


def country_directory(spark: SparkSession, root: str) -> DataFrame:
    return V.country_directory(_scan(spark, root))


def distinct_options(spark: SparkSession, root: str) -> DataFrame:
    scan = _scan(spark, root)
    return V.distinct_options(scan, V.country_directory(scan))


def latest_first_year(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_first_year(_scan(spark, root))


def earliest_common_year(spark: SparkSession, root: str) -> DataFrame:
    return S.earliest_common_year(_scan(spark, root))


def rebase_first_year(spark: SparkSession, root: str) -> DataFrame:
    scan = _scan(spark, root)
    return S.rebase_first_year(scan).select("country_code", "indicator_type", "year", "value", "index_value")


def country_view(spark: SparkSession, root: str) -> DataFrame:
    """The view of the country with the most panel rows (ties: smallest code)."""
    scan = _scan(spark, root)
    counts = scan.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    chosen = counts.agg(
        F.min_by("country_code", F.struct((-F.col("n")).alias("neg_n"), "country_code")).alias("country_code")
    )
    rows = scan.join(F.broadcast(chosen), "country_code", "left_semi")
    return V.country_views(rows)


def country_view_all(spark: SparkSession, root: str) -> DataFrame:
    return V.country_views(_scan(spark, root))


def compare_countries(spark: SparkSession, root: str) -> DataFrame:
    """CPI compared across the countries of the euro-adoption table."""
    scan = _scan(spark, root)
    euro = Landed(spark, root).euro_adoptions.select("country_code")
    return V.compare_countries(scan, COMPARE_INDICATOR, euro)


def compare_all_countries(spark: SparkSession, root: str) -> DataFrame:
    return V.compare_all_countries(_scan(spark, root))


def missing_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with currency redenominations but no wage series."""
    scan = _scan(spark, root)
    listed = Landed(spark, root).redenominations.select("country_code")
    return V.missing_countries(scan, MISSING_INDICATOR, listed)


# ------------------------------------------------------------ streaming


def _stream_work(spark: SparkSession, root: str, name: str) -> str:
    """Work folder (log, checkpoint) of one stream, per version of the rules."""
    return f"{panel_store(spark, root).path}/streams/v{RULES_VERSION}/{name}"


def food_cpi_stream(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.streaming.feeds import run_food_cpi_stream

    return run_food_cpi_stream(spark, root, _stream_work(spark, root, "food_cpi"))


def house_price_stream(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.streaming.feeds import run_house_price_stream

    return run_house_price_stream(spark, root, _stream_work(spark, root, "house_price"))


def wage_stream(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.streaming.feeds import run_wage_stream

    return run_wage_stream(spark, root, _stream_work(spark, root, "wage"))


def overdue_areas_stream(spark: SparkSession, root: str) -> DataFrame:
    from macroframe.streaming.overdue import run_overdue_stream

    return run_overdue_stream(spark, root, _stream_work(spark, root, "overdue"))
