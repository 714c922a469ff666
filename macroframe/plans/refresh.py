"""Incremental refresh of the stored panel.

A panel row of country ``c`` depends only on feed rows that map to ``c``
(plus the fixed lookups), and every later stage (names, FX, sparsity,
rebasing) works within one country.  So when new fetches land:

1. find the fetches not yet applied (anti join against the run's log);
2. find the areas those fetches hold, and every country any row of those
   areas maps to, in any fetch (old rows may map elsewhere than new ones);
3. rebuild the staged rows, FX rates and panel rows of just those
   countries, from feed rows restricted (by semi joins) to the areas that
   feed them;
4. merge: unaffected countries keep their stored rows, affected countries
   take the rebuilt ones, keys that vanished are gone, and ``ingested_at``
   moves only for keys whose other columns changed;
5. write the merged run and commit it, with the full fetch log.

A changed lookup table affects every country, so all are rebuilt and merged
the same way.

The result equals a full build over all landed rows, in every column but
``ingested_at``.  A stopped refresh is never committed, so running it again
starts from the same committed run and applies the same fetches once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.functions import clean_code, digits_key, strip_space
from macroframe.operators.countries import iso2_lookup, m49_lookup
from macroframe.plans import panel as P
from macroframe.plans.build import check_unique, landed_fetches
from macroframe.schemas import LOOKUPS, PANEL_COLUMNS, PANEL_KEY
from macroframe.sources.joins import join_small
from macroframe.sources.landed import Landed
from macroframe.sources.panel_store import PanelStore, new_run_id


class _Restricted:
    """Landed tables cut down to the rows that feed a set of countries."""

    def __init__(self, landed, tables: dict[str, DataFrame]):
        self._landed = landed
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        return self._landed.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def _fao_country(df: DataFrame, codes: DataFrame) -> DataFrame:
    keyed = df.withColumn("_k", digits_key(clean_code("area_code_m49")))
    lookup = m49_lookup(codes).withColumnRenamed("m49_key", "_k")
    return keyed.join(F.broadcast(lookup), "_k", "inner").select("area_code", F.col("iso3").alias("country_code"))


def _bis_country(df: DataFrame, codes: DataFrame) -> DataFrame:
    keyed = df.withColumn("_k", strip_space("ref_area"))
    lookup = iso2_lookup(codes).withColumnRenamed("iso2", "_k")
    return keyed.join(F.broadcast(lookup), "_k", "inner").select("ref_area", F.col("iso3").alias("country_code"))


def affected_countries(landed, new_fetches: DataFrame) -> DataFrame:
    """Every country code whose panel rows the new fetches may change."""
    codes = landed.country_codes

    def new_rows(feed: str) -> DataFrame:
        ids = new_fetches.where(F.col("feed") == feed).select("fetch_id")
        return landed.table(feed).join(ids, "fetch_id", "left_semi")

    wb = new_rows("wb_records").select(F.col("countryiso3code").alias("country_code"))
    ilo = [new_rows(n).select(strip_space("ref_area").alias("country_code"))
           for n in ("ilo_wage_rows", "ilo_sector_rows")]
    fao_areas = new_rows("fao_price_rows").select("area_code").distinct()
    fao_all = join_small(landed.fao_price_rows, fao_areas, "area_code", "left_semi")
    fao = _fao_country(fao_all, codes).select("country_code")
    bis_areas = new_rows("bis_price_rows").select("ref_area").distinct()
    bis_all = join_small(landed.bis_price_rows, bis_areas, "ref_area", "left_semi")
    bis = _bis_country(bis_all, codes).select("country_code")
    out = wb
    for part in [*ilo, fao, bis]:
        out = out.unionByName(part)
    return out.where(F.col("country_code").isNotNull()).distinct()


def restrict(landed, countries: DataFrame) -> _Restricted:
    """Feed tables cut to the areas whose rows feed ``countries``.

    ``countries`` is a written table, so the planner knows its size and
    broadcasts it only if it is small; the same goes for the joins below.
    """
    codes, c = landed.country_codes, countries
    wb = landed.wb_records.join(c.withColumnRenamed("country_code", "countryiso3code"),
                                "countryiso3code", "left_semi")
    ilo = {
        n: landed.table(n).withColumn("_c", strip_space("ref_area"))
        .join(c.withColumnRenamed("country_code", "_c"), "_c", "left_semi").drop("_c")
        for n in ("ilo_wage_rows", "ilo_sector_rows")
    }
    fao_areas = _fao_country(landed.fao_price_rows.select("area_code", "area_code_m49").distinct(), codes)
    fao_areas = fao_areas.join(c, "country_code", "left_semi").select("area_code").distinct()
    fao = join_small(landed.fao_price_rows, fao_areas, "area_code", "left_semi")
    bis_areas = _bis_country(landed.bis_price_rows.select("ref_area").distinct(), codes)
    bis_areas = bis_areas.join(c, "country_code", "left_semi").select("ref_area").distinct()
    bis = join_small(landed.bis_price_rows, bis_areas, "ref_area", "left_semi")
    return _Restricted(landed, {"wb_records": wb, "fao_price_rows": fao, "bis_price_rows": bis, **ilo})


def _replace(old: DataFrame, new: DataFrame, countries: DataFrame) -> DataFrame:
    keep = old.join(countries, "country_code", "left_anti")
    fresh = new.join(countries, "country_code", "left_semi")
    return keep.unionByName(fresh)


def merge_panel(old: DataFrame, rebuilt: DataFrame, countries: DataFrame) -> DataFrame:
    """Upsert the rebuilt rows of ``countries`` into the stored panel.

    Unchanged keys keep their ``ingested_at``; changed and added keys carry
    the rebuild's; keys of those countries missing from the rebuild vanish.
    """
    fresh = rebuilt.join(countries, "country_code", "left_semi")
    prev = old.join(countries, "country_code", "left_semi").select(
        *PANEL_KEY, *[F.col(c).alias(f"_old_{c}") for c in PANEL_COLUMNS if c not in PANEL_KEY]
    )
    joined = fresh.join(prev, PANEL_KEY, "left")
    same = F.lit(True)
    for c in PANEL_COLUMNS:
        if c in PANEL_KEY or c == "ingested_at":
            continue
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    stamped = joined.withColumn(
        "ingested_at",
        F.when(F.col("_old_ingested_at").isNotNull() & same, F.col("_old_ingested_at")).otherwise(
            F.col("ingested_at")
        ),
    ).select(*PANEL_COLUMNS)
    keep = old.join(countries, "country_code", "left_anti")
    return keep.unionByName(stamped)


def refresh_panel(landed: Landed, store: PanelStore, params: P.PanelParams, fingerprint: str) -> str:
    """Apply unseen fetches to the current stored panel; returns the run id
    that is current afterwards (unchanged when nothing new landed)."""
    base = store.current(fingerprint)
    applied, run_id = store.read_part(base, "applied"), new_run_id()
    now = store.write_part(run_id, "applied", landed_fetches(landed))  # once; all that follows reads the list
    new = now.join(applied, ["feed", "fetch_id"], "left_anti")
    if new.limit(1).count() == 0:
        return base
    params = P.PanelParams(params.as_of_year, params.stamp(), params.base_year, params.min_wage_points)
    if new.where(F.col("feed").isin(*LOOKUPS)).isEmpty():
        affected = affected_countries(landed, new)
    else:  # any country may map or convert otherwise now
        stored = store.read_part(base, "staged").unionByName(store.read_part(base, "fx"), allowMissingColumns=True)
        affected = affected_countries(landed, now).union(stored.select("country_code")).distinct()
    countries = store.write_part(run_id, "affected", affected)
    part = restrict(landed, countries)
    fx_new = P.fx_rates(part, params.as_of_year)
    fx = store.write_part(run_id, "fx", _replace(store.read_part(base, "fx"), fx_new, countries))
    staged_new = P.staged_rows(part, params, fx=fx)
    staged = store.write_part(run_id, "staged", _replace(store.read_part(base, "staged"), staged_new, countries))
    rebuilt = P.finish_panel(staged.join(countries, "country_code", "left_semi"), params)
    panel = store.write_part(run_id, "panel", merge_panel(store.read_part(base, "panel"), rebuilt, countries))
    check_unique(panel)
    audit = store.write_part(run_id, "audit", P.run_audit(staged, fx, panel))
    rows = audit.where(F.col("metric") == "written_rows").first()["value"]
    store.commit(run_id, "incremental", fingerprint, rows)
    return run_id
