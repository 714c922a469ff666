"""Running the panel build against a store: staged writes, a key check,
the audit, the applied-fetch log and an atomic publish."""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.operators.reports import key_violations
from macroframe.plans import panel as P
from macroframe.plans.compact import compact
from macroframe.schemas import FETCHED_FEEDS, LOOKUPS, PANEL_KEY
from macroframe.sources.panel_store import PanelStore, new_run_id


class DuplicateKeyError(RuntimeError):
    """The panel would hold a (country, year, indicator) key twice."""


#: Version of the rules behind stored panels and streams.  Raise it with every
#: change to their results, so that older ones are not taken for current.
RULES_VERSION = 2


def build_fingerprint(root: str, params: P.PanelParams) -> str:
    spec = {k: v for k, v in asdict(params).items() if k != "ingested_at"}
    raw = f"{root}|{sorted(spec.items())}|{RULES_VERSION}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def landed_fetches(landed, fetches: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every (feed, fetch id) pair landed so far, with its landing time.

    ``fetches`` are tables to find them in, by feed, instead of the feeds.

    A lookup table counts as a feed of one fetch whose id is a digest of its
    rows, so a changed lookup shows as a new fetch.
    """
    out = None
    for feed in FETCHED_FEEDS:
        df = (fetches[feed] if fetches else landed.table(feed)).groupBy("fetch_id").agg(F.min("fetched_at").alias("fetched_at"))
        df = df.withColumn("feed", F.lit(feed)).select("feed", "fetch_id", "fetched_at")
        out = df if out is None else out.unionByName(df)
    for lookup in LOOKUPS:
        rows = landed.table(lookup)
        digest = F.coalesce(F.sum(F.shiftright(F.xxhash64(*rows.columns), 20)), F.lit(0).cast("long"))
        df = rows.agg(digest.alias("fetch_id"), F.lit(None).cast("timestamp").alias("fetched_at"))
        out = out.unionByName(df.select(F.lit(lookup).alias("feed"), "fetch_id", "fetched_at"))
    return out


def check_unique(panel: DataFrame) -> None:
    if key_violations(panel, PANEL_KEY).limit(1).count() > 0:
        raise DuplicateKeyError("panel key (country_code, year, indicator_type) is not unique")


def run_build(landed, store: PanelStore, params: P.PanelParams | None = None,
              fingerprint: str | None = None) -> str:
    """Build the whole panel and publish it as the store's current version.

    The feeds are compacted into the run's own folder first, and every later
    stage is written there and read back, so each feed is scanned twice.  The key is checked on the written snapshot
    before the commit record makes it visible; a failed or stopped run is
    never published and a restart simply starts a new run.
    """
    params = params or P.PanelParams()
    params = P.PanelParams(params.as_of_year, params.stamp(), params.base_year, params.min_wage_points)
    run_id = new_run_id()
    landed, fetches = compact(landed, store.run_path(run_id, "feeds"))
    fx = store.write_part(run_id, "fx", P.fx_rates(landed, params.as_of_year))
    staged = store.write_part(run_id, "staged", P.staged_rows(landed, params, fx=fx))
    panel = store.write_part(run_id, "panel", P.finish_panel(staged, params))
    check_unique(panel)
    audit = store.write_part(run_id, "audit", P.run_audit(staged, fx, panel))
    store.write_part(run_id, "applied", landed_fetches(landed, fetches))
    rows = audit.where(F.col("metric") == "written_rows").first()["value"]
    store.commit(run_id, "full", fingerprint or "", rows)
    return run_id
