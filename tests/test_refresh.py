"""Incremental refresh equals a full build, applies each fetch once and
keeps ingestion times of unchanged keys."""

import datetime as dt

from pyspark.sql import functions as F

from macroframe.plans import panel as P
from macroframe.plans.build import build_fingerprint, run_build
from macroframe.plans.history import diff_panels, panel_as_of
from macroframe.plans.refresh import refresh_panel
from macroframe.sources.landed import Landed
from macroframe.sources.panel_store import PanelStore
from tests.compare import assert_same_rows, rows_of_spark

COLS = ["country_code", "country_name", "year", "value", "value_rebased", "value_usd", "indicator_type", "source"]


def test_refresh_equals_full_build(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    store = PanelStore(spark, str(tmp_path / "store"))
    params = P.PanelParams(ingested_at=dt.datetime(2024, 1, 1))
    fp = build_fingerprint(root, params)
    first = run_build(Landed(spark, root, cutoff=dt.datetime(2023, 6, 30)), store, params, fp)
    later = P.PanelParams(ingested_at=dt.datetime(2027, 1, 1))
    second = refresh_panel(Landed(spark, root), store, later, fp)
    assert second != first and store.current(fp) == second
    got = store.read_part(second, "panel")
    want = P.build_panel(Landed(spark, root), params)
    assert_same_rows(rows_of_spark(got.select(*COLS)), rows_of_spark(want.select(*COLS)), COLS)
    # Unchanged keys keep their first ingestion time, changed ones get the new one.
    old = store.read_part(first, "panel")
    changed = diff_panels(old, got).select("country_code", "year", "indicator_type")
    stamps = got.join(changed, ["country_code", "year", "indicator_type"], "left_anti")
    kept = stamps.join(old.select("country_code", "year", "indicator_type"), ["country_code", "year", "indicator_type"], "left_semi")
    assert {r.ingested_at for r in kept.select("ingested_at").distinct().collect()} == {dt.datetime(2024, 1, 1)}
    assert got.join(changed, ["country_code", "year", "indicator_type"], "left_semi").where(
        F.col("ingested_at") != dt.datetime(2027, 1, 1)).count() == 0
    # Nothing new: the same run stays current.
    assert refresh_panel(Landed(spark, root), store, later, fp) == second


def test_uncommitted_run_is_invisible(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = PanelStore(spark, str(tmp_path / "store"))
    run = run_build(Landed(spark, root), store)
    # A stopped run: parts written, never committed.
    store.write_part("99999999T000000000000-stopped", "panel", store.read_part(run, "panel").limit(1))
    assert store.current() == run
    assert store.read().count() == store.read_part(run, "panel").count()


def test_as_of_before_every_fetch_is_empty(spark, data_dir):
    assert panel_as_of(spark, f"{data_dir}/sf0.001", dt.datetime(2000, 1, 1)).count() == 0
