"""Compacted feeds hold what panels need and nothing more."""

import datetime as dt

from macroframe.plans import panel as P
from macroframe.plans.compact import compact, kept_rows
from macroframe.schemas import FETCHED_FEEDS
from macroframe.sources.landed import Landed
from tests.compare import assert_same_rows, rows_of_spark


def test_compacted_feeds_give_the_same_panel(spark, data_dir, scratch):
    landed = Landed(spark, f"{data_dir}/odd")
    once, fetches = compact(landed, f"{scratch}/once")
    params = P.PanelParams(ingested_at=dt.datetime(2024, 1, 1))
    got, want = P.build_panel(once, params), P.build_panel(landed, params)
    assert not [f for f in got.inputFiles() for feed in FETCHED_FEEDS if f"/odd/{feed}.parquet" in f]
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), want.columns)
    assert kept_rows(fetches).where("kept_rows < rows").count() > 0
    _, again = compact(once, f"{scratch}/twice")
    assert kept_rows(again).where("kept_rows < rows").count() == 0
