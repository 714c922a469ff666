"""The panel's history holds exactly the states that rebuilding the panel gives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macroframe.plans.history import panel_as_of
from macroframe.plans.timeline import followed, panel_at, refresh_history
from macroframe.sources.landed import Landed
from macroframe.sources.panel_store import PanelStore
from tests.compare import assert_same_rows, rows_of_spark

NUMBERS = ["country_code", "year", "indicator_type", "value", "value_usd", "value_rebased"]


@pytest.fixture(scope="module")
def history(spark, data_dir, tmp_path_factory):
    """Written from the fetches up to a day, then brought up to date with all later ones."""
    root, store = f"{data_dir}/sf0.01", PanelStore(spark, str(tmp_path_factory.mktemp("history")))
    first = refresh_history(Landed(spark, root, cutoff=dt.datetime(2023, 6, 30)), store, "rules")
    assert first.where("valid_to is null").count() > 0
    return refresh_history(Landed(spark, root), store, "rules")


@pytest.mark.parametrize("time", [dt.datetime(2021, 7, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 12, 31)])
def test_past_panels_are_a_filter(spark, data_dir, history, time):
    want = panel_as_of(spark, f"{data_dir}/sf0.01", time).select(*NUMBERS)
    assert_same_rows(rows_of_spark(panel_at(history, time).select(*NUMBERS)), rows_of_spark(want), NUMBERS)


def test_states_of_a_row_follow_one_another(spark, data_dir, history, tmp_path):
    rows = history.orderBy("country_code", "year", "indicator_type", "valid_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a[:3] == b[:3]:
            assert a.valid_to is not None and a.valid_from < a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or any(x != y for x, y in zip(a[5:], b[5:]))
    whole = refresh_history(Landed(spark, f"{data_dir}/sf0.01"), PanelStore(spark, str(tmp_path)), "rules")
    assert history.exceptAll(whole).count() == whole.exceptAll(history).count() == 0
    assert history.where(F.col("valid_to") > dt.datetime(2027, 1, 1)).count() == 0


def test_history_of_odd_tables(spark, data_dir, tmp_path):
    """Nulls, repeated rows and areas that are written in several ways."""
    root, time = f"{data_dir}/odd", dt.datetime(2022, 3, 1)
    history = refresh_history(Landed(spark, root), PanelStore(spark, str(tmp_path)), "rules")
    want = panel_as_of(spark, root, time).select(*NUMBERS)
    assert_same_rows(rows_of_spark(panel_at(history, time).select(*NUMBERS)), rows_of_spark(want), NUMBERS)


def test_fetches_that_repeat_a_value_change_nothing(spark):
    days = [dt.datetime(2022, 1, day) for day in range(1, 6)]
    values = [5, 5, 7, 7]
    rows = [("food_cpi", "FRA", 2001, start, end, None, value, 0, 1, 0, 0) for start, end, value in zip(days, days[1:], values)]
    sums = "whole int, rest int, n long, up long, down long"
    spans = spark.createDataFrame(rows, f"indicator_type string, country_code string, year int, valid_from timestamp, valid_to timestamp, visible int, {sums}")
    found = followed(spans).orderBy("at").collect()
    assert [(r["at"], r["value"]) for r in found] == [(days[0], 5.0), (days[2], 7.0), (days[4], None)]
