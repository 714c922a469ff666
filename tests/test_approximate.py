"""Approximate statistics stay within their stated error."""

import math

import duckdb

from macroframe.operators import reports as R
from macroframe.plans import panel as P
from macroframe.sources.landed import Landed


def test_quantiles_within_rank_error(spark, data_dir):
    panel = P.build_panel(Landed(spark, f"{data_dir}/sf0.01"))
    q = {(r.indicator_type, r.year): r for r in R.usd_value_quantiles(panel).collect()}
    groups = {}
    for r in panel.where("value_usd is not null").select("indicator_type", "year", "value_usd").collect():
        groups.setdefault((r.indicator_type, r.year), []).append(r.value_usd)
    assert q.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert q[k].countries == n
        for p, got in ((0.25, q[k].p25), (0.5, q[k].p50), (0.75, q[k].p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_cardinality_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.feed: r for r in R.approx_feed_cardinality(Landed(spark, root)).collect()}
    exact = {
        "wb_records": "SELECT count(*), count(DISTINCT (indicator.id, countryiso3code, date)) FROM '{r}/wb_records.parquet'",
        "fao_price_rows": "SELECT count(*), count(DISTINCT (area_code, item_code, year, months_code)) FROM '{r}/fao_price_rows.parquet'",
        "bis_price_rows": "SELECT count(*), count(DISTINCT (ref_area, value, unit_measure, time_period)) FROM '{r}/bis_price_rows.parquet'",
    }
    for feed, sql in exact.items():
        rows, keys = duckdb.sql(sql.format(r=root)).fetchall()[0]
        assert got[feed].rows == rows
        assert abs(got[feed].distinct_keys - keys) <= 0.02 * keys
