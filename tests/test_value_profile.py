"""Percentiles from stored summaries have nearly the ranks that all values give them."""

import bisect
import datetime as dt
import math
from collections import defaultdict

from macroframe.plans.value_profile import MEASURES, refresh_summaries, value_profile
from macroframe.sources.landed import Landed
from macroframe.sources.panel_store import PanelStore
from tests.compare import duckdb_tables


def landed_values(root):
    """All finite values by feed, measure and month."""
    found, con = defaultdict(list), duckdb_tables(root)
    for feed, (measure, value) in MEASURES.items():
        text = feed.startswith("ilo")
        number = rf"CASE WHEN regexp_full_match(trim({value}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim({value}) AS DOUBLE) END" if text else value
        for name, month, v in con.sql(f"SELECT {measure}::VARCHAR, date_trunc('month', fetched_at)::DATE, {number} FROM {feed}").fetchall():
            if v is not None and math.isfinite(v):
                found[feed, name, month].append(v)
    return found


def test_profile_after_a_late_start(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", PanelStore(spark, str(tmp_path))
    refresh_summaries(Landed(spark, root, cutoff=dt.datetime(2023, 6, 30)), store, "rules")
    summaries = refresh_summaries(Landed(spark, root), store, "rules")
    assert summaries.groupBy("feed", "fetch_id", "measure").count().where("count > 1").count() == 0
    assert refresh_summaries(Landed(spark, root), store, "rules").count() == summaries.count()
    values, so_far, got = landed_values(root), defaultdict(list), value_profile(summaries).collect()
    assert {(r.feed, r.measure, r.month) for r in got} == set(values)

    def near(all_values, share, value):
        n = len(all_values)
        low, high = bisect.bisect_left(all_values, value) + 1, bisect.bisect_right(all_values, value)
        wanted, error = math.ceil(share * n), max(1, 0.01 * n)
        return low <= high and low - error <= wanted <= high + error

    for r in sorted(got, key=lambda r: r.month):
        month, total = sorted(values[r.feed, r.measure, r.month]), so_far[r.feed, r.measure]
        total.extend(month)
        total.sort()
        assert (r.rows, r.rows_to_date) == (len(month), len(total))
        assert near(month, 0.5, r.p50) and near(month, 0.95, r.p95) and near(total, 0.5, r.p50_to_date) and near(total, 0.95, r.p95_to_date)
