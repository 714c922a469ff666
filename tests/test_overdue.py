"""Overdue areas from streams, against plain Python over whole tables."""

import datetime as dt
from collections import defaultdict

import pytest

from macroframe.operators.reports import FEEDS, feed_area
from macroframe.sources.landed import Landed
from macroframe.streaming.overdue import LOG, overdue_areas, report_changes, run_overdue_stream

DAYS = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_stream_ends_like_the_whole_tables(spark, data_dir, tmp_path):
    root, want = f"{data_dir}/sf0.01", {}
    for feed in FEEDS:
        fetches = defaultdict(dict)
        for area, fetch_id, time in Landed(spark, root).table(feed).select(feed_area(feed), "fetch_id", "fetched_at").distinct().collect():
            fetches[area][fetch_id] = time
        now = max(time for own in fetches.values() for time in own.values())
        for area, own in fetches.items():
            first, last = min(own.values()), max(own.values())
            if len(own) >= 3 and now > last + 3 * (last - first) / (len(own) - 1):
                want[feed, area] = (len(own), last, pytest.approx((last - first) / dt.timedelta(days=1) / (len(own) - 1)))
    got = run_overdue_stream(spark, root, str(tmp_path)).collect()
    assert len(got) == len(want) and {(r.feed, r.area): (r.fetches, r.last_fetched_at, r.usual_days) for r in got} == want
    again = run_overdue_stream(spark, root, str(tmp_path)).collect()  # nothing new arrived
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_reports_come_and_go(spark):
    rows = [("a", k, DAYS(10 * k), 0) for k in range(3)] + [(None, k, DAYS(10 * k), 0) for k in range(3)]
    rows += [("b", 9, DAYS(51), 1)]  # 31 days after the others' last fetch
    rows += [("a", 7, DAYS(45), 2), ("a", 7, DAYS(45), 2)]  # lands late
    log = spark.createDataFrame([(area, fetch, time, time, epoch) for area, fetch, time, epoch in rows], f"{LOG}, epoch int")
    changes = [{(r.area, r.overdue) for r in report_changes(log.where(f"epoch <= {epoch}"), epoch).collect()} for epoch in range(3)]
    assert changes == [set(), {("a", True), (None, True)}, {("a", False)}]
    assert [(r.area, r.fetches, r.usual_days) for r in overdue_areas(log).collect()] == [(None, 3, 10.0)]
    assert overdue_areas(log.limit(0)).count() == 0
