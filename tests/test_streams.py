"""Streaming results equal the batch results, whatever the arrival order,
and a stopped stream resumes from its checkpoint without double counting."""

import pytest
from pyspark.sql import functions as F

from macroframe.functions import sum_parts
from macroframe.operators import feeds as FD
from macroframe.plans import panel as P
from macroframe.sources.landed import Landed, read_table
from macroframe.streaming.feeds import food_changes, run_food_cpi_stream, run_house_price_stream, run_wage_stream
from tests.compare import assert_same_rows, rows_of_spark


def _land_by_fetch(spark, src_root, dst_root, name, newest_first=True, only=None):
    """Copy a landed table as one file per fetch, newest fetch written first,
    so older fetches arrive later in the stream."""
    df = read_table(spark, src_root, name)
    fetches = [r.fetch_id for r in df.select("fetch_id", "fetched_at").distinct()
               .orderBy(F.col("fetched_at").desc() if newest_first else F.col("fetched_at")).collect()]
    if only is not None:
        fetches = fetches[only]
    for f in fetches:
        df.where(F.col("fetch_id") == f).coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")
    return fetches


def _copy(spark, src_root, dst_root, name):
    read_table(spark, src_root, name).write.mode("overwrite").parquet(f"{dst_root}/{name}.parquet")


@pytest.fixture(scope="module")
def landed_copy(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    src = f"{data_dir}/sf0.01"
    for name in ("fao_price_rows", "bis_price_rows", "ilo_wage_rows", "ilo_sector_rows"):
        _land_by_fetch(spark, src, root, name)
    _copy(spark, src, root, "country_codes")
    return root


def assert_exactly_equal(got, want):
    """The same rows to the last digit."""
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_food_stream_equals_batch(spark, landed_copy, tmp_path):
    got = run_food_cpi_stream(spark, landed_copy, str(tmp_path / "work"), max_files=1)
    want = P.food_cpi(Landed(spark, landed_copy))
    assert_exactly_equal(got, want)
    changes = spark.read.parquet(str(tmp_path / "work" / "changes"))
    assert changes.count() > 0


def test_house_stream_equals_batch(spark, landed_copy, tmp_path):
    got = run_house_price_stream(spark, landed_copy, str(tmp_path / "work"), max_files=1)
    L = Landed(spark, landed_copy)
    want = FD.bis_house_price_feed(L.bis_price_rows, L.country_codes)
    assert_exactly_equal(got, want)


def test_infinite_prices_count_in_batch_and_stream(spark, tmp_path):
    import datetime as dt

    from macroframe.schemas import TABLES

    inf, nan = float("inf"), float("nan")
    quarters = {"AA": [1.0, inf], "BB": [inf, -inf], "CC": [nan, 2.0], "DD": [-inf, None], "EE": [nan, None]}
    rows = [(1, dt.datetime(2024, 1, 1), "Q", area, "N", "628", f"2020-Q{k + 1}", v, None) for area, values in quarters.items() for k, v in enumerate(values)]
    spark.createDataFrame(rows, TABLES["bis_price_rows"]).write.parquet(f"{tmp_path}/bis_price_rows.parquet")
    codes = [(area * 2, area, None, None, None, None) for area in quarters]
    spark.createDataFrame(codes, TABLES["country_codes"]).write.parquet(f"{tmp_path}/country_codes.parquet")
    landed = Landed(spark, str(tmp_path))
    batch = FD.bis_house_price_feed(landed.bis_price_rows, landed.country_codes)
    assert {r.country_code: str(r.housing_price_index) for r in batch.collect()} == {"AAAA": "inf", "BBBB": "nan", "CCCC": "2.0", "DDDD": "-inf"}
    assert_exactly_equal(run_house_price_stream(spark, str(tmp_path), str(tmp_path / "work")), batch)


def test_wage_stream_equals_batch(spark, landed_copy, tmp_path):
    got = run_wage_stream(spark, landed_copy, str(tmp_path / "work"), max_files=1)
    L = Landed(spark, landed_copy)
    want = FD.wage_dedup_mean(FD.ilo_wage_feed(L.ilo_wage_rows, L.ilo_sector_rows))
    assert_exactly_equal(got, want)


def test_stream_resumes_after_stop(spark, data_dir, tmp_path):
    root, work = str(tmp_path / "landed"), str(tmp_path / "work")
    src = f"{data_dir}/sf0.01"
    _copy(spark, src, root, "country_codes")
    fetches = _land_by_fetch(spark, src, root, "fao_price_rows", newest_first=False, only=slice(0, 1))
    first = run_food_cpi_stream(spark, root, work, max_files=1).count()
    assert first > 0
    # More fetches land; the stream restarts from the same checkpoint.
    df = read_table(spark, src, "fao_price_rows")
    for f in [r.fetch_id for r in df.select("fetch_id", "fetched_at").distinct().orderBy("fetched_at").collect()]:
        if f not in fetches:
            df.where(F.col("fetch_id") == f).coalesce(1).write.mode("append").parquet(f"{root}/fao_price_rows.parquet")
    got = run_food_cpi_stream(spark, root, work, max_files=1)
    want = P.food_cpi(Landed(spark, src))
    assert_exactly_equal(got, want)
    # Running again with nothing new changes nothing.
    again = run_food_cpi_stream(spark, root, work, max_files=1)
    assert_same_rows(rows_of_spark(again), rows_of_spark(got), got.columns)


def test_food_changes_report_only_differences(spark):
    codes = spark.createDataFrame([("AAA", "1"), ("BBB", "2")], "iso3 string, m49 string")
    log = [
        ("a", 2, "1", 2020, 10.0, 1, "A", 0), ("a", 2, "1", 2021, 11.0, 1, "A", 0), ("b", 2, "2", 2020, 5.0, 1, "B", 0),
        ("a", 1, "1", 2020, 99.0, 1, "A", 1),  # an older fetch that lands late
        ("a", 3, "1", 2021, 12.0, 1, "A", 2),  # a newer fetch without 2020
    ]
    log = spark.createDataFrame(log, "area string, fetch_order long, country_code string, year int, s double, n long, name string, epoch int")
    log = log.withColumn("s", sum_parts("s"))
    assert food_changes(log.where("epoch < 2"), 1, codes).collect() == []
    found = food_changes(log, 2, codes).select("country_code", "year", "value").collect()
    assert sorted(map(tuple, found)) == [("AAA", 2020, None), ("AAA", 2021, 12.0)]
