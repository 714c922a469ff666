"""Small hand-worked cases for the operators, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macroframe.operators import countries as C
from macroframe.operators import currency as X
from macroframe.operators import feeds as FD
from macroframe.operators import reports as R
from macroframe.operators import series as S
from macroframe.operators import views as V
from macroframe.operators.search import fao_area_search, fao_area_search_many

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 1, 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_redenominate_divides_before_switch_and_rounds(spark):
    events = spark.createDataFrame(
        [("BLR", 2000, 1000.0), ("BLR", 2016, 10000.0), ("BLR", 2016, 10000.0), ("ZWE", 2006, 1e3),
         ("ZWE", 2008, 1e10), ("ZWE", 2009, 1e12)],
        "country_code string, switch_year int, factor double",
    )
    wages = spark.createDataFrame(
        [("BLR", 1999, 5e6), ("BLR", 2000, 5e6), ("BLR", 2016, 5e6), ("ZWE", 2005, 1000.0), ("ROU", 2004, 80.123456)],
        "country_code string, year int, value double",
    )
    out = rows(X.redenominate(wages, events), "country_code", "year", "value")
    assert out == [("BLR", 1999, 0.5), ("BLR", 2000, 500.0), ("BLR", 2016, 5e6), ("ROU", 2004, 80.123456),
                   ("ZWE", 2005, 0.0)]


def test_fx_euro_adjust_and_usd(spark):
    fx = spark.createDataFrame([("DEU", 1998, 1.7597), ("DEU", 1999, 0.94)], "country_code string, year int, exchange_rate double")
    euro = spark.createDataFrame([("DEU", 1999, 1.95583)], "country_code string, adoption_year int, units_per_eur double")
    out = dict(((r.year), r.exchange_rate) for r in X.fx_table(fx, euro).collect())
    assert round(out[1998], 5) == 0.89972 and out[1999] == 0.94
    panel = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 10.0), ("A", 3, 10.0)], "country_code string, year int, value double")
    rates = spark.createDataFrame([("A", 1, 4.0), ("A", 2, 0.0)], "country_code string, year int, exchange_rate double")
    assert rows(X.to_usd(panel, rates), "year", "value_usd") == [(1, 2.5), (2, None), (3, None)]


def test_m49_by_integer_and_exact(spark):
    codes = spark.createDataFrame(
        [("USA", "US", "840", None, None, None), ("BRA", "BR", "76", None, None, None), ("BMU", "BM", "60", None, None, None),
         ("NUL", "NL", None, "Nowhere", None, None)],
        "iso3 string, iso2 string, m49 string, m49_name string, iso2_name string, override_name string",
    )
    fao = spark.createDataFrame([("'840",), ("'076",), ("60",), ("999",), (None,), (' "060" ',)], "area_code_m49 string")
    out = rows(C.m49_to_iso3(fao, codes), "raw_code", "iso3", "exact_iso3")
    assert out == [(' "060" ', "BMU", None), ("'076", "BRA", None), ("'840", "USA", "USA"), ("60", "BMU", "BMU"),
                   ("999", None, None)]


def test_names_and_three_letter_filter(spark):
    codes = spark.createDataFrame(
        [("USA", "US", "840", "United States", None, None), ("ARM", "AM", None, "Armenia", None, None),
         ("GBR", "GB", "826", "UK", None, "United Kingdom")],
        "iso3 string, iso2 string, m49 string, m49_name string, iso2_name string, override_name string",
    )
    dim = C.country_name_dim(codes)
    assert rows(dim, "iso3", "name") == [("GBR", "United Kingdom"), ("USA", "United States")]
    df = spark.createDataFrame([("USA", ""), ("ARM", ""), ("USA", "US"), ("GBR", None)], "country_code string, country_name string")
    assert rows(C.fill_country_name(df, dim), "country_code", "country_name") == [
        ("ARM", ""), ("GBR", "United Kingdom"), ("USA", "US"), ("USA", "United States")]
    codes3 = spark.createDataFrame([("USA",), ("WLD",), ("XM",)], "country_code string")
    assert rows(C.three_letter_codes(codes3), "country_code") == [("USA",), ("WLD",)]


def _bis(spark, data):
    return spark.createDataFrame(
        [(1, T0, "Q", area, "N", "628", tp, v, None) for area, tp, v in data],
        "fetch_id long, fetched_at timestamp, freq string, ref_area string, value string, unit_measure string, "
        "time_period string, obs_value double, obs_status string",
    )


def test_bis_quarterly_to_annual(spark):
    codes = spark.createDataFrame(
        [("NAM", "NA", "516", None, None, None)],
        "iso3 string, iso2 string, m49 string, m49_name string, iso2_name string, override_name string",
    )
    bis = _bis(spark, [("NA", "2020-Q1", 100.0), ("NA", "2020-Q2", None), ("NA", "2020-Q3", 103.0),
                       ("NA", "2020-Q4", float("nan")), ("NA", "n/a", 5.0), ("NA", "2021 ", 7.0)])
    out = rows(FD.bis_house_price_feed(bis, codes), "country_code", "country_name", "year", "housing_price_index")
    assert out == [("NAM", "NAM", 2020, 101.5), ("NAM", "NAM", 2021, 7.0)]


def _sector(spark, data):
    return spark.createDataFrame(
        [(1, T0, area, "S", "I", sex, "ECO_SECTOR_TOTAL", "CUR_TYPE_LCU", time, v, None, None, None, None)
         for area, sex, time, v in data],
        "fetch_id long, fetched_at timestamp, ref_area string, source string, indicator string, sex string, "
        "classif1 string, classif2 string, time string, obs_value string, obs_status string, note_classif string, "
        "note_indicator string, note_source string",
    )


def test_wage_sex_fallback(spark):
    data = [("AAA", "SEX_T", "2000", "10"), ("AAA", "SEX_T", "2000", "20"), ("AAA", "SEX_M", "2000", "99"),
            ("BBB", "SEX_M", "2000", "100"), ("BBB", "SEX_M", "2000", " 120 "), ("BBB", "SEX_F", "2000", "80"),
            ("CCC", "SEX_M", "2000", "100"),
            ("DDD", "SEX_T", " 2001 ", "nan"), ("DDD", "SEX_T", "2001", "1,234.5"), ("DDD", "SEX_T", "", "5"),
            ("DDD ", "SEX_T", "2001", "..")]
    out = rows(FD.wage_sex_fallback(_sector(spark, data)), "country_code", "year", "gross_wage", "is_fallback")
    assert out == [("AAA", 2000, 15.0, False), ("BBB", 2000, 95.0, True)]


def test_wage_dedup_mean_weighs_sector_once(spark):
    primary = spark.createDataFrame(
        [(1, T0, "AAA", "S", "I", "SEX_T", "CUR_TYPE_LCU", "2000", v, None, None) for v in ("10", "20")],
        "fetch_id long, fetched_at timestamp, ref_area string, source string, indicator string, sex string, "
        "classif1 string, time string, obs_value string, obs_status string, note_source string",
    )
    sector = _sector(spark, [("AAA", "SEX_T", "2000", "50"), ("AAA", "SEX_T", "2000", "70")])
    out = rows(FD.wage_dedup_mean(FD.ilo_wage_feed(primary, sector)), "country_code", "year", "value")
    assert out == [("AAA", 2000, 30.0)]


def test_latest_fetch_wins_even_when_landed_late(spark):
    # fetch 2 has the larger id but the older time: fetch 1 is the current one.
    sector = spark.createDataFrame(
        [(1, T1, "AAA", "S", "I", "SEX_T", "ECO_SECTOR_TOTAL", "CUR_TYPE_LCU", "2000", "10", None, None, None, None),
         (2, T0, "AAA", "S", "I", "SEX_T", "ECO_SECTOR_TOTAL", "CUR_TYPE_LCU", "2000", "99", None, None, None, None),
         (3, T1, "BBB", "S", "I", "SEX_T", "ECO_SECTOR_TOTAL", "CUR_TYPE_LCU", "2000", "1", None, None, None, None),
         (4, T1, "BBB", "S", "I", "SEX_T", "ECO_SECTOR_TOTAL", "CUR_TYPE_LCU", "2000", "2", None, None, None, None)],
        _sector(spark, []).schema,
    )
    out = rows(FD.wage_sex_fallback(sector), "country_code", "gross_wage")
    assert out == [("AAA", 10.0), ("BBB", 2.0)]


def test_sparse_series_and_rebasing(spark):
    panel = spark.createDataFrame(
        [("X", "monthly_wage", 2000, 1.0), ("X", "monthly_wage", 2001, 1.0), ("X", "cpi", 2000, 5.0),
         ("Y", "monthly_wage", 2000, 1.0), ("Y", "monthly_wage", 2001, 1.0), ("Y", "monthly_wage", 2002, 1.0)],
        "country_code string, indicator_type string, year int, value double",
    )
    kept = rows(S.drop_sparse_series(panel), "country_code", "indicator_type")
    assert kept == [("X", "cpi")] + [("Y", "monthly_wage")] * 3
    series = spark.createDataFrame(
        [("A", "cpi", 2015, 50.0), ("A", "cpi", 2016, 200.0), ("B", "cpi", 2015, 1.0), ("C", "cpi", 2016, 0.0),
         ("C", "cpi", 2017, 3.0)],
        "country_code string, indicator_type string, year int, value double",
    )
    out = rows(S.rebase_fixed_year(series), "country_code", "year", "value_rebased")
    assert out == [("A", 2015, 25.0), ("A", 2016, 100.0), ("B", 2015, None), ("C", 2016, None), ("C", 2017, None)]
    first = spark.createDataFrame([("A", "cpi", 2001, 40.0), ("A", "cpi", 2003, 50.0)],
                                  "country_code string, indicator_type string, year int, value double")
    assert rows(S.rebase_first_year(first), "year", "index_value") == [(2001, 100.0), (2003, 125.0)]


def _scan(spark, data):
    return spark.createDataFrame(
        [(c, "n" + c, y, v, u, i) for c, i, y, v, u in data],
        "country_code string, country_name string, year int, value double, value_usd double, indicator_type string",
    )


def test_country_view_base_is_latest_first_year(spark):
    scan = _scan(spark, [("X", "cpi", 2000, 1.0, None), ("X", "cpi", 2001, 2.0, None), ("X", "cpi", 2002, 4.0, None),
                         ("X", "monthly_wage", 2001, 10.0, None), ("X", "monthly_wage", 2002, 20.0, None),
                         ("X", "housing_price_index", 2000, 5.0, None), ("X", "housing_price_index", 2002, 6.0, None)])
    out = V.country_view(scan, "X")
    got = {(r.indicator_type, r.year): (r.base_year, r.index_value) for r in out.collect()}
    assert got[("cpi", 2002)] == (2001, 200.0)
    assert got[("monthly_wage", 2002)] == (2001, 200.0)
    assert got[("housing_price_index", 2002)] == (2001, None)
    assert V.country_view(scan, "NOPE").count() == 0


def test_compare_base_is_relational_division(spark):
    scan = _scan(spark, [("X", "cpi", 2000, 1.0, None), ("X", "cpi", 2002, 2.0, None),
                         ("Y", "cpi", 2001, 1.0, None), ("Y", "cpi", 2002, 4.0, None)])
    out = V.compare_countries(scan, "cpi", ["X", "Y", "Y"])
    assert {r.base_year for r in out.collect()} == {2002}
    scan2 = _scan(spark, [("X", "cpi", 2000, 1.0, None), ("Y", "cpi", 2001, 1.0, None)])
    out2 = V.compare_countries(scan2, "cpi", ["X", "Y"])
    assert {(r.base_year, r.index_value) for r in out2.collect()} == {(None, None)}
    missing = V.missing_countries(scan2, "cpi", ["X", "Z"])
    assert rows(missing, "country_code", "country_label") == [("Z", "Z — ")]


def test_compare_usd_drops_rows_without_usd(spark):
    scan = _scan(spark, [("X", "cpi", 2000, 1.0, 10.0), ("X", "cpi", 2001, 2.0, None),
                         ("Y", "cpi", 2000, 3.0, None), ("Y", "cpi", 2001, 4.0, 8.0)])
    out = V.compare_countries(scan, "cpi", ["X", "Y"], use_usd=True)
    got = rows(out, "country_code", "year", "measure", "base_year", "index_value")
    # base year 2000 is chosen before the USD filter, so Y has no base row left
    assert got == [("X", 2000, 10.0, 2000, 100.0), ("Y", 2001, 8.0, 2000, None)]


def test_fao_area_search_prefers_code_tier_then_most_rows(spark):
    cand = spark.createDataFrame(
        [(1, "840", "Alpha", 2000, 1, 1.0, "Food", "FAOSTAT")] * 2
        + [(840, "123", "Beta", 2000, 1, 1.0, "Food", "FAOSTAT")] * 3
        + [(7, "777", "Gamma Islands", 2000, 1, 1.0, "Food", "FAOSTAT")],
        "area_code int, country_code string, country_name string, year int, months_code int, cpi_food double, "
        "indicator string, source string",
    )
    assert {r.country_code for r in fao_area_search(cand, " '840' ").collect()} == {"123"}
    assert {r.country_code for r in fao_area_search(cand, "islands").collect()} == {"777"}
    assert fao_area_search(cand, "nothing").count() == 0


def test_panel_overview_of_empty_panel(spark):
    empty = spark.createDataFrame([], "country_code string, year int, indicator_type string")
    r = R.panel_overview(empty).first()
    assert (r.rows, r.countries, r.indicators, r.first_year, r.last_year) == (0, 0, 0, 0, 0)


def test_series_gaps_and_coverage(spark):
    panel = spark.createDataFrame(
        [("A", "cpi", y, 1.0, None, 1.0) for y in (2000, 2003, 2004, 2006)],
        "country_code string, indicator_type string, year int, value double, value_usd double, value_rebased double",
    )
    gaps = rows(S.series_gaps(panel), "year", "prev_year", "next_year")
    assert gaps == [(2001, 2000, 2003), (2002, 2000, 2003), (2005, 2004, 2006)]
    cov = S.series_coverage(panel).first()
    assert (cov.rows, cov.missing_years, cov.usd_rows, cov.rebased_rows) == (4, 3, 0, 4)


def test_quarantine_reasons(spark):
    bis = _bis(spark, [("NA", "n/a", float("nan")), ("NA", "2020-Q1", 1.0)])
    got = rows(R.quarantined_rows(bis, "bis_price_rows"), "time_period", "reason")
    assert got == [("n/a", "bad_period"), ("n/a", "nan_value")]


def test_first_year_cohorts_sample(spark):
    cov = spark.createDataFrame([(f"C{i:02d}", 1, 1990, 2000) for i in range(12)] + [("Z", 1, 1995, 1999)],
                                "country_code string, records long, first_year int, last_year int")
    out = {r.first_year: r for r in R.first_year_cohorts(cov).collect()}
    assert out[1990].countries == 12 and out[1990].has_more
    assert out[1990].sample == ", ".join(f"C{i:02d}" for i in range(10))
    assert out[1995].sample == "Z" and not out[1995].has_more


def test_oecd_and_ilo_wages_side_by_side(spark):
    oecd = spark.createDataFrame([("AAA", 2020, 24.0), ("BBB", 2020, 9.0)], "country_code string, year int, avg_annual_wage_usd double")
    panel = spark.createDataFrame(
        [("AAA", 2020, "monthly_wage", 1.0), ("AAA", 2020, "cpi", 7.0), ("BBB", 2020, "monthly_wage", None)],
        "country_code string, year int, indicator_type string, value_usd double",
    )
    assert list(map(tuple, R.oecd_vs_ilo_wages(oecd, panel).collect())) == [("AAA", 2020, 24.0, 1.0, 12.0, 2.0)]


def test_search_for_many_terms(spark):
    cand = spark.createDataFrame(
        [(1, "840", "Alpha", 2000, 1, 1.0, "Food", "FAOSTAT")] * 2
        + [(840, "123", "Béta (the)", 2000, 1, 1.0, "Food", "FAOSTAT")] * 3
        + [(7, "777", None, 2000, 1, 1.0, "Food", "FAOSTAT")],
        "area_code int, country_code string, country_name string, year int, months_code int, cpi_food double, "
        "indicator string, source string",
    )
    terms = [" '840' ", "BÉTA", "beta", "alpha|béta", "(", " '' ", "777", "777", "nothing", None]
    got = {}
    for r in fao_area_search_many(cand, spark.createDataFrame([(t,) for t in terms], "term string")).collect():
        got.setdefault(r.term, []).append(r.country_code)
    none = [None]
    assert got == {" '840' ": ["123"] * 3, "BÉTA": ["123"] * 3, "beta": none, "alpha|béta": ["123"] * 3, "(": none,
                   " '' ": none, "777": ["777"], "nothing": none, None: none}


def test_late_fetches_across_ranges(spark):
    """Every second fetch landed before its forerunner; ids are far apart or next to one another."""
    ids = [k * k for k in range(60)]
    times = [T0 + dt.timedelta(hours=k + (3 if k % 2 == 0 else 0)) for k in range(60)]
    fetches = spark.createDataFrame([("a", i, t) for i, t in zip(ids, times)] + [("b", 5, T0)], "feed string, fetch_id long, fetched_at timestamp")
    want = {("a", i): max(times[:k], default=None) for k, i in enumerate(ids)} | {("b", 5): None}
    assert {(r.feed, r.fetch_id): r._latest_before for r in R.with_latest_before(fetches, ranges=7).collect()} == want
