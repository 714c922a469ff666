"""Estimates of unpublished values on made-up series."""

import math
import random

from macroframe.operators.nowcast import panel_nowcast

PANEL = "country_code string, indicator_type string, year int, value double"


def test_steady_and_odd_series(spark):
    rows = [("AAA", "cpi", year, 100 * 1.05 ** (year - 2010)) for year in range(2010, 2021) if year != 2019]
    rows += [("AAA", "cpi", 2021, None), ("AAA", "cpi", 2022, float("inf")), ("AAA", "cpi", 2023, -1.0)]
    rows += [("BBB", "cpi", year, 5.0) for year in range(2015, 2020)]  # too short
    rows += [("CCC", "wage", year, 7.0) for year in range(2018, 2028)]  # known beyond the year asked for
    rows += [("DDD", "fx", 2000 + k, 10.0 ** (300 if k % 2 else -300)) for k in range(8)]
    got = panel_nowcast(spark.createDataFrame(rows, PANEL), as_of_year=2023).collect()
    steady = {(r.kind, r.year): r for r in got if r.country_code == "AAA"}
    assert set(steady) == {("test", 2020), ("forecast", 2021), ("forecast", 2022), ("forecast", 2023)}
    for (kind, year), r in steady.items():
        assert math.isclose(r.estimate, 100 * 1.05 ** (year - 2010), rel_tol=1e-9)
        assert (r.actual is None) == (kind == "forecast")
    assert [(r.kind, r.year) for r in got if r.country_code == "CCC"] == [("test", 2027)]
    assert {r.country_code for r in got} == {"AAA", "CCC", "DDD"}
    assert all(0 < r.low <= r.estimate <= r.high < math.inf for r in got)
    assert panel_nowcast(spark.createDataFrame([], PANEL)).count() == 0


def test_bounds_hold_four_times_in_five_and_ignore_the_tested_year(spark):
    r = random.Random(1)
    rows = []
    for k in range(400):
        level, pace = 4.0, r.uniform(0, 0.1)
        for year in range(1995, 2021):
            level += r.gauss(pace, 0.01 * (1 + k % 5))
            rows.append((f"C{k}", "cpi", year, math.exp(level)))

    def tests(rows):
        found = panel_nowcast(spark.createDataFrame(rows, PANEL)).where("kind = 'test'").collect()
        return {row.country_code: row for row in found}

    found = tests(rows)
    assert 0.75 <= sum(row.low <= row.actual <= row.high for row in found.values()) / 400 <= 0.85
    changed = tests([(c, i, year, value * 3 if year == 2020 else value) for c, i, year, value in rows])
    assert all(math.isclose(changed[c].high, row.high, rel_tol=1e-12) and changed[c].estimate == row.estimate for c, row in found.items())
