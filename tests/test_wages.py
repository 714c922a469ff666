"""Linked surveys and wage levels on small tables, checked by what they must satisfy."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from macroframe.operators.wages import link_surveys, linked_wages, wage_levels
from macroframe.schemas import TABLES

LANDED = (1, dt.datetime(2024, 1, 1))


def test_surveys_are_linked_in_order():
    surveys = {
        "b": {1999: 5.0, 2000: 10.0, 2001: 20.0, 2002: 40.0},
        "a": {2001: 5.0, 2002: 10.0, 2003: 15.0},  # a quarter of the first one's level
        "c": {2003: 120.0, 2004: 200.0},  # shares a year only once a has come in
        "d": {1990: 1.0},
    }
    got = link_surveys(surveys)
    assert {year: (source, pytest.approx(wage), pytest.approx(link)) for year, (wage, source, link) in got.items()} == {
        1999: ("b", 5.0, 1.0), 2000: ("b", 10.0, 1.0), 2001: ("b", 20.0, 1.0), 2002: ("b", 40.0, 1.0), 2003: ("a", 60.0, 4.0), 2004: ("c", 100.0, 0.5),
    }
    assert link_surveys({"b": {1: 2.0}, "a": {1: 3.0}}) == {1: (3.0, "a", 1.0)}


def test_scaling_a_later_survey_changes_no_wage(spark):
    def row(area, source, year, value, sex="SEX_T"):
        return (*LANDED, area, source, "EAR", sex, "CUR_TYPE_LCU", str(year), str(value), None, None)

    def wages(scale):
        first = [row("AAA ", "s1", y, 100 + y % 10 * 7) for y in range(2000, 2006)]
        later = [row("AAA", "s2", y, (50 + y % 7) * scale) for y in range(2004, 2009)]
        odd = [row("AAA", "s2", 2008, "0"), row("AAA", "s2", 2008, ".."), row("AAA", "s3", 2020, 5, "SEX_M"), row("BBB", "s1", 2000, 8)]
        events = spark.createDataFrame([("AAA", 2002, 10.0), ("AAA", 2002, 10.0)], TABLES["redenominations"])
        found = linked_wages(spark.createDataFrame(first + later + odd + later[:1], TABLES["ilo_wage_rows"]), events).collect()
        return {(r.country_code, r.year, r.source): r.wage for r in found}

    once = wages(1)
    assert once[("AAA", 2001, "s1")] == 10.7 and once[("AAA", 2002, "s1")] == 114.0 and once[("BBB", 2000, "s1")] == 8.0
    assert [year for _, year, source in once if source == "s2"] == [2006, 2007, 2008]
    assert wages(1000) == pytest.approx(once)


def test_levels_fit_wages_made_of_two_effects(spark):
    pay, sectors = {"AAA": 1.0, "BBB": 2.0, "CCC": 8.0, "XXX": 5.0, "YYY": 10.0}, {"S1": 100.0, "S2": 300.0, "S3": 50.0, "S9": 70.0}
    reported = {"AAA": ["S1", "S2"], "BBB": ["S2", "S3"], "CCC": ["S3"], "XXX": ["S9"], "YYY": ["S9"]}
    rows = [(*LANDED, c, "s", "EAR", "SEX_T", s, "CUR_TYPE_PPP", "2020", str(pay[c] * sectors[s]), None, None, None, None) for c, own in reported.items() for s in own]
    rows += [(*LANDED, "AAA", "s", "EAR", "SEX_T", "ECO_SECTOR_TOTAL", "CUR_TYPE_PPP", "2020", "9", None, None, None, None)]
    names = ["fetch_id", "fetched_at", "ref_area", "source", "indicator", "sex", "classif1", "classif2", "time", "obs_value", "obs_status", "note_source", "note_classif", "note_indicator"]
    types = {f.name: f.dataType for f in TABLES["ilo_sector_rows"]}
    table = spark.createDataFrame(rows, ", ".join(f"{n} {types[n].simpleString()}" for n in names)).select(*TABLES["ilo_sector_rows"].names)
    got = {r.country_code: (pytest.approx(r.level), r.sectors, r.group_countries) for r in wage_levels(table).collect()}
    first, second = (16 ** (1 / 3), 50**0.5)
    want = {c: 100 * pay[c] / (first if c < "X" else second) for c in pay}
    assert got == {c: (want[c], len(reported[c]), 3 if c < "X" else 2) for c in pay}


def test_group_levels_have_a_mean_of_100(spark, data_dir):
    from macroframe.sources.landed import Landed

    levels = wage_levels(Landed(spark, f"{data_dir}/sf0.01").ilo_sector_rows)
    means = levels.groupBy("year", "group_countries").agg(F.avg(F.ln("level")).alias("mean")).collect()
    assert means and all(r.mean == pytest.approx(math.log(100)) for r in means)
