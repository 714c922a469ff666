"""Steady-growth periods, misspelt names and rates as of a year, against plain Python."""

import itertools
import math
import random
import unicodedata

import pytest

from macroframe.operators.currency import usd_from_latest_rate
from macroframe.operators.names import match_country_names
from macroframe.operators.regimes import best_periods, growth_regimes

PANEL = "country_code string, indicator_type string, year int, value double"


def cheapest_cut(changes, penalty):
    """The best of all ways to cut, tried one by one."""
    def cost(part):
        mean = math.fsum(part) / len(part)
        return penalty + math.fsum((x - mean) ** 2 for x in part)

    n = len(changes)
    ways = [(0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
    return list(min(ways, key=lambda way: (round(sum(cost(changes[a:b]) for a, b in zip(way, (*way[1:], n))), 10), len(way), way)))


@pytest.mark.parametrize("penalty", [0.0, 0.01, 0.05, 1.0])
def test_periods_are_the_cheapest_of_all(penalty):
    r = random.Random(7)
    for _ in range(60):
        changes = [r.choice([0.0, 0.1, 0.5, -0.2]) for _ in range(r.randint(1, 9))]
        assert best_periods(changes, penalty) == cheapest_cut(changes, penalty)


def test_regimes_of_odd_series(spark):
    grows = {2000 + k: 100 * (1.02**k if k < 6 else 1.02**5 * 1.5 ** (k - 5)) for k in range(12) if k != 3}
    rows = [("AAA", "cpi", y, v) for y, v in grows.items()] + [("BBB", "cpi", y, 7 * v) for y, v in grows.items()]
    rows += [("CCC", "cpi", 2000, 1.0), ("CCC", "cpi", 2002, 2.0), ("DDD", "cpi", 2000, None), ("DDD", "cpi", 2001, -1.0), ("DDD", "cpi", 2002, float("inf"))]
    got = {(r.country_code, r.first_year): (r.last_year, r.changes, round(r.mean_change, 9)) for r in growth_regimes(spark.createDataFrame(rows, PANEL)).collect()}
    want = {2001: (2005, 3, round(math.log(1.02), 9)), 2006: (2011, 6, round(math.log(1.5), 9))}
    assert got == {(code, year): row for code in ("AAA", "BBB") for year, row in want.items()}
    assert growth_regimes(spark.createDataFrame([], PANEL)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_names_match_like_all_pairs(spark, max_distance):
    r = random.Random(max_distance)
    known = ["Côte d'Or", "Niger", "Nigeria", "Mali", "Malia", "Oman", "U", "", "São  Tomé", "Åland", "ÖSTERREICH", "Guinea", "Guinea Sur", "日本国"]
    codes = [(f"C{k:02}", None, None, name, known[-k] if k % 3 == 0 else None, None) for k, name in enumerate(known)]
    names = {*known, None, " niger ", "NIGER\t", "Cote dOr"}
    for name in known * 12:
        letters = list(name)
        for _ in range(r.randint(1, 4)):
            at = r.randint(0, len(letters))
            letters[at : at + r.randint(0, 1)] = r.choice(["", "a", "é", "r", " "])
        names.add("".join(letters))
    plain = lambda t: " ".join("".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M")).lower().split())
    want = {}
    for name in names:
        near = {} if name is None else {}
        for iso3, _, _, *others in codes:
            for other in others:
                if name is not None and other is not None and (d := edits(plain(name), plain(other))) <= max_distance:
                    near.setdefault(d, set()).add(iso3)
        least = min(near, default=None)
        found = near.get(least, set())
        want[name] = (min(found) if len(found) == 1 else None, least, len(found))
    lookup = spark.createDataFrame(codes, "iso3 string, iso2 string, m49 string, m49_name string, iso2_name string, override_name string")
    got = match_country_names(spark.createDataFrame([(n,) for n in names] * 2, "name string"), lookup, max_distance).collect()
    assert len(got) == len(names)
    assert {r.name: (r.iso3, r.distance, r.candidates) for r in got} == want


def test_latest_rate_that_is_recent_enough(spark):
    r = random.Random(3)
    rates = {(c, y): r.choice([0.0, 2.0, 3.5]) for c in ("AAA", "BBB") for y in range(1990, 2020) if r.random() < 0.4}
    panel = [(c, i, y, r.choice([None, 0.0, 10.0])) for c in ("AAA", "BBB", "CCC") for i in ("cpi", "wage") for y in range(1988, 2026)]
    panel += panel[:5] + [(None, "cpi", 2000, 1.0)]
    table = spark.createDataFrame([(*k, v) for k, v in rates.items()], "country_code string, year int, exchange_rate double")
    for max_age in (0, 3, 50):
        want = []
        for code, indicator, year, value in panel:
            found = max((y for (c, y), rate in rates.items() if c == code and rate and year - max_age <= y <= year), default=None)
            rate = rates.get((code, found))
            want.append((code, indicator, year, value, found, rate, round(value / rate, 4) if rate and value is not None else None))
        got = usd_from_latest_rate(spark.createDataFrame(panel, PANEL), table, max_age).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
