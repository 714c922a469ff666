"""SDMX-JSON decoding against a plain Python decoder of the same messages."""

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest

from macroframe.operators import feeds as FD
from macroframe.sources.landed import Landed


def _decode(body):
    try:
        m = json.loads(body)
    except ValueError:
        return []
    data = m["data"]
    dims = data["structures"][0]["dimensions"]
    series_dims = dims["series"]
    times = dims["observation"][0]["values"]
    ids = [d["id"] for d in series_dims]
    out = []
    for key, s in data["dataSets"][0]["series"].items():
        parts = key.split(":")
        codes = {d["id"]: d["values"][int(p)] for d, p in zip(series_dims, parts)}
        for ok, ov in s.get("observations", {}).items():
            value = ov[0] if isinstance(ov, list) else ov
            area = codes.get("REF_AREA", {})
            unit = codes.get("UNIT_MEASURE") if "UNIT_MEASURE" in ids else None
            out.append((key, area.get("id"), area.get("name"), unit["id"] if unit else None,
                        "UNIT_MEASURE" in ids, times[int(ok)]["name"], value))
    return out


@pytest.fixture(scope="module")
def messages(data_dir):
    return duckdb.sql(
        f"SELECT message_id, fetched_at, body FROM '{data_dir}/sf0.01/oecd_messages.parquet'"
    ).fetchall()


def test_observations_match_python_decoder(spark, data_dir, messages):
    want = sorted(
        (mid, key, area, unit, tp, float(v))
        for mid, _, body in messages
        for key, area, _, unit, _, tp, v in _decode(body)
        if v is not None
    )
    df = FD.sdmx_observations(Landed(spark, f"{data_dir}/sf0.01").oecd_messages)
    got = sorted(tuple(r) for r in df.collect())
    assert got == want


def test_wage_feed_matches_python_decoder(spark, data_dir, messages):
    latest = {}
    decoded = {}
    for mid, at, body in messages:
        decoded[mid] = _decode(body)
        for _, area, *_ in decoded[mid]:
            if area is not None and (area not in latest or (at, mid) > latest[area]):
                latest[area] = (at, mid)
    acc = defaultdict(list)
    names = {}
    for area, (_, mid) in latest.items():
        for key, a, name, unit, has_unit, tp, v in decoded[mid]:
            if a != area or v is None or not tp.isdigit() or int(tp) == 0:
                continue
            if has_unit and unit != "USD_PPP":
                continue
            acc[(area, int(tp))].append(float(v))
            names[(area, int(tp))] = min(names.get((area, int(tp)), name), name)
    want = {k: (names[k], sum(v) / len(v)) for k, v in acc.items()}
    df = FD.oecd_wage_feed(Landed(spark, f"{data_dir}/sf0.01").oecd_messages)
    got = {(r.country_code, r.year): (r.country_name, r.avg_annual_wage_usd) for r in df.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_broken_message_gives_no_rows(spark):
    # A made-up, truncated message body.
    df = spark.createDataFrame([(1, None, '{"data": {"dataSets": [')], "message_id long, fetched_at timestamp, body string")
    assert FD.sdmx_observations(df).count() == 0


def _message(series: dict) -> str:
    """A message with two areas and one year, made up for the test."""
    areas = {"id": "REF_AREA", "values": [{"id": "AAA", "name": "Aland"}, {"id": "BBB", "name": "Beland"}]}
    years = {"id": "TIME_PERIOD", "values": [{"id": "2020", "name": "2020"}]}
    dims = {"series": [areas], "observation": [years]}
    return json.dumps({"data": {"dataSets": [{"series": series}], "structures": [{"dimensions": dims}]}})


def test_latest_message_counts_even_without_observations(spark):
    old = _message({"0": {"observations": {"0": [1.0]}}, "1": {"observations": {"0": [2.0]}}})
    new = _message({"0": {"observations": {}}})
    rows = [(1, dt.datetime(2024, 1, 1), old), (2, dt.datetime(2024, 1, 2), new), (3, dt.datetime(2024, 1, 3), new + " end")]
    messages = spark.createDataFrame(rows, "message_id long, fetched_at timestamp, body string")
    assert [(r.country_code, r.avg_annual_wage_usd) for r in FD.oecd_wage_feed(messages).collect()] == [("BBB", 2.0)]


def test_ilo_wages_fill_in_only_for_countries_without_oecd_wages(spark):
    oecd = spark.createDataFrame([("AAA", 2020, 10.0)], "country_code string, year int, avg_annual_wage_usd double")
    at = dt.datetime(2024, 1, 1)
    wage = lambda area, year, value: (1, at, area, "SEX_T", "CUR_TYPE_PPP", year, value)
    ilo = [wage("AAA", "2021", "5"), wage(" BBB", "2021", "2"), wage(" BBB", "2021", "4"), wage("XX", "2021", "4"), wage("BBB", "2022", "..")]
    columns = "fetch_id long, fetched_at timestamp, ref_area string, sex string, classif1 string, time string, obs_value string"
    found = FD.world_wages_ppp(oecd, spark.createDataFrame(ilo, columns)).collect()
    assert sorted(map(tuple, found)) == [("AAA", 2020, 10.0, "OECD"), ("BBB", 2021, 36.0, "ILOSTAT")]
