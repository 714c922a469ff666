"""Fixed schemas of the landed feed tables, the lookups and the panel.

Landed tables are always read with these schemas, never inferred, so a feed
that drifts fails loudly at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_FETCH = [
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]

_ID_VALUE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]
)

WB_RECORDS = T.StructType(
    _FETCH
    + [
        T.StructField("page", T.IntegerType()),
        T.StructField("indicator", _ID_VALUE),
        T.StructField("country", _ID_VALUE),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.IntegerType()),
    ]
)

FAO_PRICE_ROWS = T.StructType(
    _FETCH
    + [
        T.StructField("area_code", T.IntegerType()),
        T.StructField("area_code_m49", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("item_code", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("months_code", T.IntegerType()),
        T.StructField("months", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("flag", T.StringType()),
    ]
)

BIS_PRICE_ROWS = T.StructType(
    _FETCH
    + [
        T.StructField("freq", T.StringType()),
        T.StructField("ref_area", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit_measure", T.StringType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("obs_value", T.DoubleType()),
        T.StructField("obs_status", T.StringType()),
    ]
)

_ILO_COMMON = [
    T.StructField("ref_area", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("classif1", T.StringType()),
]

ILO_WAGE_ROWS = T.StructType(
    _FETCH
    + _ILO_COMMON
    + [
        T.StructField("time", T.StringType()),
        T.StructField("obs_value", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("note_source", T.StringType()),
    ]
)

ILO_SECTOR_ROWS = T.StructType(
    _FETCH
    + _ILO_COMMON
    + [
        T.StructField("classif2", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("obs_value", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("note_classif", T.StringType()),
        T.StructField("note_indicator", T.StringType()),
        T.StructField("note_source", T.StringType()),
    ]
)

OECD_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

COUNTRY_CODES = T.StructType(
    [
        T.StructField("iso3", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("m49", T.StringType()),
        T.StructField("m49_name", T.StringType()),
        T.StructField("iso2_name", T.StringType()),
        T.StructField("override_name", T.StringType()),
    ]
)

REDENOMINATIONS = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("switch_year", T.IntegerType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

EURO_ADOPTIONS = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("adoption_year", T.IntegerType()),
        T.StructField("units_per_eur", T.DoubleType()),
    ]
)

LANDED = {
    "wb_records": WB_RECORDS,
    "fao_price_rows": FAO_PRICE_ROWS,
    "bis_price_rows": BIS_PRICE_ROWS,
    "ilo_wage_rows": ILO_WAGE_ROWS,
    "ilo_sector_rows": ILO_SECTOR_ROWS,
    "oecd_messages": OECD_MESSAGES,
}

LOOKUPS = {
    "country_codes": COUNTRY_CODES,
    "redenominations": REDENOMINATIONS,
    "euro_adoptions": EURO_ADOPTIONS,
}

TABLES = {**LANDED, **LOOKUPS}

# Feed tables whose rows carry fetch_id / fetched_at.
FETCHED_FEEDS = (
    "wb_records",
    "fao_price_rows",
    "bis_price_rows",
    "ilo_wage_rows",
    "ilo_sector_rows",
)

PANEL = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("value", T.DoubleType(), False),
        T.StructField("value_rebased", T.DoubleType()),
        T.StructField("value_usd", T.DoubleType()),
        T.StructField("indicator_type", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

PANEL_COLUMNS = [f.name for f in PANEL.fields]
PANEL_KEY = ["country_code", "year", "indicator_type"]
