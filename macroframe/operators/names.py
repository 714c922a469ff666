"""Country codes for names typed by people: close matches to the known names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single blanks between words."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return names.map(plain)


def known_names(country_codes: DataFrame) -> DataFrame:
    """``known`` (a plain name) and the ``iso3`` it stands for."""
    name = F.explode(F.array("m49_name", "iso2_name", "override_name")).alias("name")
    rows = country_codes.select("iso3", name).where("name is not null").distinct()
    return rows.select("iso3", plain_name("name").alias("known")).distinct()


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Where piece ``number`` of a text of ``length`` begins (from 0), and its length."""
    begin, end = (F.floor(k * length / pieces) for k in (number, number + 1))
    return begin, end - begin


def close_pairs(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """``plain``, ``known`` and their ``distance`` for all texts at most ``max_distance`` edits apart.

    Known names are cut in one piece more than there may be edits, so at least
    one piece occurs in the other text unchanged, moved by ``max_distance``
    characters at most.  Joining on pieces finds all pairs without comparing
    each with each.
    """
    pieces = max_distance + 1
    span = lambda low, high, name: F.explode(F.sequence(F.lit(low), F.lit(high))).alias(name)
    text = lambda column, begin, size: F.substring(column, (begin + 1).cast("int"), size.cast("int"))

    texts = known.select("known").distinct().select("known", F.char_length("known").alias("length"), span(0, max_distance, "number"))
    index = texts.select("known", "length", "number", text("known", *_piece(F.col("length"), F.col("number"), pieces)).alias("piece"))

    length, probes = F.char_length("plain"), names.select("plain").where("plain is not null").distinct()
    probes = probes.select("plain", span(-max_distance, max_distance, "longer")).select("plain", (length + F.col("longer")).alias("length")).where("length >= 0")
    probes = probes.select("*", span(0, max_distance, "number")).select("*", span(-max_distance, max_distance, "moved"))
    begin, size = _piece(F.col("length"), F.col("number"), pieces)
    begin = begin + F.col("moved")
    probes = probes.where((begin >= 0) & (begin + size <= length)).select("plain", "length", "number", text("plain", begin, size).alias("piece")).distinct()

    pairs = probes.join(index, ["length", "number", "piece"]).select("plain", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("plain", "known", max_distance)).where("distance >= 0")


def match_country_names(names: DataFrame, country_codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """The country code for every distinct ``name``, even if it is slightly misspelt.

    ``distance`` is the fewest characters to insert, delete or replace to get a
    known name, null if it takes more than ``max_distance``.  Case, accents and
    outer blanks don't count.  ``candidates`` countries are that close; only a
    single one gives an ``iso3``.  A null name matches nothing.
    """
    plain = names.select("name").distinct().withColumn("plain", plain_name("name"))
    known = known_names(country_codes)
    close = close_pairs(plain, known, max_distance).join(known, "known")
    at = close.groupBy("plain", "distance").agg(F.count_distinct("iso3").alias("candidates"), F.min("iso3").alias("iso3"))
    nearest = at.groupBy("plain").agg(F.min(F.struct("distance", "candidates", "iso3")).alias("best"))
    matched = plain.join(nearest, "plain", "left")
    code = F.when(F.col("best.candidates") == 1, F.col("best.iso3"))
    return matched.select("name", code.alias("iso3"), "best.distance", F.coalesce("best.candidates", F.lit(0).cast("long")).alias("candidates"))
