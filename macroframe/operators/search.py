"""Finding countries' food CPI rows by code or by name."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.functions import clean_code

FOOD_COLUMNS = ["country_code", "country_name", "year", "months_code", "cpi_food", "indicator", "source"]


def clean_term(term: str) -> str:
    """Strip white space, then apostrophes and double quotes."""
    return term.strip().strip("'\"")


def fao_area_search(candidates: DataFrame, term: str) -> DataFrame:
    """All food CPI rows of the one FAO area that best matches ``term``.

    ``candidates`` are food CPI records with their ``area_code``.  First
    tier: areas whose cleaned M49 code or FAO area number equals the term.
    Only when no area is in the first tier: areas whose name matches the
    term as a case-insensitive regular expression.  Among matches the area
    with most rows wins, ties going to the smallest M49 code, then
    the smallest area code.  Per-area
    counts are a partial aggregate and the winner a global one, so the
    search is two small aggregations and a broadcast semi join.
    """
    t = clean_term(term)
    code_hit = (F.col("country_code") == t) | (F.col("area_code").cast("string") == t)
    name_hit = F.coalesce(F.col("country_name").rlike("(?iu)" + t), F.lit(False)) if t else F.lit(True)
    per_area = candidates.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("country_code").alias("m49"),
        F.bool_or(code_hit).alias("code_hit"),
        F.bool_or(name_hit).alias("name_hit"),
    )
    tiered = per_area.withColumn(
        "tier", F.when(F.col("code_hit"), F.lit(1)).when(F.col("name_hit"), F.lit(2))
    ).where(F.col("tier").isNotNull())
    best = tiered.agg(
        F.min_by("area_code", F.struct("tier", (-F.col("rows")).alias("neg_rows"), "m49", "area_code")).alias("area_code")
    ).where(F.col("area_code").isNotNull())
    return candidates.join(F.broadcast(best), "area_code", "left_semi").select(*FOOD_COLUMNS)


def fao_area_search_many(candidates: DataFrame, terms: DataFrame) -> DataFrame:
    """What ``fao_area_search`` finds for each distinct text in the column ``term`` of ``terms``.

    A term without a match, or empty once cleaned, gives one row with nulls.
    One that is no valid regular expression matches no name.  The publisher's
    areas are a short list of fixed length, so their names go to every task
    that holds terms; candidates are joined only with the areas found.
    """
    spelled = candidates.groupBy("area_code", "country_code", "country_name").agg(F.count(F.lit(1)).alias("n"))
    areas = spelled.groupBy("area_code").agg(F.sum("n").alias("rows"), F.min("country_code").alias("m49"))
    wanted = terms.select("term").distinct().withColumn("_text", clean_code("term"))
    codes = spelled.select("area_code", F.explode(F.array("country_code", F.col("area_code").cast("string"))).alias("_text"))
    by_code = wanted.where("_text != ''").join(codes.distinct(), "_text").select("term", "area_code", F.lit(1).alias("tier"))

    names = [tuple(r) for r in spelled.where("country_name is not null").select("area_code", "country_name").distinct().collect()]

    def named(text: str | None) -> list[int]:
        try:
            matches = re.compile(text, re.IGNORECASE).search if text else None
        except re.error:
            return []
        return sorted({area for area, name in names if matches(name)}) if matches else []

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"term": batch["term"], "area_code": batch["_text"].map(named)})

    by_name = wanted.mapInPandas(match, "term string, area_code array<int>").select("term", F.explode("area_code").alias("area_code"), F.lit(2).alias("tier"))
    order = F.struct("tier", (-F.col("rows")).alias("fewest"), "m49", "area_code")
    best = by_code.union(by_name).join(areas, "area_code").groupBy("term").agg(F.min_by("area_code", order).alias("area_code"))
    found = best.join(candidates, "area_code").select("term", *FOOD_COLUMNS[:5])
    return wanted.join(best, "term", "left_anti").select("term").unionByName(found, allowMissingColumns=True).select("term", *FOOD_COLUMNS[:5])
