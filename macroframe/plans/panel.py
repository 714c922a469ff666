"""The panel build: five landed feeds to one annual country x year x
indicator table.

Stages, in order (the order matters for the results):

1. Per source: CPI (World Bank), food CPI (FAOSTAT, monthly to annual),
   wages (ILOSTAT, both tables averaged, then redenominated) and house
   prices (BIS, quarterly to annual).
2. Union, keep three-letter codes, fill missing names from the name
   dimension.
3. ``value_usd`` from the euro-adjusted FX table, for every indicator.
4. Drop wage series with fewer than three years.
5. ``value_rebased`` against 2016 per country and indicator.

The feeds are large; everything after stage 1 is annual and small, bounded
by countries x years x indicators however many fetches land.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.operators import countries as C
from macroframe.operators import currency as X
from macroframe.operators import feeds as FD
from macroframe.operators import series as S
from macroframe.schemas import PANEL_COLUMNS
from macroframe.sources.landed import utc

INDICATORS = {
    # indicator_type: source label
    "cpi": "worldbank",
    "food_cpi": "faostat",
    "monthly_wage": "ilostat",
    "housing_price_index": "bis",
}

SOURCE_COLUMNS = ["country_code", "country_name", "year", "value", "indicator_type", "source"]


@dataclass(frozen=True)
class PanelParams:
    """Parameters of one build: the last year feeds may report and the
    single ingestion time stamped on every row."""

    as_of_year: int = FD.DEFAULT_AS_OF_YEAR
    ingested_at: _dt.datetime | None = None
    base_year: int = S.DEFAULT_BASE_YEAR
    min_wage_points: int = S.DEFAULT_MIN_POINTS

    def stamp(self) -> _dt.datetime:
        return self.ingested_at or _dt.datetime.now(_dt.timezone.utc)


def wage_series(landed) -> DataFrame:
    """Annual wage per country in today's currency unit (before sparsity)."""
    feed = FD.ilo_wage_feed(landed.ilo_wage_rows, landed.ilo_sector_rows)
    return X.redenominate(FD.wage_dedup_mean(feed), landed.redenominations)


def food_cpi(landed) -> DataFrame:
    return FD.food_cpi_annual(FD.fao_food_cpi_feed(landed.fao_price_rows), landed.country_codes)


def fx_rates(landed, as_of_year: int) -> DataFrame:
    """Euro-adjusted exchange rates per country and year."""
    return X.fx_table(FD.wb_fx_feed(landed.wb_records, as_of_year), landed.euro_adoptions)


def source_frames(landed, as_of_year: int) -> dict[str, DataFrame]:
    """Each source conformed to the union's columns, keyed by indicator."""
    cpi = FD.wb_cpi_feed(landed.wb_records, as_of_year).select(
        "country_code", "country_name", "year", F.col("cpi_total").alias("value")
    )
    food = food_cpi(landed).select("country_code", "country_name", "year", "value")
    wage = wage_series(landed).select(
        "country_code", F.lit("").alias("country_name"), "year", "value"
    )
    house = FD.bis_house_price_feed(landed.bis_price_rows, landed.country_codes, as_of_year).select(
        "country_code", "country_name", "year", F.col("housing_price_index").alias("value")
    )
    frames = {"cpi": cpi, "food_cpi": food, "monthly_wage": wage, "housing_price_index": house}
    return {
        k: df.where(F.col("value").isNotNull() & F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .withColumn("indicator_type", F.lit(k))
        .withColumn("source", F.lit(INDICATORS[k]))
        .select(*SOURCE_COLUMNS)
        for k, df in frames.items()
    }


def staged_rows(landed, params: PanelParams, fx: DataFrame | None = None) -> DataFrame:
    """The union of all sources with every flag the build and its audit need.

    Columns: the panel's columns (``value_rebased`` still null), plus
    ``three_letter`` and ``sparse`` flags.  Rows failing the three-letter
    filter keep a null ``value_usd``.
    """
    union = None
    for df in source_frames(landed, params.as_of_year).values():
        union = df if union is None else union.unionByName(df)
    flagged = union.withColumn("three_letter", F.length("country_code") == 3)
    kept = C.three_letter_codes(flagged)
    named = C.fill_country_name(kept, C.country_name_dim(landed.country_codes))
    rates = fx if fx is not None else fx_rates(landed, params.as_of_year)
    priced = X.to_usd(named, rates)
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy("country_code", "indicator_type"))
    sparse = (F.col("indicator_type") == "monthly_wage") & (n < params.min_wage_points)
    staged = priced.withColumn("sparse", sparse)
    dropped = flagged.where(~F.col("three_letter")).withColumn("value_usd", F.lit(None).cast("double")).withColumn(
        "sparse", F.lit(False)
    )
    return staged.unionByName(dropped)


def finish_panel(staged: DataFrame, params: PanelParams) -> DataFrame:
    """From staged rows to the panel: filters, rebasing and the time stamp."""
    kept = staged.where(F.col("three_letter") & ~F.col("sparse"))
    rebased = S.rebase_fixed_year(kept, params.base_year)
    stamp = F.lit(utc(params.stamp())).cast("timestamp")
    return rebased.withColumn("ingested_at", stamp).select(*PANEL_COLUMNS)


def build_panel(landed, params: PanelParams | None = None) -> DataFrame:
    """The finished panel as one lazy plan (nothing is written)."""
    params = params or PanelParams()
    return finish_panel(staged_rows(landed, params), params)


def run_audit(staged: DataFrame, fx_rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Row counts of one build, stage by stage, as (metric, value) pairs."""
    src = F.col("indicator_type")
    three = F.col("three_letter")
    counts = staged.agg(
        F.count_if(src == "cpi").alias("cpi_rows"),
        F.count_if(src == "food_cpi").alias("food_cpi_rows"),
        F.count_if(src == "monthly_wage").alias("wage_rows"),
        F.count_if(src == "housing_price_index").alias("house_price_rows"),
        F.count_if(three).alias("unified_rows"),
        F.count_if(three & F.col("value_usd").isNotNull()).alias("usd_rows"),
        F.countDistinct(F.when(three & F.col("sparse"), F.col("country_code"))).alias("sparse_countries"),
        F.count_if(three & F.col("sparse")).alias("sparse_rows_removed"),
    )
    metrics = [
        "cpi_rows", "food_cpi_rows", "wage_rows", "house_price_rows",
        "unified_rows", "usd_rows", "sparse_countries", "sparse_rows_removed",
    ]
    stack = ", ".join(f"'{m}', cast({m} as bigint)" for m in metrics)
    staged_metrics = counts.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)")
    fx_metric = fx_rows.agg(F.lit("fx_rows").alias("metric"), F.count(F.lit(1)).alias("value"))
    written = panel.agg(F.lit("written_rows").alias("metric"), F.count(F.lit(1)).alias("value"))
    return staged_metrics.unionByName(fx_metric).unionByName(written)
