"""Plan shape: no Python in the hot path, no cartesian products, pushed
filters and pruned columns at the scans, hash aggregation for fetch order."""

from macroframe.functions.fetches import latest_fetch_per_area
from macroframe.operators import feeds as FD
from macroframe.plans import panel as P
from macroframe.sources.landed import Landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_or_cartesian(spark, data_dir):
    plan = _plan(P.build_panel(Landed(spark, f"{data_dir}/sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_world_bank_scan_prunes_and_pushes(spark, data_dir):
    plan = _plan(FD.wb_cpi_feed(Landed(spark, f"{data_dir}/sf0.001").wb_records))
    assert "PushedFilters: [IsNotNull(indicator.id), EqualTo(indicator.id,FP.CPI.TOTL)" in plan
    assert "obs_status" not in plan and "decimal:" not in plan


def test_latest_fetch_is_a_hash_aggregate(spark, data_dir):
    plan = _plan(latest_fetch_per_area(Landed(spark, f"{data_dir}/sf0.001").bis_price_rows, ["ref_area"]))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_large_side_falls_back_to_a_shuffle_join(spark, data_dir):
    from pyspark.sql import functions as F

    from macroframe.sources.joins import join_small

    rows = Landed(spark, f"{data_dir}/sf0.001").bis_price_rows
    small = rows.groupBy("ref_area").agg(F.max("fetch_id").alias("_f")).withColumnRenamed("ref_area", "_a")
    cond = [F.col("ref_area") == F.col("_a"), F.col("fetch_id") == F.col("_f")]
    broadcast = sorted(map(repr, join_small(rows, small, cond, "left_semi").collect()))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        # With the planner's own broadcasting off, the fallback must shuffle.
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = join_small(rows, small, cond, "left_semi", max_rows=0)
        plan = _plan(shuffled)
        got = sorted(map(repr, shuffled.collect()))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastExchange" not in plan
    assert got == broadcast
