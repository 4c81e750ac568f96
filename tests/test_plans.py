"""Plan properties that matter at scale."""

import pytest
from pyspark.sql import functions as F

from fabscope.functions.ranking import _sliced
from fabscope.plans import drift_study, fleet_study, recipe_study, yield_study


def test_hot_group_is_spread_over_several_slices(spark):
    # One group holds a third of all rows; ranking must not put it in one task.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 100003).cast("double").alias("v"),
    )
    tagged = _sliced(df, ["g"], [F.col("v").asc()], 8)
    per = {r["g"]: r["k"] for r in tagged.groupBy("g").agg(F.count_distinct("_slice").alias("k")).collect()}
    assert per["hot"] >= 3


@pytest.mark.parametrize(
    "query",
    [
        yield_study.spearman_screen, yield_study.control_window, drift_study.drift_scan, drift_study.machine_health_index,
        fleet_study.fleet_audited_answers, fleet_study.wearout_ranking_metrics, recipe_study.recipe_ranking,
    ],
)
def test_no_python_udf_in_plan(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = drift_study.strip_disposition(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]
