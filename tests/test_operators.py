import pytest
from pyspark.sql import functions as F

from fabscope.operators import checks as chk
from fabscope.operators import sampling as smp


def test_group_extremes_and_top_findings(spark):
    df = spark.createDataFrame([("g", i, float(s)) for i, s in enumerate([5, 9, 1, 7])], "k string, id int, s double")
    ext = {(r["side"], r["id"]) for r in smp.group_extremes(df, ["k"], "s", "id").collect()}
    assert ext == {("best", 1), ("best", 3), ("worst", 2)}
    top = smp.top_findings(df, "s", 2, ["id"]).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 1), (2, 3)]


def test_bounded_sample_is_reproducible_and_bounded(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), F.lit(1.0).alias("x"))
    a = {r["k"] for r in smp.bounded_sample(df, ["x"], 50, "k", "s").collect()}
    b = {r["k"] for r in smp.bounded_sample(df.repartition(7), ["x"], 50, "k", "s").collect()}
    assert a == b and len(a) == 50


def test_generic_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + (i % 3), i % 4 == 0, "A" if i % 2 else "B") for i in range(100)], "x double, y double, f boolean, g string")
    rep = {r["check"]: r["passed"] for r in chk.check_report(df, [
        chk.check_shape(100, 4, len(df.columns), "shape_ok"),
        chk.check_shape(99, 4, len(df.columns), "shape_bad"),
        chk.check_correlation("x", "y", 0.5, "corr_ok"),
        chk.check_rate_band(F.col("f"), 0.2, 0.3, "band_ok"),
        chk.check_rate_band(F.col("f"), 0.3, 0.6, "band_bad", strict=True),
        chk.check_group_gap("y", F.col("g") == "A", F.col("g") == "B", 0.0, "gap_ok"),
        chk.check_categories("g", ["A", "B"], "cats_ok"),
        chk.check_categories("g", ["A"], "cats_bad"),
    ], "t").collect()}
    assert rep == {"shape_ok": True, "shape_bad": False, "corr_ok": True, "band_ok": True, "band_bad": False,
                   "gap_ok": True, "cats_ok": True, "cats_bad": False}


def test_ungrouped_median(spark):
    from fabscope.operators.aggregates import audited_aggregate

    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "x double")
    r = audited_aggregate(df, "x", "median").first()
    assert (r["group_value"], r["value"], r["rows_scanned"], r["rows_matched"]) == (None, 2.0, 4, 4)


def test_wafer_without_measures_has_no_score(spark, sf001):
    from pyspark.sql import functions as F

    from fabscope.plans import recipe_study as rs
    from fabscope.sources.tables import SITE_MEASURES

    sites = rs.sites(spark, sf001)
    wafer = sites.select("process", "wafer_id").orderBy("process", "wafer_id").first()
    blank = (F.col("process") == wafer["process"]) & (F.col("wafer_id") == wafer["wafer_id"])
    sites = sites.withColumns({m: F.when(~blank, F.col(m)) for m in SITE_MEASURES})
    scores = rs.quality_score(rs.spec_flags(rs.with_limits(sites, rs.etch_limits(spark, sf001))))
    assert scores.where(blank).first()["score"] is None
    assert scores.where(~blank & F.col("score").isNull()).count() == 0
