import math

from fabscope.sources import io
from fabscope.sources.tables import SCHEMAS, read_table
from fabscope.plans import yield_study


def test_csv_round_trip_with_gzip(spark, sf001, tmp_path):
    df = read_table(spark, sf001, "device_ratings")
    io.csv_sink(df, str(tmp_path / "ratings"), compression="gzip")
    back = io.csv_scan(spark, str(tmp_path / "ratings"), SCHEMAS["device_ratings"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_sink_writes_null_for_non_finite(spark, tmp_path):
    df = spark.createDataFrame([("a", float("nan")), ("b", float("inf")), ("c", 1.5)], "k string, v double")
    io.json_sink(df, str(tmp_path / "j"))
    got = {r["k"]: r["v"] for r in spark.read.json(str(tmp_path / "j")).collect()}
    assert got["a"] is None and got["b"] is None and got["c"] == 1.5


def test_json_sink_nested_per_key(spark, tmp_path):
    df = spark.createDataFrame([("p", 2, 0.5), ("p", 1, float("nan")), ("q", 1, 2.0)], "proc string, rev long, score double")
    io.json_sink(df, str(tmp_path / "n"), nest_by=["proc"])
    back = {r["proc"]: r["records"] for r in spark.read.json(str(tmp_path / "n")).collect()}
    assert [r["rev"] for r in back["p"]] == [1, 2] and back["p"][0]["score"] is None


def test_yield_job_writes_its_side_outputs(spark, sf01, tmp_path):
    windows = yield_study.run_yield_root_cause_study(spark, sf01, str(tmp_path), with_models=False)
    assert windows.count() > 0
    for name in ("screening", "specificity"):
        assert spark.read.parquet(str(tmp_path / name)).count() > 0
    assert spark.read.json(str(tmp_path / "driver_detection_score")).count() == 1
    recs = spark.read.json(str(tmp_path / "control_windows")).collect()
    assert all(r["optimum"] is None or math.isfinite(r["optimum"]) for r in recs)
