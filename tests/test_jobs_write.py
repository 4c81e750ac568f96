import os

import pytest
from pyspark.sql import functions as F

from fabscope.operators import checks as chk
from fabscope.plans import fleet_study, yield_study
from fabscope.sources import ingest


def test_failed_check_writes_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1, 3), (2, 40)], "wafer int, slot long")
    report = chk.check_report(df, [chk.check_out_of_range("slot", 1, 25, "slot_range")], "t")
    target = str(tmp_path / "out")
    with pytest.raises(chk.ValidationError):
        chk.validated_write(df, report, target)
    assert not os.path.exists(target)


def test_publish_wafer_history_writes_quarantine_and_table(spark, sf01, tmp_path):
    q = yield_study.run_publish_wafer_history(spark, sf01, str(tmp_path)).count()
    published = spark.read.parquet(str(tmp_path / "published"))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == q
    assert published.count() + q == yield_study._whole_rows(spark, sf01).count()


def test_ingest_fdc_is_idempotent(spark, sf001, tmp_path):
    target = str(tmp_path / "fdc")
    first = ingest.run_ingest_fdc_readings(spark, sf001, target)
    second = ingest.run_ingest_fdc_readings(spark, sf001, target)
    assert first["written"] == second["written"] == first["raw"] - first["collapsed"]
    t = spark.read.parquet(target)
    assert t.count() == t.select("strip_id").distinct().count()
    nan = sum(t.where(F.isnan(c)).count() for c, typ in t.dtypes if typ == "double")
    assert nan == 0


def test_device_upsert_merges_by_key(spark, sf001, tmp_path):
    target = str(tmp_path / "devices")
    fleet_study.run_ingest_device_health(spark, sf001, target)
    fleet_study.run_ingest_device_health(spark, sf001, target)
    t = spark.read.parquet(target)
    assert t.count() == t.select("device_uid", "collect_round").distinct().count()


def test_drift_job_writes_side_outputs(spark, sf001, tmp_path):
    from fabscope.plans import drift_study

    health = drift_study.run_drift_monitoring_study(spark, sf001, str(tmp_path), with_models=False)
    assert health.count() > 0
    assert spark.read.parquet(str(tmp_path / "drift_scan")).count() == drift_study.drift_scan(spark, sf001).count()
    assert spark.read.json(str(tmp_path / "lookback_sensitivity")).count() == 6
    nested = drift_study.write_drift_results_json(spark, sf001, str(tmp_path / "nested"))
    assert spark.read.json(str(tmp_path / "nested")).count() == nested.count()


def test_fleet_answers_written_rounded(spark, sf001, tmp_path):
    fleet_study.write_fleet_answers(spark, sf001, str(tmp_path / "answers"))
    for r in spark.read.json(str(tmp_path / "answers")).collect():
        assert r["value"] is None or round(r["value"], 4) == r["value"]


def test_increment_keeps_strips_loaded_earlier(spark, sf001, tmp_path):
    from fabscope.sources.ingest import run_ingest_fdc_readings
    from fabscope.sources.tables import read_table

    raw = read_table(spark, sf001, "fdc_readings")
    for name, part in (("first", "pmod(hash(strip_id), 4) < 3"), ("late", "pmod(hash(strip_id), 4) >= 2")):
        (tmp_path / name).mkdir()
        raw.where(part).write.parquet(str(tmp_path / name / "fdc_readings.parquet"))
    target = str(tmp_path / "clean")
    run_ingest_fdc_readings(spark, str(tmp_path / "first"), target)
    counts = run_ingest_fdc_readings(spark, str(tmp_path / "late"), target)
    late = raw.where("pmod(hash(strip_id), 4) >= 2")
    assert counts["raw"] == late.count() and counts["written"] == late.select("strip_id").distinct().count()
    loaded = spark.read.parquet(target)
    assert loaded.count() == loaded.select("strip_id").distinct().count() == raw.select("strip_id").distinct().count()


def test_unreadable_target_is_an_error_not_an_empty_table(spark, tmp_path):
    import pytest

    from fabscope.sources.io import read_existing

    assert read_existing(spark, str(tmp_path / "nothing"), "a int") is None
    # a file corrupted on purpose for this test
    (tmp_path / "broken").write_text("not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_existing(spark, str(tmp_path / "broken"), "a int").count()
