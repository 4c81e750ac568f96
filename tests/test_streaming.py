import numpy as np

from fabscope.sources.tables import read_table
from fabscope.streaming import fdc_stream


def test_stream_daily_means_equal_batch_over_on_time_readings(spark, sf001):
    got = fdc_stream.fdc_stream_daily_means(spark, sf001).toPandas()
    want = fdc_stream.batch_daily_means(read_table(spark, sf001, "fdc_readings")).toPandas()
    m = got.merge(want, on=["machine_id", "variable", "day_index"], how="outer")
    assert len(m) == len(got) == len(want)
    assert (m["n_x"] == m["n_y"]).all()
    assert np.allclose(m["mean_value_x"], m["mean_value_y"], atol=1e-9)


def test_stream_alerts_once_per_strip_and_variable(spark, sf001):
    alerts = fdc_stream.fdc_stream_limit_alerts(spark, sf001).toPandas()
    assert not alerts.duplicated(["strip_id", "variable"]).any()
    assert ((alerts["value"] < alerts["lower"]) | (alerts["value"] > alerts["upper"])).all()


def test_stream_resumes_without_loss_or_double_count(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    raw = read_table(spark, sf001, "fdc_readings")
    landing = tmp_path / "landing"
    # Two arrivals: the first 60% of days, then the rest (and a resend of some early rows).
    raw.where(F.col("day_index") < 72).write.parquet(str(landing / "part-a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q1, q2 = fdc_stream.daily_means_stream(fdc_stream.telemetry_stream(spark, str(landing / "*")), out, ckpt)
    q1.awaitTermination()
    q2.awaitTermination()
    raw.where(F.col("day_index") >= 60).write.parquet(str(landing / "part-b"))
    q1, q2 = fdc_stream.daily_means_stream(fdc_stream.telemetry_stream(spark, str(landing / "*")), out, ckpt)
    q1.awaitTermination()
    q2.awaitTermination()
    got = fdc_stream.read_daily_means(spark, out).toPandas()
    want = fdc_stream.batch_daily_means(raw).toPandas()
    m = got.merge(want, on=["machine_id", "variable", "day_index"], how="outer")
    assert len(m) == len(got) == len(want)
    assert (m["n_x"] == m["n_y"]).all()
    assert np.allclose(m["mean_value_x"], m["mean_value_y"], atol=1e-9)


def test_alert_stream_emits_each_alert_once_across_restarts(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    raw = read_table(spark, sf001, "fdc_readings")
    bounds = fdc_stream.dicing_bounds(spark, sf001)
    landing = tmp_path / "landing"
    raw.where(F.col("day_index") < 70).write.parquet(str(landing / "part-a"))
    sink, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    fdc_stream.limit_alerts_stream(fdc_stream.telemetry_stream(spark, str(landing / "*")), bounds, sink, ckpt).awaitTermination()
    # The second arrival repeats days 50-69: resends must not alert twice.
    raw.where(F.col("day_index") >= 50).write.parquet(str(landing / "part-b"))
    fdc_stream.limit_alerts_stream(fdc_stream.telemetry_stream(spark, str(landing / "*")), bounds, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).toPandas()
    cleaned = raw.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in raw.dtypes])
    want = fdc_stream.alerts_of(cleaned, bounds).toPandas()
    assert not got.duplicated(["strip_id", "variable"]).any()
    assert set(zip(got.strip_id, got.variable)) == set(zip(want.strip_id, want.variable))


def test_readings_later_than_a_week_are_dropped_and_counted(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    raw = read_table(spark, sf001, "fdc_readings")
    # made up for this test: every reading of one machine's first day arrives nine days late
    machine = raw.groupBy("machine_id").count().orderBy(F.desc("count"), "machine_id").first()["machine_id"]
    late = (F.col("machine_id") == machine) & (F.col("day_index") < 3)
    raw = raw.withColumn("received_at", F.when(late, F.col("ts") + F.expr("interval 9 days")).otherwise(F.col("received_at")))
    raw.write.parquet(str(tmp_path / "landing" / "part-a"))
    for q in fdc_stream.daily_means_stream(fdc_stream.telemetry_stream(spark, str(tmp_path / "landing" / "*")), str(tmp_path / "out"), str(tmp_path / "ckpt")):
        q.awaitTermination()
    counted = {r["machine_id"]: r["n_late"] for r in fdc_stream.late_counts(spark, str(tmp_path / "out")).collect()}
    assert counted == {machine: raw.where(late).select("strip_id").distinct().count()}
    assert fdc_stream.read_daily_means(spark, str(tmp_path / "out")).where(late).count() == 0


def test_streams_read_a_table_of_many_files_and_one_without_rows(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "fdc_readings")
    limits = read_table(spark, sf001, "spec_limits")
    for folder, rows in (("many", raw.repartition(5)), ("none", raw.limit(0))):
        rows.write.parquet(str(tmp_path / folder / "fdc_readings.parquet"))
        limits.write.parquet(str(tmp_path / folder / "spec_limits.parquet"))
    (tmp_path / "nothing" / "fdc_readings.parquet").mkdir(parents=True)
    limits.write.parquet(str(tmp_path / "nothing" / "spec_limits.parquet"))
    for job in (fdc_stream.fdc_stream_daily_means, fdc_stream.fdc_stream_limit_alerts):
        one_file = job(spark, sf001)
        assert job(spark, str(tmp_path / "many")).count() == one_file.count() > 0
        for empty in ("none", "nothing"):
            got = job(spark, str(tmp_path / empty))
            assert got.count() == 0 and got.columns == one_file.columns
