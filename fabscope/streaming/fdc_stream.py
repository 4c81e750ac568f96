"""Continuous versions of the dicing telemetry jobs.

Telemetry files land in a folder; these jobs read them as a stream with an
explicit schema, keep their progress in a checkpoint on the shared
checkpoint folder, and write to idempotent sinks, so a stopped job resumes
without losing or double-counting readings.

* ``daily_means_stream``: machine daily means of the settings. A reading
  counts only when it arrives at most seven days after it was processed;
  later ones are written to a separate late-readings sink and counted.
  Resends are dropped by strip id within the watermark. Each batch writes
  the days it changed to a changelog folder of its own; the current table
  is the latest version of each day, and a day's state is dropped once the
  event-time watermark passes it.
* ``limit_alerts_stream``: one alert per strip and monitored outcome outside
  three nominal sigma of nominal. Late readings still alert; each batch
  appends only alerts not yet in the sink, so replays and resends never
  duplicate an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.plans.drift_study import daily_means
from fabscope.session import scratch_path
from fabscope.sources.io import read_existing
from fabscope.sources.tables import FDC_OUTCOMES, FDC_SETTINGS, SCHEMAS, clean_doubles, read_table

LATENESS = "7 days"
ALERT = "strip_id string, machine_id string, ts timestamp_ntz, variable string, value double, lower double, upper double"


def telemetry_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Stream the telemetry files of ``folder`` with the explicit schema; NaN becomes NULL."""
    r = spark.readStream.schema(SCHEMAS["fdc_readings"]).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    df = r.parquet(folder)
    doubles = [f.name for f in SCHEMAS["fdc_readings"].fields if f.dataType.typeName() == "double"]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


def table_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the telemetry table, be it one file or a folder of part files."""
    # Only as a pattern does a stream's path also match a single file.
    return telemetry_stream(spark, os.path.join(table_dir, "{fdc_readings}.parquet"))


def _on_time(df: DataFrame):
    return F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {LATENESS}")


def daily_means_stream(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Start the daily-means stream; returns the two running queries (means, late readings)."""
    # The watermark needs a session-time timestamp; grouping also by day_index keeps the
    # result keyed by the table's own day whatever the session time zone.
    ev = stream.withColumn("_event", F.col("ts").cast("timestamp"))
    on_time = ev.where(_on_time(ev)).withWatermark("_event", LATENESS).dropDuplicatesWithinWatermark(["strip_id"])
    day = F.window("_event", "1 day")
    agg = on_time.groupBy("machine_id", "day_index", day.alias("w")).agg(
        *[x for c in FDC_SETTINGS for x in (F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}"))]
    )
    trig = {"availableNow": True} if trigger_once else {"processingTime": "1 minute"}
    changes = os.path.join(out_dir, "daily_changes")

    def write_changes(batch: DataFrame, batch_id: int):
        # One folder per batch: a replayed batch overwrites its own folder, so nothing is counted twice.
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

    q1 = (
        agg.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", os.path.join(checkpoint, "daily")).trigger(**trig).start()
    )
    late = stream.where(~_on_time(stream)).select("strip_id", "machine_id", "ts", "received_at")
    q2 = (
        late.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(out_dir, "late")).option("checkpointLocation", os.path.join(checkpoint, "late"))
        .trigger(**trig).start()
    )
    return q1, q2


def late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings per machine that came too late for their day's mean; a resent reading counts once."""
    late = spark.read.schema("strip_id string, machine_id string, ts timestamp_ntz, received_at timestamp_ntz").parquet(os.path.join(out_dir, "late"))
    return late.groupBy("machine_id").agg(F.count_distinct("strip_id").alias("n_late"))


def read_daily_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days written by the stream, in the long (machine, variable, day) form; none if nothing has arrived yet."""
    sums = ", ".join(f"s_{c} double, n_{c} long" for c in FDC_SETTINGS)
    schema = f"machine_id string, day_index long, w struct<start: timestamp, end: timestamp>, {sums}, batch_id long"
    d = read_existing(spark, os.path.join(out_dir, "daily_changes"), schema)
    d = spark.createDataFrame([], schema) if d is None else d
    vals = [c for c in d.columns if c[:2] in ("s_", "n_")]
    # The latest update of each (machine, day, window) is its current value.
    d = d.groupBy("machine_id", "day_index", "w").agg(F.max_by(F.struct(*vals), F.col("batch_id")).alias("_v"))
    d = d.select("machine_id", "day_index", *[F.col(f"_v.{c}").alias(c) for c in vals])
    # A day may fall in two event-time windows when the session zone is not UTC: merge them.
    d = d.groupBy("machine_id", "day_index").agg(*[F.sum(c).alias(c) for c in vals])
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), (F.col(f"s_{c}") / F.col(f"n_{c}")).alias("mean_value"), F.col(f"n_{c}").alias("n")) for c in FDC_SETTINGS])
    return d.select("machine_id", "day_index", F.inline(arr)).where(F.col("n") > 0).select(
        "machine_id", "variable", "day_index", "mean_value", "n"
    )


def fdc_stream_daily_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the daily-means stream over the telemetry table until caught up, and return the result table."""
    out = scratch_path(spark, "fdc-daily-stream")
    q1, q2 = daily_means_stream(table_stream(spark, table_dir), out, os.path.join(out, "_checkpoints"))
    q1.awaitTermination()
    q2.awaitTermination()
    return read_daily_means(spark, out)


def dicing_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    sl = read_table(spark, table_dir, "spec_limits").where((F.col("study") == "dicing") & F.col("measure").isin(FDC_OUTCOMES))
    return sl.select(
        F.col("measure").alias("variable"), (F.col("target") - 3 * F.col("sigma")).alias("lower"),
        (F.col("target") + 3 * F.col("sigma")).alias("upper"),
    )


def alerts_of(batch: DataFrame, bounds: DataFrame) -> DataFrame:
    """Alert rows of a batch of readings: outcome strictly outside its bounds."""
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in FDC_OUTCOMES])
    long = batch.select("strip_id", "machine_id", "ts", F.inline(arr)).where(F.col("value").isNotNull())
    # Four bounds rows: a broadcast lookup.
    j = long.join(F.broadcast(bounds), "variable")
    return j.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "strip_id", "machine_id", "ts", "variable", "value", "lower", "upper"
    ).dropDuplicates(["strip_id", "variable"])


def limit_alerts_stream(stream: DataFrame, bounds: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True):
    """Start the alert stream; every batch appends only alerts the sink does not hold yet."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int):
        new = alerts_of(batch, bounds)
        existing = read_existing(spark, sink, ALERT)
        if existing:
            new = new.join(existing.select("strip_id", "variable"), ["strip_id", "variable"], "left_anti")
        new.write.mode("append").parquet(sink)

    trig = {"availableNow": True} if trigger_once else {"processingTime": "1 minute"}
    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def fdc_stream_limit_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the alert stream over the telemetry table until caught up, and return the alert sink."""
    out = scratch_path(spark, "fdc-alert-stream")
    q = limit_alerts_stream(
        table_stream(spark, table_dir), dicing_bounds(spark, table_dir),
        os.path.join(out, "alerts"), os.path.join(out, "_checkpoint"),
    )
    q.awaitTermination()
    alerts = read_existing(spark, os.path.join(out, "alerts"), ALERT)
    return spark.createDataFrame([], ALERT) if alerts is None else alerts


def batch_daily_means(df: DataFrame) -> DataFrame:
    """The same result computed in batch, for comparison: on-time distinct readings only."""
    d = clean_doubles(df.where(_on_time(df)).dropDuplicates(["strip_id"]))
    return daily_means(d, "machine_id", "day_index", FDC_SETTINGS)
