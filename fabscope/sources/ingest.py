"""Loading raw dicing telemetry into the clean working table.

One row per strip (resends collapse), NaN turned into NULL, shift codes
trimmed and upper-cased, and the table written partitioned by day. Only
the days present in the input are rewritten, so a load can be repeated or
resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.session import cut_lineage
from fabscope.sources.io import read_existing
from fabscope.sources.tables import SCHEMAS, clean_doubles, read_table

FILES_PER_DAY = 4


def clean_fdc(raw: DataFrame) -> DataFrame:
    d = clean_doubles(raw.dropDuplicates(["strip_id"]))
    return d.withColumn("shift", F.upper(F.trim("shift"))).select(*[f.name for f in SCHEMAS["fdc_readings"].fields])


def ingest_fdc_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean telemetry table as a DataFrame."""
    return clean_fdc(read_table(spark, table_dir, "fdc_readings"))


def run_ingest_fdc_readings(spark: SparkSession, table_dir: str, target: str) -> dict:
    """Merge the input into the clean table and return this run's raw, written and collapsed row counts.

    The table is partitioned by day. Of the days in the input, strips loaded
    earlier stay unless the input holds them again, so an increment with late
    strips adds to its days.
    """
    raw = read_table(spark, table_dir, "fdc_readings")
    new = cut_lineage(clean_fdc(raw))
    old = read_existing(spark, target, SCHEMAS["fdc_readings"])
    merged = new
    if old:
        days = new.select("day_index").distinct()
        kept = old.select(*new.columns).join(days, "day_index", "left_semi").join(new.select("strip_id"), "strip_id", "left_anti")
        merged = cut_lineage(new.unionByName(kept.select(*new.columns)))
    # A few files a day, each from one task.
    slices = F.pmod(F.hash("strip_id"), F.lit(FILES_PER_DAY))
    merged.repartition("day_index", slices).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_index").parquet(target)
    n_raw, n_new = raw.count(), new.count()
    return {"raw": n_raw, "written": n_new, "collapsed": n_raw - n_new}
