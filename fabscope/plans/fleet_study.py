"""Storage fleet: audited aggregates over device telemetry, and which devices will wear out.

Reads ``device_health`` (one row per device and collection round; exact
repeats count once) and ``device_ratings`` (rated program/erase life per
vendor and product family).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.operators import aggregates as agg
from fabscope.operators import checks as chk
from fabscope.operators import evaluation as ev
from fabscope.operators import models as md
from fabscope.session import cut_lineage
from fabscope.sources.io import read_existing
from fabscope.sources.tables import SCHEMAS, load_clean, read_table

KEY = ["device_uid", "collect_round"]
VENDORS = ["NVX", "QML", "TSR"]
# Wear bins over the rated-life ratio: right-closed, (edge[b-1], edge[b]].
WEAR_EDGES = [0.0, 0.4, 0.55, 0.65, 0.7, 0.75, 0.85, 1.0, 99.0]
STANDARDIZED = ["pe_ratio", "temp_max_c", "power_on_hours", "storage_util", "rtbb"]
MODEL_FEATURES = ["pe_cycle", "pe_ratio", "tbw_gb", "power_on_hours", "temp_max_c", "storage_util", "rtbb", "density_gb"]
# The seven fixed fleet questions: (request_no, aggregate, metric, group, filters).
FLEET_REQUESTS = [
    (1, "mean", "pe_cycle", "vendor", []),
    (2, "mean", "uecc", "product_family", []),
    (3, "count", None, None, [("pe_cycle", ">=", 2000)]),
    (4, "mean", "rtbb", None, [("pe_ratio", ">=", 0.7)]),
    (5, "median", "health_pct", "vendor", []),
    (6, "max", "uecc", None, [("temp_max_c", ">=", 70)]),
    (7, "mean", "pe_ratio", "collect_round", []),
]


def devices(spark: SparkSession, table_dir: str, columns=None) -> DataFrame:
    return load_clean(spark, table_dir, "device_health", columns)


def _whole_rows(spark, table_dir):
    return read_table(spark, table_dir, "device_health").dropDuplicates()


def _request_rows(spark, table_dir, metric, group, filters):
    """Distinct device rows with only the columns a request reads (repeats share their key).

    A request reads them in several branches (counts, values, medians); the
    branches share one deduplication exchange, which Spark reuses.
    """
    cols = [c for c in dict.fromkeys([metric, group, *[f[0] for f in filters]]) if c]
    return devices(spark, table_dir, cols)


def audited_aggregate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median health by vendor for worn, cool devices (pe_ratio >= 0.5, temp_max_c <= 70), with its audit trail."""
    filters = [("pe_ratio", ">=", 0.5), ("temp_max_c", "<=", 70)]
    rows = _request_rows(spark, table_dir, "health_pct", "vendor", filters)
    return agg.audited_aggregate(rows, "health_pct", "median", "vendor", filters)


def fleet_audited_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers to the seven fixed fleet questions, each with its audit trail."""
    cols = sorted({c for _, _, m, g, fs in FLEET_REQUESTS for c in [m, g, *[f[0] for f in fs]] if c})
    # Seven requests read the same distinct rows; their identical deduplication exchanges are reused.
    df = devices(spark, table_dir, cols)
    out = None
    for no, a, metric, group, filters in FLEET_REQUESTS:
        r = agg.audited_aggregate(df, metric, a, group, filters).select(
            F.lit(no).cast("int").alias("request_no"), F.lit(a).alias("agg"), F.lit(metric).cast("string").alias("metric"), "*"
        )
        out = r if out is None else out.unionByName(r)
    return out


def write_fleet_answers(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the fleet answers as JSON records with values rounded to 4 places."""
    df = fleet_audited_answers(spark, table_dir).withColumn("value", F.round("value", 4))
    df.write.mode("overwrite").json(out_dir)
    return df


def fleet_group_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and mean wear, errors, health and temperature per vendor; every expected vendor listed."""
    cols = ["pe_ratio", "uecc", "health_pct", "temp_max_c"]
    return agg.group_profile(devices(spark, table_dir, ["vendor", *cols]), "vendor", cols, VENDORS)


def binned_event_rate(df: DataFrame, x: str, event, edges) -> DataFrame:
    """Event rate per right-closed fixed bin; values outside (first, last] are dropped."""
    e = F.array(*[F.lit(float(v)) for v in edges])
    d = df.where((F.col(x) > edges[0]) & (F.col(x) <= edges[-1])).withColumn("bin", F.size(F.filter(e, lambda v: F.col(x) > v)))
    g = d.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg(event.cast("double")).alias("event_rate"))
    tier = F.when(F.col("event_rate") > 0.3, "danger").when(F.col("event_rate") > 0.05, "caution").otherwise("stable")
    return g.select(
        F.col("bin").cast("int"), e[F.col("bin") - 1].alias("lo"), e[F.col("bin")].alias("hi"), "n", "event_rate", tier.alias("tier")
    )


def wear_bin_event_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Uncorrectable-error rate per wear bin of rated life, with a risk tier."""
    return binned_event_rate(devices(spark, table_dir, ["pe_ratio", "uecc"]), "pe_ratio", F.col("uecc") > 0, WEAR_EDGES)


def rated_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Program/erase count as a share of the rated life of the device's vendor and family."""
    d = devices(spark, table_dir, [*KEY, "vendor", "product_family", "pe_cycle"])
    r = read_table(spark, table_dir, "device_ratings").dropDuplicates(["vendor", "product_family"])
    # The ratings table has one row per vendor and product family.
    j = d.join(F.broadcast(r), ["vendor", "product_family"], "left")
    ratio = F.try_divide(F.col("pe_cycle").cast("double"), F.when(F.col("rated_pe") != 0, F.col("rated_pe")))
    return j.select(*KEY, "rated_pe", ratio.alias("usage_ratio"))


def _key_text():
    return F.concat_ws("#", F.col("device_uid"), F.col("collect_round").cast("string"))


def split_devices(df: DataFrame) -> DataFrame:
    """Label (uecc > 0) and the 30% stratified test flag of each device row."""
    d = df.withColumn("label", (F.col("uecc") > 0).cast("int"))
    return ev.stratified_split(d, "label", _key_text(), 0.3, "split")


def device_stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train/test flag per device row, 30% test, error-reporting share equal in both."""
    return split_devices(devices(spark, table_dir, [*KEY, "uecc"])).select(*KEY, "label", "is_test")


def standardize_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Usage features standardized with training-row statistics only."""
    s = split_devices(devices(spark, table_dir, [*KEY, "uecc", *STANDARDIZED]))
    z = ev.standardize(s, STANDARDIZED, fit_on=~F.col("is_test"))
    return z.select(*KEY, *[F.col(f"z_{c}").cast("double") for c in STANDARDIZED])


def ranking_metrics(scored: DataFrame, label: str, score: str, fraction: float, tiebreak) -> DataFrame:
    """n, n_pos, base rate, ROC AUC, average precision and top-fraction precision and lift, in one row."""
    d = scored.withColumn("_all", F.lit(0))
    auc = ev.roc_auc(d, label, score, ["_all"])
    ap = ev.average_precision(d, label, score, ["_all"])
    pk = ev.precision_at_fraction(d, label, score, fraction, tiebreak, ["_all"])
    return pk.join(auc, "_all", "left").join(ap, "_all", "left").drop("_all")


def wearout_ranking_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well wear alone (pe_ratio) ranks devices for uncorrectable errors."""
    d = devices(spark, table_dir, [*KEY, "pe_ratio", "uecc"]).where(F.col("pe_ratio").isNotNull())
    d = d.withColumn("label", (F.col("uecc") > 0).cast("int"))
    m = ranking_metrics(d, "label", "pe_ratio", 0.02, KEY)
    return m.select(
        F.col("n").cast("long"), F.col("n_pos").cast("long"), "base_rate", "roc_auc", "average_precision",
        F.col("k").cast("long"), "precision_at_k", "lift",
    )


def _model_frame(spark, table_dir, standardized: bool):
    cut = small_split(spark, table_dir)
    if standardized:
        z = ev.standardize(cut, MODEL_FEATURES, fit_on=~F.col("is_test"))
        for c in MODEL_FEATURES:
            z = z.withColumn(c, F.coalesce(F.col(f"z_{c}"), F.lit(0.0))).drop(f"z_{c}")
        return z
    return cut


def small_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model input: features, label and split flag, written once so both models train on the same rows."""
    d = devices(spark, table_dir, [*KEY, "uecc", *MODEL_FEATURES])
    s = split_devices(d).select(*KEY, "label", "is_test", *[F.col(c).cast("double") for c in MODEL_FEATURES])
    return cut_lineage(s.sortWithinPartitions(*KEY))


def _evaluate(model_name: str, scored: DataFrame) -> DataFrame:
    m = ranking_metrics(scored, "label", "score", 0.02, KEY)
    return m.select(
        F.lit(model_name).alias("model"), F.col("n").cast("long").alias("n_test"), "base_rate", "average_precision",
        "roc_auc", F.col("precision_at_k").alias("precision_at_2pct"), "lift",
    )


def _vectorize(df, features):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


def _prob1(pred: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return pred.withColumn("score", vector_to_array("probability")[1])


def wearout_logistic(spark: SparkSession, table_dir: str, max_iter: int = 200) -> DataFrame:
    """Class-weighted, L2-penalized logistic model of uncorrectable errors, scored on held-out rows."""
    from pyspark.ml.classification import LogisticRegression

    d = _vectorize(_model_frame(spark, table_dir, standardized=True), MODEL_FEATURES)
    train = d.where(~F.col("is_test"))
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train = sum(counts.values())
    wmap = F.create_map(*[x for lab, n in counts.items() for x in (F.lit(lab), F.lit(n_train / (2.0 * n)))])
    train = train.withColumn("w", wmap[F.col("label")])
    lr = LogisticRegression(labelCol="label", weightCol="w", regParam=1.0 / n_train, elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    model = lr.fit(train)
    scored = _prob1(model.transform(d.where("is_test")))
    return _evaluate("logistic", scored.select(*KEY, "label", "score"))


def wearout_boosted(spark: SparkSession, table_dir: str, rounds: int = 300, rate: float = 0.07) -> DataFrame:
    """Boosted-tree model of uncorrectable errors on the same split and metrics as the logistic model."""
    from pyspark.ml.classification import GBTClassifier

    d = _vectorize(_model_frame(spark, table_dir, standardized=False).fillna(-1.0e9, MODEL_FEATURES), MODEL_FEATURES)
    gbt = GBTClassifier(labelCol="label", maxIter=rounds, stepSize=rate, seed=7)
    model = gbt.fit(d.where(~F.col("is_test")))
    scored = _prob1(model.transform(d.where("is_test")))
    return _evaluate("gradient_boosting", scored.select(*KEY, "label", "score"))


def wearout_risk_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both wear-out models on one split, one row each; the two fits run side by side."""
    logistic, boosted = md.run_parallel([wearout_logistic, wearout_boosted], lambda fit: fit(spark, table_dir), workers=2)
    return logistic.unionByName(boosted)


def run_wearout_risk_study(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """The whole wear-out job: binned event rates and both models' metrics, written under ``out_dir``."""
    wear_bin_event_rate(spark, table_dir).write.mode("overwrite").json(os.path.join(out_dir, "wear_bin_event_rate"))
    res = wearout_risk_study(spark, table_dir)
    res.write.mode("overwrite").json(os.path.join(out_dir, "model_metrics"))
    return res


def device_round_progression_check(spark: SparkSession, table_dir: str, min_share: float = 0.95) -> DataFrame:
    """Devices must read strictly more program/erase cycles in round 2 than in round 1."""
    d = devices(spark, table_dir, ["pe_cycle"])
    per = d.groupBy("device_uid").agg(
        F.max(F.when(F.col("collect_round") == 1, F.col("pe_cycle"))).alias("_r1"),
        F.max(F.when(F.col("collect_round") == 2, F.col("pe_cycle"))).alias("_r2"),
        F.min(F.when(F.col("collect_round") == 2, F.col("pe_cycle"))).alias("_r2min"),
        F.max(F.when(F.col("collect_round") == 1, F.lit(1))).alias("_h1"),
        F.max(F.when(F.col("collect_round") == 2, F.lit(1))).alias("_h2"),
    )
    progressed = F.coalesce((F.col("_h1") == 1) & (F.col("_h2") == 1) & (F.col("_r2") > F.col("_r1")), F.lit(False))
    g = per.where(F.col("device_uid").isNotNull()).agg(F.count(F.lit(1)).alias("n_devices"), F.count_if(progressed).alias("n_progressed"))
    share = F.try_divide(F.col("n_progressed").cast("double"), F.col("n_devices"))
    return g.select("n_devices", "n_progressed", share.alias("share"), F.coalesce(share > min_share, F.lit(False)).alias("passed"))


def wear_knee_check(spark: SparkSession, table_dir: str, threshold: float = 0.7) -> DataFrame:
    """The error rate must jump once wear passes the threshold of rated life."""
    d = devices(spark, table_dir, ["pe_ratio", "uecc"]).where(F.col("pe_ratio").isNotNull())
    ev_ = (F.col("uecc") > 0).cast("double")
    above = F.col("pe_ratio") > threshold
    g = d.agg(
        F.count_if(above).alias("n_above"), F.count_if(~above).alias("n_below"),
        F.avg(F.when(above, ev_)).alias("rate_above"), F.avg(F.when(~above, ev_)).alias("rate_below"),
    )
    passed = (F.col("rate_above") > 0.02) & (F.col("rate_above") > 5 * F.col("rate_below"))
    return g.withColumn("passed", F.coalesce(passed, F.lit(False)))


def device_dataset_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headline counts of the device panel."""
    raw = read_table(spark, table_dir, "device_health")
    n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    d = raw.dropDuplicates()
    s = d.agg(
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("device_uid").alias("n_devices"), F.count_distinct("vendor").alias("n_vendors"),
        F.count_distinct("product_family").alias("n_families"), F.avg((F.col("uecc") > 0).cast("double")).alias("uecc_rate"),
    )
    both = n_rows.withColumn("_k", F.lit(0)).join(s.withColumn("_k", F.lit(0)), "_k")
    return both.select(
        F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"), F.lit(len(SCHEMAS["device_health"].fields)).cast("int").alias("n_columns"),
        F.col("n_devices").cast("long"), F.col("n_vendors").cast("long"), F.col("n_families").cast("long"), "uecc_rate",
    )


def device_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality report for the device panel before publishing; every check is listed."""
    d = _whole_rows(spark, table_dir)
    vendors = [r["vendor"] for r in read_table(spark, table_dir, "device_ratings").select("vendor").distinct().collect() if r["vendor"]]
    checks = [
        chk.check_unique(KEY, "unique_device_round"),
        chk.Check("round_values", F.count_if(~F.coalesce(F.col("collect_round").isin(1, 2), F.lit(False))), lambda o: o == 0, "rows with collect_round not 1 or 2"),
        chk.check_out_of_range("pe_ratio", 0, 5, "pe_ratio_range", need_present=True),
        chk.check_out_of_range("storage_util", 0, 1, "storage_util_range", need_present=True),
        chk.Check("vendor_known", F.count_if(~F.coalesce(F.col("vendor").isin(vendors), F.lit(False))), lambda o: o == 0, "rows whose vendor has no rating"),
    ]
    base = chk.check_report(d, checks, "device_health")
    prog = device_round_progression_check(spark, table_dir)
    prog_row = chk.scalar_check(prog, "round_progression", "share", "passed", "device_health", "share of devices progressing between rounds")
    knee = wear_knee_check(spark, table_dir)
    knee_row = chk.scalar_check(knee, "wear_knee", "rate_above", "passed", "device_health", "error rate above 70% of rated life")
    return chk.union_reports(base, prog_row, knee_row)


def approx_median_by_vendor(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median health per vendor from a mergeable quantile sketch (rank error about 1/accuracy)."""
    d = devices(spark, table_dir, ["vendor", "health_pct"]).where(F.col("health_pct").isNotNull() & F.col("vendor").isNotNull())
    return d.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("health_pct", 0.5, accuracy).cast("long").alias("approx_median")
    )


def approx_distinct_devices(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per vendor and family with HyperLogLog++ (relative sd ``rsd``)."""
    d = read_table(spark, table_dir, "device_health").where(F.col("vendor").isNotNull() & F.col("product_family").isNotNull())
    return d.groupBy("vendor", "product_family").agg(F.approx_count_distinct("device_uid", rsd).alias("approx_devices"))


def device_wear_forecast(spark: SparkSession, table_dir: str, knee: float = 0.7) -> DataFrame:
    """Days until each device reaches the wear-out knee, from its wear between its first and its last collection round.

    ``days_to_knee`` counts from the last round. A device with one round, or
    one that did not wear, has no forecast.
    """
    d = devices(spark, table_dir, ["vendor", "product_family", "pe_ratio", "collect_date"])
    seen = F.struct("vendor", "product_family", "pe_ratio", "collect_date")
    ends = d.groupBy("device_uid").agg(F.min_by(seen, "collect_round").alias("first"), F.max_by(seen, "collect_round").alias("last"))
    days = F.datediff("last.collect_date", "first.collect_date")
    worn = F.when(days > 0, (F.col("last.pe_ratio") - F.col("first.pe_ratio")) / days)
    status = F.when(F.col("pe_ratio") > knee, "past_knee").when(F.col("pe_ratio").isNotNull() & (F.col("wear_per_day") > 0), "forecast").otherwise("unknown")
    left = F.when(F.col("status") == "past_knee", 0.0).when(F.col("status") == "forecast", F.try_divide(knee - F.col("pe_ratio"), F.col("wear_per_day")))
    per = ends.select("device_uid", "last.vendor", "last.product_family", "last.pe_ratio", worn.alias("wear_per_day"))
    return per.withColumn("status", status).withColumn("days_to_knee", left)


def ingest_device_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned upload: one row per (device, round), the latest collect_date winning, fw_version trimmed."""
    d = read_table(spark, table_dir, "device_health").dropDuplicates()
    return latest_per_key(d.withColumn("fw_version", F.trim("fw_version")))


def latest_per_key(df: DataFrame, *then: str) -> DataFrame:
    """Keep the row with the latest collect_date per key, and of these the one with the largest ``then`` (one pass, map-side combined)."""
    cols = [c for c in df.columns if c not in KEY]
    g = df.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.struct("collect_date", *then)).alias("_r"))
    return g.select(*[F.col(k) for k in KEY], *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*df.columns)


def run_ingest_device_health(spark: SparkSession, table_dir: str, target: str) -> DataFrame:
    """Merge the upload into the target table by (device_uid, collect_round), partitioned by round.

    The row with the latest collect_date wins, so an older upload loaded again
    replaces nothing; of equal dates the upload wins. The merged result is checkpointed before it overwrites the partitions it
    came from, so the job never reads and rewrites the same files at once.
    """
    new = ingest_device_health(spark, table_dir)
    old = read_existing(spark, target, SCHEMAS["device_health"])
    if old:
        both = old.select(*new.columns, F.lit(0).alias("_upload")).unionByName(new.withColumn("_upload", F.lit(1)))
        merged = latest_per_key(both, "_upload").drop("_upload")
    else:
        merged = new
    merged = cut_lineage(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("collect_round").parquet(target))
    return merged


# Reference SQL (DuckDB, tables as views) used by the tests to check the queries above.
WEAR_KNEE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE pe_ratio > 0.7) AS n_above, count(*) FILTER (WHERE pe_ratio <= 0.7) AS n_below,
       avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pe_ratio > 0.7) AS rate_above,
       avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pe_ratio <= 0.7) AS rate_below,
       coalesce(rate_above > 0.02 AND rate_above > 5 * rate_below, false) AS passed
FROM (SELECT DISTINCT * FROM device_health) WHERE pe_ratio IS NOT NULL
"""

WEAR_BIN_EVENT_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_health),
e AS (SELECT [0.0, 0.4, 0.55, 0.65, 0.7, 0.75, 0.85, 1.0, 99.0]::DOUBLE[] AS edges),
b AS (SELECT len(list_filter(edges, lambda v: pe_ratio > v)) AS bin, edges, uecc FROM d, e WHERE pe_ratio > 0 AND pe_ratio <= 99)
SELECT CAST(bin AS INTEGER) AS bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n,
       avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) AS event_rate,
       CASE WHEN avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) > 0.3 THEN 'danger'
            WHEN avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) > 0.05 THEN 'caution' ELSE 'stable' END AS tier
FROM b GROUP BY bin
"""

DEVICE_ROUND_PROGRESSION_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_health),
p AS (SELECT device_uid,
             max(pe_cycle) FILTER (WHERE collect_round = 1) AS r1, max(pe_cycle) FILTER (WHERE collect_round = 2) AS r2
      FROM d WHERE device_uid IS NOT NULL GROUP BY device_uid)
SELECT count(*) AS n_devices, count(*) FILTER (WHERE r2 > r1) AS n_progressed,
       count(*) FILTER (WHERE r2 > r1) / count(*) AS share, coalesce(count(*) FILTER (WHERE r2 > r1) / count(*) > 0.95, false) AS passed
FROM p
"""

RATED_USAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_health), r AS (SELECT DISTINCT * FROM device_ratings)
SELECT d.device_uid, d.collect_round, r.rated_pe,
       CASE WHEN r.rated_pe IS NULL OR r.rated_pe = 0 THEN NULL ELSE d.pe_cycle / r.rated_pe END AS usage_ratio
FROM d LEFT JOIN r ON d.vendor = r.vendor AND d.product_family = r.product_family
"""

FLEET_GROUP_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_health WHERE vendor IS NOT NULL),
g AS (SELECT vendor, count(*) AS n, avg(pe_ratio) AS mean_pe_ratio, avg(uecc) AS mean_uecc,
             avg(health_pct) AS mean_health_pct, avg(temp_max_c) AS mean_temp_max_c FROM d GROUP BY vendor),
l AS (SELECT unnest(['NVX', 'QML', 'TSR']) AS vendor)
SELECT coalesce(l.vendor, g.vendor) AS vendor, coalesce(g.n, 0) AS n, g.mean_pe_ratio, g.mean_uecc, g.mean_health_pct, g.mean_temp_max_c
FROM l FULL JOIN g ON l.vendor = g.vendor
"""

DEVICE_DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM device_health) AS n_rows, count(*) AS n_distinct_rows, 18 AS n_columns,
       count(DISTINCT device_uid) AS n_devices, count(DISTINCT vendor) AS n_vendors,
       count(DISTINCT product_family) AS n_families, avg(CASE WHEN uecc > 0 THEN 1.0 ELSE 0.0 END) AS uecc_rate
FROM (SELECT DISTINCT * FROM device_health)
"""

AUDITED_AGGREGATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_health),
m AS (SELECT *, coalesce(pe_ratio >= 0.5 AND temp_max_c <= 70, false) AS matched FROM d),
t AS (SELECT count(*) AS rows_scanned, count(*) FILTER (WHERE matched) AS rows_matched FROM m)
SELECT CAST(vendor AS VARCHAR) AS group_value, CAST(quantile_cont(health_pct, 0.5) AS DOUBLE) AS value,
       any_value(t.rows_scanned) AS rows_scanned, any_value(t.rows_matched) AS rows_matched,
       ['health_pct', 'pe_ratio', 'temp_max_c', 'vendor'] AS columns_used, 'pe_ratio>=0.5 AND temp_max_c<=70' AS filters_applied
FROM m, t WHERE matched AND vendor IS NOT NULL GROUP BY vendor
"""
