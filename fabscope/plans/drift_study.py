"""Equipment drift: which dicing machines degrade while still inside control limits.

Reads ``fdc_readings`` (one row per processed strip; resends are exact
copies and count once; NaN means not measured), plus ``spec_limits`` for
nominal centers and ``known_causes`` for engineering-confirmed drifts.
Raw rows are reduced once to machine daily means; every trend test runs on
those, so test cost depends on machines x variables x days, not on strips.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabscope.functions.ranking import exact_quantiles
from fabscope.functions.stats import clip, pearson_agg
from fabscope.operators import checks as chk
from fabscope.operators.aggregates import value_counts
from fabscope.operators.evaluation import standardize
from fabscope.operators import features as feat
from fabscope.operators import screening as scr
from fabscope.operators import trends as tr
from fabscope.session import cut_lineage, small_result
from fabscope.sources.tables import DEFECT_KINDS, FDC_OUTCOMES, FDC_SETTINGS, clean_doubles, load_clean, read_table

PERIOD_START = "2026-02-02"
WINDOWS = {"full": None, "last45": 45, "last30": 30, "last21": 21, "last14": 14, "last7": 7}
SERIES = ["machine_id", "variable"]
# Disposition codes per defect flag, in priority order (a later flag wins).
DISPOSITION_CODES = [("chipping", "CHP"), ("crack", "CRK"), ("particle", "PRT"), ("residue", "RES"), ("burn", "BRN")]


def strips(spark: SparkSession, table_dir: str, columns=None) -> DataFrame:
    """Distinct strips with NaN turned into NULL."""
    return load_clean(spark, table_dir, "fdc_readings", columns)


def daily_means(df: DataFrame, entity: str, day: str, cols) -> DataFrame:
    """Mean and count of present values per entity, variable and day; empty days are absent.

    Aggregates wide first (one pass, map-side combined, so a machine holding
    a large share of rows is pre-reduced in every task), then unpivots the
    small result.
    """
    g = df.groupBy(entity, day).agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.count(c).alias(f"n_{c}"))])
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"m_{c}").alias("mean_value"), F.col(f"n_{c}").alias("n")) for c in cols])
    return g.select(entity, day, F.inline(arr)).where(F.col("n") > 0).select(entity, "variable", day, "mean_value", "n")


def machine_daily_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """One mean per machine, setting and day: the base of every drift test."""
    df = strips(spark, table_dir, ["machine_id", "day_index", *FDC_SETTINGS])
    return daily_means(df, "machine_id", "day_index", FDC_SETTINGS)


def _daily(spark, table_dir):
    return small_result(machine_daily_means(spark, table_dir))


def fleet_limits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per setting, over all raw present values of all machines: median center and sample sd."""
    df = strips(spark, table_dir, FDC_SETTINGS)
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in FDC_SETTINGS])
    long = df.select(F.inline(arr)).where(F.col("value").isNotNull())
    med = exact_quantiles(long, ["variable"], "value", [0.5]).select("variable", F.col("q").alias("center"))
    sd = long.groupBy("variable").agg(F.stddev_samp("value").alias("sigma"))
    return med.join(sd, "variable")


def control_chart(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily means against a fleet center and three-sigma limits from all raw readings."""
    daily = _daily(spark, table_dir)
    lim = small_result(fleet_limits(spark, table_dir))
    j = daily.join(F.broadcast(lim), "variable")
    lcl, ucl = F.col("center") - 3 * F.col("sigma"), F.col("center") + 3 * F.col("sigma")
    return j.select(
        "machine_id", "variable", "day_index", "mean_value", "center", lcl.alias("lcl"), ucl.alias("ucl"),
        ((F.col("mean_value") < lcl) | (F.col("mean_value") > ucl)).alias("out_of_control"),
    )


def linear_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least-squares trend per machine and setting over all its daily means."""
    return tr.linear_trend(_daily(spark, table_dir), SERIES, "day_index", "mean_value")


def kendall_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kendall rank trend per machine and setting over all its daily means."""
    return tr.kendall_trend(_daily(spark, table_dir), SERIES, "day_index", "mean_value")


def scan_series(daily: DataFrame, windows=WINDOWS, alpha: float = 0.01) -> DataFrame:
    """Linear and Kendall tests for every series and look-back; drift needs both below alpha."""
    win = tr.trailing_windows(daily, SERIES, "day_index", windows)
    keys = [*SERIES, "window"]
    lin = tr.linear_trend(win, keys, "day_index", "mean_value")
    ken = tr.kendall_trend(win, keys, "day_index", "mean_value").select(*keys, "tau", F.col("p_value").alias("kendall_p"))
    j = lin.withColumnRenamed("p_value", "linear_p").join(ken, keys)
    sig = (F.col("n_days") >= tr.MIN_POINTS) & (F.col("linear_p") < alpha) & (F.col("kendall_p") < alpha)
    return j.select(*keys, "n_days", "slope", "total_change", "linear_p", "tau", "kendall_p", F.coalesce(sig, F.lit(False)).alias("significant"))


def drift_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drift tests for every machine-setting series over six look-back windows."""
    return scan_series(_daily(spark, table_dir))


def _drift_truth(spark, table_dir):
    kc = read_table(spark, table_dir, "known_causes").where(F.col("study") == "drift")
    return kc.select(F.col("entity").alias("machine_id"), "variable").where(F.col("machine_id").isNotNull()).distinct()


def lookback_sensitivity(spark: SparkSession, table_dir: str, scan: DataFrame | None = None) -> DataFrame:
    """Recall and precision of drift detection per look-back, against confirmed drifting series."""
    scan = scan if scan is not None else small_result(drift_scan(spark, table_dir))
    truth = _drift_truth(spark, table_dir).withColumn("_known", F.lit(True))
    tested = scan.where(F.col("n_days") >= tr.MIN_POINTS).join(F.broadcast(truth), SERIES, "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    g = tested.groupBy("window").agg(
        F.max("n_days").alias("days_used"),
        F.count_if("significant").cast("long").alias("n_significant"),
        F.count_if(F.col("significant") & known).cast("long").alias("n_hits"),
        F.count_if(known).cast("long").alias("n_known_tested"),
    )
    all_windows = scan.sparkSession.createDataFrame([(k, v) for k, v in WINDOWS.items()], "window string, _w long")
    g = all_windows.join(g, "window", "left").fillna(0, ["n_significant", "n_hits", "n_known_tested"])
    recall = F.try_divide(F.col("n_hits").cast("double"), F.when(F.col("n_known_tested") > 0, F.col("n_known_tested")))
    precision = F.when(F.col("n_significant") > 0, F.col("n_hits") / F.col("n_significant")).otherwise(0.0)
    g = g.withColumn("recall", recall).withColumn("precision", precision)
    # Six rows, one per look-back: a global window is the natural tool.
    full_recall = F.col("_w").isNotNull() & (F.col("recall") == 1.0)
    shortest = F.min(F.when(full_recall, F.col("_w"))).over(Window.partitionBy())
    return g.select(
        "window", "days_used", "n_significant", "n_hits", "n_known_tested", "recall", "precision",
        F.coalesce(full_recall & (F.col("_w") == shortest), F.lit(False)).alias("shortest_full_recall"),
    )


def series_health(daily: DataFrame, limits: DataFrame, trend: DataFrame, recent: int = 14) -> DataFrame:
    """Margin left to the fleet limit, discounted for instability and trend, per machine and variable.

    level    = 100 * (1 - |recent mean - center| / (3 sigma))
    maturity = clip(cv / 0.02, 0, 1), cv = sd / |mean| of the daily means
    urgency  = clip(|total change| / (2 sigma), 0, 1), 0 for short series
    index    = 10 + (level - 10) * (1 - 0.45 * max(maturity, urgency))
    """
    w_recent = Window.partitionBy(*SERIES).orderBy(F.col("day_index").desc())
    rec = daily.withColumn("_rn", F.row_number().over(w_recent))
    stats = rec.groupBy(*SERIES).agg(
        F.avg(F.when(F.col("_rn") <= recent, F.col("mean_value"))).alias("recent_mean"),
        F.count("mean_value").alias("_nd"),
        F.stddev_samp("mean_value").alias("_sd"),
        F.avg("mean_value").alias("_mu"),
    )
    return scored_health(stats.join(trend.select(*SERIES, "n_days", "total_change"), SERIES, "left"), limits, SERIES)


def scored_health(stats: DataFrame, limits: DataFrame, keys: list[str]) -> DataFrame:
    """Level, maturity, urgency and index of series whose means, spread and trend are known."""
    j = stats.join(F.broadcast(limits), "variable")
    sigma = F.greatest(F.col("sigma"), F.lit(1e-9))
    cv = F.when(F.col("_nd") <= 1, F.lit(0.0)).otherwise(F.col("_sd") / F.greatest(F.abs("_mu"), F.lit(1e-9)))
    level = 100 * (1 - F.abs(F.col("recent_mean") - F.col("center")) / (3 * sigma))
    maturity = clip(cv / 0.02, 0.0, 1.0)
    change = F.when(F.col("n_days") >= tr.MIN_POINTS, F.coalesce(F.abs("total_change"), F.lit(0.0))).otherwise(0.0)
    urgency = clip(change / (2 * sigma), 0.0, 1.0)
    j = j.select(
        *keys, "recent_mean", "center", "sigma", level.alias("level"), maturity.alias("maturity"), urgency.alias("urgency")
    )
    return j.withColumn("index", 10 + (F.col("level") - 10) * (1 - 0.45 * F.greatest("maturity", "urgency")))


def health_index(daily: DataFrame, limits: DataFrame, trend: DataFrame, recent: int = 14) -> DataFrame:
    """The health of each machine is that of its worst variable."""
    return worst_series(series_health(daily, limits, trend, recent), ["machine_id"])


def worst_series(health: DataFrame, by: list[str]) -> DataFrame:
    """The series with the lowest index of each group."""
    worst = health.groupBy(*by).agg(
        F.min_by(F.struct("index", "variable", "level", "maturity", "urgency"), F.struct("index", "variable")).alias("w")
    )
    return worst.select(
        *by, F.col("w.index").alias("health_index"), F.col("w.variable").alias("worst_variable"),
        F.col("w.level").alias("level"), F.col("w.maturity").alias("maturity"), F.col("w.urgency").alias("urgency"),
    )


def machine_health_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Health score per dicing machine, as its worst setting scores."""
    daily = _daily(spark, table_dir)
    limits = small_result(fleet_limits(spark, table_dir))
    trend = tr.linear_trend(daily, SERIES, "day_index", "mean_value")
    return health_index(daily, limits, trend)


def weekly_stats(daily: DataFrame, recent: int = 14) -> DataFrame:
    """What ``scored_health`` needs of every series as it stood at the end of each week with data of its machine.

    All statistics are running ones over the days of a series (one row per
    day), so that no week is fitted on its own.
    """
    days = Window.partitionBy(*SERIES).orderBy("day_index")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = F.floor(F.col("day_index") / 7)
    slope = F.regr_slope(F.col("mean_value"), F.col("day_index")).over(so_far)
    running = daily.select(
        *SERIES, "day_index", week.alias("_from"), F.avg("mean_value").over(days.rowsBetween(1 - recent, 0)).alias("recent_mean"),
        F.count("mean_value").over(so_far).alias("n_days"), F.stddev_samp("mean_value").over(so_far).alias("_sd"),
        F.avg("mean_value").over(so_far).alias("_mu"), (slope * (F.col("day_index") - F.min("day_index").over(so_far))).alias("total_change"),
        F.lead(week).over(days).alias("_until"),
    ).withColumn("_nd", F.col("n_days"))
    last_of_week = running.where(F.col("_until").isNull() | (F.col("_until") > F.col("_from"))).drop("day_index")
    weeks = daily.select("machine_id", week.alias("week")).distinct()
    # a series without data in a week stands as it did before
    holds = (F.col("week") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("week") < F.col("_until")))
    return last_of_week.join(weeks, "machine_id").where(holds).drop("_from", "_until")


def machine_health_weekly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Health score per dicing machine as it stood at the end of every week, with its change since the week before.

    The fleet's center and spread are those of all readings, so weeks compare.
    """
    limits = small_result(fleet_limits(spark, table_dir))
    keys = [*SERIES, "week"]
    health = worst_series(scored_health(weekly_stats(_daily(spark, table_dir)), limits, keys), ["machine_id", "week"])
    before = F.lag("health_index").over(Window.partitionBy("machine_id").orderBy("week"))
    return health.withColumn("change", F.col("health_index") - before)


def defect_rate_by_setting_deviation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rate of every defect by how many standard deviations a setting was away from its fleet median.

    ``lift`` compares a band's rate with that of all strips with the setting.
    """
    flags = [f"{d}_flag" for d in DEFECT_KINDS]
    z = standardize(strips(spark, table_dir, [*FDC_SETTINGS, *flags]), FDC_SETTINGS, center="median")
    settings = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"z_{c}").alias("z")) for c in FDC_SETTINGS])
    long = z.select(*flags, F.inline(settings)).where(F.col("z").isNotNull())
    band = F.lit(-3)
    for edge, code in ((-3, -2), (-2, -1), (-1, 0), (1, 1), (2, 2), (3, 3)):
        band = F.when(F.col("z") > edge, code).otherwise(band)
    counted = long.groupBy("variable", band.alias("band")).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    defects = F.array(*[F.struct(F.lit(d).alias("defect"), F.col(f).alias("n_defect")) for d, f in zip(DEFECT_KINDS, flags)])
    per = counted.select("variable", "band", "n", F.inline(defects))
    # At most seven bands per setting and defect.
    whole = Window.partitionBy("variable", "defect")
    rate = F.col("n_defect") / F.col("n")
    usual = F.sum("n_defect").over(whole) / F.sum("n").over(whole)
    return per.select("variable", "band", "defect", "n", "n_defect", rate.alias("rate"), F.try_divide(rate, usual).alias("lift"))


def machine_variable_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """Health of every setting of every dicing machine, the weakest first, with its trend over all days."""
    daily = _daily(spark, table_dir)
    limits = small_result(fleet_limits(spark, table_dir))
    health = series_health(daily, limits, tr.linear_trend(daily, SERIES, "day_index", "mean_value"))
    full = scan_series(daily, {"full": WINDOWS["full"]}).select(*SERIES, F.col("significant").alias("trend_significant"))
    # A machine has one row per setting here.
    weakest = Window.partitionBy("machine_id").orderBy("index", "variable")
    return health.join(full, SERIES, "left").select(
        *SERIES, "recent_mean", "center", "sigma", "level", "maturity", "urgency", F.col("index").alias("health_index"),
        F.coalesce("trend_significant", F.lit(False)).alias("trend_significant"), F.min("index").over(Window.partitionBy("machine_id")).alias("machine_health"),
        F.row_number().over(weakest).alias("severity_rank"),
    )


def drift_monitoring_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """The drift job's main result: health per machine (side outputs via ``run_drift_monitoring_study``)."""
    return machine_health_index(spark, table_dir)


def run_drift_monitoring_study(spark: SparkSession, table_dir: str, out_dir: str, with_models: bool = True) -> DataFrame:
    """The whole drift job: daily means, drift scan, look-back sensitivity, health, defect models.

    Side outputs go under ``out_dir``; the daily means and the scan are
    computed once and shared by every later step.
    """
    daily = _daily(spark, table_dir)
    daily.write.mode("overwrite").parquet(os.path.join(out_dir, "machine_daily_means"))
    scan = small_result(scan_series(daily))
    scan.write.mode("overwrite").parquet(os.path.join(out_dir, "drift_scan"))
    lookback_sensitivity(spark, table_dir, scan).write.mode("overwrite").json(os.path.join(out_dir, "lookback_sensitivity"))
    limits = small_result(fleet_limits(spark, table_dir))
    trend = tr.linear_trend(daily, SERIES, "day_index", "mean_value")
    health = health_index(daily, limits, trend)
    health.write.mode("overwrite").json(os.path.join(out_dir, "machine_health_index"))
    if with_models:
        from fabscope.plans import defect_models

        arms = defect_models.defect_attribution_model(spark, table_dir)
        arms.write.mode("overwrite").json(os.path.join(out_dir, "defect_attribution_model"))
        defect_models.defect_permutation_importance(spark, table_dir).write.mode("overwrite").json(
            os.path.join(out_dir, "defect_permutation_importance")
        )
    return health


def disposition(df: DataFrame) -> DataFrame:
    """One disposition code per strip (the last set flag in priority order, else OK) and its defect total."""
    coded = feat.priority_code(df, [(f"{k}_flag", c) for k, c in DISPOSITION_CODES], [f"{k}_count" for k in DEFECT_KINDS])
    return coded.select("strip_id", "machine_id", "day_index", "disposition", "total_defects")


def strip_disposition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Disposition code and total defect count of every distinct strip."""
    cols = ["machine_id", "day_index", *[f"{k}_flag" for k in DEFECT_KINDS], *[f"{k}_count" for k in DEFECT_KINDS]]
    return disposition(strips(spark, table_dir, cols))


def defect_code_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strips per disposition code with their share, most frequent first."""
    return value_counts(strip_disposition(spark, table_dir), "disposition", "n_strips")


def _pairwise_pearson(df: DataFrame, pairs):
    """n and Pearson r for each (a, b) pair over rows where both are present, in one aggregation."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), pearson_agg(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r{i}")]
    g = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").cast("long").alias("n"), F.col(f"r{i}").alias("pearson")) for i, (a, b) in enumerate(pairs)])
    return g.select(F.inline(arr))


def setting_outcome_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every setting with every monitored outcome (48 pairs, one pass)."""
    df = strips(spark, table_dir, FDC_SETTINGS + FDC_OUTCOMES)
    r = _pairwise_pearson(df, [(s, o) for s in FDC_SETTINGS for o in FDC_OUTCOMES])
    return r.select(F.col("a").alias("setting"), F.col("b").alias("outcome"), "n", "pearson")


def correlation_check(spark: SparkSession, table_dir: str, a: str = "laser_power_w", b: str = "kerf_width_um", min_abs: float = 0.5) -> DataFrame:
    """Laser power and kerf width must be strongly correlated."""
    df = strips(spark, table_dir, [a, b])
    r = _pairwise_pearson(df, [(a, b)])
    return r.withColumn("passed", F.coalesce(F.abs("pearson") > min_abs, F.lit(False)))


def _dicing_limits(spark, table_dir):
    sl = read_table(spark, table_dir, "spec_limits").where(F.col("study") == "dicing")
    return sl.select(F.col("measure").alias("variable"), "target", "sigma")


def within_limits_check(spark: SparkSession, table_dir: str, min_share: float = 0.97) -> DataFrame:
    """Nearly all machine daily means must lie strictly within three nominal sigma of nominal."""
    return _within_limits(spark, table_dir, _daily(spark, table_dir), min_share)


def _within_limits(spark, table_dir, daily, min_share: float = 0.97):
    j = daily.join(F.broadcast(_dicing_limits(spark, table_dir)), "variable", "left")
    inside = (F.col("mean_value") > F.col("target") - 3 * F.col("sigma")) & (F.col("mean_value") < F.col("target") + 3 * F.col("sigma"))
    g = j.groupBy("variable").agg(F.count(F.lit(1)).alias("n_days"), F.avg(F.coalesce(inside, F.lit(False)).cast("int")).alias("share_within"))
    return g.withColumn("passed", F.coalesce(F.col("share_within") > min_share, F.lit(False)))


def early_late_shift_check(spark: SparkSession, table_dir: str, days: int = 120, min_frac: float = 0.35) -> DataFrame:
    """Each confirmed drifting series must move between the first and last quarter by enough, the expected way."""
    q = days // 4
    daily = _daily(spark, table_dir)
    truth = _drift_truth(spark, table_dir)
    d = daily.join(F.broadcast(truth), SERIES, "inner")
    g = d.groupBy(*SERIES).agg(
        F.avg(F.when(F.col("day_index") >= days - q, F.col("mean_value"))).alias("_late"),
        F.avg(F.when(F.col("day_index") < q, F.col("mean_value"))).alias("_early"),
    )
    j = truth.join(g, SERIES, "left").join(F.broadcast(_dicing_limits(spark, table_dir)), "variable", "left")
    shift = F.col("_late") - F.col("_early")
    expected = 2 * F.col("sigma")
    passed = (F.signum(shift) == F.signum(expected)) & (F.abs(shift) > min_frac * F.abs(expected))
    return j.select("machine_id", "variable", shift.alias("shift"), expected.alias("expected"), F.coalesce(passed, F.lit(False)).alias("passed"))


def fdc_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality report for dicing telemetry; every check is listed.

    All checks read one deduplicated copy of the columns they need, so the
    telemetry is shuffled for deduplication once for the whole report.
    """
    df = cut_lineage(read_table(spark, table_dir, "fdc_readings").dropDuplicates().drop("note"))
    whole_days = F.datediff(F.to_date("ts"), F.lit(PERIOD_START).cast("date"))
    checks = [
        chk.check_unique(["strip_id"], "unique_strip_id"),
        chk.check_categories("shift", ["A", "B", "C"], "shift_categories"),
        chk.check_fill_pct(FDC_SETTINGS + FDC_OUTCOMES, 98, 100, "measure_fill_pct"),
        chk.Check("received_before_ts", F.count_if(F.col("received_at") < F.col("ts")), lambda o: o == 0, "rows received before processing"),
        chk.Check("day_index_consistent", F.count_if(F.col("day_index") != whole_days), lambda o: o == 0, "rows whose day_index disagrees with ts"),
    ]
    base = chk.check_report(df, checks, "fdc_readings")
    clean = clean_doubles(df)
    daily = daily_means(clean, "machine_id", "day_index", FDC_SETTINGS)
    wl = _within_limits(spark, table_dir, daily).agg(F.count_if(~F.col("passed")).alias("o"))
    wl_row = chk.scalar_check(wl, "within_limits", "o", F.col("o") == 0, "fdc_readings", "settings failing the within-limits check")
    cc = _pairwise_pearson(clean, [("laser_power_w", "kerf_width_um")]).select(F.abs("pearson").alias("o"), (F.abs("pearson") > 0.5).alias("passed"))
    cc_row = chk.scalar_check(cc, "power_kerf_correlation", "o", "passed", "fdc_readings", "abs Pearson of laser power and kerf width")
    return chk.union_reports(base, wl_row, cc_row)


def _finite(c):
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def drift_results_json_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """The drift scan nested per machine, non-finite numbers as null, ready to write as JSON lines."""
    scan = drift_scan(spark, table_dir)
    order = F.create_map(*[x for i, k in enumerate(WINDOWS) for x in (F.lit(k), F.lit(i))])
    item = F.struct(
        F.col("variable").alias("variable"), F.col("window").alias("window"), F.col("n_days").alias("n_days"),
        _finite(F.col("slope")).alias("slope"), _finite(F.col("kendall_p")).alias("kendall_p"), F.col("significant").alias("significant"),
    )
    keyed = scan.select("machine_id", "variable", "significant", F.struct(F.col("variable").alias("k1"), order[F.col("window")].alias("k2"), item.alias("v")).alias("_s"))
    g = keyed.groupBy("machine_id").agg(
        F.count_distinct("variable").alias("n_series"),
        F.count_if("significant").cast("long").alias("n_significant"),
        F.array_sort(F.collect_list("_s")).alias("_items"),
    )
    return g.select("machine_id", "n_series", "n_significant", F.transform("_items", lambda s: s["v"]).alias("series"))


def write_drift_results_json(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the nested drift records as JSON lines under ``out_dir``."""
    df = drift_results_json_export(spark, table_dir)
    df.write.mode("overwrite").json(out_dir)
    return df


# Reference SQL (DuckDB, tables as views) used by the tests to check the queries above.
STRIP_DISPOSITION_SQL = """
SELECT strip_id, machine_id, day_index,
       CASE WHEN burn_flag = 1 THEN 'BRN' WHEN residue_flag = 1 THEN 'RES' WHEN particle_flag = 1 THEN 'PRT'
            WHEN crack_flag = 1 THEN 'CRK' WHEN chipping_flag = 1 THEN 'CHP' ELSE 'OK' END AS disposition,
       CAST(coalesce(chipping_count, 0) + coalesce(crack_count, 0) + coalesce(particle_count, 0)
            + coalesce(residue_count, 0) + coalesce(burn_count, 0) AS BIGINT) AS total_defects
FROM (SELECT DISTINCT * FROM fdc_readings)
"""

DEFECT_CODE_COUNTS_SQL = f"""
SELECT disposition, count(*) AS n_strips, count(*) / sum(count(*)) OVER () AS share
FROM ({STRIP_DISPOSITION_SQL}) GROUP BY disposition
"""

MACHINE_DAILY_MEANS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT machine_id, '{c}' AS variable, day_index,
           avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS mean_value,
           count(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS n
        FROM (SELECT DISTINCT * FROM fdc_readings) GROUP BY machine_id, day_index"""
    for c in FDC_SETTINGS
) + ") WHERE n > 0"


def out_of_control_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per machine and setting: days out of the fleet three-sigma limits, and the first and last such day.

    Every series appears, with zero days when it never left its limits.
    """
    cc = control_chart(spark, table_dir)
    return cc.groupBy("machine_id", "variable").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("out_of_control").alias("n_out"),
        F.min(F.when(F.col("out_of_control"), F.col("day_index"))).alias("first_out_day"),
        F.max(F.when(F.col("out_of_control"), F.col("day_index"))).alias("last_out_day"),
    ).withColumn("share_out", F.col("n_out") / F.col("n_days"))

_RAW_SETTINGS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS value FROM (SELECT DISTINCT * FROM fdc_readings)"
    for c in FDC_SETTINGS
) + ") WHERE value IS NOT NULL"

CONTROL_CHART_SQL = f"""
WITH lim AS (SELECT variable, quantile_cont(value, 0.5) AS center, stddev_samp(value) AS sigma FROM ({_RAW_SETTINGS_SQL}) GROUP BY variable),
d AS ({MACHINE_DAILY_MEANS_SQL})
SELECT d.machine_id, d.variable, d.day_index, d.mean_value, lim.center, lim.center - 3 * lim.sigma AS lcl,
       lim.center + 3 * lim.sigma AS ucl,
       d.mean_value < lim.center - 3 * lim.sigma OR d.mean_value > lim.center + 3 * lim.sigma AS out_of_control
FROM d JOIN lim ON d.variable = lim.variable
"""

WITHIN_LIMITS_CHECK_SQL = f"""
WITH d AS ({MACHINE_DAILY_MEANS_SQL}),
l AS (SELECT measure AS variable, target, sigma FROM spec_limits WHERE study = 'dicing')
SELECT d.variable, count(*) AS n_days,
       avg(CASE WHEN coalesce(d.mean_value > l.target - 3 * l.sigma AND d.mean_value < l.target + 3 * l.sigma, false) THEN 1.0 ELSE 0.0 END) AS share_within,
       coalesce(avg(CASE WHEN coalesce(d.mean_value > l.target - 3 * l.sigma AND d.mean_value < l.target + 3 * l.sigma, false) THEN 1.0 ELSE 0.0 END) > 0.97, false) AS passed
FROM d LEFT JOIN l ON d.variable = l.variable GROUP BY d.variable
"""

CORRELATION_CHECK_SQL = """
WITH s AS (SELECT CASE WHEN isnan(laser_power_w) THEN NULL ELSE laser_power_w END AS a,
                  CASE WHEN isnan(kerf_width_um) THEN NULL ELSE kerf_width_um END AS b FROM (SELECT DISTINCT * FROM fdc_readings))
SELECT 'laser_power_w' AS a, 'kerf_width_um' AS b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
       corr(b, a) AS pearson, coalesce(abs(corr(b, a)) > 0.5, false) AS passed
FROM s
"""

OUT_OF_CONTROL_DAYS_SQL = f"""
SELECT machine_id, variable, count(*) AS n_days, count(*) FILTER (WHERE out_of_control) AS n_out,
       min(day_index) FILTER (WHERE out_of_control) AS first_out_day, max(day_index) FILTER (WHERE out_of_control) AS last_out_day,
       count(*) FILTER (WHERE out_of_control) / count(*) AS share_out
FROM ({CONTROL_CHART_SQL}) GROUP BY machine_id, variable
"""
