"""Yield root cause: which sparsely measured wafer factors drive yield loss,
and where should they be set.

Reads ``wafer_history`` (one row per wafer; 46 sparse factors, overall yield
and five fail shares). Exact repeated rows count once and NaN means "not
measured" throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabscope.functions.ranking import exact_quantiles
from fabscope.functions.stats import correlation_p_value, key_uniform
from fabscope.operators import checks as chk
from fabscope.operators.aggregates import histogram
from fabscope.operators import features as feat
from fabscope.operators import sampling as smp
from fabscope.operators import screening as scr
from fabscope.operators.rank_sum import rank_sum_test
from fabscope.session import small_result
from fabscope.sources.tables import (
    DEFECT_FACTORS, FAIL_SHARES, RESPONSE_FACTORS, WAFER_FACTORS, YIELD_TARGETS, load_clean, read_table,
)

KEY = "wafer_id"
STEPS = [f"step{s:02d}" for s in range(1, 25)]
MIN_N, RHO_MIN, Q_MAX, WINDOW_BINS = 300, 0.15, 0.05, 10


def wafers(spark: SparkSession, table_dir: str, columns=None) -> DataFrame:
    return load_clean(spark, table_dir, "wafer_history", columns)


def _pairs(spark, table_dir, factors=WAFER_FACTORS, targets=YIELD_TARGETS):
    df = wafers(spark, table_dir, [KEY, *factors, *targets])
    return scr.complete_pairs(df, KEY, factors, targets)


def _chosen_pairs(spark, table_dir, chosen: DataFrame) -> DataFrame:
    """The wafers' values for the (factor, target) pairs in ``chosen``; columns of no pair are not read."""
    # At most one row for every factor and target of the schema.
    names = chosen.select("factor", "target").distinct().collect()
    factors = [f for f in WAFER_FACTORS if any(r["factor"] == f for r in names)]
    targets = [t for t in YIELD_TARGETS if any(r["target"] == t for r in names)]
    pairs = _pairs(spark, table_dir, factors or WAFER_FACTORS[:1], targets or YIELD_TARGETS[:1])
    return pairs.join(F.broadcast(chosen.select("factor", "target")), ["factor", "target"], "left_semi")


def spearman_screen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank-correlate all 46 factors with yield and each fail share (276 tests, one FDR family)."""
    df = wafers(spark, table_dir, [KEY, *WAFER_FACTORS, *YIELD_TARGETS])
    return scr.spearman_screen(df, KEY, WAFER_FACTORS, YIELD_TARGETS, MIN_N, RHO_MIN, Q_MAX)


def factor_specificity(spark: SparkSession, table_dir: str, screen: DataFrame | None = None) -> DataFrame:
    """Factors whose strongest fail-share correlation beats their yield correlation."""
    screen = screen if screen is not None else small_result(spearman_screen(spark, table_dir))
    return scr.specificity(screen, "yield_pct", FAIL_SHARES)


def response_shape(spark: SparkSession, table_dir: str, screen: DataFrame | None = None) -> DataFrame:
    """Linear and quadratic fit per kept screening pair: U-shaped, monotonic or flat."""
    screen = screen if screen is not None else small_result(spearman_screen(spark, table_dir))
    return scr.response_shape(_chosen_pairs(spark, table_dir, screen))


def control_window(spark: SparkSession, table_dir: str, spec: DataFrame | None = None) -> DataFrame:
    """Optimum and recommended operating range for every causal candidate factor."""
    spec = spec if spec is not None else small_result(factor_specificity(spark, table_dir))
    cand = spec.where("causal_candidate").select("factor", F.col("best_target").alias("target"))
    return scr.control_window(_chosen_pairs(spark, table_dir, cand), KEY, WINDOW_BINS)


def yield_root_cause_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Screen, keep causal candidates and recommend an operating range for each."""
    return control_window(spark, table_dir)


def run_yield_root_cause_study(spark: SparkSession, table_dir: str, out_dir: str, with_models: bool = True) -> DataFrame:
    """The whole yield job with its side outputs written under ``out_dir``.

    Writes the screening and specificity tables, the detection score against
    known causes, the missingness ablation metrics (``with_models``) and the
    operating windows as JSON records (non-finite numbers become null). The
    screen is computed once and reused.
    """
    from fabscope.sources.io import json_sink

    screen = small_result(spearman_screen(spark, table_dir))
    spec = small_result(factor_specificity(spark, table_dir, screen))
    windows = control_window(spark, table_dir, spec)
    screen.write.mode("overwrite").parquet(os.path.join(out_dir, "screening"))
    spec.write.mode("overwrite").parquet(os.path.join(out_dir, "specificity"))
    driver_detection_score(spark, table_dir, spec).write.mode("overwrite").json(os.path.join(out_dir, "driver_detection_score"))
    json_sink(windows, os.path.join(out_dir, "control_windows"))
    if with_models:
        from fabscope.plans import yield_models

        json_sink(yield_models.missingness_ablation(spark, table_dir), os.path.join(out_dir, "missingness_ablation"))
    return windows


def quantile_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean factor value, mean yield and count in 12 equal-frequency bins of each response factor."""
    pairs = _pairs(spark, table_dir, RESPONSE_FACTORS, ["yield_pct"])
    return scr.quantile_profile(pairs, 12)


def yield_histogram(spark: SparkSession, table_dir: str, bins: int = 40) -> DataFrame:
    """Counts of wafer yield in equal-width bins from the lowest to the highest yield; empty bins kept."""
    return histogram(wafers(spark, table_dir, [KEY, "yield_pct"]), "yield_pct", bins)


def _n_present(cols):
    return sum(F.when(F.col(c).isNotNull() & ~F.isnan(c), 1).otherwise(0) for c in cols)


def measurement_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many response and defect factors were measured on each wafer."""
    df = wafers(spark, table_dir, [KEY, "lot_id", *WAFER_FACTORS])
    return df.select(
        KEY, "lot_id",
        _n_present(RESPONSE_FACTORS).cast("int").alias("n_response"),
        _n_present(DEFECT_FACTORS).cast("int").alias("n_defect"),
        _n_present(WAFER_FACTORS).cast("int").alias("n_measured"),
    )


def unit_observations(df: DataFrame) -> DataFrame:
    """(step, level, peers, tool, chamber, lot_id, lot_mean): mean yield of every lot on each tool and chamber it used.

    ``peers`` names what a unit is compared within: a tool within its step, a
    chamber within its tool. Wafers without a full 'step|tool|chamber' entry
    are left out of that step.
    """
    entries = F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.col(f"{s}_config").alias("config")) for s in STEPS]))
    # Entries are taken apart once per lot, not for every wafer.
    used = df.where(F.col("yield_pct").isNotNull()).select("lot_id", "yield_pct", entries).groupBy("step", "config", "lot_id").agg(F.sum("yield_pct").alias("s"), F.count(F.lit(1)).alias("n"))
    used = used.withColumn("parts", F.transform(F.split("config", r"\|"), lambda p: F.upper(F.trim(p)))).where((F.size("parts") == 3) & ~F.array_contains("parts", ""))
    lots = used.groupBy("step", F.col("parts")[1].alias("tool"), F.col("parts")[2].alias("chamber"), "lot_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    tools = lots.groupBy("step", "tool", "lot_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    # Means are rounded so that those that should tie do tie, whatever the summation order.
    mean = F.round(F.col("s") / F.col("n"), 9).alias("lot_mean")
    by_tool = tools.select("step", F.lit("tool").alias("level"), F.col("step").alias("peers"), "tool", F.lit(None).cast("string").alias("chamber"), "lot_id", mean)
    by_chamber = lots.select("step", F.lit("chamber").alias("level"), F.concat_ws("|", "step", "tool").alias("peers"), "tool", "chamber", "lot_id", mean)
    return by_tool.unionByName(by_chamber)


def yield_tool_commonality(spark: SparkSession, table_dir: str, alpha: float = 0.05, min_lots: int = 3) -> DataFrame:
    """Tools and chambers whose lots yield less than lots run elsewhere at the same step.

    Every tool is compared with the other tools of its step, every chamber
    with the other chambers of its tool, and all of them make up one family
    of tests. Where all lots yield the same there is nothing to test.
    """
    obs = unit_observations(wafers(spark, table_dir, [KEY, "lot_id", "yield_pct", *[f"{s}_config" for s in STEPS]]))
    unit = F.struct("step", "level", "tool", "chamber")
    found = rank_sum_test(obs.select("peers", unit.alias("unit"), "lot_mean"), "peers", "unit", "lot_mean", min_lots)
    rows = small_result(found.select(
        "unit.*", "n_lots", F.col("pass_rate").alias("mean_yield"), F.col("other_tools_pass_rate").alias("other_mean_yield"),
        (F.col("pass_rate") - F.col("other_tools_pass_rate")).alias("delta"), "p_value",
    ))
    tested = scr.bh_fdr(rows.where(F.col("p_value").isNotNull()))
    untested = rows.where(F.col("p_value").isNull()).withColumn("q_value", F.lit(None).cast("double"))
    return tested.unionByName(untested).withColumn("flagged", F.coalesce(F.col("q_value") <= alpha, F.lit(False)))


def loss_share_closure(spark: SparkSession, table_dir: str, cap: float = 38.0, total: int = 100) -> DataFrame:
    """Cap total fail share at ``cap``, round shares to 2 places, and set yield to the remainder.

    Rounding is done on exact decimals (half away from zero), so the closed
    composition sums to exactly ``total``.
    """
    df = wafers(spark, table_dir, [KEY, *FAIL_SHARES])
    return feat.close_composition(df, FAIL_SHARES, "yield_pct", cap, total).select(KEY, *FAIL_SHARES, "yield_pct")


def top_screen_findings(spark: SparkSession, table_dir: str, k: int = 10, screen: DataFrame | None = None) -> DataFrame:
    """The k strongest screening correlations by absolute value (ties by factor, target)."""
    screen = screen if screen is not None else spearman_screen(spark, table_dir)
    top = smp.top_findings(screen, "spearman", k, ["factor", "target"], absolute=True)
    return top.select("rank", "factor", "target", "spearman", "q_value")


def known_causes(spark: SparkSession, table_dir: str, study: str) -> DataFrame:
    return read_table(spark, table_dir, "known_causes").where(F.col("study") == study)


def driver_detection_score(spark: SparkSession, table_dir: str, spec: DataFrame | None = None) -> DataFrame:
    """Score causal candidates against engineering-confirmed yield drivers."""
    spec = spec if spec is not None else factor_specificity(spark, table_dir)
    found = spec.where("causal_candidate").select(F.col("factor").alias("name"))
    truth = known_causes(spark, table_dir, "yield").select(F.col("variable").alias("name")).where(F.col("name").isNotNull())
    return scr.detection_score(found, truth, "name")


def mnar_gap_check(spark: SparkSession, table_dir: str, min_gap: float = 0.8, min_side: int = 30) -> DataFrame:
    """Per factor: do unmeasured wafers differ in yield from measured ones by at least ``min_gap``?"""
    df = wafers(spark, table_dir, [KEY, "yield_pct", *WAFER_FACTORS]).where(F.col("yield_pct").isNotNull())
    arr = F.array(*[F.struct(F.lit(f).alias("factor"), (F.col(f).isNotNull() & ~F.isnan(f)).alias("m")) for f in WAFER_FACTORS])
    long = df.select("yield_pct", F.inline(arr))
    g = long.groupBy("factor").agg(
        F.count_if("m").alias("n_measured"), F.count_if(~F.col("m")).alias("n_unmeasured"),
        F.avg(F.when(~F.col("m"), F.col("yield_pct"))).alias("mu_u"), F.avg(F.when(F.col("m"), F.col("yield_pct"))).alias("mu_m"),
    )
    gap = F.col("mu_u") - F.col("mu_m")
    passed = (F.col("n_measured") >= min_side) & (F.col("n_unmeasured") >= min_side) & (gap >= min_gap)
    return g.select("factor", "n_measured", "n_unmeasured", gap.alias("gap"), F.coalesce(passed, F.lit(False)).alias("passed"))


def _confirmed_pairs(spark, table_dir):
    kc = known_causes(spark, table_dir, "yield").select(F.col("variable").alias("factor"), F.col("related_to").alias("target"))
    return kc.where(F.col("factor").isNotNull() & F.col("target").isNotNull()).distinct()


def factor_relation_check(spark: SparkSession, table_dir: str, lo: float = 0.25, hi: float = 0.8) -> DataFrame:
    """Each confirmed driver must correlate with its failure share really but not implausibly strongly."""
    conf = _confirmed_pairs(spark, table_dir)
    corr = scr.rank_correlation(_chosen_pairs(spark, table_dir, conf))
    j = conf.join(corr, ["factor", "target"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    j = j.withColumn("p_value", correlation_p_value("spearman", "n"))
    passed = (F.abs("spearman") >= lo) & (F.abs("spearman") <= hi) & (F.col("p_value") < 0.01) & (F.col("n") >= 100)
    return j.select("factor", "target", "n", "spearman", "p_value", F.coalesce(passed, F.lit(False)).alias("passed"))


def u_shape_check(spark: SparkSession, table_dir: str, min_gain: float = 0.02, min_n: int = 200) -> DataFrame:
    """Each confirmed driver's response must be curved: quadratic beats linear, curvature positive."""
    conf = _confirmed_pairs(spark, table_dir)
    shape = scr.response_shape(_chosen_pairs(spark, table_dir, conf))
    j = conf.join(shape, ["factor", "target"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    gain = F.col("quad_r2") - F.col("linear_r2")
    passed = (gain >= min_gain) & (F.col("curvature") > 0) & (F.col("n") >= min_n)
    return j.select("factor", "target", "n", gain.alias("r2_gain"), "curvature", F.coalesce(passed, F.lit(False)).alias("passed"))


def _quality_checks(include_sum: bool = True):
    checks = [chk.check_unique([KEY], "unique_wafer_id")]
    if include_sum:
        checks.append(chk.check_sum_identity(["yield_pct", *FAIL_SHARES], 100.0, 1e-6, "sum_identity"))
    checks += [
        chk.check_fill_pct(RESPONSE_FACTORS, 18, 27, "response_fill_pct"),
        chk.check_fill_pct(DEFECT_FACTORS, 5, 12, "defect_fill_pct"),
        chk.check_out_of_range("slot", 1, 25, "slot_range", need_present=True),
        chk.check_out_of_range("yield_pct", 0, 100, "yield_range", need_present=False),
    ]
    return checks


def _whole_rows(spark, table_dir):
    # A quality report tests the key promise itself, so repeats collapse on the whole row.
    return read_table(spark, table_dir, "wafer_history").dropDuplicates()


def wafer_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality report for the wafer table: keys, composition identity, fill rates, ranges."""
    return chk.check_report(_whole_rows(spark, table_dir), _quality_checks(), "wafer_history")


def _closure_gap(df):
    fr_total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in FAIL_SHARES)
    return df.withColumn("fr_total", fr_total).withColumn("gap", F.col("yield_pct") + F.col("fr_total") - 100)


def publish_wafer_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wafers quarantined because their loss composition does not close."""
    df = _closure_gap(_whole_rows(spark, table_dir))
    bad = F.col("yield_pct").isNull() | (F.abs("gap") > 1e-6)
    return df.where(bad).select(KEY, "lot_id", "yield_pct", "fr_total", "gap")


def run_publish_wafer_history(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the quarantine table, check the remaining wafers, and publish them only if every check passes.

    Raises ``ValidationError`` with the full report when any check fails; the
    published table is then not written.
    """
    df = _closure_gap(_whole_rows(spark, table_dir))
    bad = F.col("yield_pct").isNull() | (F.abs("gap") > 1e-6)
    quarantine = df.where(bad).select(KEY, "lot_id", "yield_pct", "fr_total", "gap")
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    good = df.where(~bad).drop("fr_total", "gap")
    report = chk.check_report(good, _quality_checks(include_sum=False), "wafer_history")
    report.write.mode("overwrite").json(os.path.join(out_dir, "check_report"))
    chk.validated_write(good, report, os.path.join(out_dir, "published"))
    return quarantine


def lot_kfold_assignment(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Folds 0..k-1 by lot: lots dealt in turn in decreasing size order.

    Dealing sorted lots round-robin keeps folds within one largest lot of
    each other. Lot positions are computed with range-sliced ranking, so the
    lot list is never ordered in a single task.
    """
    from fabscope.functions.ranking import ordered_positions

    w = wafers(spark, table_dir, [KEY, "lot_id"])
    return group_kfold(w, "lot_id", k).select(KEY, "lot_id", "fold")


def group_kfold(df: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Add ``fold`` so that no group spans two folds and folds stay balanced in rows."""
    from fabscope.functions.ranking import ordered_positions

    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    pos = ordered_positions(sizes, [], [F.col("_size").desc(), F.col(group).asc()], [group], "_p")
    folds = pos.select(group, F.pmod(F.col("_p"), F.lit(k)).cast("int").alias("fold"))
    return df.join(folds, group)


def inspection_sample(spark: SparkSession, table_dir: str, base_rate: float = 0.1, gain: float = 2.4) -> DataFrame:
    """Select wafers for inspection with probability rising with yield loss, reproducibly by wafer id."""
    w = wafers(spark, table_dir, [KEY, "yield_pct"]).where(F.col("yield_pct").isNotNull())
    risk = w.select(KEY, (100 - F.col("yield_pct")).alias("risk"))
    return smp.risk_weighted_sample(risk, "risk", KEY, base_rate, gain, "inspect").select(KEY, "risk", "z", "p")


def scatter_sample(spark: SparkSession, table_dir: str, factor: str = "step05_r1", n: int = 2000) -> DataFrame:
    """A bounded uniform sample of complete (factor, yield) points, reproducible by wafer id."""
    w = wafers(spark, table_dir, [KEY, factor, "yield_pct"])
    return smp.bounded_sample(w, [factor, "yield_pct"], n, KEY, "scatter").select(KEY, F.col(factor).alias("x"), F.col("yield_pct").alias("y"))


TARGET_COLUMNS = ["yield_pct", *FAIL_SHARES]
HOLDOUT_SHARE = 0.09


def holdout_flag(df: DataFrame, share: float) -> DataFrame:
    """Mark the wafers of lots that are held out blind in ``_hold``."""
    return df.withColumn("_hold", key_uniform("lot_id", "holdout") < share)


def holdout_blind_split(spark: SparkSession, table_dir: str, share: float = HOLDOUT_SHARE) -> DataFrame:
    """Answer key of the lots held out blind: wafer id, lot and the targets."""
    w = holdout_flag(wafers(spark, table_dir, [KEY, "lot_id", *TARGET_COLUMNS]), share)
    return w.where("_hold").select(KEY, "lot_id", *TARGET_COLUMNS)


def run_holdout_blind_split(spark: SparkSession, table_dir: str, out_dir: str, share: float = HOLDOUT_SHARE) -> DataFrame:
    """Write the target-free holdout table and the training table; return the answer key."""
    w = holdout_flag(wafers(spark, table_dir), share)
    dropped = [c for c in w.columns if c in TARGET_COLUMNS or c.startswith("fr_") or c.startswith("fb_")]
    features, _ = feat.blind_split(w.where("_hold").drop("_hold"), KEY, dropped)
    features.write.mode("overwrite").parquet(os.path.join(out_dir, "holdout_features"))
    w.where(~F.col("_hold")).drop("_hold").write.mode("overwrite").parquet(os.path.join(out_dir, "training"))
    return w.where("_hold").select(KEY, "lot_id", *TARGET_COLUMNS)


def _present_sql(cols):
    return " + ".join(f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN 1 ELSE 0 END" for c in cols)


# Reference SQL (DuckDB, tables as views) used by the tests to check the queries above.
MEASUREMENT_COVERAGE_SQL = f"""
SELECT wafer_id, lot_id, CAST({_present_sql(RESPONSE_FACTORS)} AS INTEGER) AS n_response,
       CAST({_present_sql(DEFECT_FACTORS)} AS INTEGER) AS n_defect,
       CAST({_present_sql(WAFER_FACTORS)} AS INTEGER) AS n_measured
FROM (SELECT DISTINCT * FROM wafer_history)
"""

YIELD_HISTOGRAM_SQL = """
WITH y AS (SELECT DISTINCT wafer_id, yield_pct FROM wafer_history WHERE yield_pct IS NOT NULL),
r AS (SELECT CASE WHEN min(yield_pct) = max(yield_pct) THEN min(yield_pct) - 0.5 ELSE min(yield_pct) END AS lo0,
             CASE WHEN min(yield_pct) = max(yield_pct) THEN max(yield_pct) + 0.5 ELSE max(yield_pct) END AS hi0 FROM y),
b AS (SELECT least(CAST(floor((yield_pct - lo0) / ((hi0 - lo0) / 40)) AS INTEGER) + 1, 40) AS bin FROM y, r),
g AS (SELECT range + 1 AS bin FROM range(40))
SELECT CAST(g.bin AS INTEGER) AS bin, lo0 + (g.bin - 1) * (hi0 - lo0) / 40 AS lo, lo0 + g.bin * (hi0 - lo0) / 40 AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM g, r
"""


def lot_yield_summary(spark: SparkSession, table_dir: str, low_share: float = 0.1) -> DataFrame:
    """Per lot: wafers, mean and worst yield, and the share of its wafers in the fab's lowest yield decile.

    Lot-level shifts show up here before any factor analysis: a lot whose
    wafers crowd the bottom decile points at a lot-wide excursion.
    """
    w = wafers(spark, table_dir, [KEY, "lot_id", "yield_pct"]).where(F.col("yield_pct").isNotNull())
    cut = exact_quantiles(w, [], "yield_pct", [low_share]).select(F.col("q").alias("_cut"), F.lit(1).alias("_one"))
    # The fab-wide cut is one row, attached on a constant key.
    j = w.withColumn("_one", F.lit(1)).join(F.broadcast(cut), "_one")
    return j.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("n_wafers"), F.avg("yield_pct").alias("mean_yield"), F.min("yield_pct").alias("worst_yield"),
        F.avg((F.col("yield_pct") <= F.col("_cut")).cast("double")).alias("share_low"),
    )

LOSS_SHARE_CLOSURE_SQL = """
WITH w AS (SELECT DISTINCT wafer_id, fr_short, fr_open, fr_leak, fr_particle, fr_pattern FROM wafer_history),
f AS (SELECT *, fr_short + fr_open + fr_leak + fr_particle + fr_pattern AS s FROM w),
k AS (SELECT *, CASE WHEN s = 0 THEN 1.0 ELSE least(1.0, 38.0 / s) END AS factor FROM f),
r AS (SELECT wafer_id,
             round(CAST(fr_short * factor AS DECIMAL(38, 12)), 2) AS a, round(CAST(fr_open * factor AS DECIMAL(38, 12)), 2) AS b,
             round(CAST(fr_leak * factor AS DECIMAL(38, 12)), 2) AS c, round(CAST(fr_particle * factor AS DECIMAL(38, 12)), 2) AS d,
             round(CAST(fr_pattern * factor AS DECIMAL(38, 12)), 2) AS e FROM k)
SELECT wafer_id, CAST(a AS DOUBLE) AS fr_short, CAST(b AS DOUBLE) AS fr_open, CAST(c AS DOUBLE) AS fr_leak,
       CAST(d AS DOUBLE) AS fr_particle, CAST(e AS DOUBLE) AS fr_pattern, CAST(100 - (a + b + c + d + e) AS DOUBLE) AS yield_pct
FROM r
"""

LOT_YIELD_SUMMARY_SQL = """
WITH w AS (SELECT DISTINCT wafer_id, lot_id, yield_pct FROM wafer_history WHERE yield_pct IS NOT NULL AND NOT isnan(yield_pct)),
c AS (SELECT quantile_cont(yield_pct, 0.1) AS cut FROM w)
SELECT lot_id, count(*) AS n_wafers, avg(yield_pct) AS mean_yield, min(yield_pct) AS worst_yield,
       avg(CASE WHEN yield_pct <= cut THEN 1.0 ELSE 0.0 END) AS share_low
FROM w, c GROUP BY lot_id
"""

MNAR_GAP_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{f}' AS factor,
           count(*) FILTER (WHERE {f} IS NOT NULL AND NOT isnan({f})) AS n_measured,
           count(*) FILTER (WHERE {f} IS NULL OR isnan({f})) AS n_unmeasured,
           avg(yield_pct) FILTER (WHERE {f} IS NULL OR isnan({f})) - avg(yield_pct) FILTER (WHERE {f} IS NOT NULL AND NOT isnan({f})) AS gap,
           coalesce(count(*) FILTER (WHERE {f} IS NOT NULL AND NOT isnan({f})) >= 30 AND count(*) FILTER (WHERE {f} IS NULL OR isnan({f})) >= 30
                    AND avg(yield_pct) FILTER (WHERE {f} IS NULL OR isnan({f})) - avg(yield_pct) FILTER (WHERE {f} IS NOT NULL AND NOT isnan({f})) >= 0.8, false) AS passed
        FROM (SELECT DISTINCT * FROM wafer_history) WHERE yield_pct IS NOT NULL AND NOT isnan(yield_pct)"""
    for f in WAFER_FACTORS
) + ")"
