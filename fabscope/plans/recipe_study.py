"""Etch recipes: which recipe revision is best per process, measured at wafer sites.

Reads ``site_measurements`` (one row per measured site; repeats count once),
``recipe_master`` (versioned recipe parameters) and ``spec_limits`` (etch
limits per process and measure). Depth is stored in angstrom for the gate
process and in nanometres otherwise; it is put in one ``depth`` column and
its limits are always taken per process, never pooled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabscope.functions.stats import key_uniform
from fabscope.operators.features import site_features
from fabscope.session import small_result
from fabscope.sources.tables import RECIPE_PARAMS, SITE_MEASURES, load_clean, read_table

ZONES = ["Center", "Mid", "Edge", "Extreme Edge"]
SHORT = {"top_cd_nm": "top_cd", "mid_cd_nm": "mid_cd", "bottom_cd_nm": "bottom_cd", "depth": "depth"}


def normalized_zone(c="zone"):
    """Zone name matched after trimming and ignoring case; anything else is NULL."""
    key = F.lower(F.trim(F.col(c)))
    m = F.create_map(*[x for z in ZONES for x in (F.lit(z.lower()), F.lit(z))])
    return m[key]


def sites(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct site rows with normalized zone and one depth column with its unit."""
    df = load_clean(spark, table_dir, "site_measurements")
    gate = F.col("process") == "gate"
    return df.withColumn("zone", normalized_zone()).withColumn(
        "depth", F.when(gate, F.col("depth_a")).otherwise(F.col("depth_nm"))
    ).withColumn("depth_unit", F.when(gate, F.lit("angstrom")).otherwise(F.lit("nm")))


def ingest_site_measurements(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean working table: one row per sample, zone normalized, depth in one column with its unit."""
    s = sites(spark, table_dir)
    cols = ["sample_no", "process", "recipe_version", "rev_no", "wafer_id", "tool_id", "chamber_id", "site_id", "zone",
            "radius_frac", "angle_deg", "top_cd_nm", "mid_cd_nm", "bottom_cd_nm", "depth", "depth_unit", "defect_count",
            "defect_severity", "anomaly_event", "measured_at"]
    return s.select(*cols)


def run_ingest_site_measurements(spark: SparkSession, table_dir: str, target: str) -> DataFrame:
    """Write the clean table partitioned by process; a rerun rewrites the same partitions (idempotent)."""
    df = ingest_site_measurements(spark, table_dir)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("process").parquet(target)
    return df


def etch_limits(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per process with lsl, usl and target of each measure (depth from the process's own column)."""
    sl = read_table(spark, table_dir, "spec_limits").where(F.col("study") == "etch")
    meas = F.when(F.col("measure").isin("depth_a", "depth_nm"), F.lit("depth")).otherwise(F.col("measure"))
    own_depth = ~F.col("measure").isin("depth_a", "depth_nm") | (
        (F.col("measure") == "depth_a") == (F.col("process") == "gate")
    )
    sl = sl.where(own_depth).withColumn("m", meas).where(F.col("m").isin(SITE_MEASURES))
    aggs = []
    for m in SITE_MEASURES:
        s = SHORT[m]
        for b in ("lsl", "usl", "target"):
            aggs.append(F.first(F.when(F.col("m") == m, F.col(b)), ignorenulls=True).alias(f"{b}_{s}"))
        aggs.append(F.max(F.when(F.col("m") == m, F.lit(True))).alias(f"has_{s}"))
    return sl.groupBy("process").agg(*aggs)


def with_limits(df: DataFrame, limits: DataFrame) -> DataFrame:
    # One limits row per process: a broadcast lookup.
    return df.join(F.broadcast(limits), "process", "left")


def pass_flag(m: str) -> F.Column:
    s = SHORT[m]
    x = F.col(m)
    ok = F.coalesce(F.col(f"has_{s}"), F.lit(False)) & x.isNotNull()
    ok = ok & (F.col(f"lsl_{s}").isNull() | (x >= F.col(f"lsl_{s}"))) & (F.col(f"usl_{s}").isNull() | (x <= F.col(f"usl_{s}")))
    return F.coalesce(ok, F.lit(False))


def spec_flags(df: DataFrame) -> DataFrame:
    """In-spec flag per measure, failure count and all-pass flag (limits joined beforehand)."""
    flags = {f"{SHORT[m]}_pass": pass_flag(m) for m in SITE_MEASURES}
    out = df.withColumns(flags)
    n_fail = sum((~F.col(c)).cast("int") for c in flags)
    return out.withColumn("n_fail", n_fail.cast("int")).withColumn("all_pass", F.col("n_fail") == 0)


def site_spec_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per site: in or out of its process's limits for each measure, failures and all-pass."""
    s = spec_flags(with_limits(sites(spark, table_dir), etch_limits(spark, table_dir)))
    return s.select("sample_no", "process", "top_cd_pass", "mid_cd_pass", "bottom_cd_pass", "depth_pass", "n_fail", "all_pass")


def clip_sites_to_spec(spark: SparkSession, table_dir: str) -> DataFrame:
    """Out-of-spec measures moved to the nearest limit; a NULL limit does not clip its side."""
    s = clip_to_spec(with_limits(sites(spark, table_dir), etch_limits(spark, table_dir)))
    return s.select("sample_no", "process", *SITE_MEASURES, "n_clipped")


def clip_to_spec(df: DataFrame, share: Column | None = None) -> DataFrame:
    """Move out-of-spec measures to the nearest limit and count them in ``n_clipped`` (limits joined beforehand).

    With a ``share`` from 0 to 1, only that part of them moves. Each value has
    a fixed number drawn from its sample and measure, so that a value moved at
    one share is also moved at every larger one.
    """
    moved = {}
    for m in SITE_MEASURES:
        x, lo, hi = F.col(m), F.col(f"lsl_{SHORT[m]}"), F.col(f"usl_{SHORT[m]}")
        chosen = F.lit(True) if share is None else key_uniform(F.concat(F.col("sample_no").cast("string"), F.lit(f"#{m}")), "clip") < share
        moved[m] = F.when(chosen & (x > hi), hi).when(chosen & (x < lo), lo).otherwise(x)
    n_clipped = sum(F.coalesce(v != F.col(m), F.lit(False)).cast("int") for m, v in moved.items())
    return df.withColumns({**moved, "n_clipped": n_clipped})


def gauge_saturation_sensitivity(spark: SparkSession, table_dir: str, clip_pcts: Sequence[int] = (0, 25, 50, 75, 100)) -> DataFrame:
    """Recipe ranking if a gauge records part of its out-of-spec readings at the spec limit.

    One ranking for each percentage of such readings, with the shift of every
    recipe against its rank at 0 percent.
    """
    needed = ["sample_no", "process", "rev_no", "wafer_id", *SITE_MEASURES]
    copies = sites(spark, table_dir).select(*needed, F.explode(F.array(*[F.lit(p) for p in clip_pcts])).alias("clip_pct"))
    clipped = clip_to_spec(with_limits(copies, etch_limits(spark, table_dir)), F.col("clip_pct") / 100)
    wafers = quality_score(spec_flags(clipped), ("clip_pct", "process", "wafer_id"), {"n_clipped": F.sum("n_clipped")})
    recipes = wafers.groupBy("clip_pct", "process", "rev_no").agg(F.sum("n_clipped").alias("n_clipped"), F.avg("score").alias("score"))
    # One row per recipe revision and percentage: ranking them is small.
    rank = F.row_number().over(Window.partitionBy("clip_pct", "process").orderBy(F.col("score").desc(), F.col("rev_no").asc()))
    at_zero = F.max(F.when(F.col("clip_pct") == 0, F.col("rank"))).over(Window.partitionBy("process", "rev_no"))
    return recipes.withColumn("rank", rank).withColumn("rank_shift", F.col("rank") - at_zero)


def position_features(df: DataFrame) -> DataFrame:
    return site_features(df, "zone", "angle_deg", ZONES)


def site_position_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ordinal zone code and sine and cosine of the site angle."""
    return position_features(sites(spark, table_dir)).select("sample_no", "zone_code", "angle_sin", "angle_cos", "radius_frac")


def first_seen(df: DataFrame, group: str, attributes, time_col: str, tiebreak: str) -> DataFrame:
    """Zero-based code per (group, attribute, value) in order of first appearance."""
    arr = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    long = df.select(group, time_col, tiebreak, F.inline(arr)).where(F.col("value").isNotNull())
    firsts = long.groupBy(group, "attribute", "value").agg(
        F.min(F.struct(time_col, tiebreak)).alias("_f")
    )
    # One row per distinct tool or chamber: ordering them per process is small.
    w = Window.partitionBy(group, "attribute").orderBy(F.col("_f"), F.col("value"))
    return firsts.select(group, "attribute", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), F.col(f"_f.{time_col}").alias("first_seen"))


def first_seen_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Integer codes of etch tools and chambers per process, in order of first appearance."""
    return first_seen(sites(spark, table_dir), "process", ["tool_id", "chamber_id"], "measured_at", "sample_no")


def quality_score(flagged: DataFrame, unit=("process", "wafer_id"), totals: dict[str, Column] | None = None) -> DataFrame:
    """0-100 score per unit: 60% pass rate, 25% uniformity, 15% closeness to the spec midpoint; ``totals`` are further aggregates."""
    unit = list(unit)
    aggs = [F.count(F.lit(1)).alias("n_sites"), F.min("rev_no").alias("rev_no")]
    aggs.append(F.avg(sum(F.col(f"{SHORT[m]}_pass").cast("double") for m in SITE_MEASURES) / len(SITE_MEASURES)).alias("pass_rate"))
    for m in SITE_MEASURES:
        s = SHORT[m]
        aggs += [F.avg(m).alias(f"_mu_{s}"), F.stddev_pop(m).alias(f"_sd_{s}"),
                 F.first(F.col(f"lsl_{s}"), True).alias(f"_l_{s}"), F.first(F.col(f"usl_{s}"), True).alias(f"_u_{s}"),
                 F.first(F.col(f"target_{s}"), True).alias(f"_t_{s}")]
    totals = totals or {}
    g = flagged.groupBy(*unit).agg(*aggs, *[c.alias(name) for name, c in totals.items()])
    unis, proxs = [], []
    for m in SITE_MEASURES:
        s = SHORT[m]
        mu = F.col(f"_mu_{s}")
        cv = 100 * F.col(f"_sd_{s}") / F.greatest(F.abs(mu), F.lit(1e-9))
        unis.append(F.when(mu.isNotNull(), F.greatest(F.lit(0.0), 1 - cv / 3)))
        mid = F.when(F.col(f"_l_{s}").isNull() | F.col(f"_u_{s}").isNull(), F.col(f"_t_{s}")).otherwise((F.col(f"_l_{s}") + F.col(f"_u_{s}")) / 2)
        err = F.abs(mu - mid) / F.greatest(F.abs(mid), F.lit(1e-9))
        proxs.append(F.when(mu.isNotNull(), F.greatest(F.lit(0.0), 1 - err / 0.05)))
    def mean_present(cols):
        # NULL for a unit without any measured value
        present = F.filter(F.array(*cols), lambda v: v.isNotNull())
        return F.try_divide(F.aggregate(present, F.lit(0.0), lambda a, v: a + v), F.size(present))

    out = g.withColumn("uniformity", mean_present(unis)).withColumn("proximity", mean_present(proxs))
    score = 100 * (0.60 * F.col("pass_rate") + 0.25 * F.col("uniformity") + 0.15 * F.col("proximity"))
    return out.select(*unit, "rev_no", F.col("n_sites").cast("long"), "pass_rate", "uniformity", "proximity", score.alias("score"), *totals)


def flagged_sites(spark: SparkSession, table_dir: str) -> DataFrame:
    return spec_flags(with_limits(sites(spark, table_dir), etch_limits(spark, table_dir)))


def wafer_quality_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every etched wafer per process."""
    return quality_score(flagged_sites(spark, table_dir))


def rank_recipes(wafer_scores: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Average wafer scores per recipe (each wafer weighs equally) and rank within the process."""
    g = wafer_scores.groupBy("process", "rev_no").agg(
        F.count(F.lit(1)).alias("n_wafers"), F.avg("pass_rate").alias("pass_rate"), F.avg("uniformity").alias("uniformity"),
        F.avg("proximity").alias("proximity"), F.avg("score").alias("score"),
    )
    ver = site_rows.groupBy("process", "rev_no").agg(F.min("recipe_version").alias("recipe_version"))
    # One row per recipe revision: ranking within a process is small.
    w = Window.partitionBy("process").orderBy(F.col("score").desc(), F.col("rev_no").asc())
    return g.join(ver, ["process", "rev_no"], "left").select(
        "process", "rev_no", "recipe_version", F.col("n_wafers").cast("long"), "pass_rate", "uniformity", "proximity", "score",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def recipe_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipe revisions ranked within each etch process by mean wafer quality score."""
    s = sites(spark, table_dir)
    return rank_recipes(wafer_quality_score(spark, table_dir), s)


def recipe_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recipe job's main result: the ranking (side outputs via ``run_recipe_study``)."""
    return recipe_ranking(spark, table_dir)


def recipe_best_worst(spark: SparkSession, table_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """The two best and the worst recipe of each process."""
    r = ranking if ranking is not None else recipe_ranking(spark, table_dir)
    last = F.max("rank").over(Window.partitionBy("process"))
    r = r.withColumn("_last", last)
    best = r.where(F.col("rank") <= 2).withColumn("side", F.lit("best"))
    worst = r.where(F.col("rank") == F.col("_last")).withColumn("side", F.lit("worst"))
    return best.unionByName(worst).select("process", "side", "rev_no", "rank", "score")


def extremes(ranking: DataFrame) -> DataFrame:
    """Rank-1 recipe as 'best' and the largest rank as 'worst', per process."""
    r = ranking.withColumn("_last", F.max("rank").over(Window.partitionBy("process")))
    return r.where(F.col("rank") == 1).select("process", "rev_no", F.lit("best").alias("side")).unionByName(
        r.where(F.col("rank") == F.col("_last")).select("process", "rev_no", F.lit("worst").alias("side"))
    )


def recipe_site_map(spark: SparkSession, table_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Per-site profile of the best and the worst recipe of each process."""
    ranking = ranking if ranking is not None else small_result(recipe_ranking(spark, table_dir))
    ext = extremes(ranking)
    f = flagged_sites(spark, table_dir)
    # At most two recipes per process: a broadcast filter.
    j = f.join(F.broadcast(ext), ["process", "rev_no"])
    return j.groupBy("process", "side", "rev_no", "site_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("radius_frac").alias("radius"), F.avg("top_cd_nm").alias("top_cd_mean"),
        F.avg("mid_cd_nm").alias("mid_cd_mean"), F.avg("bottom_cd_nm").alias("bottom_cd_mean"), F.avg("depth").alias("depth_mean"),
        F.avg("defect_count").alias("defect_mean"), F.avg(F.col("all_pass").cast("double")).alias("pass_rate"),
    )


def recipe_fold_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Leave-one-recipe-out folds: fold = number of smaller rev_no present in the process."""
    s = sites(spark, table_dir)
    g = s.groupBy("process", "rev_no").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("process").orderBy("rev_no")
    return g.select("process", "rev_no", (F.row_number().over(w) - 1).cast("int").alias("fold"), "n_rows")


def edge_center_gap_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wafer edges must show more defects than centers, per process."""
    s = sites(spark, table_dir)
    g = s.groupBy("process").agg(
        F.avg(F.when(F.col("zone") == "Extreme Edge", F.col("defect_count"))).alias("edge_mean"),
        F.avg(F.when(F.col("zone") == "Center", F.col("defect_count"))).alias("center_mean"),
    )
    gap = F.col("edge_mean") - F.col("center_mean")
    return g.select("process", "edge_mean", "center_mean", gap.alias("gap"), F.coalesce(gap > 0, F.lit(False)).alias("passed"))


def recipe_spread_check(spark: SparkSession, table_dir: str, min_spread: float = 0.1) -> DataFrame:
    """Recipe revisions must differ: highest minus lowest recipe mean above a minimum, per process and measure."""
    s = sites(spark, table_dir)
    per = s.groupBy("process", "rev_no").agg(*[F.avg(m).alias(m) for m in SITE_MEASURES])
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("mu")) for m in SITE_MEASURES])
    long = per.select("process", F.inline(arr))
    g = long.groupBy("process", "measure").agg(F.count("mu").alias("n_recipes"), (F.max("mu") - F.min("mu")).alias("spread"))
    return g.withColumn("passed", F.coalesce(F.col("spread") > min_spread, F.lit(False)))


def attach_recipe(site_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Left join of sites to recipe parameters on (process, rev_no); the recipe table is small and broadcast."""
    m = master.select("process", "rev_no", *RECIPE_PARAMS).dropDuplicates(["process", "rev_no"])
    return site_rows.join(F.broadcast(m), ["process", "rev_no"], "left")


def recipe_master(spark: SparkSession, table_dir: str) -> DataFrame:
    from fabscope.sources.tables import clean_doubles

    return clean_doubles(read_table(spark, table_dir, "recipe_master"))


def site_recipe_attach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each site's recipe parameters, NULL when no recipe matches or the process lacks the stage or gas."""
    s = sites(spark, table_dir).select("sample_no", "process", "rev_no", "recipe_version")
    return attach_recipe(s, recipe_master(spark, table_dir)).select("sample_no", "process", "rev_no", "recipe_version", *RECIPE_PARAMS)


def run_recipe_study(spark: SparkSession, table_dir: str, out_dir: str, with_models: bool = True) -> DataFrame:
    """The whole recipe job with side outputs under ``out_dir``, JSON per process."""
    ranking = small_result(recipe_ranking(spark, table_dir))
    ranking.write.mode("overwrite").partitionBy("process").json(os.path.join(out_dir, "recipe_ranking"))
    recipe_site_map(spark, table_dir, ranking).write.mode("overwrite").partitionBy("process").json(os.path.join(out_dir, "recipe_site_map"))
    if with_models:
        from fabscope.plans import recipe_models

        recipe_models.site_model_by_recipe(spark, table_dir).write.mode("overwrite").partitionBy("process").json(
            os.path.join(out_dir, "site_model_by_recipe")
        )
        recipe_models.recipe_what_if(spark, table_dir).write.mode("overwrite").partitionBy("process").json(
            os.path.join(out_dir, "recipe_what_if")
        )
    return ranking


# Reference SQL (DuckDB, tables as views) used by the tests to check the queries above.
EDGE_CENTER_GAP_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_measurements)
SELECT process,
       avg(defect_count) FILTER (WHERE lower(trim(zone)) = 'extreme edge') AS edge_mean,
       avg(defect_count) FILTER (WHERE lower(trim(zone)) = 'center') AS center_mean,
       edge_mean - center_mean AS gap, coalesce(edge_mean - center_mean > 0, false) AS passed
FROM s GROUP BY process
"""

RECIPE_FOLD_ASSIGNMENT_SQL = """
SELECT process, rev_no, CAST(row_number() OVER (PARTITION BY process ORDER BY rev_no) - 1 AS INTEGER) AS fold, n_rows
FROM (SELECT process, rev_no, count(*) AS n_rows FROM (SELECT DISTINCT * FROM site_measurements) GROUP BY process, rev_no)
"""

RECIPE_SPREAD_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_measurements),
r AS (SELECT process, rev_no, avg(top_cd_nm) AS top_cd_nm, avg(mid_cd_nm) AS mid_cd_nm, avg(bottom_cd_nm) AS bottom_cd_nm,
             avg(CASE WHEN process = 'gate' THEN depth_a ELSE depth_nm END) AS depth FROM s GROUP BY process, rev_no),
l AS (UNPIVOT r ON top_cd_nm, mid_cd_nm, bottom_cd_nm, depth INTO NAME measure VALUE mu)
SELECT process, measure, count(mu) AS n_recipes, max(mu) - min(mu) AS spread, coalesce(max(mu) - min(mu) > 0.1, false) AS passed
FROM l GROUP BY process, measure
"""

SITE_POSITION_FEATURES_SQL = """
SELECT sample_no,
       CAST(CASE lower(trim(zone)) WHEN 'center' THEN 0 WHEN 'mid' THEN 1 WHEN 'edge' THEN 2 WHEN 'extreme edge' THEN 3 END AS INTEGER) AS zone_code,
       sin(radians(angle_deg)) AS angle_sin, cos(radians(angle_deg)) AS angle_cos, radius_frac
FROM (SELECT DISTINCT * FROM site_measurements)
"""

_ETCH_SITES_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_measurements),
l AS (SELECT process, CASE WHEN measure IN ('depth_a', 'depth_nm') THEN 'depth' ELSE measure END AS m, lsl, usl, target
      FROM spec_limits WHERE study = 'etch'
        AND (measure NOT IN ('depth_a', 'depth_nm') OR (measure = 'depth_a') = (process = 'gate'))),
w AS (SELECT process,
             any_value(lsl) FILTER (WHERE m = 'top_cd_nm') AS lsl_t, any_value(usl) FILTER (WHERE m = 'top_cd_nm') AS usl_t,
             any_value(target) FILTER (WHERE m = 'top_cd_nm') AS tg_t, count(*) FILTER (WHERE m = 'top_cd_nm') > 0 AS has_t,
             any_value(lsl) FILTER (WHERE m = 'mid_cd_nm') AS lsl_m, any_value(usl) FILTER (WHERE m = 'mid_cd_nm') AS usl_m,
             any_value(target) FILTER (WHERE m = 'mid_cd_nm') AS tg_m, count(*) FILTER (WHERE m = 'mid_cd_nm') > 0 AS has_m,
             any_value(lsl) FILTER (WHERE m = 'bottom_cd_nm') AS lsl_b, any_value(usl) FILTER (WHERE m = 'bottom_cd_nm') AS usl_b,
             any_value(target) FILTER (WHERE m = 'bottom_cd_nm') AS tg_b, count(*) FILTER (WHERE m = 'bottom_cd_nm') > 0 AS has_b,
             any_value(lsl) FILTER (WHERE m = 'depth') AS lsl_d, any_value(usl) FILTER (WHERE m = 'depth') AS usl_d,
             any_value(target) FILTER (WHERE m = 'depth') AS tg_d, count(*) FILTER (WHERE m = 'depth') > 0 AS has_d
      FROM l GROUP BY process),
f AS (SELECT s.*, CASE WHEN s.process = 'gate' THEN s.depth_a ELSE s.depth_nm END AS depth, w.* EXCLUDE (process)
      FROM s LEFT JOIN w ON s.process = w.process),
p AS (SELECT *,
        coalesce(has_t AND top_cd_nm IS NOT NULL AND (lsl_t IS NULL OR top_cd_nm >= lsl_t) AND (usl_t IS NULL OR top_cd_nm <= usl_t), false) AS top_cd_pass,
        coalesce(has_m AND mid_cd_nm IS NOT NULL AND (lsl_m IS NULL OR mid_cd_nm >= lsl_m) AND (usl_m IS NULL OR mid_cd_nm <= usl_m), false) AS mid_cd_pass,
        coalesce(has_b AND bottom_cd_nm IS NOT NULL AND (lsl_b IS NULL OR bottom_cd_nm >= lsl_b) AND (usl_b IS NULL OR bottom_cd_nm <= usl_b), false) AS bottom_cd_pass,
        coalesce(has_d AND depth IS NOT NULL AND (lsl_d IS NULL OR depth >= lsl_d) AND (usl_d IS NULL OR depth <= usl_d), false) AS depth_pass
      FROM f)
"""

SITE_SPEC_FLAGS_SQL = _ETCH_SITES_SQL + """
SELECT sample_no, process, top_cd_pass, mid_cd_pass, bottom_cd_pass, depth_pass,
       CAST((NOT top_cd_pass)::INT + (NOT mid_cd_pass)::INT + (NOT bottom_cd_pass)::INT + (NOT depth_pass)::INT AS INTEGER) AS n_fail,
       top_cd_pass AND mid_cd_pass AND bottom_cd_pass AND depth_pass AS all_pass
FROM p
"""

_WAFER_SCORES_SQL = _ETCH_SITES_SQL + """,
g AS (SELECT process, wafer_id, min(rev_no) AS rev_no, count(*) AS n_sites,
             avg((top_cd_pass::INT + mid_cd_pass::INT + bottom_cd_pass::INT + depth_pass::INT) / 4.0) AS pass_rate,
             avg(top_cd_nm) AS mu_t, stddev_pop(top_cd_nm) AS sd_t, any_value(lsl_t) AS l_t, any_value(usl_t) AS u_t, any_value(tg_t) AS g_t,
             avg(mid_cd_nm) AS mu_m, stddev_pop(mid_cd_nm) AS sd_m, any_value(lsl_m) AS l_m, any_value(usl_m) AS u_m, any_value(tg_m) AS g_m,
             avg(bottom_cd_nm) AS mu_b, stddev_pop(bottom_cd_nm) AS sd_b, any_value(lsl_b) AS l_b, any_value(usl_b) AS u_b, any_value(tg_b) AS g_b,
             avg(depth) AS mu_d, stddev_pop(depth) AS sd_d, any_value(lsl_d) AS l_d, any_value(usl_d) AS u_d, any_value(tg_d) AS g_d
      FROM p GROUP BY process, wafer_id),
terms AS (SELECT process, wafer_id, rev_no, n_sites, pass_rate,
        [CASE WHEN mu_t IS NOT NULL THEN greatest(0, 1 - 100 * sd_t / greatest(abs(mu_t), 1e-9) / 3) END,
         CASE WHEN mu_m IS NOT NULL THEN greatest(0, 1 - 100 * sd_m / greatest(abs(mu_m), 1e-9) / 3) END,
         CASE WHEN mu_b IS NOT NULL THEN greatest(0, 1 - 100 * sd_b / greatest(abs(mu_b), 1e-9) / 3) END,
         CASE WHEN mu_d IS NOT NULL THEN greatest(0, 1 - 100 * sd_d / greatest(abs(mu_d), 1e-9) / 3) END] AS unis,
        [CASE WHEN mu_t IS NOT NULL THEN greatest(0, 1 - abs(mu_t - CASE WHEN l_t IS NULL OR u_t IS NULL THEN g_t ELSE (l_t + u_t) / 2 END)
              / greatest(abs(CASE WHEN l_t IS NULL OR u_t IS NULL THEN g_t ELSE (l_t + u_t) / 2 END), 1e-9) / 0.05) END,
         CASE WHEN mu_m IS NOT NULL THEN greatest(0, 1 - abs(mu_m - CASE WHEN l_m IS NULL OR u_m IS NULL THEN g_m ELSE (l_m + u_m) / 2 END)
              / greatest(abs(CASE WHEN l_m IS NULL OR u_m IS NULL THEN g_m ELSE (l_m + u_m) / 2 END), 1e-9) / 0.05) END,
         CASE WHEN mu_b IS NOT NULL THEN greatest(0, 1 - abs(mu_b - CASE WHEN l_b IS NULL OR u_b IS NULL THEN g_b ELSE (l_b + u_b) / 2 END)
              / greatest(abs(CASE WHEN l_b IS NULL OR u_b IS NULL THEN g_b ELSE (l_b + u_b) / 2 END), 1e-9) / 0.05) END,
         CASE WHEN mu_d IS NOT NULL THEN greatest(0, 1 - abs(mu_d - CASE WHEN l_d IS NULL OR u_d IS NULL THEN g_d ELSE (l_d + u_d) / 2 END)
              / greatest(abs(CASE WHEN l_d IS NULL OR u_d IS NULL THEN g_d ELSE (l_d + u_d) / 2 END), 1e-9) / 0.05) END] AS proxs
      FROM g),
scores AS (SELECT process, wafer_id, rev_no, n_sites, pass_rate,
        list_avg(list_filter(unis, lambda v: v IS NOT NULL)) AS uniformity,
        list_avg(list_filter(proxs, lambda v: v IS NOT NULL)) AS proximity
      FROM terms)
"""

WAFER_QUALITY_SCORE_SQL = _WAFER_SCORES_SQL + """
SELECT process, wafer_id, rev_no, n_sites, pass_rate, uniformity, proximity,
       100 * (0.60 * pass_rate + 0.25 * uniformity + 0.15 * proximity) AS score
FROM scores
"""

RECIPE_RANKING_SQL = _WAFER_SCORES_SQL + """,
ws AS (SELECT *, 100 * (0.60 * pass_rate + 0.25 * uniformity + 0.15 * proximity) AS score FROM scores),
r AS (SELECT process, rev_no, count(*) AS n_wafers, avg(pass_rate) AS pass_rate, avg(uniformity) AS uniformity,
             avg(proximity) AS proximity, avg(score) AS score FROM ws GROUP BY process, rev_no),
v AS (SELECT process, rev_no, min(recipe_version) AS recipe_version FROM (SELECT DISTINCT * FROM site_measurements) GROUP BY process, rev_no)
SELECT r.process, r.rev_no, v.recipe_version, r.n_wafers, r.pass_rate, r.uniformity, r.proximity, r.score,
       CAST(row_number() OVER (PARTITION BY r.process ORDER BY r.score DESC, r.rev_no) AS INTEGER) AS rank
FROM r LEFT JOIN v ON r.process = v.process AND r.rev_no = v.rev_no
"""

CLIP_SITES_TO_SPEC_SQL = _ETCH_SITES_SQL + """,
c AS (SELECT sample_no, process, top_cd_nm AS t0, mid_cd_nm AS m0, bottom_cd_nm AS b0, depth AS d0,
        CASE WHEN usl_t IS NOT NULL AND top_cd_nm > usl_t THEN usl_t WHEN lsl_t IS NOT NULL AND top_cd_nm < lsl_t THEN lsl_t ELSE top_cd_nm END AS top_cd_nm,
        CASE WHEN usl_m IS NOT NULL AND mid_cd_nm > usl_m THEN usl_m WHEN lsl_m IS NOT NULL AND mid_cd_nm < lsl_m THEN lsl_m ELSE mid_cd_nm END AS mid_cd_nm,
        CASE WHEN usl_b IS NOT NULL AND bottom_cd_nm > usl_b THEN usl_b WHEN lsl_b IS NOT NULL AND bottom_cd_nm < lsl_b THEN lsl_b ELSE bottom_cd_nm END AS bottom_cd_nm,
        CASE WHEN usl_d IS NOT NULL AND depth > usl_d THEN usl_d WHEN lsl_d IS NOT NULL AND depth < lsl_d THEN lsl_d ELSE depth END AS depth
      FROM p)
SELECT sample_no, process, top_cd_nm, mid_cd_nm, bottom_cd_nm, depth,
       CAST(coalesce(top_cd_nm <> t0, false)::INT + coalesce(mid_cd_nm <> m0, false)::INT + coalesce(bottom_cd_nm <> b0, false)::INT
            + coalesce(depth <> d0, false)::INT AS INTEGER) AS n_clipped
FROM c
"""

FIRST_SEEN_CODES_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_measurements),
l AS (SELECT process, 'tool_id' AS attribute, tool_id AS value, measured_at, sample_no FROM s WHERE tool_id IS NOT NULL
      UNION ALL SELECT process, 'chamber_id', chamber_id, measured_at, sample_no FROM s WHERE chamber_id IS NOT NULL),
f AS (SELECT process, attribute, value, min(measured_at) AS first_seen FROM l GROUP BY process, attribute, value),
g AS (SELECT f.*, (SELECT min(sample_no) FROM l WHERE l.process = f.process AND l.attribute = f.attribute AND l.value = f.value
                   AND l.measured_at = f.first_seen) AS first_sample FROM f)
SELECT process, attribute, value,
       CAST(row_number() OVER (PARTITION BY process, attribute ORDER BY first_seen, first_sample, value) - 1 AS INTEGER) AS code, first_seen
FROM g
"""

RECIPE_BEST_WORST_SQL = f"""
WITH r AS ({RECIPE_RANKING_SQL}), m AS (SELECT *, max(rank) OVER (PARTITION BY process) AS last FROM r)
SELECT process, 'best' AS side, rev_no, rank, score FROM m WHERE rank <= 2
UNION ALL SELECT process, 'worst', rev_no, rank, score FROM m WHERE rank = last
"""

RECIPE_SITE_MAP_SQL = _ETCH_SITES_SQL + f""",
r AS ({RECIPE_RANKING_SQL}),
e AS (SELECT process, rev_no, CASE WHEN rank = 1 THEN 'best' ELSE 'worst' END AS side
      FROM (SELECT *, max(rank) OVER (PARTITION BY process) AS last FROM r) WHERE rank = 1 OR rank = last
      UNION SELECT process, rev_no, 'worst' FROM (SELECT *, max(rank) OVER (PARTITION BY process) AS last FROM r) WHERE rank = 1 AND rank = last)
SELECT p.process, e.side, p.rev_no, p.site_id, count(*) AS n, avg(radius_frac) AS radius, avg(top_cd_nm) AS top_cd_mean,
       avg(mid_cd_nm) AS mid_cd_mean, avg(bottom_cd_nm) AS bottom_cd_mean, avg(depth) AS depth_mean, avg(defect_count) AS defect_mean,
       avg(CASE WHEN top_cd_pass AND mid_cd_pass AND bottom_cd_pass AND depth_pass THEN 1.0 ELSE 0.0 END) AS pass_rate
FROM p JOIN e ON p.process = e.process AND p.rev_no = e.rev_no
GROUP BY p.process, e.side, p.rev_no, p.site_id
"""
