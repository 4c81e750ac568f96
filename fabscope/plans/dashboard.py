"""Headline figures of all studies, and one document with their results for a dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.operators import trends as tr
from fabscope.plans import drift_study, fleet_study, recipe_study, reliability_study, yield_study
from fabscope.session import small_result
from fabscope.sources.io import finite_or_null
from fabscope.sources.tables import DEFECT_FACTORS, RESPONSE_FACTORS


def figures(df: DataFrame, study: str, values: dict[str, Column]) -> DataFrame:
    """(study, figure, value): aggregates of ``df`` as one row each."""
    named = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).cast("double").alias("value")) for name in values])
    return df.agg(*[v.alias(name) for name, v in values.items()]).select(F.lit(study).alias("study"), F.inline(named))


def yield_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    screen = small_result(yield_study.spearman_screen(spark, table_dir))
    drivers = yield_study.driver_detection_score(spark, table_dir, yield_study.factor_specificity(spark, table_dir, screen))

    def fill(measured: str, factors: list[str]) -> Column:
        return F.try_divide(100.0 * F.sum(measured), F.count(F.lit(1)) * len(factors))

    return reduce(DataFrame.unionAll, [
        figures(yield_study.measurement_coverage(spark, table_dir), "yield", {
            "wafers": F.count_distinct("wafer_id"), "lots": F.count_distinct("lot_id"),
            "response_fill_pct": fill("n_response", RESPONSE_FACTORS), "defect_fill_pct": fill("n_defect", DEFECT_FACTORS)}),
        figures(screen, "yield", {"tests": F.count(F.lit(1)), "significant_tests": F.count_if("significant")}),
        figures(drivers, "yield", {"driver_precision": F.max("precision"), "driver_recall": F.max("recall")}),
    ])


def drift_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    daily = small_result(drift_study.machine_daily_means(spark, table_dir))
    limits = small_result(drift_study.fleet_limits(spark, table_dir))
    trend = tr.linear_trend(daily, drift_study.SERIES, "day_index", "mean_value")
    scan = drift_study.scan_series(daily, {"full": drift_study.WINDOWS["full"]})
    return reduce(DataFrame.unionAll, [
        figures(drift_study.strips(spark, table_dir, ["machine_id"]), "drift", {"strips": F.count_distinct("strip_id"), "machines": F.count_distinct("machine_id")}),
        figures(scan, "drift", {"drifting_series": F.count_if("significant")}),
        figures(drift_study.health_index(daily, limits, trend), "drift", {"worst_health": F.min("health_index")}),
    ])


def reliability_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    tools = small_result(reliability_study.tool_attribution(spark, table_dir))
    return reduce(DataFrame.unionAll, [
        figures(reliability_study.wafer_verdict(spark, table_dir), "reliability", {
            "wafers": F.count(F.lit(1)), "overall_pass_rate": F.avg(F.col("overall_pass").cast("double"))}),
        figures(tools, "reliability", {"flagged_tools": F.count_if("flagged")}),
        figures(reliability_study.tool_detection_score(spark, table_dir, tools), "reliability", {
            "tool_precision": F.max("precision"), "tool_recall": F.max("recall")}),
    ])


def results_dashboard_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headline figures of every study, one row each; a figure that is undefined is NULL (``run_results_dashboard_export`` writes the document)."""
    wear = {f"pe_ratio_round{r}": F.avg(F.when(F.col("collect_round") == r, F.col("pe_ratio"))) for r in (1, 2)}
    return reduce(DataFrame.unionAll, [
        yield_figures(spark, table_dir),
        figures(recipe_study.recipe_ranking(spark, table_dir), "etch", {
            "recipes": F.count(F.lit(1)), "best_score": F.max("score"), "worst_score": F.min("score")}),
        drift_figures(spark, table_dir),
        figures(fleet_study.device_dataset_summary(spark, table_dir), "fleet", {"devices": F.max("n_devices"), "uecc_rate": F.max("uecc_rate")}),
        figures(fleet_study.devices(spark, table_dir, ["pe_ratio"]), "fleet", wear),
        reliability_figures(spark, table_dir),
    ])


def section(parts: dict[str, DataFrame]) -> DataFrame:
    """One row with an array of records per part, NaN and infinity as NULL."""
    rows = []
    for name, df in parts.items():
        clean = finite_or_null(df)
        records = clean.agg(F.array_sort(F.collect_list(F.struct(*clean.columns))).alias(name))
        rows.append(small_result(records).withColumn("_whole", F.lit(0)))
    return reduce(lambda a, b: a.join(b, "_whole"), rows)


def run_results_dashboard_export(spark: SparkSession, table_dir: str, out_dir: str, metrics: dict[str, str] | None = None) -> DataFrame:
    """Write one JSON document with a section per study under ``out_dir``; return the headline figures.

    ``metrics`` names, for a study, the JSON files of model metrics that its
    job has written before; they become its ``model_metrics``. All parts are
    results, whose size depends on machines, recipes and tools, not on readings.
    """
    headline = small_result(results_dashboard_export(spark, table_dir))
    ranking = small_result(recipe_study.recipe_ranking(spark, table_dir))
    chart = drift_study.control_chart(spark, table_dir).groupBy("machine_id", "variable", "center", "lcl", "ucl").agg(
        F.array_sort(F.collect_list(F.struct("day_index", "mean_value", "out_of_control"))).alias("days"))
    parts = {
        "yield": {"top_findings": yield_study.top_screen_findings(spark, table_dir)},
        "etch": {"recipe_ranking": ranking, "site_maps": recipe_study.recipe_site_map(spark, table_dir, ranking)},
        "drift": {"control_charts": chart},
        "fleet": {"wear_bins": fleet_study.wear_bin_event_rate(spark, table_dir)},
        "reliability": {"tool_attribution": reliability_study.tool_attribution(spark, table_dir)},
    }
    for study, path in (metrics or {}).items():
        parts[study]["model_metrics"] = spark.read.json(path)
    sections = []
    for study, results in parts.items():
        results = {"figures": headline.where(F.col("study") == study).select("figure", "value"), **results}
        sections.append(section(results).select("_whole", F.struct(*results).alias(study)))
    document = reduce(lambda a, b: a.join(b, "_whole"), sections).drop("_whole")
    document.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(out_dir)
    return headline
