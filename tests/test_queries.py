"""Queries checked against their reference SQL (DuckDB) and against brute-force pandas versions."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from fabscope.plans import drift_study, fleet_study, oracles, recipe_study, yield_study

QUERIES = {
    "strip_disposition": drift_study.strip_disposition,
    "defect_code_counts": drift_study.defect_code_counts,
    "machine_daily_means": drift_study.machine_daily_means,
    "wear_knee_check": fleet_study.wear_knee_check,
    "wear_bin_event_rate": fleet_study.wear_bin_event_rate,
    "device_round_progression_check": fleet_study.device_round_progression_check,
    "edge_center_gap_check": recipe_study.edge_center_gap_check,
    "recipe_fold_assignment": recipe_study.recipe_fold_assignment,
    "measurement_coverage": yield_study.measurement_coverage,
    "yield_histogram": yield_study.yield_histogram,
    "rated_usage": fleet_study.rated_usage,
    "fleet_group_profile": fleet_study.fleet_group_profile,
    "device_dataset_summary": fleet_study.device_dataset_summary,
    "recipe_spread_check": recipe_study.recipe_spread_check,
    "site_position_features": recipe_study.site_position_features,
    "site_spec_flags": recipe_study.site_spec_flags,
    "wafer_quality_score": recipe_study.wafer_quality_score,
    "recipe_ranking": recipe_study.recipe_ranking,
    "control_chart": drift_study.control_chart,
    "within_limits_check": drift_study.within_limits_check,
    "correlation_check": drift_study.correlation_check,
    "out_of_control_days": drift_study.out_of_control_days,
    "loss_share_closure": yield_study.loss_share_closure,
    "lot_yield_summary": yield_study.lot_yield_summary,
    "mnar_gap_check": yield_study.mnar_gap_check,
    "audited_aggregate": fleet_study.audited_aggregate,
    "clip_sites_to_spec": recipe_study.clip_sites_to_spec,
    "first_seen_codes": recipe_study.first_seen_codes,
    "recipe_best_worst": recipe_study.recipe_best_worst,
    "recipe_site_map": recipe_study.recipe_site_map,
}


def _duck(table_dir, sql):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(table_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _as_text_if_list(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            out[c] = out[c].map(lambda v: str(list(v)))
    return out


def _same(a: pd.DataFrame, b: pd.DataFrame):
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    a, b = _as_text_if_list(a), _as_text_if_list(b)
    a = a.sort_values(list(a.columns)).reset_index(drop=True)
    b = b.sort_values(list(b.columns)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (x.astype(str) == y.astype(str)).all(), c


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, name, which, request):
    table_dir = request.getfixturevalue(which)
    got = QUERIES[name](spark, table_dir).toPandas()
    want = _duck(table_dir, oracles.ORACLES[name])
    _same(got, want[list(got.columns)])


def test_spearman_screen_matches_pandas(spark, sf01):
    got = yield_study.spearman_screen(spark, sf01).toPandas()
    w = pd.read_parquet(os.path.join(sf01, "wafer_history.parquet")).drop_duplicates()
    rows = []
    for f in yield_study.WAFER_FACTORS:
        for t in yield_study.YIELD_TARGETS:
            s = w[[f, t]].dropna()
            if len(s) < 300:
                continue
            r = s[f].rank().corr(s[t].rank())
            if not math.isnan(r):
                rows.append((f, t, len(s), r))
    want = pd.DataFrame(rows, columns=["factor", "target", "n", "rho"])
    m = want.merge(got, on=["factor", "target"], how="outer")
    assert len(m) == len(want) == len(got)
    assert (m["n_x"] == m["n_y"]).all()
    assert np.allclose(m["rho"], m["spearman"], atol=1e-12)
    assert (got["p_value"] <= got["q_value"] + 1e-15).all() and (got["q_value"] <= 1).all()


def test_planted_yield_drivers_found(spark, sf01):
    score = yield_study.driver_detection_score(spark, sf01).first()
    assert score["n_hits"] >= 4


def test_planted_drift_has_lowest_health(spark, sf01):
    h = drift_study.machine_health_index(spark, sf01).orderBy("health_index").first()
    assert h["machine_id"] in ("DM-0000", "DM-0001")


def test_loss_share_closure_sums_exactly(spark, sf01):
    df = yield_study.loss_share_closure(spark, sf01).dropna().toPandas()
    from decimal import Decimal

    for _, r in df.head(500).iterrows():
        total = sum(Decimal(str(r[c])) for c in ["fr_short", "fr_open", "fr_leak", "fr_particle", "fr_pattern", "yield_pct"])
        assert total == Decimal("100")


def test_lot_folds_keep_lots_whole_and_balanced(spark, sf01):
    f = yield_study.lot_kfold_assignment(spark, sf01).toPandas()
    assert (f.groupby("lot_id")["fold"].nunique() == 1).all()
    sizes = f.groupby("fold").size()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= f.groupby("lot_id").size().max()


def test_stratified_split_keeps_class_shares(spark, sf01):
    s = fleet_study.device_stratified_split(spark, sf01).toPandas()
    for _, g in s.groupby("label"):
        assert g["is_test"].sum() == round(0.3 * len(g))


def test_audited_aggregate_audit_columns(spark, sf001):
    a = fleet_study.audited_aggregate(spark, sf001).toPandas()
    d = pd.read_parquet(os.path.join(sf001, "device_health.parquet")).drop_duplicates()
    assert (a["rows_scanned"] == len(d)).all()
    m = d[(d.pe_ratio >= 0.5) & (d.temp_max_c <= 70)]
    assert (a["rows_matched"] == len(m)).all()
    want = m.groupby("vendor")["health_pct"].median()
    for _, r in a.iterrows():
        assert r["value"] == pytest.approx(want[r["group_value"]])


def test_quality_reports_list_every_check(spark, sf001, odd):
    for table_dir in (sf001, odd):
        assert yield_study.wafer_quality_report(spark, table_dir).count() == 6
        assert fleet_study.device_quality_report(spark, table_dir).count() == 7


def test_lot_yield_summary_matches_pandas(spark, sf01):
    got = yield_study.lot_yield_summary(spark, sf01).toPandas().set_index("lot_id").sort_index()
    w = pd.read_parquet(os.path.join(sf01, "wafer_history.parquet")).drop_duplicates("wafer_id").dropna(subset=["yield_pct"])
    cut = w["yield_pct"].quantile(0.1)
    want = w.groupby("lot_id").agg(n=("yield_pct", "size"), mean=("yield_pct", "mean"), worst=("yield_pct", "min"),
                                   low=("yield_pct", lambda s: (s <= cut).mean())).sort_index()
    assert (got["n_wafers"].values == want["n"].values).all()
    assert np.allclose(got["mean_yield"], want["mean"]) and np.allclose(got["share_low"], want["low"])


def test_out_of_control_days_counts_chart_rows(spark, sf001):
    ooc = drift_study.out_of_control_days(spark, sf001).toPandas()
    chart = drift_study.control_chart(spark, sf001).toPandas()
    assert ooc["n_out"].sum() == chart["out_of_control"].sum()
    assert len(ooc) == chart.groupby(["machine_id", "variable"]).ngroups
