"""Studies of deviations: dicing settings, saturated gauges, and health week by week, each against pandas or its own laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fabscope.plans import drift_study, recipe_study
from fabscope.sources.tables import DEFECT_KINDS, FDC_SETTINGS, SITE_MEASURES, read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_defect_rates_by_band_equal_pandas(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = drift_study.defect_rate_by_setting_deviation(spark, base).toPandas().set_index(["variable", "band", "defect"]).sort_index()
    d = read_table(spark, base, "fdc_readings").toPandas().drop_duplicates("strip_id")
    want = []
    for v in FDC_SETTINGS:
        x = d[d[v].notna()]
        if x.empty:
            continue
        z = (x[v] - x[v].median()) / (x[v].std(ddof=0) or 1.0)
        band = pd.cut(z, [-math.inf, -3, -2, -1, 1, 2, 3, math.inf], labels=range(-3, 4)).astype(int)
        for k in DEFECT_KINDS:
            flag = x[f"{k}_flag"] == 1
            for b, f in flag.groupby(band):
                want.append((v, b, k, len(f), f.sum(), f.mean(), f.mean() / flag.mean() if flag.any() else np.nan))
    want = pd.DataFrame(want, columns=["variable", "band", "defect", "n", "n_defect", "rate", "lift"]).set_index(["variable", "band", "defect"]).sort_index()
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_index_type=False)


def test_a_larger_clipped_share_contains_the_smaller(spark, sf001):
    sites = recipe_study.with_limits(recipe_study.sites(spark, sf001), recipe_study.etch_limits(spark, sf001))
    key = ["sample_no", *SITE_MEASURES]
    before = sites.select(*key).toPandas().set_index("sample_no").sort_index()
    moved = []
    for share in (0.0, 0.3, 0.6, 1.0):
        after = recipe_study.clip_to_spec(sites, F.lit(share)).select(*key).toPandas().set_index("sample_no").sort_index()
        moved.append((after != before) & before.notna())
    assert not moved[0].any().any() and moved[1].sum().sum() > 0
    for fewer, more in zip(moved, moved[1:]):
        assert (more | ~fewer).all().all() and more.sum().sum() > fewer.sum().sum()
    whole = recipe_study.clip_to_spec(sites, F.lit(1.0)).drop("n_clipped")
    flags = recipe_study.spec_flags(whole)
    for m, short in recipe_study.SHORT.items():
        assert flags.where(F.col(m).isNotNull() & F.col(f"has_{short}") & ~F.col(f"{short}_pass")).count() == 0


def test_rankings_under_saturation_start_from_the_usual_one(spark, sf001):
    got = recipe_study.gauge_saturation_sensitivity(spark, sf001).toPandas()
    usual = recipe_study.recipe_ranking(spark, sf001).toPandas()
    both = got[got["clip_pct"] == 0].merge(usual, on=["process", "rev_no"])
    assert len(both) == len(usual) and (both["rank_x"] == both["rank_y"]).all() and np.allclose(both["score_x"], both["score_y"])
    assert (both["rank_shift"] == 0).all() and (both["n_clipped"] == 0).all()
    totals = got.groupby("clip_pct")["n_clipped"].sum()
    assert totals.is_monotonic_increasing and totals[100] > totals[25] > 0


def test_weekly_health_equals_the_index_of_the_days_so_far(spark, sf001):
    weekly = drift_study.machine_health_weekly(spark, sf001).toPandas().sort_values(["machine_id", "week"])
    columns = ["machine_id", "health_index", "worst_variable", "level", "maturity", "urgency"]
    last = weekly.groupby("machine_id").tail(1)[columns].reset_index(drop=True)
    now = drift_study.machine_health_index(spark, sf001).toPandas().sort_values("machine_id")[columns].reset_index(drop=True)
    pd.testing.assert_frame_equal(last, now)
    daily = drift_study.machine_daily_means(spark, sf001).where("day_index <= 7 * 5 + 6")
    trend = drift_study.tr.linear_trend(daily, drift_study.SERIES, "day_index", "mean_value")
    then = drift_study.health_index(daily, drift_study.fleet_limits(spark, sf001), trend).toPandas().sort_values("machine_id")
    sixth = weekly[weekly["week"] == 5]
    then = then[then["machine_id"].isin(sixth["machine_id"])]
    assert len(sixth) and np.allclose(sixth["health_index"], then["health_index"])
    assert np.allclose(weekly.groupby("machine_id")["health_index"].diff().dropna(), weekly["change"].dropna())


def test_a_setting_without_data_in_a_week_stands_as_before(spark):
    rows = [("M", v, d, 1.0 + d) for v, days in (("a", [0, 1, 15]), ("b", [0, 8, 15])) for d in days]
    stats = drift_study.weekly_stats(spark.createDataFrame(rows, "machine_id string, variable string, day_index long, mean_value double")).toPandas()
    found = {(r.variable, r.week): (r.n_days, r.recent_mean) for r in stats.itertuples()}
    assert found == {("a", 0): (2, 1.5), ("a", 1): (2, 1.5), ("a", 2): (3, 19 / 3), ("b", 0): (1, 1.0), ("b", 1): (2, 5.0), ("b", 2): (3, 26 / 3)}
