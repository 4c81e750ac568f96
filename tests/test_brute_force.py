"""Study queries against straightforward pandas computations of the same definitions."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from fabscope.plans import drift_study, yield_study


@pytest.fixture(scope="module")
def wafers(sf01):
    return pd.read_parquet(os.path.join(sf01, "wafer_history.parquet")).drop_duplicates("wafer_id")


def test_response_shape(spark, sf01, wafers):
    rs = yield_study.response_shape(spark, sf01).toPandas()
    assert len(rs) > 0
    for _, r in rs.iterrows():
        s = wafers[[r.factor, r.target]].dropna()
        x, y = s[r.factor].values, s[r.target].values
        u, v = x - x.mean(), y - y.mean()
        s2, s3, s4, a_, b_ = (u**2).sum(), (u**3).sum(), (u**4).sum(), (u * v).sum(), (u * u * v).sum()
        q = s4 - s2 * s2 / len(x)
        den = s2 * q - s3 * s3
        curv = (s2 * b_ - s3 * a_) / den
        lin = (q * a_ - s3 * b_) / den
        assert curv == pytest.approx(r.curvature, rel=1e-6)
        assert (lin * a_ + curv * b_) / (v * v).sum() == pytest.approx(r.quad_r2, rel=1e-6)
        assert a_ * a_ / (s2 * (v * v).sum()) == pytest.approx(r.linear_r2, rel=1e-6)


def test_quantile_profile(spark, sf01, wafers):
    qp = yield_study.quantile_profile(spark, sf01).toPandas()
    for f, g in qp.groupby("factor"):
        x = wafers[[f, "yield_pct"]].dropna()[f].values
        edges = np.unique(np.quantile(x, [k / 12 for k in range(13)]))
        b = np.array([(edges[1:-1] < xi).sum() for xi in x]) + 1
        counts = pd.Series(b).value_counts().sort_index()
        g = g.set_index("bin").sort_index()
        assert list(g.index) == list(counts.index) and (g["n"].values == counts.values).all()


def test_control_window(spark, sf01, wafers):
    cw = yield_study.control_window(spark, sf01).toPandas()
    assert len(cw) > 0
    for _, r in cw.iterrows():
        s = wafers[["wafer_id", r.factor, r.target]].dropna()
        x, y = s[r.factor].values, s[r.target].values
        edges = np.unique(np.quantile(x, [k / 10 for k in range(11)]))
        b = np.array([(edges[1:-1] < xi).sum() for xi in x])
        means = pd.Series(y).groupby(b).mean()
        best = means.idxmin()
        assert (edges[best], edges[best + 1]) == pytest.approx((r.range_lo, r.range_hi))
        assert np.median(x) == pytest.approx(r.x_median)
        assert (means.min(), means.max()) == pytest.approx((r.best_bin_mean, r.worst_bin_mean))
        if not (r["shape"] == "u_shape" and r.x_min <= r.optimum <= r.x_max):
            first = s.sort_values([r.target, "wafer_id"]).iloc[0]
            assert r.optimum == pytest.approx(first[r.factor])


def _inversion_cdf(n, c):
    dist = [1]
    for k in range(2, n + 1):
        new = [0] * (len(dist) + k - 1)
        for i, v in enumerate(dist):
            for j in range(k):
                new[i + j] += v
        dist = new
    return sum(dist[: c + 1]) / math.factorial(n)


def test_drift_scan_kendall(spark, sf001):
    daily = drift_study.machine_daily_means(spark, sf001).toPandas()
    scan = drift_study.drift_scan(spark, sf001).toPandas()
    for _, r in scan.iterrows():
        g = daily[(daily.machine_id == r.machine_id) & (daily.variable == r.variable)].sort_values("day_index")
        w = drift_study.WINDOWS[r.window]
        if w is not None:
            g = g[g.day_index >= g.day_index.max() - w]
        n = len(g)
        assert r.n_days == n
        if n < 8:
            assert pd.isna(r.kendall_p) and not r.significant
            continue
        y = g.mean_value.values
        conc = sum(y[j] > y[i] for i in range(n) for j in range(i + 1, n))
        disc = sum(y[j] < y[i] for i in range(n) for j in range(i + 1, n))
        big_n, s = n * (n - 1) / 2, conc - disc
        ties = pd.Series(y).value_counts()
        t_y = sum(t * (t - 1) / 2 for t in ties)
        c = min(disc, big_n - disc)
        if t_y == 0 and (n <= 33 or c <= 1):
            p = min(1, 2 * _inversion_cdf(n, int(c)))
        else:
            var = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
            p = math.erfc(abs(s) / math.sqrt(2 * var))
        assert r.tau == pytest.approx(s / math.sqrt(big_n * (big_n - t_y)), rel=1e-9)
        assert r.kendall_p == pytest.approx(p, rel=1e-6, abs=1e-15)
