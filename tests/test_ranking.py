import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fabscope.functions import ranking
from fabscope.functions.ranking import _sliced, exact_quantiles, midranks, ordered_positions, weighted_cumulative


def _skewed(n=600, seed=3):
    rng = np.random.default_rng(seed)
    g = rng.choice(["hot", "b", "c"], size=n, p=[0.75, 0.2, 0.05])
    x = rng.integers(0, 25, n).astype(float)
    x[np.where(g == "hot")[0][:100]] = 7.0  # many ties in the hot group
    x[::37] = np.nan  # some missing values
    return pd.DataFrame({"id": range(n), "g": g, "x": x})


def test_midranks_match_pandas_with_ties_and_skew(spark):
    pdf = _skewed()
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    got = midranks(df, ["g"], "x", "r", num_slices=7).toPandas().set_index("id")["r"].sort_index()
    want = pdf.dropna().groupby("g")["x"].rank(method="average").sort_index()
    assert np.allclose(got.values, want.values)


def test_exact_quantiles_match_linear_interpolation(spark):
    pdf = _skewed(seed=9).dropna()
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.05, 0.1, 0.5, 0.93, 1.0]
    got = exact_quantiles(df, ["g"], "x", probs, num_slices=5).toPandas().sort_values(["g", "p"])
    want = pdf.groupby("g")["x"].quantile(probs).reset_index().sort_values(["g", "level_1"])
    assert np.allclose(got["q"].values, want["x"].values)


def test_large_groups_have_exact_quantiles(spark):
    rng = np.random.default_rng(2)
    tied = np.where(rng.random(60_000) < 0.4, 3.0, np.round(rng.gamma(0.3, 50, 60_000), 2))  # one value on 40 % of the rows, a long tail
    pdf = pd.DataFrame({"g": ["big"] * 60_000 + [None] * 15_000 + ["small"] * 11, "x": np.concatenate([tied, rng.normal(size=15_000), np.arange(11.0)])})
    df = spark.createDataFrame(list(pdf.itertuples(index=False, name=None)), "g string, x double").repartition(7)
    probs = [0.0, 0.0004, 0.05, 0.3, 0.5, 0.77, 0.999, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    want = {(None if g == "none" else g, p): q for (g, p), q in pdf.fillna({"g": "none"}).groupby("g")["x"].quantile(probs).items()}
    assert got.keys() == want.keys()
    assert all(np.isclose(got[k], want[k], rtol=1e-12, atol=1e-12) for k in want)


def test_only_values_near_a_quantile_are_ordered(spark, monkeypatch):
    ordered = []

    def sliced(df, *args):
        ordered.append(df.agg(F.sum("_c"), F.count("*"), F.sum(F.when(F.col("_key").isNotNull(), F.col("_c")))).first())
        return _sliced(df, *args)

    monkeypatch.setattr(ranking, "_sliced", sliced)
    df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("x"))
    assert exact_quantiles(df, [], "x", [0.5]).count() == 1
    (_, rows, near), = ordered
    assert rows < 1_000 and near < 1_000


def test_global_quantile_and_single_value_group(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "id int, x double")
    got = exact_quantiles(df, [], "x", [0.1, 0.5]).collect()
    assert sorted(r["q"] for r in got) == [5.0, 5.0]


def test_ordered_positions_are_a_total_order(spark):
    pdf = _skewed().dropna()
    df = spark.createDataFrame(pdf)
    got = ordered_positions(df, ["g"], [F.col("x").desc(), F.col("id")], ["id"], "pos", num_slices=6).toPandas()
    want = pdf.sort_values(["g", "x", "id"], ascending=[True, False, True]).groupby("g").cumcount()
    merged = got.set_index("id")["pos"].sort_index()
    assert (merged.values == want.sort_index().values).all()


def test_weighted_cumulative_descending(spark):
    df = spark.createDataFrame([("a", 3.0, 1), ("a", 2.0, 2), ("a", 1.0, 3), ("b", 1.0, 5)], "g string, v double, w long")
    got = {(r["g"], r["v"]): r["_cum_w"] for r in weighted_cumulative(df, ["g"], "v", ["w"], descending=True).collect()}
    assert got == {("a", 3.0): 1, ("a", 2.0): 3, ("a", 1.0): 6, ("b", 1.0): 5}


def test_results_do_not_depend_on_partitioning(spark):
    pdf = _skewed(seed=5).dropna()
    a = midranks(spark.createDataFrame(pdf).repartition(1), ["g"], "x", "r").toPandas().set_index("id")["r"].sort_index()
    b = midranks(spark.createDataFrame(pdf).repartition(13), ["g"], "x", "r", num_slices=11).toPandas().set_index("id")["r"].sort_index()
    assert np.allclose(a.values, b.values)


def test_no_cache_stays_behind(spark, sf001):
    from fabscope.plans import drift_study, yield_study

    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    drift_study.control_chart(spark, sf001).count()
    yield_study.quantile_profile(spark, sf001).count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
