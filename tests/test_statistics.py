import math

import pytest
from pyspark.sql import functions as F
from fabscope.functions.stats import correlation_p_value, key_uniform, normal_cdf


def test_correlation_p_value_known_answers(spark):
    df = spark.createDataFrame([(0.680654304675142, 965), (0.6387135732682789, 2673)], "r double, n long")
    got = [r[0] for r in df.select(correlation_p_value("r", "n")).collect()]
    assert got[0] == pytest.approx(2.79329670718e-132, rel=1e-9)
    assert got[1] == pytest.approx(2.30525126477e-306, rel=1e-9)


def _series(spark, ys):
    return spark.createDataFrame([("m", "v", i, float(y)) for i, y in enumerate(ys)], "machine_id string, variable string, day long, y double")


def test_normal_cdf_expression(spark):
    v = spark.range(1).select(normal_cdf(F.lit(1.959963984540054))).first()[0]
    assert v == pytest.approx(0.975, abs=1e-9)


def test_key_uniform_is_reproducible(spark):
    df = spark.createDataFrame([("LT1",), ("LT2",)], "k string")
    a = [r[0] for r in df.select(key_uniform("k", "holdout")).collect()]
    b = [r[0] for r in df.repartition(3).orderBy("k").select(key_uniform("k", "holdout")).collect()]
    assert a == b and all(0 <= x < 1 for x in a)
