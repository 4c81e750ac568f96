import json
import math

import pytest

from fabscope.plans import dashboard, recipe_study


def test_numbers_that_are_not_finite_become_null(spark):
    odd = [float("nan"), float("inf"), 0.5]
    rows = spark.createDataFrame([(i, x, [(i, x)]) for i, x in enumerate(odd)], "id int, x double, points array<struct<day: int, y: double>>")
    found = [(r.x, r.points[0].y) for r in dashboard.section({"rows": rows}).first().rows]
    assert found == [(None, None), (None, None), (0.5, 0.5)]
