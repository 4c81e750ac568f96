"""Process tools and storage devices against plain Python versions of the same definitions."""

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest
from fabscope.plans import fleet_study, yield_study
from fabscope.sources.tables import read_table


def test_tools_with_equal_yields_are_not_tested(spark):
    rows = [(f"L{i}", 90.0, f"S|{'ab'[i % 2]} |1") for i in range(8)] + [("L9", 10.0, "S||1"), ("L9", 10.0, None)]
    df = spark.createDataFrame(rows, "lot_id string, yield_pct double, step01_config string")
    for s in yield_study.STEPS[1:]:
        df = df.selectExpr("*", f"cast(null as string) {s}_config")
    obs = yield_study.unit_observations(df).where("level = 'tool'")
    assert {r.tool for r in obs.collect()} == {"A", "B"} and obs.count() == 8
    found = yield_study.rank_sum_test(obs, "peers", "tool", "lot_mean").collect()
    assert len(found) == 2 and all(r.p_value is None for r in found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wear_forecast_equals_plain_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    rounds = defaultdict(dict)
    for r in read_table(spark, base, "device_health").collect():
        rounds[r.device_uid][r.collect_round] = r
    got = {r.device_uid: r for r in fleet_study.device_wear_forecast(spark, base).collect()}
    assert got.keys() == rounds.keys()
    for uid, seen in rounds.items():
        first, last = seen[min(seen)], seen[max(seen)]
        days = (last.collect_date - first.collect_date).days
        wear = (last.pe_ratio - first.pe_ratio) / days if days > 0 else None
        if last.pe_ratio > 0.7:
            want = ("past_knee", 0.0)
        elif wear and wear > 0:
            want = ("forecast", (0.7 - last.pe_ratio) / wear)
        else:
            want = ("unknown", None)
        assert (got[uid].status, got[uid].wear_per_day) == (want[0], pytest.approx(wear)) and got[uid].days_to_knee == pytest.approx(want[1])


def test_an_older_upload_loaded_again_replaces_nothing(spark, sf001, tmp_path):
    devices = read_table(spark, sf001, "device_health").dropDuplicates(["device_uid", "collect_round"])
    target = str(tmp_path / "devices")

    def upload(name, days, health):
        # made up for this test: the same devices read on another day, all with one health value
        changed = devices.selectExpr("* except (collect_date, health_pct)", f"date_add(collect_date, {days}) collect_date", f"{health}L health_pct")
        changed.select(*devices.columns).write.parquet(str(tmp_path / name / "device_health.parquet"))
        fleet_study.run_ingest_device_health(spark, str(tmp_path / name), target)
        return {r.health_pct for r in spark.read.parquet(target).select("health_pct").distinct().collect()}

    assert upload("first", 0, 50) == {50}
    assert upload("newer", 3, 40) == {40}
    assert upload("older", 1, 30) == {40}
    assert upload("corrected", 3, 20) == {20}
