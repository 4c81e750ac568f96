from fabscope.plans import drift_study


def test_weakest_setting_is_the_health_of_its_machine(spark, sf001):
    each = drift_study.machine_variable_health(spark, sf001).toPandas()
    whole = drift_study.machine_health_index(spark, sf001).toPandas().set_index("machine_id")
    assert len(each) == len(drift_study.machine_daily_means(spark, sf001).select("machine_id", "variable").distinct().collect())
    first = each[each["severity_rank"] == 1].set_index("machine_id")
    assert (first["variable"] == whole["worst_variable"].reindex(first.index)).all()
    assert (abs(first["health_index"] - whole["health_index"].reindex(first.index)) < 1e-9).all()
    assert (abs(first["machine_health"] - first["health_index"]) < 1e-9).all()
