"""Reference SQL of the queries that have one, keyed by query name.

Each statement runs on DuckDB over the same Parquet tables registered as
views under their table names, and states what the query must return.
"""

from fabscope.plans import drift_study, fleet_study, recipe_study, yield_study

ORACLES = {
    "strip_disposition": drift_study.STRIP_DISPOSITION_SQL,
    "defect_code_counts": drift_study.DEFECT_CODE_COUNTS_SQL,
    "machine_daily_means": drift_study.MACHINE_DAILY_MEANS_SQL,
    "wear_knee_check": fleet_study.WEAR_KNEE_CHECK_SQL,
    "wear_bin_event_rate": fleet_study.WEAR_BIN_EVENT_RATE_SQL,
    "device_round_progression_check": fleet_study.DEVICE_ROUND_PROGRESSION_CHECK_SQL,
    "edge_center_gap_check": recipe_study.EDGE_CENTER_GAP_CHECK_SQL,
    "recipe_fold_assignment": recipe_study.RECIPE_FOLD_ASSIGNMENT_SQL,
    "measurement_coverage": yield_study.MEASUREMENT_COVERAGE_SQL,
    "yield_histogram": yield_study.YIELD_HISTOGRAM_SQL,
    "rated_usage": fleet_study.RATED_USAGE_SQL,
    "fleet_group_profile": fleet_study.FLEET_GROUP_PROFILE_SQL,
    "device_dataset_summary": fleet_study.DEVICE_DATASET_SUMMARY_SQL,
    "recipe_spread_check": recipe_study.RECIPE_SPREAD_CHECK_SQL,
    "site_position_features": recipe_study.SITE_POSITION_FEATURES_SQL,
    "site_spec_flags": recipe_study.SITE_SPEC_FLAGS_SQL,
    "wafer_quality_score": recipe_study.WAFER_QUALITY_SCORE_SQL,
    "recipe_ranking": recipe_study.RECIPE_RANKING_SQL,
    "control_chart": drift_study.CONTROL_CHART_SQL,
    "within_limits_check": drift_study.WITHIN_LIMITS_CHECK_SQL,
    "correlation_check": drift_study.CORRELATION_CHECK_SQL,
    "out_of_control_days": drift_study.OUT_OF_CONTROL_DAYS_SQL,
    "loss_share_closure": yield_study.LOSS_SHARE_CLOSURE_SQL,
    "lot_yield_summary": yield_study.LOT_YIELD_SUMMARY_SQL,
    "mnar_gap_check": yield_study.MNAR_GAP_CHECK_SQL,
    "audited_aggregate": fleet_study.AUDITED_AGGREGATE_SQL,
    "clip_sites_to_spec": recipe_study.CLIP_SITES_TO_SPEC_SQL,
    "first_seen_codes": recipe_study.FIRST_SEEN_CODES_SQL,
    "recipe_best_worst": recipe_study.RECIPE_BEST_WORST_SQL,
    "recipe_site_map": recipe_study.RECIPE_SITE_MAP_SQL,
}
