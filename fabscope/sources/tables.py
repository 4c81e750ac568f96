"""Explicit schemas and loaders for the process, equipment and device tables.

Every job reads with an explicit schema so a drifting upstream type fails
loudly at the scan instead of deep inside a plan. Reading through
``read_table`` keeps the scan a plain Parquet relation, so Catalyst still
prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Dicing telemetry: 12 adjustable settings, 4 monitored outcomes, 5 defect kinds.
FDC_SETTINGS = [
    "laser_power_w", "laser_freq_khz", "power_eff_pct", "beam_offset_um", "feed_speed_mm_s",
    "focus_offset_um", "head_temp_c", "coolant_flow_lpm", "clean_flow_lpm", "clean_press_bar",
    "clean_time_s", "vibration_mm_s",
]
FDC_OUTCOMES = ["kerf_width_um", "groove_depth_um", "coat_thk_um", "coat_rough_nm"]
DEFECT_KINDS = ["chipping", "crack", "particle", "residue", "burn"]

# Wafer history: steps 01..24; second and third responses and defect counts exist
# only at the steps listed here.
R2_STEPS = [2, 4, 6, 9, 11, 12, 15, 17, 19, 22]
R3_STEPS = [3, 12, 16, 21]
D1_STEPS = [1, 5, 8, 10, 13, 18, 20, 24]
FAIL_MODES = ["short", "open", "leak", "particle", "pattern"]


def _wafer_step_columns():
    responses, defects = [], []
    for s in range(1, 25):
        responses.append(f"step{s:02d}_r1")
        if s in R2_STEPS:
            responses.append(f"step{s:02d}_r2")
        if s in R3_STEPS:
            responses.append(f"step{s:02d}_r3")
    for s in D1_STEPS:
        defects.append(f"step{s:02d}_d1")
    return responses, defects


RESPONSE_FACTORS, DEFECT_FACTORS = _wafer_step_columns()
WAFER_FACTORS = RESPONSE_FACTORS + DEFECT_FACTORS
FAIL_SHARES = [f"fr_{m}" for m in FAIL_MODES]
YIELD_TARGETS = ["yield_pct"] + FAIL_SHARES

RELIABILITY_PARAMS = [
    "fin_cd_nm", "fin_ht_nm", "gate_cd_nm", "gox_thk_a", "hk_thk_a", "epi_thk_nm", "ct_cd_nm",
    "m1_cd_nm", "m1_sp_nm", "v1_cd_nm", "vtn_mv", "vtp_mv", "ion_ua_um", "ss_mv_dec",
]
MODULES = ["active_etch", "gate_ox", "metal_gate", "sd_epi", "contact_etch", "m1_dep", "via_etch"]

RECIPE_PARAMS = [
    f"s{stage}_{p}"
    for stage in (1, 2, 3)
    for p in ("rf_power_w", "bias_v", "pressure_mt", "gas1_sccm", "time_s", "gas2_sccm")
]
SITE_MEASURES = ["top_cd_nm", "mid_cd_nm", "bottom_cd_nm", "depth"]

SCHEMAS: dict[str, T.StructType] = {
    "fdc_readings": _schema(
        ("strip_id", S), ("ts", TS), ("received_at", TS), ("day_index", L), ("machine_id", S),
        ("product_id", S), ("shift", S), ("lot_id", S), ("recipe_id", S), ("operator_id", S),
        *[(c, D) for c in FDC_SETTINGS + FDC_OUTCOMES],
        *[c for k in DEFECT_KINDS for c in ((f"{k}_flag", L), (f"{k}_count", L))],
        ("gross_die", L), ("note", S),
    ),
    "equipment_meta": _schema(
        ("machine_id", S), ("laser_source", S), ("install_year", L), ("pm_interval_days", L),
        ("strips_processed", L),
    ),
    "device_health": _schema(
        ("device_uid", S), ("collect_round", L), ("collect_date", DT), ("vendor", S),
        ("product_family", S), ("part_no", S), ("density_gb", L), ("fw_version", S),
        ("storage_used_gb", D), ("storage_util", D), ("pe_cycle", L), ("pe_ratio", D),
        ("tbw_gb", L), ("power_on_hours", L), ("temp_max_c", L), ("rtbb", L), ("uecc", L),
        ("health_pct", L),
    ),
    "device_ratings": _schema(("vendor", S), ("product_family", S), ("rated_pe", L)),
    "wafer_history": _schema(
        ("wafer_id", S), ("lot_id", S), ("slot", L),
        *[(f"step{s:02d}_config", S) for s in range(1, 25)],
        *[(c, D) for c in WAFER_FACTORS], ("yield_pct", D), *[(c, D) for c in FAIL_SHARES],
        *[(f"fb_{m}", L) for m in FAIL_MODES],
    ),
    "site_measurements": _schema(
        ("sample_no", L), ("process", S), ("recipe_version", S), ("rev_no", L), ("wafer_id", S),
        ("tool_id", S), ("chamber_id", S), ("site_id", S), ("zone", S), ("radius_frac", D),
        ("angle_deg", D), ("top_cd_nm", D), ("mid_cd_nm", D), ("bottom_cd_nm", D),
        ("depth_a", D), ("depth_nm", D), ("defect_count", L), ("defect_severity", D),
        ("anomaly_event", S), ("measured_at", TS),
    ),
    "recipe_master": _schema(
        ("recipe_version", S), ("process", S), ("rev_no", L), ("changed_params", S),
        *[(c, D) for c in RECIPE_PARAMS],
    ),
    "spec_limits": _schema(
        ("limit_id", L), ("study", S), ("process", S), ("measure", S), ("lsl", D), ("usl", D),
        ("target", D), ("sigma", D), ("sensitive_tests", T.ArrayType(S)),
    ),
    "wafer_params": _schema(
        ("wafer_id", S), ("lot_id", S), ("slot", L), *[(c, D) for c in RELIABILITY_PARAMS],
        ("measured_at", TS),
    ),
    "tool_history": _schema(
        ("wafer_id", S), ("lot_id", S), ("slot", L), *[(m, S) for m in MODULES],
    ),
    "reliability_tests": _schema(
        ("wafer_id", S), ("lot_id", S), ("test", S), ("lifetime_h", D), ("degradation_pct", D),
        ("life_criterion_h", D), ("deg_criterion_pct", D), ("passed", B), ("tested_at", TS),
    ),
    "known_causes": _schema(
        ("cause_id", L), ("study", S), ("entity", S), ("variable", S), ("related_to", S),
        ("confirmed_on", DT),
    ),
}

# Column sets whose equality implies the whole row is a copy (the tables promise it).
# Deduplicating on them hashes a few columns instead of whole rows, notes included.
COPY_KEYS: dict[str, list[str]] = {
    "fdc_readings": ["strip_id"],
    "device_health": ["device_uid", "collect_round"],
    "wafer_history": ["wafer_id"],
    "site_measurements": ["sample_no"],
    "reliability_tests": ["wafer_id", "test"],
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, table: str | None = None) -> DataFrame:
    """Collapse exact repeated rows.

    When the table promises that rows equal on a key are copies, the key is
    enough to recognise a repeat, and the shuffle hashes only the key.
    """
    keys = COPY_KEYS.get(table or "")
    if keys and all(k in df.columns for k in keys):
        return df.dropDuplicates(keys)
    return df.dropDuplicates()


def nan_to_null(c: Column | str) -> Column:
    """NaN means "not measured" upstream; Spark treats NaN as a number, so make it NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping column order."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def load_clean(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table, keep ``columns`` (plus its copy key), drop repeats and turn NaN into NULL.

    Projection happens before deduplication so the scan reads only the needed
    columns; the copy key is always kept because repeats are recognised by it.
    """
    df = read_table(spark, base_dir, name)
    if name not in COPY_KEYS:
        df = df.dropDuplicates()
        return clean_doubles(df if columns is None else df.select(*columns))
    if columns is not None:
        keep = list(dict.fromkeys(COPY_KEYS[name] + list(columns)))
        df = df.select(*keep)
    return clean_doubles(distinct_rows(df, name))
