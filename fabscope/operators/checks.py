"""Data-quality checks that run as one aggregation and report every result.

A check is an aggregate ``observed`` value plus a pass rule over it. All
checks of a report are evaluated in a single pass over the table and
stacked into rows ``(dataset, check, passed, observed, detail)``; a NULL
verdict counts as a failure, and no check stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["dataset", "check", "passed", "observed", "detail"]


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column
    passes: Callable[[Column], Column]
    detail: str = ""


def check_report(df: DataFrame, checks: Sequence[Check], dataset: str) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation and stack them into rows."""
    agg = df.agg(*[c.observed.cast("double").alias(f"_o{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(c.name).alias("check"),
                F.coalesce(c.passes(F.col(f"_o{i}")), F.lit(False)).alias("passed"),
                F.col(f"_o{i}").alias("observed"),
                F.lit(c.detail).alias("detail"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return agg.select(F.inline(rows))


def scalar_check(one_row: DataFrame, name: str, observed: str, passed: str | Column, dataset: str, detail: str = "") -> DataFrame:
    """Turn one row holding an observed value and a verdict into a report row."""
    p = F.col(passed) if isinstance(passed, str) else passed
    return one_row.select(
        F.lit(dataset).alias("dataset"), F.lit(name).alias("check"),
        F.coalesce(p, F.lit(False)).alias("passed"), F.col(observed).cast("double").alias("observed"),
        F.lit(detail).alias("detail"),
    )


def union_reports(*reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def all_passed(report: DataFrame) -> bool:
    """True when every check passed (an empty report passes nothing)."""
    row = report.agg(F.count(F.lit(1)).alias("n"), F.bool_and("passed").alias("ok")).first()
    return bool(row["n"]) and bool(row["ok"])


class ValidationError(RuntimeError):
    """Raised by ``validated_write`` with the full check report attached."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [r["check"] for r in report_rows if not r["passed"]]
        super().__init__(f"validation failed: {', '.join(failed)}; report: {report_rows}")


def validated_write(df: DataFrame, report: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet only when every check of ``report`` passes.

    The report is small (one row per check) and is brought to the driver to
    decide; on failure nothing is written and the whole report is raised.
    """
    rows = report.collect()
    if not rows or not all(r["passed"] for r in rows):
        raise ValidationError([r.asDict() for r in rows])
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return report


# Generic checks. Each returns a Check usable in check_report.

def present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def check_unique(keys: Sequence[str], name: str = "unique") -> Check:
    """Rows minus distinct keys; passes at 0."""
    k = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return Check(name, F.count(F.lit(1)) - F.count_distinct(k), lambda o: o == 0, f"rows minus distinct {', '.join(keys)}")


def check_fill_pct(cols: Sequence[str], lo: float, hi: float, name: str) -> Check:
    """Percent of present cells (neither NULL nor NaN) over ``cols``; passes in [lo, hi]."""
    filled = sum(F.sum(present(F.col(c)).cast("long")) for c in cols)
    pct = 100.0 * filled / (F.count(F.lit(1)) * len(cols))
    return Check(name, pct, lambda o: (o >= lo) & (o <= hi), f"percent of filled cells over {len(cols)} columns, band [{lo}, {hi}]")


def check_out_of_range(col: str, lo: float | None, hi: float | None, name: str, need_present: bool = True) -> Check:
    """Count of present values outside [lo, hi]; passes at 0 (and with some present if asked)."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    n_bad = F.count_if(present(c.cast("double")) & bad)
    observed = F.when(F.count(c) > 0, n_bad) if need_present else n_bad
    return Check(name, observed, lambda o: o == 0, f"values of {col} outside [{lo}, {hi}]")


def check_sum_identity(cols: Sequence[str], total: float, tol: float, name: str) -> Check:
    """Largest abs(row sum - total), a missing value counted as 0; passes within tol."""
    s = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols)
    return Check(name, F.max(F.abs(s - total)), lambda o: o <= tol, f"max abs(sum - {total})")


def check_categories(col: str, expected: Sequence[str], name: str, normalize: bool = True) -> Check:
    """Count of present values outside ``expected``; passes at 0 with some present."""
    c = F.upper(F.trim(F.col(col))) if normalize else F.col(col)
    n_bad = F.count_if(c.isNotNull() & ~c.isin(list(expected)))
    return Check(name, F.when(F.count(c) > 0, n_bad), lambda o: o == 0, f"values not in {sorted(expected)}")


def check_shape(rows: int, cols: int, n_columns: int, name: str = "shape") -> Check:
    """Row count equals ``rows`` and the table has ``cols`` columns (``n_columns`` is len(df.columns))."""
    ok_cols = n_columns == cols
    return Check(name, F.count(F.lit(1)), lambda o: (o == rows) & F.lit(ok_cols), f"expects {rows} rows and {cols} columns")


def check_mnar(feature: str, target: str, min_gap: float, min_side: int = 30, name: str | None = None) -> Check:
    """Mean target of rows missing ``feature`` minus rows having it is at least ``min_gap``, with enough rows on each side."""
    miss = ~present(F.col(feature))
    n_m, n_u = F.count_if(~miss), F.count_if(miss)
    gap = F.avg(F.when(miss, F.col(target))) - F.avg(F.when(~miss, F.col(target)))
    observed = F.when((n_m >= min_side) & (n_u >= min_side), gap)
    return Check(name or f"mnar_{feature}", observed, lambda o: o >= min_gap, f"unmeasured minus measured mean {target}")


def check_rate_band(flag: Column, lo: float, hi: float, name: str, strict: bool = False) -> Check:
    """The share of rows where ``flag`` holds lies in [lo, hi] (or strictly inside when ``strict``)."""
    rate = F.avg(F.coalesce(flag, F.lit(False)).cast("double"))
    if strict:
        return Check(name, rate, lambda o: (o > lo) & (o < hi), f"rate strictly inside ({lo}, {hi})")
    return Check(name, rate, lambda o: (o >= lo) & (o <= hi), f"rate inside [{lo}, {hi}]")


def check_group_gap(value: str, high: Column, low: Column, min_gap: float, name: str) -> Check:
    """Mean of ``value`` in the ``high`` cohort exceeds the ``low`` cohort by more than ``min_gap``."""
    gap = F.avg(F.when(high, F.col(value))) - F.avg(F.when(low, F.col(value)))
    return Check(name, gap, lambda o: o > min_gap, f"cohort gap of {value} above {min_gap}")


def check_correlation(a: str, b: str, min_abs: float = 0.5, name: str | None = None) -> Check:
    """abs(Pearson(a, b)) over rows with both present exceeds ``min_abs``; undefined fails."""
    from fabscope.functions.stats import pearson_agg

    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    r = pearson_agg(F.when(both, F.col(a)), F.when(both, F.col(b)))
    return Check(name or f"corr_{a}_{b}", F.abs(r), lambda o: o > min_abs, f"abs Pearson of {a} and {b}")


def check_knee(x: str, event: Column, threshold: float = 0.7, name: str = "knee") -> Check:
    """Event rate above ``threshold`` exceeds 0.02 and five times the rate at or below it; observed is the rate above."""
    ev = F.coalesce(event, F.lit(False)).cast("double")
    above = F.avg(F.when(F.col(x) > threshold, ev))
    below = F.avg(F.when(F.col(x) <= threshold, ev))
    observed = F.when(above > 5 * below, above).otherwise(-above)
    return Check(name, observed, lambda o: o > 0.02, f"event rate above {x} = {threshold}, negative when not 5x the rate below")


def group_spread(df: DataFrame, key: str, cols: Sequence[str], min_spread: float, by: Sequence[str] = ()) -> DataFrame:
    """Highest minus lowest group mean per column (and per ``by``); passed when above ``min_spread``."""
    by = list(by)
    per = df.groupBy(*by, key).agg(*[F.avg(c).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("mu")) for c in cols])
    long = per.select(*by, F.inline(arr))
    g = long.groupBy(*by, "measure").agg(F.count("mu").alias("n_groups"), (F.max("mu") - F.min("mu")).alias("spread"))
    return g.withColumn("passed", F.coalesce(F.col("spread") > min_spread, F.lit(False)))


def progression(df: DataFrame, key: str, round_col: str, value: str, min_share: float = 0.95) -> DataFrame:
    """Share of keys whose value in round 2 is strictly above round 1; a missing round counts against."""
    per = df.groupBy(key).agg(
        F.max(F.when(F.col(round_col) == 1, F.col(value))).alias("_r1"),
        F.max(F.when(F.col(round_col) == 2, F.col(value))).alias("_r2"),
    )
    ok = F.coalesce(F.col("_r2") > F.col("_r1"), F.lit(False))
    g = per.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n_keys"), F.count_if(ok).alias("n_progressed"))
    share = F.try_divide(F.col("n_progressed").cast("double"), F.col("n_keys"))
    return g.select("n_keys", "n_progressed", share.alias("share"), F.coalesce(share > min_share, F.lit(False)).alias("passed"))
