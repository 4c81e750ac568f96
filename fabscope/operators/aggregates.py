"""Aggregate requests with an audit trail, and fleet profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabscope.functions.ranking import exact_quantiles

AGGREGATES = ("mean", "median", "max", "min", "sum", "count")


def _format_number(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(v)
    return str(v)


def audited_aggregate(
    df: DataFrame,
    metric: str | None,
    agg: str = "mean",
    group_by: str | None = None,
    filters: Sequence[tuple[str, str, float]] = (),
) -> DataFrame:
    """One aggregate request with its evidence.

    ``filters`` are (column, op, value) with op '>=' or '<='; they are
    inclusive and a NULL value fails them. ``rows_scanned`` counts every row
    and ``rows_matched`` the rows passing all filters, both for the whole
    request; NULL group keys are dropped only after those totals. Filters are
    evaluated as conditional aggregates rather than a WHERE clause, so the
    audit counts come from the same single pass.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES}")
    if metric is None and agg != "count":
        raise ValueError("a request without a metric is only allowed for count")
    pred = F.lit(True)
    for col, op, val in filters:
        if op == ">=":
            pred = pred & (F.col(col) >= F.lit(val))
        elif op == "<=":
            pred = pred & (F.col(col) <= F.lit(val))
        else:
            raise ValueError(f"unsupported filter operator {op!r}")
    pred = F.coalesce(pred, F.lit(False))
    used = sorted({c for c in [metric, group_by, *[f[0] for f in filters]] if c})
    applied = " AND ".join(f"{c}{op}{_format_number(v)}" for c, op, v in filters)
    d = df.withColumn("_m", pred)
    # a request without groups is one group with a key of its own, so that joins find it
    gcol = F.col(group_by).cast("string") if group_by else F.lit("all")
    d = d.withColumn("_g", gcol)
    m = F.col(metric).cast("double") if metric else None
    value = {
        "mean": lambda: F.avg(F.when(F.col("_m"), m)),
        "max": lambda: F.max(F.when(F.col("_m"), m)),
        "min": lambda: F.min(F.when(F.col("_m"), m)),
        "sum": lambda: F.coalesce(F.sum(F.when(F.col("_m"), m)), F.lit(0.0)),
        "count": lambda: F.count_if("_m").cast("double"),
        "median": lambda: F.lit(None).cast("double"),
    }[agg]()
    g = d.groupBy("_g").agg(F.count(F.lit(1)).alias("_scanned"), F.count_if("_m").alias("_matched"), value.alias("value"))
    if agg == "median":
        med = exact_quantiles(d.where("_m").select("_g", F.col(metric).alias("_v")), ["_g"], "_v", [0.5])
        g = g.drop("value").join(med.select("_g", F.col("q").alias("value")), "_g", "left")
    # Request totals: one row, attached to every group row on a constant key.
    totals = g.agg(F.sum("_scanned").alias("rows_scanned"), F.sum("_matched").alias("rows_matched")).withColumn("_one", F.lit(1))
    g = g.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one")
    keep = (F.col("_matched") > 0) & (F.col("_g").isNotNull() if group_by else F.lit(True))
    return g.where(keep).select(
        (F.col("_g") if group_by else F.lit(None).cast("string")).alias("group_value"), F.col("value").cast("double").alias("value"),
        F.col("rows_scanned").cast("long"), F.col("rows_matched").cast("long"),
        F.array(*[F.lit(c) for c in used]).alias("columns_used"), F.lit(applied).alias("filters_applied"),
    )


def group_profile(df: DataFrame, key: str, cols: Sequence[str], levels: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Row count and means per group; every listed level appears, an empty one with n = 0."""
    g = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"{prefix}{c}") for c in cols]
    )
    lv = df.sparkSession.createDataFrame([(v,) for v in levels], f"{key} string")
    out = lv.join(g, key, "full")
    return out.withColumn("n", F.coalesce("n", F.lit(0)).cast("long")).select(key, "n", *[f"{prefix}{c}" for c in cols])


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Rows per category with its share, most frequent first (ties by category)."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    total = g.agg(F.sum(out).alias("_t")).withColumn("_one", F.lit(1))
    # One total row, attached on a constant key.
    j = g.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.select(col, out, (F.col(out) / F.col("_t")).alias("share")).orderBy(F.col(out).desc(), F.col(col))


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width counts from min to max: bin i covers [lo, hi), the last bin also holds the maximum.

    All bins appear, empty ones with n = 0; a constant column spans value - 0.5 to value + 0.5.
    """
    x = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    rng = x.agg(F.min("_x").alias("mn"), F.max("_x").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    bounds = rng.select(lo.alias("_lo"), ((hi - lo) / bins).alias("_w"), F.lit(1).alias("_one"))
    counted = (
        x.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
        .select(F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_w")
    return grid.join(counted, "bin", "left").select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"), (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def dataset_summary(raw: DataFrame, distinct_cols: Sequence[str], rate_flags: dict | None = None) -> DataFrame:
    """Rows, distinct rows, columns, exact distinct counts of ``distinct_cols`` and overall rates of flags."""
    n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_one", F.lit(1))
    d = raw.dropDuplicates()
    aggs = [F.count(F.lit(1)).alias("n_distinct_rows"), *[F.count_distinct(c).alias(f"n_{c}") for c in distinct_cols]]
    aggs += [F.avg(F.coalesce(cond, F.lit(False)).cast("double")).alias(name) for name, cond in (rate_flags or {}).items()]
    s = d.agg(*aggs).withColumn("_one", F.lit(1))
    return n_rows.join(s, "_one").drop("_one").withColumn("n_columns", F.lit(len(raw.columns)).cast("int"))
