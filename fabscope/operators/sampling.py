"""Top-k reports and reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabscope.functions.ranking import exact_quantiles
from fabscope.functions.stats import clip, key_uniform


def top_findings(df: DataFrame, score: str, k: int, tiebreak: Sequence[str], absolute: bool = False, ascending: bool = False) -> DataFrame:
    """The k strongest rows by signed or absolute score, with ``rank`` 1..k (ties by ``tiebreak``).

    A report on result tables (one row per test or series); Spark keeps only
    k rows per partition before the final merge.
    """
    s = F.abs(score) if absolute else F.col(score)
    order = [s.asc() if ascending else s.desc(), *[F.col(t).asc() for t in tiebreak]]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_extremes(df: DataFrame, keys: Sequence[str], score: str, tiebreak: str, top: int = 2, bottom: int = 1) -> DataFrame:
    """The ``top`` best and ``bottom`` worst rows of each group, tagged 'best' and 'worst'."""
    keys = list(keys)
    w_best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(tiebreak))
    w_worst = Window.partitionBy(*keys).orderBy(F.col(score).asc(), F.col(tiebreak).desc())
    r = df.withColumn("_b", F.row_number().over(w_best)).withColumn("_w", F.row_number().over(w_worst))
    best = r.where(F.col("_b") <= top).withColumn("side", F.lit("best"))
    worst = r.where(F.col("_w") <= bottom).withColumn("side", F.lit("worst"))
    return best.unionByName(worst).drop("_b", "_w")


def bounded_sample(df: DataFrame, cols: Sequence[str], n: int, key: str, salt: str) -> DataFrame:
    """At most n complete rows, uniform without replacement, reproducible from the key."""
    d = df.dropna(subset=list(cols)).withColumn("_u", key_uniform(key, salt))
    return d.orderBy("_u", key).limit(n).drop("_u")


def risk_weighted_sample(df: DataFrame, risk: str, key: str, base_rate: float, gain: float = 2.4, salt: str = "inspect") -> DataFrame:
    """Select rows with probability rising with risk, reproducibly from the key.

    z is risk scaled between its 5th and 95th percentiles and clipped to
    [0, 1]; p = clip(base_rate * (1 + gain * (z - mean z)), 0.002, 0.98); a
    row is selected when u(key, salt) < p. Only the three scalars reach the
    driver.
    """
    d = df.where(F.col(risk).isNotNull())
    q = {r["p"]: r["q"] for r in exact_quantiles(d, [], risk, [0.05, 0.95]).collect()}
    p5, p95 = q.get(0.05), q.get(0.95)
    if p5 is None:
        return d.withColumn("z", F.lit(None).cast("double")).withColumn("p", F.lit(None).cast("double")).limit(0)
    z = F.lit(0.0) if p95 == p5 else clip((F.col(risk) - p5) / (p95 - p5), 0.0, 1.0)
    zed = d.withColumn("z", z)
    mean_z = zed.agg(F.avg("z")).first()[0]
    p = clip(base_rate * (1 + gain * (F.col("z") - F.lit(mean_z))), 0.002, 0.98)
    return zed.withColumn("p", p).where(key_uniform(key, salt) < F.col("p"))


def best_row_per_group(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One whole row per group: the first under ``order`` (a list of column orderings ending with a key)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
