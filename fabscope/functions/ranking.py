"""Distributed ranks, cumulative sums and exact quantiles.

A window partitioned by a group puts the whole group in one task, which is
fine for a hundred daily means but not for a factor measured on every wafer
of a fab. These helpers range-partition on (group, value) instead, so a big
group is spread over many tasks: each task ranks its slice locally, and a
small table of per-slice totals gives every slice its offset in the group.

Two further rules keep the answers exact and repeatable:

* Values are first collapsed to distinct (group, value) rows with counts
  (map-side combined), so a value shared by a third of all rows costs one
  row, and ties are resolved by construction.
* The slice totals and the ranks are two branches of one plan, and they
  must see the same slices; the slice-tagged rows are checkpointed once and
  read by both (see ``_sliced``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabscope.session import cut_lineage

# Quantile sketches err by at most one in SKETCH of the rows. Groups of up to COUNTED_WHOLE rows need no bracket.
SKETCH = 2_000
COUNTED_WHOLE = 10_000
# Most rows of a table of groups that every executor gets a copy of.
BROADCAST_ROWS = 100_000


def _sliced(df: DataFrame, by: Sequence[str], order: Sequence[Column], num_slices: int | None) -> DataFrame:
    """Range-partition on (by, order) and tag every row with its slice, once.

    The range partitioner seeds its sampling with the id of the data set it
    samples, so two evaluations of the same plan would cut different slices.
    The tagged rows are therefore checkpointed, and both the ranks and the
    slice totals read the same tagged rows; nothing stays cached on the
    executors afterwards. Without a given number, adaptive execution merges the slices
    of a small table.
    """
    wanted = [num_slices] if num_slices else []
    tagged = df.repartitionByRange(*wanted, *[F.col(b) for b in by], *order).withColumn("_slice", F.spark_partition_id())
    return cut_lineage(tagged)


def _join_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys``, where NULL is a key like any other."""
    renamed = other.withColumnsRenamed({k: f"_w_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys], F.lit(True))
    return df.join(renamed, same).drop(*[f"_w_{k}" for k in keys])


def weighted_cumulative(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    descending: bool = False,
    num_slices: int | None = None,
) -> DataFrame:
    """Running sums of ``weights`` over ``value`` order within each group.

    ``df`` must hold each (by, value) once (aggregate first). Adds, per row,
    ``_cum_<w>``: the sum of w over rows ordered at or before this one.
    """
    by = list(by)
    order = [F.col(value).desc() if descending else F.col(value).asc()]
    sliced = _sliced(df, by, order, num_slices)
    w_run = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select("*", *[F.sum(w).over(w_run).alias(f"_l_{w}") for w in weights])
    sizes = sliced.groupBy("_slice", *by).agg(*[F.sum(w).alias(f"_s_{w}") for w in weights])
    w_prev = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", *by, *[F.coalesce(F.sum(f"_s_{w}").over(w_prev), F.lit(0)).alias(f"_o_{w}") for w in weights]
    )
    out = _join_null_safe(local, offsets, ["_slice", *by])
    for w in weights:
        out = out.withColumn(f"_cum_{w}", F.col(f"_o_{w}") + F.col(f"_l_{w}"))
    return out.drop("_slice", *[f"_l_{w}" for w in weights], *[f"_o_{w}" for w in weights])


def value_counts_ranked(df: DataFrame, by: Sequence[str], value: str, num_slices: int | None = None) -> DataFrame:
    """Distinct (by, value) with ``_c`` rows each and ``_cum_c`` rows at or below the value."""
    by = list(by)
    dv = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    return weighted_cumulative(dv, by, value, ["_c"], num_slices=num_slices)


def midranks(df: DataFrame, by: Sequence[str], value: str, out: str, num_slices: int | None = None) -> DataFrame:
    """Mid-rank of ``value`` within each group: tied values share the mean of their ranks.

    Rows with a NULL value are dropped. The ranked distinct values are joined
    back to the rows on (group, value), never as a broadcast: either side grows
    with the data, whatever size Spark expects. A value shared by very many rows
    is a skewed join key, which adaptive execution splits.
    """
    by = list(by)
    ranks = value_counts_ranked(df, by, value, num_slices).select(
        *by, value, (F.col("_cum__c") - (F.col("_c") - 1) / 2.0).cast("double").alias(out)
    )
    return df.join(ranks.hint("merge"), [*by, value])


def _brackets(vals: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Per group and quantile: the position wanted and two values that it lies between, from a sketch of fixed size."""
    slack = 2 / SKETCH
    marks = F.percentile_approx("_v", [min(max(p + d, 0.0), 1.0) for d in (-slack, slack) for p in probs], SKETCH)
    sketch = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), marks.alias("_m")).where(F.col("_n") > 0)
    few = F.col("_n") <= COUNTED_WHOLE

    def bracket(i: int, p: float) -> Column:
        low = F.when(few | F.lit(p <= slack), F.lit(float("-inf"))).otherwise(F.col("_m")[i])
        high = F.when(few | F.lit(p >= 1 - slack), F.lit(float("inf"))).otherwise(F.col("_m")[i + len(probs)])
        return F.struct(F.lit(float(p)).alias("p"), low.alias("_low"), high.alias("_high"))

    at = (F.col("_n") - 1) * F.col("p")
    # 0.7 x 90 is 62.99...: a position that misses a whole number only by rounding is that number
    at = F.when(F.abs(at - F.round(at)) <= 1e-12 * F.col("_n"), F.round(at)).otherwise(at)
    return sketch.select(*by, "_n", F.inline(F.array(*[bracket(i, p) for i, p in enumerate(probs)]))).withColumn("_at", at).drop("_n")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    num_slices: int | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group, without sorting or storing all values.

    The quantile at p sits at 0-based position (n - 1) * p of the sorted
    present values and interpolates between its two neighbours, as
    ``percentile`` in Spark SQL does. A mergeable sketch first brackets each
    quantile; a second pass counts the values below the bracket, and only the
    few inside it are ordered. Returns ``by`` columns, ``p`` and ``q``;
    groups without present values are absent.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    wanted = cut_lineage(_brackets(vals, by, probs))
    asked = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    near = _join_null_safe(vals, asked, by).where(F.col("_v") <= F.col("_high"))
    # values below the bracket share one row, which sorts before the others
    counts = near.groupBy(*by, "p", "_at", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_key")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = weighted_cumulative(counts, [*by, "p"], "_key", ["_c"], num_slices=num_slices)

    def value_at(position: Column) -> Column:
        # a distinct value covers 0-based positions [cum - c, cum - 1] of its group
        return F.max(F.when((position >= F.col("_cum__c") - F.col("_c")) & (position < F.col("_cum__c")), F.col("_key")))

    found = ranked.groupBy(*by, "p").agg(value_at(F.floor("_at")).alias("_lo"), value_at(F.ceil("_at")).alias("_hi"), F.max(F.col("_at") - F.floor("_at")).alias("_part"))
    q = F.col("_lo") + F.when(F.col("_part") > 0, (F.col("_hi") - F.col("_lo")) * F.col("_part")).otherwise(0.0)
    return found.select(*by, "p", F.coalesce(q, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")).alias("q"))


def exact_median(df: DataFrame, by: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Interpolated median per group (see ``exact_quantiles``)."""
    return exact_quantiles(df, by, value, [0.5]).select(*by, F.col("q").alias(out))


def ordered_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    key_cols: Sequence[str],
    out: str = "_pos",
    num_slices: int | None = None,
) -> DataFrame:
    """0-based position of each row within its ``by`` group under a total ``order``.

    Like ``row_number() - 1`` over ``Window.partitionBy(by).orderBy(order)``,
    but a large group is spread over range slices rather than one task.
    ``key_cols`` must identify a row, and
    the order should end with them for a reproducible answer.
    """
    by = list(by)
    sliced = _sliced(df, by, order, num_slices)
    local = sliced.withColumn("_rn_l", F.row_number().over(Window.partitionBy("_slice", *by).orderBy(*order)))
    sizes = sliced.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_n_s"))
    w_prev = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *by, F.coalesce(F.sum("_n_s").over(w_prev), F.lit(0)).alias("_off"))
    return (
        _join_null_safe(local, offsets, ["_slice", *by])
        .withColumn(out, F.col("_off") + F.col("_rn_l") - 1)
        .drop("_slice", "_rn_l", "_off")
    )
