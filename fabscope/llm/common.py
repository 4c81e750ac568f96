"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.session import scratch_path
from fabscope.sources.tables import table_path

Text = TypeVar("Text", str, bytes)

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def row_key() -> Column:
    """Tells documents apart that have no doc_id or share one; only rows with the same doc_id and text have the same key."""
    return F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage: a lost executor costs at most the tasks that read the
    table, never the work that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_with_heavy_keys(rows: DataFrame, values: DataFrame, key: str, count: str, heavy_share: float = 0.001) -> DataFrame:
    """Left-join ``rows`` to one row of ``values`` per key when a few keys may hold most rows.

    ``values`` carries the number of rows of each key in ``count``. Keys that
    hold more than ``heavy_share`` of all rows number at most
    ``1 / heavy_share``, so their values are broadcast; the rows of every
    other key are joined by a shuffle in which no key is large.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    heavy = F.col(count) > F.lit(total * heavy_share)
    columns = [c for c in values.columns if c not in (key, count)]
    top = F.broadcast(values.filter(heavy).select(key, F.struct(*columns).alias("_top")))
    marked = rows.join(top, key, "left")
    common = marked.filter(F.col("_top").isNull()).drop("_top").join(
        values.filter(~heavy).drop(count), key, "left")
    hot = marked.filter(F.col("_top").isNotNull()).select(*rows.columns, *[F.col("_top")[c].alias(c) for c in columns])
    return common.select(*rows.columns, *columns).unionByName(hot)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names.

    The driver reads the file once (a few MB) and ships it with the job, so
    executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def groups_of(texts: list[Text], size: int) -> Iterator[list[Text]]:
    """The texts in groups of about ``size`` characters or bytes, for work whose memory grows with its input."""
    group, total = [], 0
    for t in texts:
        group.append(t)
        total += len(t) + 1
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group
