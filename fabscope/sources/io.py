"""File sources and sinks: headed CSV (plain or gzip) and JSON records.

Exchange files arrive as CSV and JSON; working data lives in Parquet. These
helpers read with an explicit schema when one is given, and write results
so that a reader never sees NaN or infinity, only numbers or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed UTF-8 CSV (gzip is recognised by its extension); an empty cell is missing."""
    r = spark.read.option("header", True).option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", None)
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", True)
    return r.csv(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, field: str | None = None) -> DataFrame:
    """Read JSON documents (one per file, possibly multi-line); ``field`` names an array of records to expand."""
    r = spark.read.option("multiLine", True)
    if schema is not None:
        r = r.schema(schema)
    df = r.json(path)
    return df.select(F.inline(F.col(field))) if field else df


def finite_or_null(df: DataFrame) -> DataFrame:
    """NaN and infinite doubles become NULL, also inside arrays of structs one level deep."""
    def fix(c, dt):
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        return c

    def fix_all(c, element):
        return F.transform(c, lambda e: F.struct(*[fix(e[s.name], s.dataType).alias(s.name) for s in element.fields]))

    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            c = fix_all(c, f.dataType.elementType)
        else:
            c = fix(c, f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """Write headed CSV, optionally compressed (for example 'gzip')."""
    w = df.write.mode(mode).option("header", True)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def json_sink(df: DataFrame, path: str, nest_by: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Write JSON records with non-finite numbers as null, optionally one nested record per key.

    With ``nest_by``, the other columns of each key are gathered into a
    sorted ``records`` array (a key's records are a small result set).
    """
    out = finite_or_null(df)
    if nest_by:
        keys = list(nest_by)
        rest = [c for c in out.columns if c not in keys]
        out = out.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*rest))).alias("records"))
    out.write.mode(mode).json(path)


def read_existing(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
