"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is cut into two halves. If two fingerprints differ in at
most three bits, one of their halves differs in at most one. So every
fingerprint is stored under both halves and looks up, for each half, the half
itself and all values one bit away; the matches are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import join_with_heavy_keys, load, row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 values (seed 42)
    have it. Repeated shingles count each time. A text shorter than one
    shingle is hashed as a whole.
    """
    # lower() of bytes touches A-Z only, and split() knows exactly the ASCII white space
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(width)))), dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row, fp being the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": [fingerprint(t, shingle_words) for t in b["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, fp long")


def _half(fp: Column, part: int) -> Column:
    return F.shiftrightunsigned(fp, 32 * part).bitwiseAND(F.lit(0xFFFFFFFF))


def close_pairs(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes whose distinct fingerprints differ in at most ``max_bits`` (up to 3).

    When two halves differ in one bit, only the side that has a 0 there looks
    the other up, which halves the lookups and finds the pair just once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one-bit balls find differences of up to 3 bits")
    halves = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), _half(F.col("fp"), p).alias("value")) for p in (0, 1)]))
    table = nodes.select("fp", "node", halves.alias("h")).select("fp", "node", "h.part", "h.value")
    unset = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.expr("value").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) == 0)
    ball = F.concat(F.array("value"), F.transform(unset, lambda i: F.expr("value") + F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    asked = table.select(F.col("fp").alias("fp_a"), F.col("node").alias("a"), "part", F.col("value").alias("own"), F.explode(ball).alias("value"))
    found = asked.join(table.withColumnsRenamed({"fp": "fp_b", "node": "b"}), ["part", "value"])
    close = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    once = (F.col("own") != F.col("value")) | (F.col("fp_a") < F.col("fp_b"))
    return found.filter(close & once).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of the pairs; the component is its smallest reachable node.

    Alternates two star steps: link every larger neighbour of a node to the
    node's smallest neighbour, then do the same for the smaller neighbours.
    The number of steps grows with the logarithm of the longest chain.
    """
    def digest(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # every edge points from a larger node b to a smaller one a
    edges = stored(pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before, now = None, digest(edges)
    while now[0] and before != now:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("b")).filter("m != b")
        edges = stored(small.select(F.col("m").alias("a"), "b").distinct(), "links")
        before, now = now, digest(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint in hex and the smallest doc_id it is linked to, directly or in steps.

    Texts without words, null ones included, share the fingerprint 0 and so
    form one group. Repeated rows each keep their row. Only distinct
    fingerprints are compared, so any number of exact copies costs one lookup.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = components(close_pairs(nodes.filter("node is not null"), max_bits))
    named = stored(nodes.join(groups, "node", "left").select("fp", "n", F.coalesce("component", "node").alias("component_id")), "groups")
    return join_with_heavy_keys(prints, named, "fp", "n").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; of repeated rows, one stays.

    Only texts decide on the groups: documents without a doc_id, or with the
    doc_id of another text, are kept like any other. One without a doc_id
    stands for its group only if no other document can.
    """
    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    keyed = docs.withColumn("_row", row_key())
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("doc_id"), F.col("_row").alias("row"))
    prints = stored(keyed.select(print_of("text").alias("fp"), first.alias("first")).groupBy("fp").agg(F.min("first").alias("first")), "distinct-fingerprints")
    groups = components(close_pairs(prints.select("fp", F.col("fp").alias("node")), max_bits)).withColumnRenamed("node", "fp")
    kept = prints.join(groups, "fp", "left").groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the documents into near-duplicates."""
    return near_duplicate_groups(load(spark, base_dir, "documents"))
