"""Finds the passages that documents share with benchmark items.

Every run of ten words of an item is a window. A document contains a window
only if it contains the window's rarest word, so each window is filed under
that word alone, with the word's place in it. A document's words are looked up
in that index; where one is found, the place tells where the window would have
to start, and only a window that fits there is compared in full.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import load, row_key, stored

WINDOW = 10
WINDOWS_AT_ONCE = 500_000
# Letters, digits and every character beyond ASCII, as UTF-8 bytes after lower-casing A-Z.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD_BYTES.findall((text or "").encode().lower())


def windows_of(text: str | None, width: int = WINDOW) -> set[tuple[bytes, ...]]:
    """All runs of ``width`` words; a shorter text that has words is one window."""
    words = words_of(text)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """How often each word of ``vocabulary`` occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, known = Counter(), wanted.value
        for b in batches:
            for text in b["text"]:
                counts.update(filter(known.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counted = docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["word"]): r["n"] for r in counted.toLocalIterator()})


class WindowIndex:
    """Benchmark windows filed under their rarest word."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[int]], frequency: Counter):
        self.items = windows
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for w in windows:
            at = min(range(len(w)), key=lambda i: (frequency[w[i]], w[i], i))
            self.places[w[at]].add((at, len(w)))

    def matches(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Number of words, matched (start, end) spans and the items they belong to."""
        words = words_of(text)
        n, places, spans, items = len(words), self.places, [], set()
        for i in [i for i, w in enumerate(words) if w in places]:
            for at, width in places[words[i]]:
                start = i - at
                if start >= 0 and start + width <= n and (found := self.items.get(tuple(words[start:start + width]))) is not None:
                    spans.append((start, start + width))
                    items.update(found)
        return n, spans, items


def covered_words(spans: np.ndarray) -> int:
    """Number of positions in the union of half-open spans given as [start, end, start, end, ...]."""
    total = reach = 0
    for start, end in sorted(spans.reshape(-1, 2).tolist()):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = WINDOW, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """One row per document: words, words inside a benchmark window, and the items found.

    The benchmark is a query set that is searched for in blocks of at most
    ``windows_at_once`` windows, so what is sent to the executors has a fixed
    size. Each block is one pass over the texts. Null and empty texts have no
    words and match nothing; repeated rows each get their row. Items without an
    item_id are searched for as well; they count in the words, not in the items.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"), F.array().cast("array<long>").alias("items"))
    schema = found.schema

    def search(found: DataFrame, windows: dict) -> DataFrame:
        frequency = word_frequencies(docs, {word for w in windows for word in w})
        index = spark.sparkContext.broadcast((windows, frequency))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lookup = WindowIndex(*index.value)
            for b in batches:
                hits = [lookup.matches(t) for t in b["text"]]
                b["n_words"] = [n for n, _, _ in hits]
                b["spans"] = [[*old, *(x for s in spans for x in s)] for old, (_, spans, _) in zip(b["spans"], hits)]
                b["items"] = [[*old, *new] for old, (_, _, new) in zip(b["items"], hits)]
                yield b

        return found.mapInPandas(run, schema)

    block: dict[tuple[bytes, ...], list[int]] = {}
    passes = 0
    for r in items.select("item_id", "text").toLocalIterator():
        for w in windows_of(r["text"], width):
            named = block.setdefault(w, [])
            if r["item_id"] is not None:
                named.append(r["item_id"])
        if len(block) >= windows_at_once:
            found, block, passes = stored(search(found, block), "benchmark-matches"), {}, passes + 1
    if block or not passes:
        found = search(found, block)

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            names = [sorted({str(i) for i in x}) for x in b["items"]]
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "n_words": b["n_words"],
                "n_hit": [covered_words(np.asarray(s, np.int64)) for s in b["spans"]], "n_items": [len(x) for x in names],
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]})

    id_type = schema["doc_id"].dataType.simpleString()
    return found.drop("text").mapInPandas(summary, f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string").withColumn(
        "contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, whether or not they have a doc_id of their own."""
    keyed = docs.withColumn("_row", row_key())
    found = benchmark_overlap(keyed.select(F.col("_row").alias("doc_id"), "text"), items, width)
    bad = found.filter("contaminated").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(bad, "_row", "left_anti").select(*docs.columns)


def document_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search every document for passages of the benchmark."""
    return benchmark_overlap(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
