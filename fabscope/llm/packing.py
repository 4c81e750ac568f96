"""Packs tokenized documents into training sequences with little padding.

Only the histogram of piece lengths matters for a good packing, and it has at
most as many entries as a sequence has tokens. Patterns of a few documents
that fill a sequence are enumerated over length classes, a non-negative least
squares fit says how often to repeat each, and the rounded plan is carried
out on exact lengths. What is left over is packed by best fit. Spark then
deals every piece its place in the plan by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabscope.llm.common import load, stored, tokenizer_file
from fabscope.llm.tokenizing import byte_bpe

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0
CLASSES = 32
PATTERN_DOCS = 4
SLICES = 256
# Part of the fitted repeats that is planned; the rest stays free, so that short pieces are left to fill the last gaps.
PLANNED = 0.5


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of at most ``capacity`` tokens.

    A document's ids end with ``end_id``. Longer documents are cut into full
    pieces from the end, so the first piece takes what is left.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_bpe(shipped.value)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = np.append(encode(text or ""), [end_id]).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, z - a, zlib.crc32(ids[a:z].tobytes())) for i, (a, z) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def non_negative_fit(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    limit = tolerance * max(1.0, np.abs(a.T @ b).max(initial=0.0))
    for _ in range(10 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= limit:
            break
        active[gain.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            z = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (z > 0).all():
                x[:], x[at] = 0.0, z
                break
            low = z <= 0
            step = (x[at][low] / np.maximum(x[at][low] - z[low], 1e-300)).min()
            x[at] += step * (z - x[at])
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0.0
    return x


@dataclass
class PackingPlan:
    """Runs of equal sequences, by the lengths of their pieces.

    Row i of the arrays says that from rank ``rank[i]`` on, pieces of length
    ``length[i]`` go to sequence ``sequence[i]`` and those after it, at ``offset[i]``.
    """

    sequences: int = 0
    length: list[int] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)

    def add(self, lengths: list[int], repeat: int, used: np.ndarray) -> None:
        offset = 0
        for n in lengths:
            self.length.append(n)
            self.rank.append(int(used[n]))
            self.sequence.append(self.sequences)
            self.offset.append(offset)
            used[n] += repeat
            offset += n
        self.sequences += repeat


def _fill(stock: np.ndarray, room: int) -> list[int]:
    """Lengths from ``stock`` that fill ``room`` best: exactly by one or two, else the longest that fits, again."""
    out: list[int] = []
    left = stock[:room + 1].copy()
    while room > 0:
        if left[room]:
            return [*out, room]
        small = np.arange(1, room // 2 + 1)
        pairs = np.minimum(left[small], left[room - small] - (2 * small == room))
        if len(small) and pairs.max() > 0:
            return [*out, room - int(small[pairs.argmax()]), int(small[pairs.argmax()])]
        fits = np.flatnonzero(left[:room + 1])
        if not len(fits):
            break
        out.append(int(fits[-1]))
        left[fits[-1]] -= 1
        room -= int(fits[-1])
    return out


def plan_packing(histogram: np.ndarray, classes: int = CLASSES, pattern_docs: int = PATTERN_DOCS) -> PackingPlan:
    """Plan sequences for ``histogram[n]`` pieces of each length n, up to the capacity ``len(histogram) - 1``."""
    capacity = len(histogram) - 1
    stock, used, plan = histogram.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), PackingPlan()
    class_of = np.ceil(np.arange(capacity + 1) * classes / capacity).astype(int)  # 1..classes; 0 for length 0

    def repeat(first: list[int], most: int) -> int:
        """Add up to ``most`` sequences that begin with ``first`` and are filled up; the number added."""
        np.subtract.at(stock, first, 1)
        lengths = first + _fill(stock, capacity - sum(first))
        np.add.at(stock, first, 1)
        kinds, times = np.unique(lengths, return_counts=True)
        n = int(min(most, (stock[kinds] // times).min()))
        plan.add(lengths, n, used)
        stock[kinds] -= n * times
        return n

    # classes are rounded up, so a pattern of k documents may add up to k // 2 classes more
    patterns = [p for k in range(1, pattern_docs + 1) for p in combinations_with_replacement(range(classes, 0, -1), k)
                if sum(p) == classes + k // 2]
    matrix = np.zeros((classes + 1, len(patterns)))
    for j, p in enumerate(patterns):
        np.add.at(matrix[:, j], list(p), 1)
    wanted = non_negative_fit(matrix, np.bincount(class_of, weights=histogram, minlength=classes + 1)) if histogram.any() else []
    for j in np.argsort([-p[0] for p in patterns], kind="stable"):
        times = int(PLANNED * wanted[j]) if len(wanted) else 0
        while times > 0:
            # the exact lengths of all but the last document; the last is the best fit
            first, room = [], capacity
            for c in patterns[j][:-1] or patterns[j]:
                left = stock.copy()
                np.subtract.at(left, first, 1)
                choice = np.flatnonzero((class_of == c) & (left > 0) & (np.arange(capacity + 1) <= room))
                if not len(choice):
                    break
                first.append(int(choice[left[choice].argmax()]))
                room -= first[-1]
            if not first:
                break
            times -= repeat(first, times)
    while stock.any():
        repeat([int(np.flatnonzero(stock)[-1])], int(stock.max()))
    return plan


def pack(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    A null or empty text is a piece of one token, its end. Repeated rows are
    packed one by one.
    """
    sliced = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int")
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id).withColumn("slice", sliced), "token-pieces")
    # at most capacity x SLICES counts
    counts = pieces.groupBy("length", "slice").count().toPandas()
    table = np.zeros((capacity + 1, SLICES), np.int64)
    table[counts["length"], counts["slice"]] = counts["count"]
    plan = plan_packing(table.sum(axis=1))
    before = np.cumsum(table, axis=1) - table  # pieces of the same length in earlier slices
    order = np.lexsort((plan.rank, plan.length))
    length, rank, sequence, offset = (np.array(x, np.int64)[order] for x in (plan.length, plan.rank, plan.sequence, plan.offset))
    shipped = docs.sparkSession.sparkContext.broadcast((before, length << 44 | rank, rank, sequence, offset))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, keys, rank, sequence, offset = shipped.value
        for b in batches:
            own = before[b["length"], b["slice"]] + b["n"].to_numpy() - 1
            run = np.searchsorted(keys, b["length"].to_numpy() << 44 | own, side="right") - 1
            yield b.drop(columns=["slice", "n"]).assign(sequence_id=sequence[run] + own - rank[run], offset=offset[run])

    # no length is a hot group here: each is dealt over SLICES groups
    ranked = pieces.withColumn("n", F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece")))
    return ranked.mapInPandas(place, pieces.drop("slice").withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(load(spark, base_dir, "documents"), tokenizer_file(TOKENIZER))
