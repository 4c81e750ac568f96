"""Language model by context-tree weighting over bytes.

A byte is predicted as eight binary decisions. Each decision has a tree of
contexts: the bytes before it, the latest first. Every context keeps counts of
zeros and ones and predicts by the Krichevsky-Trofimov estimate. A context's
weighted prediction mixes its own estimate with that of the next longer
context; the shares follow from how well either would have coded the training
text, so all depths take part.

The tree keeps every context of the training text and so grows with it. It is
spread over shards by the latest bytes of the context; only the short contexts
above them, whose number the alphabet bounds, are sent to every task. Texts are
read in batches. The distinct grams of a batch (a byte with its context) go to
their shards, which count them, build their part of the tree and send back the
score of each gram.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import groups_of, load, stored
from fabscope.llm.files import read_values, write_values
from fabscope.session import scratch_path

DEPTH = 6
SHARED_LENGTHS = 3  # contexts of 0, 1 and 2 bytes are shared, longer ones lie in shards
MAX_COMMON_WORDS = 1 << 18
BYTES_AT_ONCE = 1 << 22
GRAMS_AT_ONCE = 1 << 21
END = 0xFF  # never part of UTF-8; stands before and after every text


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    shift = np.log(np.prod([x + i for i in range(8)], axis=0))
    z = x + 8.0
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def text_grams(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, and an end for each, with the ``depth`` bytes before it.

    Returns the grams as numbers, the latest context byte first and the
    predicted byte last, and the number of grams of each text.
    """
    pad = bytes([END]) * depth
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64) + 1
    # of the padding after a text only the first byte is predicted, as its end
    ends = np.cumsum(sizes + depth - 1)
    predicted = np.ones(len(data), bool)
    predicted[:depth] = False
    for i in range(1, depth):
        predicted[ends + i] = False
    grams = np.zeros(len(data), np.uint64)
    following = grams[depth:]
    for back in (*range(1, depth + 1), 0):
        following <<= np.uint64(8)
        following |= data[depth - back:len(data) - back]
    return grams[predicted], sizes


# Binary nodes of all contexts of one length: their keys in order of (context, path of bits), their counts of
# zeros and ones, and the share of the context's own estimate in its prediction.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _nodes(context: np.ndarray, byte: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of zeros and ones of every node on the way to each byte, from rows in order of (context, byte)."""
    found = []
    for bit in range(8):
        key = context << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
        one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        found.append((key[first], np.add.reduceat(np.where(one, 0.0, n), first), np.add.reduceat(np.where(one, n, 0.0), first)))
    keys, zeros, ones = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    return keys[order], zeros[order], ones[order]


# The same nodes with the log probability that the next longer contexts together give to what was seen.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def longest_contexts(grams: np.ndarray, n: np.ndarray) -> Nodes:
    """Nodes of the longest contexts from sorted distinct grams and their counts."""
    keys, zeros, ones = _nodes(grams >> np.uint64(8), grams & np.uint64(255), n.astype(float))
    return keys, zeros, ones, log_estimate(zeros, ones)


def weigh(nodes: Nodes, lengths: int) -> tuple[list[Level], Nodes]:
    """The levels of ``lengths`` context lengths, the shortest first, and the nodes of the next shorter contexts.

    ``nodes`` are those of the longest of these lengths.
    """
    levels: list[Level] = []
    for _ in range(lengths):
        keys, zeros, ones, split = nodes
        own = log_estimate(zeros, ones)
        share = 1 / (1 + np.exp(np.clip(split - own, -700, 700)))
        levels.append((keys, *(x.astype(np.float32) for x in (zeros, ones, share))))
        # without its oldest byte, a context is the one that it extends
        shorter, parent = np.unique((keys >> np.uint64(16)) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
        weighted = np.logaddexp(own, split) - np.log(2)
        nodes = shorter, *(np.bincount(parent, x, len(shorter)) for x in (zeros, ones, weighted))
    return levels[::-1], nodes


def log10_probability(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the bytes before it."""
    depth = len(levels) - 1
    byte, out = grams & np.uint64(255), np.zeros(len(grams))
    for bit in range(8):
        path = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
        one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        mixed, rest = np.zeros(len(grams)), np.ones(len(grams))
        estimate = np.full(len(grams), 0.5)
        for d, (keys, zeros, ones, own_share) in enumerate(levels):
            key = (grams >> np.uint64(8 * (depth - d + 1))) << np.uint64(8) | path
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[at] == key if len(keys) else np.zeros(len(grams), bool)
            if not found.any():
                break
            hits = np.where(one, ones[at], zeros[at])
            estimate = np.where(found, (hits + 0.5) / (zeros[at] + ones[at] + 1.0), estimate)
            own = np.where(found, own_share[at], 0.0)
            mixed += rest * own * estimate
            rest *= 1 - own
        # a context without a node is predicted by the longest one that has a node
        out += np.log10(mixed + rest * estimate)
    return out


def _plain(texts: pd.Series) -> list[bytes]:
    """UTF-8 of the texts with A-Z in lower case; null is empty."""
    return [(t or "").encode().lower() for t in texts]


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal grams."""
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; the empty word stands for the end of a text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = Counter(chain.from_iterable(t.split() for t in _plain(b["text"])))
            words[b""] = len(b)
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pack_array(values: np.ndarray) -> bytes:
    """The numbers compressed, the first bytes of all of them together, then the second ones and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def unpack_array(packed: bytes, kind: str) -> np.ndarray:
    """The numbers that ``pack_array`` packed, as the numpy type ``kind``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def sort_by_shard(grams: np.ndarray, shards: int, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams in order of (shard, gram), their shards, and the place of every given gram among them."""
    at, distinct = pd.factorize(grams)
    latest = distinct >> np.uint64(8 * (depth - SHARED_LENGTHS + 1))
    shard = ((latest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(distinct)
    order = order[np.argsort(shard[order].astype(np.min_scalar_type(shards)), kind="stable")]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], shard[order].astype(np.int64), place[at]


def send_grams(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """(batch, shard, grams, n): the distinct grams of each batch of texts, with their counts in training texts.

    ``docs`` has ``held_out`` and ``text``. The batch is the path of a file with its rows and texts.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = 0
            for texts in groups_of(_plain(b["text"]), BYTES_AT_ONCE):
                rows = b.iloc[done:done + len(texts)].drop(columns="text").reset_index(drop=True)
                done += len(texts)
                grams, sizes = text_grams(texts)
                distinct, shard, at = sort_by_shard(grams, shards)
                n = np.bincount(at, np.repeat(~rows["held_out"].to_numpy(bool), sizes), len(distinct)).astype("<u4")
                first = np.flatnonzero(np.diff(shard, prepend=-1))
                yield pd.DataFrame({
                    "batch": write_values(folder, "texts", [(rows, texts)]), "shard": shard[first],
                    "grams": [pack_array(distinct[a:z]) for a, z in zip(first, [*first[1:], len(distinct)])],
                    "n": [pack_array(n[a:z]) for a, z in zip(first, [*first[1:], len(distinct)])]})

    return docs.mapInPandas(run, "batch string, shard long, grams binary, n binary")


def build_shards(sent: DataFrame, shards: int, folder: str) -> DataFrame:
    """Build the tree of each shard, and return its files with the nodes it adds to the shared contexts.

    One row per node: (requests, tree, node, zeros, ones, split). Every shard also has a row for node 0, which does not exist.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False))
        for shard, group in groupby(rows, key=lambda r: r.shard):
            counts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

            def counted() -> Iterator[tuple[str, int, bytes]]:
                for r in group:
                    counts.append((unpack_array(r.grams, "<u8"), unpack_array(r.n, "<u4")))
                    if sum(len(g) for g, _ in counts[1:]) > GRAMS_AT_ONCE + len(counts[0][0]):
                        counts[:] = [_sum_counts(counts)]
                    yield r.batch, shard, r.grams

            requests = write_values(folder, "requests", counted())
            grams, n = _sum_counts(counts)
            levels, (node, zeros, ones, split) = weigh(longest_contexts(grams[n > 0], n[n > 0]), DEPTH + 1 - SHARED_LENGTHS)
            tree = write_values(folder, "tree", [(grams, levels)])
            yield pd.DataFrame({"requests": requests, "tree": tree, "node": [0, *node.astype(np.int64)],
                                "zeros": [0.0, *zeros], "ones": [0.0, *ones], "split": [0.0, *split]})

    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInPandas(
        run, "requests string, tree string, node long, zeros double, ones double, split double")


def score_grams(files: DataFrame, shared: list[Level], shards: int) -> DataFrame:
    """(batch, shard, scores): the log10 probability of every gram that was sent, in the order sent."""
    shipped = files.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for b in batches for r in b.itertuples(index=False)):
            grams, longer = next(read_values(r.tree))
            score = log10_probability([*shipped.value, *longer], grams).astype("<f4")
            for batch, shard, sent in read_values(r.requests):
                own = score[np.searchsorted(grams, unpack_array(sent, "<u8"))]
                yield pd.DataFrame({"batch": [batch], "shard": [shard], "scores": [pack_array(own)]})

    return files.repartition(shards).mapInPandas(run, "batch string, shard long, scores binary")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the tree and under a word-frequency model.

    Both learn from the rows where ``training`` holds. A null text is empty
    and consists of its end. Without training rows the tree gives every bit
    one half. Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs.filter(training)), "word-counts")
    n_all, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = n_all + distinct + 1

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # distinct contexts grow about as the square root of the text
    shards = int(size ** 0.5 / 400) + 1
    folder = scratch_path(spark, "context-tree")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (~training).alias("held_out"), "text")
    built = stored(build_shards(send_grams(rows, shards, folder), shards, folder), "context-shards")
    # at most 255 nodes for each of the contexts of two bytes
    top = built.filter("node != 0").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).toPandas().sort_values("node")
    shared, _ = weigh((top["node"].to_numpy(np.uint64), *(top[c].to_numpy(float) for c in ("zeros", "ones", "split"))), SHARED_LENGTHS)
    scores = score_grams(built.filter("node = 0").select("requests", "tree"), shared, shards)

    # the most frequent words are looked up in the tasks, all others are joined by a shuffle
    frequencies = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    least = frequencies["n"][frequencies["words"].cumsum() <= MAX_COMMON_WORDS].min()
    common = words.filter(F.col("n") >= F.lit(None if pd.isna(least) else int(least))).select("word", F.log10((F.col("n") + 1) / F.lit(scale)).alias("score")).toPandas()
    shipped = spark.sparkContext.broadcast(dict(zip(map(bytes, common["word"]), common["score"])))

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        common = shipped.value
        rows, texts = next(read_values(parts["batch"].iloc[0]))
        grams, sizes = text_grams(texts)
        at = sort_by_shard(grams, shards)[2]
        score = np.concatenate([unpack_array(s, "<f4") for s in parts.sort_values("shard")["scores"]])
        rows["score"] = np.add.reduceat(score[at], np.cumsum(sizes) - sizes, dtype=float)
        found = []
        for words in ([*t.split(), b""] for t in texts):
            known = list(map(common.get, words))
            rare = [w for w, s in zip(words, known) if s is None]
            found.append((len(words), len(words) - len(rare), sum(filter(None, known)), rare))
        return rows.join(pd.DataFrame(found, columns=["n_tokens", "n_common", "common_score", "rare"]))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # a batch is far larger than its scores, so batches should rarely share a task
    scored = stored(scores.repartition(4 * (size // BYTES_AT_ONCE + 1), "batch").groupBy("batch").applyInPandas(
        finish, f"row long, doc_id {id_type}, held_out boolean, score double, n_tokens long, n_common long, common_score double, rare array<binary>"), "scored-texts")
    shipped.destroy()
    n = F.coalesce("n", F.lit(0))
    rest = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.sum(F.log10((n + 1) / F.lit(scale))).alias("rare_score"), F.count_if(n > 0).alias("n_rare"))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    docs = load(spark, base_dir, "documents")
    return score_texts(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True)))
