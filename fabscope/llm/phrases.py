"""Phrases that occur far more often than their parts would by chance.

A phrase is scored at its weakest cut: how much likelier its two parts are to
stand together than apart. Such a score cannot exceed n / f for a phrase that
begins or ends with a word of frequency f, in a language of n words. So the
search is best first: from frequent pairs of words, phrases are grown word by
word between the rarest words, whose bound is highest, and between more frequent
ones only while one of their phrases could still be among the best of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabscope.llm.common import load, stored
from fabscope.llm.pieces import joined_texts

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
SCORE_SCALE = 1000
# Frequency of the words that phrases are grown between at first, as a multiple of the least count, and how much further each time.
FIRST_REACH = 16
FURTHER = 100
# Words are looked up in bit fields of this size. A word that shares its bit with a wanted one costs work, never changes a result.
FIELD_BITS = 1 << 26
# Texts whose words are in memory together.
ROWS_AT_ONCE = 1_000
BYTES_AT_ONCE = 1 << 20

# Bytes that end a piece of text, those that separate words in it, and all bytes with A-Z in lower case.
ENDS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
BLANKS = np.isin(np.arange(256), [*b" \t"])
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)


def words_of(raw: np.ndarray, edges: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of the texts ``raw[edges[i]:edges[i + 1]]``: a vocabulary, the entry of each word, and its piece of text."""
    raw = LOWER[raw]
    end = ENDS[raw]
    solid = ~(end | BLANKS[raw])
    first = np.zeros(len(raw) + 1, bool)
    first[edges] = True  # of a text
    before, after = np.append(False, solid[:-1]), np.append(solid[1:], False)
    start = np.flatnonzero(solid & (~before | first[:-1]))
    stop = np.flatnonzero(solid & (~after | first[1:])) + 1
    piece = np.searchsorted(np.flatnonzero(end), start) + np.searchsorted(edges, start, side="right")
    slices = [None, pa.py_buffer(np.append(0, np.cumsum(stop - start))), pa.py_buffer(raw[solid])]
    coded = pa.Array.from_buffers(pa.large_binary(), len(start), slices).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), piece


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """(language, vocabulary, words, pieces) of groups of texts that share their language."""
    for b in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        for lang in b.column("lang").unique().to_pylist():
            texts = b.column("text").filter(pc.equal(b.column("lang"), lang))
            for raw, edges in joined_texts(texts, BYTES_AT_ONCE, ROWS_AT_ONCE):
                if len(raw):
                    yield lang, *words_of(raw, edges)
                    pa.default_memory_pool().release_unused()  # or it stays with the worker, beside the heap of its executor


def word_counts(texts: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, n) of the words that occur ``least`` times or more; the empty phrase has the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words, _ in _by_language(batches):
            n = np.append(np.bincount(words, minlength=len(vocabulary)), len(words))
            phrases = pa.concat_arrays([vocabulary, pa.array([b""], pa.large_binary())]).cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), phrases, pa.array(n)], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def _hash(*columns: str) -> Column:
    return F.xxhash64(F.concat_ws(" ", "lang", *columns))


def _bit_field(hashes: DataFrame) -> np.ndarray:
    """A bit field with one bit set for each value of the column ``hash``."""
    bit = F.pmod("hash", F.lit(FIELD_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    found = hashes.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    field = np.zeros(FIELD_BITS // 64, np.int64)  # the driver gets no more rows than this
    field[found["at"]] = found["bits"]
    return field.view(np.uint8)


def _marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (FIELD_BITS - 1)
    return (field[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _runs(codes: np.ndarray, others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(an index, the count) of each distinct code, and for each of ``others`` its value if all equal codes share it, else 0."""
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.append(True, codes[order][1:] != codes[order][:-1]))
    shared = []
    for values in (o[order] for o in others):
        least = np.minimum.reduceat(values, starts)
        shared.append(np.where(least == np.maximum.reduceat(values, starts), least, 0))
    return order[starts], np.diff(np.append(starts, len(order))), shared


def _grown(vocabulary: pa.Array, words: np.ndarray, joined: np.ndarray, ends: np.ndarray, beside: list[np.ndarray],
           lengths: range) -> Iterator[pa.RecordBatch]:
    """(phrase, n, left, right) of the phrases that begin or end with one of the ``ends``, one length after the other.

    A phrase grows from the one without its last word, where ``joined`` says
    that this word may go with the next. ``left`` and ``right`` are hashes of
    the words beside a phrase, null if they differ or are missing.
    """
    left, right = beside
    at, codes, size = np.arange(len(words)), words, len(vocabulary)
    for length in range(2, lengths.stop):
        goes_on = joined[at + length - 2]
        at, codes = at[goes_on], codes[goes_on]
        last = at + length - 1
        if size * len(vocabulary) >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
            size = len(codes)
        codes, size = codes * len(vocabulary) + words[last], size * len(vocabulary)
        wanted = np.flatnonzero(ends[words[at]] | ends[words[last]]) if length in lengths else []
        if len(wanted):
            example, count, shared = _runs(codes[wanted], [left[at[wanted]], right[last[wanted]]])
            first = at[wanted[example]]
            texts = pc.binary_join_element_wise(*[vocabulary.take(pa.array(words[first + i])) for i in range(length)], pa.scalar(b" ", vocabulary.type))
            neighbours = [pa.array(s, mask=s == 0) for s in shared]
            yield pa.RecordBatch.from_arrays([texts.cast(pa.binary()).cast(pa.string()), pa.array(count), *neighbours], ["phrase", "n", "left", "right"])


def _joined(lang: str, vocabulary: pa.Array, numbers: np.ndarray, piece: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the vocabulary, whether another word follows each word in its piece, and whether both of these are frequent."""
    prefix = f"{lang} ".encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(prefix + w, 42) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary)).view(np.int64)
    known = _marked(frequent, hashes)[numbers]
    same = np.append(piece[1:] == piece[:-1], False)
    return hashes, same, same & known & np.append(known[1:], False)


def likely_pairs(texts: DataFrame, frequent: np.ndarray, least: int = LEAST_COUNT) -> DataFrame:
    """Hashes of the pairs of ``frequent`` words that may occur ``least`` times or more.

    Most pairs are rare. They are counted by short hashes, which take a fraction
    of the room of the words. Pairs that share a hash are counted together, so
    every frequent pair is found.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, numbers, piece in _by_language(batches):
            hashes, _, joined = _joined(lang, vocabulary, numbers, piece, shipped.value)
            at = np.flatnonzero(joined)
            pairs = hashes[numbers[at]] ^ hashes[numbers[at + 1]] << 1
            found, n = np.unique(pairs.astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int32))], ["hash", "n"])

    counted = texts.mapInArrow(run, "hash int, n int").groupBy("hash").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least).select("hash")


def phrase_counts(texts: DataFrame, words: DataFrame, ends: DataFrame, pairs: DataFrame | None = None, least: int = LEAST_COUNT,
                  longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n, inside) of phrases of several words that occur ``least`` times or more.

    ``words`` are the frequent words. Without ``pairs``, the phrases are pairs
    of them; with the frequent ``pairs``, they are the longer phrases made of
    these. Only phrases that begin or end with one of the words in ``ends``
    are counted. ``inside`` tells that a longer phrase occurs just as often.
    """
    frequent, wanted = (_bit_field(w.select(_hash("phrase").alias("hash"))) for w in (words, ends))
    if pairs is None:
        hashed = likely_pairs(texts, frequent, least)
    else:
        first, second = (F.split("phrase", " ")[i] for i in (0, 1))
        hashed = pairs.select("lang", first.alias("first"), second.alias("second")).select(_hash("first").alias("a"), _hash("second").alias("b"))
        hashed = hashed.select(F.col("a").bitwiseXOR(F.shiftleft("b", 1)).alias("hash"))
    fields = [frequent, wanted, _bit_field(hashed)]
    shipped = texts.sparkSession.sparkContext.broadcast(fields)
    lengths = range(2, 3) if pairs is None else range(3, longest + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ends, pairs = shipped.value
        for lang, vocabulary, numbers, piece in _by_language(batches):
            hashes, same, joined = _joined(lang, vocabulary, numbers, piece, frequent)
            of_word = hashes[numbers]
            at = np.flatnonzero(joined)
            joined[at] = _marked(pairs, of_word[at] ^ of_word[at + 1] << 1)
            beside = of_word | 1  # never 0
            neighbours = [np.append(0, np.where(same, beside, 0)[:-1]), np.where(same, np.append(beside[1:], 0), 0)]
            for grown in _grown(vocabulary, numbers, joined, _marked(ends, hashes), neighbours, lengths):
                yield grown.add_column(0, "lang", pa.array([lang] * len(grown)))

    counted = texts.mapInArrow(run, "lang string, phrase string, n long, left long, right long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"),
        *[((F.count(s) == F.count("*")) & (F.min(s) == F.max(s))).alias(s) for s in ("left", "right")])
    inside = F.coalesce(F.col("left"), F.lit(False)) | F.coalesce(F.col("right"), F.lit(False))
    return counted.filter(F.col("n") >= least).select(
        "lang", "phrase", "n", (inside & (F.size(F.split("phrase", " ")) < longest)).alias("inside"))


def scored_phrases(phrases: DataFrame, words: DataFrame, goals: DataFrame, scale: int = SCORE_SCALE) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases between near words that are not part of an equally frequent one.

    ``l`` and ``r`` are the counts of the two parts at the cut with the lowest
    score, the first of these cuts if several share it.
    """
    parts = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(parts, 1, k), " ").alias("left"), F.array_join(F.slice(parts, k + 1, F.size(parts)), " ").alias("right")))
    counts = phrases.select("lang", "phrase", "n").unionAll(words.select("lang", "phrase", "n"))
    cut = phrases.filter(~F.col("inside")).select("lang", "phrase", F.col("n").alias("a"), F.size(parts).alias("size"), F.explode(cuts).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "size", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    ratio = F.lit(scale).cast("decimal(4,0)") * exact["a"] * exact["n"]
    score = F.call_function("div", ratio, exact["l"] * exact["r"])  # of whole numbers: exact, rounded down
    weakest = cut.join(goals.select("lang", "n", "reach"), "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n", "size", "reach").agg(
        F.count("*").alias("cuts"), F.min(F.struct("score", "k", "l", "r")).alias("at"),
        F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"), F.max(F.when(F.col("k") == F.col("size") - 1, F.col("r"))).alias("last"))
    near = (F.col("cuts") == F.col("size") - 1) & (F.greatest("first", "last") <= F.col("reach"))
    return weakest.filter(near).select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def best_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, longest: int = LONGEST, first_reach: int = FIRST_REACH,
                 further: int = FURTHER) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts, ``n`` the
    number of words of the language. Equal scores are ranked by count, then by
    phrase. Phrases that always stand inside a longer one are left out. A null
    text is empty, a null language ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(word_counts(texts, least), "word-counts")
    words = counted.filter("phrase != ''")
    # one row per language: how frequent the words may be between which phrases are grown
    goals = counted.groupBy("lang").agg(F.max(F.when(F.col("phrase") == "", F.col("n"))).alias("n"), F.max(F.when(F.col("phrase") != "", F.col("n"))).alias("most"))
    goals = stored(goals.filter("most is not null").withColumn("reach", F.lit(first_reach * least).cast("long")), "phrase-goals")
    pairs = stored(phrase_counts(texts, words, words, None, least, longest), "word-pairs")
    settled = []
    while not goals.isEmpty():
        open_texts, open_words, open_pairs = (t.join(goals.select("lang", "reach"), "lang") for t in (texts, words, pairs))
        near = open_words.filter(F.col("n") <= F.col("reach"))
        longer = stored(phrase_counts(open_texts.drop("reach"), open_words, near, open_pairs, least, longest), "longer-phrases")
        phrases = open_pairs.drop("reach").unionAll(longer)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = stored(scored_phrases(phrases, words, goals).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top), "best-phrases")
        # no phrase with a more frequent word at an end scores higher than `rest`
        last = ranked.filter(F.col("rank") == top).select("lang", "score")
        rest = F.call_function("div", F.lit(SCORE_SCALE) * F.col("n"), F.col("reach") + 1)
        state = stored(goals.join(last, "lang", "left").withColumn("done", (F.col("reach") >= F.col("most")) | F.coalesce(F.col("score") > rest, F.lit(False))), "phrase-goals")
        settled.append(ranked.join(state.filter("done").select("lang"), "lang", "left_semi"))
        # a phrase that reaches the last score has no word above this frequency at either end
        enough = F.when(F.col("score") == 0, F.col("most")).otherwise(F.call_function("div", F.lit(SCORE_SCALE) * F.col("n"), F.greatest("score", F.lit(1))))
        reach = F.when(F.col("score").isNull(), F.col("reach") * further).otherwise(enough)
        goals = state.filter("not done").select("lang", "n", "most", reach.alias("reach"))
    result = "lang string, rank int, phrase string, a long, l long, r long, n long, score long"
    none = docs.sparkSession.createDataFrame([], result)
    return reduce(DataFrame.unionAll, [s.select(*none.columns) for s in settled], none)


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    found = best_phrases(load(spark, base_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
