import random
import re
from collections import Counter, defaultdict

import pytest

from fabscope.llm import phrases
from rows import documents, no_documents, prose


def plain_phrases(rows, top, least, longest=5):
    """The same result from counts of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if q[i:j] != q and a >= f[q[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        found.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        out += [(lang, i + 1, p, a, left, right, total[lang], s) for i, (s, a, p, left, right) in enumerate(found[:top])]
    return sorted(out)


def corpus():
    r = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "ΩΑ", "x-y", "It's", "\x00"]
    fixed = ["new york city hall", "at the end of the day", "ha ha", "Alpha\tBETA", "one two. three", "solid state"]
    rows = []
    for i in range(300):
        words = [r.choice(fixed) if r.random() < 0.2 else vocabulary[int(len(vocabulary) * r.random() ** 3)] for _ in range(40)]
        rows.append((("en", "fr", None)[i % 3], "".join(w + r.choice([" ", "  ", "\t", ", ", "\n", " "]) for w in words)))
    return rows + [("en", None), (None, ""), ("de", "rare words only"), ("en", "ha " * 500), ("en", prose(1, 3000))]


@pytest.mark.parametrize("top, first_reach", [(2000, 1000), (5, 1), (20, 2)])
def test_phrases_are_those_of_a_full_count(spark, top, first_reach):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, lang, 0, "clash") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long, phrase string")
    got = phrases.best_phrases(docs.repartition(3), top=top, least=8, first_reach=first_reach, further=3)
    expected = plain_phrases(rows, top, 8)
    assert len(expected) >= min(3 * top, 60)
    assert sorted(map(tuple, got.collect())) == expected


def test_rare_pairs_are_dropped_by_their_hashes(spark):
    # made-up words: one frequent pair among many pairs that occur once
    rows = [("en", f"solid state w{i % 40} x{i // 40}") for i in range(1600)]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    words = phrases.word_counts(texts, 8).filter("phrase != ''")
    frequent = phrases._bit_field(words.select(phrases._hash("phrase").alias("hash")))
    pairs = sum((Counter(zip(t.split(), t.split()[1:])) for _, t in rows), Counter())
    often = {" ".join(p): n for p, n in pairs.items() if n >= 50}
    assert len(pairs) > 1600 and len(often) == 1
    assert phrases.likely_pairs(texts, frequent, 50).count() == 1
    got = phrases.phrase_counts(texts, words, words, None, 50).collect()
    assert {r["phrase"]: r["n"] for r in got} == often


def test_phrases_of_odd_documents(spark):
    docs = documents(spark)
    assert sorted(map(tuple, phrases.best_phrases(docs, least=3).collect())) == plain_phrases([(r["lang"], r["text"]) for r in docs.collect()], 2000, 3)
    assert phrases.best_phrases(no_documents(spark)).count() == 0


def test_document_phrases(spark, tmp_path):
    rows = [("en", f"Once upon a time {'there' if i % 2 else 'here'} was") for i in range(150)] + [(None, "to be or not to be")] * 120
    spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, phrases.document_phrases(spark, str(tmp_path)).collect())) == plain_phrases(rows, 2000, 100)
