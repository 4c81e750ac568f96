import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fabscope.llm import quality_classifier, quality_rules
from rows import documents, no_documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_a_plain_count(spark):
    again = prose(1, 12)
    docs = documents(spark, [(f"{again}\n{again}\n \n{prose(2)} {again}", "en", "s", 0, ""), ("a|b <c> " * 9, "en", "s", 0, "")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.rule_verdicts(docs, labels).drop("lang").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        expected = counts(texts[r["doc_id"]])
        assert tuple(r)[1:6] == expected
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert (r["base_failed"], r["kept"]) == (failed, not failed)
    assert quality_rules.rule_verdicts(no_documents(spark), labels).count() == 0


@pytest.mark.parametrize("n, k", [(40, 0), (500, 3), (5000, 60)])
def test_binomial_tail(spark, n, k):
    exact = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
    row = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.02).alias("p")).first()
    assert row["p"] == pytest.approx(exact, rel=1e-9)


def labelled(spark, n):
    """Good prose with now and then a symbol, and bad texts full of them."""
    rows = [(i, prose(i) if i % 5 else prose(i).replace(" ", "*** "), "en" if i % 2 else "de", int(i % 5 > 0)) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    return df.drop("quality"), df.select("doc_id", "quality")


def test_cutoffs_reject_bad_texts_only_where_labels_suffice(spark):
    docs, labels = labelled(spark, 3000)
    got = quality_rules.keep_by_rules(docs, labels)
    assert got.columns == docs.columns
    assert got.join(labels, "doc_id").groupBy("quality").count().collect() == [(1, 2400)]
    few = quality_rules.keep_by_rules(*labelled(spark, 300))
    assert few.count() == 300


def test_classifier_separates_held_out_texts(spark):
    docs, labels = labelled(spark, 600)
    model = quality_classifier.fit_on_open_labels(docs, labels)
    assert 0 < len(model.weights) < 60
    held = docs.filter(quality_classifier.held_out(F.col("doc_id"))).join(labels, "doc_id")
    wrong = held.filter((model.score(F.col("text")) >= 0.3).cast("int") != F.col("quality")).count()
    assert held.count() > 80 and wrong == 0
    odd = documents(spark).select(model.score(F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)


def test_classifier_without_labels_keeps_everything(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, none).count() == docs.count()
    assert quality_classifier.keep_good(no_documents(spark), none).count() == 0


def test_tree_rules_follow_the_printed_paths():
    text = """Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 2 > 1.5E-4)
      Predict: 0.0
     Else (feature 2 <= 1.5E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0"""
    a, b = (0, True, 0.5), (0, False, 0.5)
    assert quality_classifier.tree_rules(text) == {(a,), (a, (2, False, 1.5e-4)), (a, (2, True, 1.5e-4)), (b,)}
