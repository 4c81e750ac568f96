import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabscope.llm import context_tree
from rows import documents, no_documents, prose


def tree_of(texts, depth):
    grams, n = np.unique(context_tree.text_grams(texts, depth)[0], return_counts=True)
    return context_tree.weigh(context_tree.longest_contexts(grams, n), depth + 1)[0]


def test_probabilities_of_all_bytes_sum_to_one():
    tree = tree_of([prose(i, 50).encode() for i in range(20)] + [b""], 3)
    contexts = np.unique(context_tree.text_grams([b"the river", b"zzz", b""], 3)[0] >> np.uint64(8)) << np.uint64(8)
    each = np.array([10 ** context_tree.log10_probability(tree, contexts | np.uint64(b)) for b in range(256)])
    assert each.sum(axis=0) == pytest.approx(1, abs=1e-6)


def test_sharded_tree_scores_like_a_whole_one(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BYTES_AT_ONCE", 5000)  # several batches
    docs = documents(spark, [(prose(i, 200), "en", "s", 0, "") for i in range(200, 240)])
    got = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    texts = {r["doc_id"]: (r["text"] or "").encode().lower() for r in docs.collect()}
    tree = tree_of([t for i, t in texts.items() if i % 4 != 1], context_tree.DEPTH)
    for i, text in texts.items():
        assert got[i] == pytest.approx(context_tree.log10_probability(tree, context_tree.text_grams([text])[0]).sum(), rel=1e-4)


def test_weighting_matches_the_recursion():
    """One bit of context depth 1, worked out by hand from the definition."""
    def kt(zeros, ones):
        p = 1.0
        for i in range(zeros):
            p *= (i + 0.5) / (i + 1)
        for i in range(ones):
            p *= (i + 0.5) / (zeros + i + 1)
        return p

    # after byte 1 the next byte is 128 three times; after byte 2 it is 0 twice: only the first bit differs
    grams = np.array([1 << 8 | 128, 2 << 8 | 0], np.uint64)
    tree, _ = context_tree.weigh(context_tree.longest_contexts(grams, np.array([3, 2])), 2)
    own = kt(2, 3) / (kt(2, 3) + kt(0, 3) * kt(2, 0))
    keys, _, _, share = tree[0]
    assert share[np.searchsorted(keys, 1)] == pytest.approx(own, rel=1e-6)


def test_scores(spark):
    docs = documents(spark, [(prose(i, 200), "en", "s", 0, "") for i in range(200, 240)])
    training = F.col("doc_id") % 4 != 1
    got = context_tree.score_texts(docs, training).collect()
    rows = docs.collect()
    seen = Counter(w for r in rows if r["doc_id"] % 4 != 1 for w in [*(r["text"] or "").encode().lower().split(), b""])
    n, v = sum(seen.values()), len(seen)
    expected = {}
    for r in rows:
        words = [*(r["text"] or "").encode().lower().split(), b""]
        base = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words)
        expected[r["doc_id"]] = (r["doc_id"] % 4 == 1, len(words), sum(seen[w] > 0 for w in words), n, pytest.approx(base))
    assert len(got) == len(rows)
    for r in got:
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == expected[r["doc_id"]]
        assert r["score"] < 0
    # far better than eight bits a byte on texts it has not learnt from
    sizes = {r["doc_id"]: len(r["text"] or "") for r in rows}
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 150]
    assert held and all(-r["score"] / math.log10(2) < 2 * sizes[r["doc_id"]] for r in held)


def test_scores_without_training_rows(spark):
    docs = documents(spark)
    got = context_tree.score_texts(docs, F.lit(False)).collect()
    assert len(got) == docs.count() and all(r["n_known"] == 0 and r["base_score"] == 0 for r in got)
    assert context_tree.score_texts(no_documents(spark), F.lit(True)).count() == 0
