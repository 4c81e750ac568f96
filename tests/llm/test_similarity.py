import hashlib
import re

from fabscope.llm import decontamination, simhash
from rows import documents, no_documents, prose


def test_groups_match_a_comparison_of_all_pairs(spark):
    base = prose(5, 300).split()
    near = [(" ".join(base[:i] + ["changed"] + base[i + 1:]), "en", "s", 0, "") for i in range(0, 300, 10)]
    docs = documents(spark, near)
    rows = docs.collect()
    prints = [simhash.fingerprint(r["text"]) & (2**64 - 1) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(r["doc_id"] for r, x in zip(rows, group) if x == g) for g in set(group)}
    expected = sorted((r["doc_id"], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(smallest.values()))
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (5, prose(4)), (None, prose(4)), (7, prose(5)), (6, prose(5))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (6, prose(5))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in simhash.components(pairs).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_passages_without_an_item_id_are_found(spark):
    items = spark.createDataFrame([(None, prose(1, 12)), (3, prose(2, 12))], "item_id long, text string")
    docs = spark.createDataFrame([(1, prose(1, 12)), (2, prose(2, 12)), (2, prose(3, 12)), (None, prose(1, 12)), (None, prose(4, 12))], "doc_id long, text string")
    got = decontamination.benchmark_overlap(docs, items).select("doc_id", "n_hit", "n_items", "contaminated").collect()
    expected = [(1, 12, 0, True), (2, 12, 1, True), (2, 0, 0, False), (None, 12, 0, True), (None, 0, 0, False)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    clean = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([(2, prose(3, 12)), (None, prose(4, 12))], key=str)


def test_overlap_matches_a_plain_search(spark):
    passage = prose(77, 25)
    items = spark.createDataFrame([(1, passage), (10, passage), (2, "Short, ITEM here"), (3, None), (4, "?!"), (5, prose(78, 10))], "item_id long, text string")
    docs = documents(spark, [(f"x {passage.upper()} y {passage} z", "en", "s", 0, ""), ("a short item here", "en", "s", 0, ""), (prose(78, 9), "en", "s", 0, "")])

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for r in items.collect():
        w = words(r["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(r["item_id"])
    expected = []
    for r in docs.collect():
        w, hit, found = words(r["text"]), set(), set()
        for k, ids in windows.items():
            for i in range(len(w) - len(k) + 1):
                if tuple(w[i:i + len(k)]) == k:
                    hit |= set(range(i, i + len(k)))
                    found |= ids
        names = ",".join(sorted(map(str, found)))
        expected.append((r["doc_id"], len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    assert sum(e[-1] for e in expected) >= 2
    for at_once in (decontamination.WINDOWS_AT_ONCE, 3):
        got = decontamination.benchmark_overlap(docs, items, windows_at_once=at_once).collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.count() == sum(not e[-1] for e in expected)
    assert decontamination.benchmark_overlap(docs, items.limit(0)).filter("contaminated").count() == 0
