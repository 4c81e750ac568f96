"""Small made-up tables for the tests of the text operators, odd rows included."""

import random

WORDS = "the of and stone river light across winter harbour old quiet letter garden seven bridge answer".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def documents(spark, extra: list[tuple] = ()):
    """Plain texts, copies, near copies, and null, empty, very long and repeated rows, with columns of clashing names."""
    long_text = " ".join(prose(i, 400) for i in range(60))
    texts = [prose(i) for i in range(20)] + [prose(3), prose(3) + " end", None, "", " \n\t ", "one", long_text, "Ünïcode ΑΒΓ 漢字 \U0001f600 Á"]
    rows = [(i, t, "en" if i % 3 else None, "s", 0, "clash") for i, t in enumerate(texts)]
    rows += [rows[1], *[(100 + i, *r) for i, r in enumerate(extra)]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, n string")


def no_documents(spark):
    return documents(spark).limit(0)
