import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fabscope.llm import packing, token_counts, token_store, tokenizing
from fabscope.llm.common import tokenizer_file
from fabscope.llm.pieces import PieceIds, joined_texts
from rows import documents, no_documents, prose

ODD = ["", " ", "a<|endoftext|>b", "  a  b \n\n c\t\td ", "it's I'LL", "é ́x", "a\0b \0 c", "\x0b \x85 \xa0", "x\x1cy", "ΟΔΟΣ İ ǅ", "<|startoftext|>"]


def library_ids(name, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file(name).decode())
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoders_give_the_ids_of_the_library():
    texts = ODD + [prose(i) for i in range(5)]
    byte_level = tokenizing.byte_bpe(tokenizer_file("byte_bpe_50k.json"))
    assert [byte_level(t).tolist() for t in texts] == library_ids("byte_bpe_50k.json", texts)
    by_word = PieceIds(tokenizing.word_bpe(tokenizer_file("word_bpe_49k.json")))
    (raw, edges), = joined_texts(pa.array([None, *texts, "", None]))
    pieces = tokenizing.word_edges(raw, edges)
    ids, at = by_word.encode(raw, pieces)
    got = np.split(ids, at[np.searchsorted(pieces, edges[1:-1])])
    assert [i.tolist() for i in got] == [[], *library_ids("word_bpe_49k.json", texts), [], []]


def test_a_long_run_of_blanks_is_encoded():
    text = "a" + " " * 1_100_000 + "b"
    assert tokenizing.byte_bpe(tokenizer_file("byte_bpe_50k.json"))(text).tolist() == library_ids("byte_bpe_50k.json", [text])[0]


def test_spliced_counts_equal_whole_counts():
    vocabulary = token_counts.PieceVocabulary(tokenizer_file("piece_bpe_32k.model"))
    r = random.Random(1)
    for _ in range(150):
        text = "".join(r.choice(["a", "aa", " ", "  ", "the ", "\n", "é", "漢", "\U0001d4b3", "ing ", "====="]) for _ in range(r.randint(1, 500)))
        got = token_counts.spliced_count(text, vocabulary.starts, vocabulary.can_split, vocabulary.longest, r.choice([7, 60]), r.choice([1, 20]))
        assert got == vocabulary.count([text])[0]


def test_token_counts(spark):
    docs = documents(spark)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    expected = sorted((i, len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in texts)
    assert sorted(map(tuple, token_counts.count_tokens(docs, tokenizer_file(token_counts.TOKENIZER), chunk=5000).collect())) == expected


@pytest.mark.parametrize("lengths", [[2048] * 3, [1, 1, 1], [1500, 600, 548, 2000, 48, 1024, 1024], [700] * 30 + [648] * 10 + [5] * 9])
def test_plan_holds_every_piece_once(lengths):
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_packing(histogram)
    runs = sorted(zip(plan.length, plan.rank))
    assert {n for n, _ in runs} == set(lengths)
    assert -(-sum(lengths) // 2048) <= plan.sequences <= -(-sum(lengths) // 2048) + 1


def test_packing(spark):
    docs = documents(spark)
    got = packing.pack(docs, tokenizer_file(packing.TOKENIZER)).toPandas()
    expected = []
    rows = docs.collect()
    for r, ids in zip(rows, library_ids(packing.TOKENIZER, [r["text"] or "" for r in rows])):
        ids = np.array([*ids, 0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected += [(r["doc_id"], i, a, z - a, zlib.crc32(ids[a:z].tobytes())) for i, (a, z) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(expected)
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (got["offset"] == ends - got["length"]).all() and ends.max() <= 2048
    assert packing.pack(no_documents(spark), tokenizer_file(packing.TOKENIZER)).count() == 0


def test_numbers_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1])
    for n in range(len(values) + 1):
        assert (token_store.unpack_numbers(*token_store.pack_numbers(values[:n]), n) == values[:n]).all()


def test_token_files_round_trip(spark):
    docs = documents(spark)
    tokenizer = tokenizer_file(token_store.TOKENIZER)
    got = token_store.read_token_files(*token_store.write_token_files(docs, tokenizer)).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    start, expected = 0, []
    for r, ids in zip(rows, library_ids(token_store.TOKENIZER, [r["text"] or "" for r in rows])):
        ids = np.array([*ids, 2], "<u4")
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert list(map(tuple, got)) == expected
    assert token_store.read_token_files(*token_store.write_token_files(no_documents(spark), tokenizer)).count() == 0


def test_token_files_keep_large_missing_and_negative_ids(spark):
    ids = [2**62 + 1, None, -1, None, 7]
    docs = spark.createDataFrame([(i, prose(n)) for n, i in enumerate(ids)], "doc_id long, text string")
    got = token_store.read_token_files(*token_store.write_token_files(docs, tokenizer_file(token_store.TOKENIZER))).orderBy("start")
    assert [r["doc_id"] for r in got.collect()] == [None, None, -1, 7, 2**62 + 1]
