import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from fabscope.llm import text_codec
from fabscope.llm.common import tokenizer_file
from rows import documents, no_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "'s", "'", "'re", "'l", "'ll", "'v", "'D", "s", " ", "  ", "\n", "\t", "\xa0", "1", "22", "٣", "é", "é", "漢", "\U0001f600", "!", "?!",
         "\0", "\x1c", "\x85", "ⅷ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=text_codec.read_ranks(tokenizer_file(text_codec.RANKS)), special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return text_codec.ByteCodec(tokenizer_file(text_codec.RANKS), text_codec.character_classes())


def test_ids_are_those_of_the_library(codec, library):
    r = random.Random(4)
    texts = ["".join(r.choices(PARTS, k=r.randint(0, 12))) for _ in range(5000)] + [" " * 5000 + "x", "x" * 5000, None, ""]
    encoded = codec.encode(pa.array(texts))
    expected = [library.encode_ordinary(t or "") for t in texts]
    assert encoded.field("ids").to_pylist() == expected
    assert codec.decode(encoded.field("ids")).to_pylist() == [(t or "").encode() for t in texts]
    starts = [np.cumsum([0] + [len(library.decode_single_token_bytes(i)) for i in ids])[:-1].tolist() for ids in expected]
    assert encoded.field("starts").to_pylist() == starts


def test_states_are_those_of_a_plain_walk():
    r = np.random.default_rng(3)
    after = r.integers(0, 5, (4, 5)).astype(np.uint8)
    for n in (0, 1, 2, 7, 100):
        symbols = r.integers(0, 4, n).astype(np.uint8)
        expected, state = [], 0
        for s in symbols:
            expected.append(state)
            state = int(after[s, state])
        assert text_codec.states_before(symbols, after).tolist() == expected


def test_a_million_blanks_are_encoded(codec):
    text = "a" + " " * 1_000_000 + "\n" * 1_000_000 + "b"
    ids = codec.encode(pa.array([text])).field("ids")
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_documents_survive_the_round_trip(spark, library, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for row in docs.collect():
        ids = library.encode_ordinary(row["text"] or "")
        digests = (" ".join(map(str, ids)).encode(), (row["text"] or "").encode())
        expected.append((row["doc_id"], len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    assert sorted(map(tuple, text_codec.document_codec_digests(spark, str(tmp_path)).collect())) == sorted(expected)
    codec = text_codec.TextCodec(spark, tokenizer_file(text_codec.RANKS))
    assert no_documents(spark).select(codec.encode("text")).count() == 0
