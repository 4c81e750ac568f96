"""Exact token counts of texts of any length.

Very long texts are encoded in overlapping chunks. Two neighbouring chunks
are joined at a token boundary that both have inside their overlap and that
no vocabulary piece can cross. Merges never reach over such a place, so the
tokens on either side are the same as in an encoding of the whole text. If an
overlap has no such boundary it is widened until it has one, at worst to the
whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import load, tokenizer_file

TOKENIZER = "piece_bpe_32k.model"
CHUNK = 32_768
OVERLAP = 256
MAX_TOKENS = 4096


class PieceVocabulary:
    """A sentencepiece BPE model with the checks that make joining chunks safe."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = {self.model.id_to_piece(i) for i in range(self.model.get_piece_size())}
        self.longest = max(map(len, self.pieces))

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def starts(self, text: str) -> np.ndarray:
        """Position in ``text`` where each token starts; the bytes of a split character share theirs."""
        return np.array([begin for begin, _ in self.model.encode(text, return_type="offset_mapping")["offsets"]], np.int64)

    def can_split(self, text: str, at: int) -> bool:
        """True if no piece of the vocabulary could cover both sides of position ``at``."""
        near = text[max(0, at - self.longest):at + self.longest].replace(" ", "▁")
        at = min(at, self.longest)
        return not any(near[i:j] in self.pieces for i in range(at) for j in range(at + 1, min(len(near), i + self.longest) + 1))


def spliced_count(text: str, starts: Callable[[str], np.ndarray], can_split: Callable[[str, int], bool], margin: int,
                  chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoded about ``chunk`` characters at a time.

    ``starts`` encodes a text, ``can_split`` proves a boundary, and ``margin``
    is the length of the longest piece.
    """
    total, joined, stop = 0, 0, min(chunk, len(text))
    tokens = starts(text[:stop])  # the tokens from position `joined` on
    while stop < len(text):
        following, width, cut = min(len(text), stop + chunk), overlap, None
        while cut is None:
            # once the overlap reaches back to the last join, that join serves again
            again = stop - width <= joined
            begin = max(0, joined - margin if again else stop - width)
            fresh = starts(text[begin:following]) + begin
            common = np.intersect1d(tokens, fresh)
            common = common[common > max(begin, joined)]
            cut = next((int(p) for p in common[::-1] if can_split(text, int(p))), joined if again else None)
            width *= 2
        total += int(np.count_nonzero(tokens < cut))
        tokens, joined, stop = fresh[fresh >= cut], cut, following
    return total + len(tokens)


def count_tokens(docs: DataFrame, model: bytes, max_tokens: int = MAX_TOKENS, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; a null text is empty and has no tokens."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = PieceVocabulary(shipped.value)
        for b in batches:
            texts = b["text"].fillna("").tolist()
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            counts = np.zeros(len(texts), np.int64)
            counts[short] = vocabulary.count([texts[i] for i in short])
            for i in set(range(len(texts))) - set(short):
                counts[i] = spliced_count(texts[i], vocabulary.starts, vocabulary.can_split, vocabulary.longest, chunk, overlap)
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": counts})

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInPandas(run, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(load(spark, base_dir, "documents"), tokenizer_file(TOKENIZER))
