"""Byte-level BPE: texts to token ids and back.

The split of a text into pieces, usually the work of a regular expression, is
done for millions of characters at once. Every character has a class, and each
class is a function from the state before a character to the state after it.
Such functions can be composed in any grouping, so the text is laid out in
columns: the functions of each column are composed side by side, the composed
functions give the state in which each column starts, and a second sweep
gives the state before every character. State and class tell where pieces begin.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fabscope.llm.common import load, tokenizer_file
from fabscope.llm.pieces import PieceIds, gather, joined_texts, with_odd_pieces

RANKS = "byte_bpe_50k.tiktoken"

# Classes of characters. The last four look ahead: white space before text, and apostrophes that begin a contraction.
LETTER, NUMBER, OTHER, SPACES, LAST_SPACE, LAST_BLANK, SHORT, LONG = range(8)
# States: what the piece in progress is. SPACE: one space that text will follow; LEFT_1, LEFT_2: letters left of a contraction.
CLOSED, SPACE, LETTERS, NUMBERS, OTHERS, BLANKS, LEFT_1, LEFT_2 = range(8)


def _states() -> tuple[np.ndarray, np.ndarray]:
    """(state after, whether a piece begins) by class and state before."""
    opens = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACES: BLANKS, LAST_SPACE: SPACE, LAST_BLANK: CLOSED, SHORT: LEFT_1, LONG: LEFT_2}
    after = np.array([[opens[c]] * 8 for c in range(8)], np.uint8)
    begins = np.ones((8, 8), bool)
    joins = {(LETTER, LETTERS): LETTERS, (LETTER, SPACE): LETTERS, (NUMBER, NUMBERS): NUMBERS, (NUMBER, SPACE): NUMBERS,
             (SPACES, BLANKS): BLANKS, (LETTER, LEFT_1): CLOSED, (LETTER, LEFT_2): LEFT_1}
    joins |= {(c, s): OTHERS for c in (OTHER, SHORT, LONG) for s in (OTHERS, SPACE)}
    for at, state in joins.items():
        after[at], begins[at] = state, False
    return after, begins


AFTER, BEGINS = _states()


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACES or OTHER for every code point, as the tiktoken library sees them."""
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], "<u4")
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACES)):
        matches = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matches.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return classes


def states_before(symbols: np.ndarray, after: np.ndarray, start: int = CLOSED) -> np.ndarray:
    """State before each symbol when ``after[symbol, state]`` is the state after it."""
    height = max(1, int(len(symbols) ** 0.5))
    width = -(-len(symbols) // height)
    grid = np.zeros(height * width, symbols.dtype)
    grid[:len(symbols)] = symbols
    rows = np.ascontiguousarray(grid.reshape(width, height).T)  # row i: symbol i of every column
    steps = after.astype(np.intp)
    composed = np.tile(np.arange(after.shape[1]), (width, 1))
    for row in rows:
        composed = steps[row[:, None], composed]
        if composed.shape[1] > 1 and (composed == composed[:, :1]).all():
            composed = composed[:, :1]  # constant functions: the state before a column no longer matters
    state = np.empty(width, np.intp)
    for i, column in enumerate(composed):
        state[i], start = start, column[start % len(column)]
    out = np.empty((height, width), np.uint8)
    for i, row in enumerate(rows):
        out[i] = state
        state = steps[row, state]
    return out.T.reshape(-1)[:len(symbols)]


def piece_edges(raw: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts ``raw[edges[i]:edges[i + 1]]`` begin, and the end of the last one."""
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.flatnonzero((raw & 0xC0) != 0x80)  # first byte of each character
    symbols = classes[points]
    last = np.zeros(len(points), bool)  # of its text
    last[np.searchsorted(at, edges[1:]) - 1] = len(points) > 0
    space_next = np.append(symbols[1:] == SPACES, True) | last
    blank = (symbols == SPACES) & ~space_next
    symbols[blank] = np.where(points[blank] == ord(" "), LAST_SPACE, LAST_BLANK)
    quote = np.flatnonzero((points == ord("'")) & ~last)
    one = points[quote + 1]
    two = np.where(last[quote + 1], 0, points[np.minimum(quote + 2, len(points) - 1)])
    symbols[quote[np.isin(one, [*map(ord, "stmd")])]] = SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quote[np.logical_or.reduce(pairs)]] = LONG
    # the end of a text closes its last piece
    state = states_before(symbols + np.uint8(8) * last, np.vstack([AFTER, np.full_like(AFTER, CLOSED)]))
    return np.append(at[BEGINS[symbols, state]], len(raw))


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: one line per token, its bytes in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}


class ByteCodec:
    """Encodes and decodes the texts of an Arrow array with the vocabulary of a rank file."""

    def __init__(self, definition: bytes, classes: np.ndarray):
        ranks = read_ranks(definition)
        # patterns that take a piece as it is: only the merging is left to the library
        merging, whole = (tiktoken.Encoding("merging", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (r"[^\x00]+|\x00", r"(?s:.+)"))

        def merge(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids = merging.encode_to_numpy(b"\0".join(pieces).decode())
            between = ids == ranks[b"\0"]
            ends = np.flatnonzero(between)
            return ids[~between], np.concatenate([[0], ends - np.arange(len(ends)), [len(ids) - len(ends)]])

        self.ids = PieceIds(with_odd_pieces(merge, lambda piece: whole.encode_to_numpy(piece.decode())))
        self.classes = classes
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> pa.Array:
        """A struct per text: its ids, and the byte of the text at which each token starts."""
        parts = []
        for raw, edges in joined_texts(texts):
            pieces = piece_edges(raw, edges, self.classes)
            ids, tokens_at = self.ids.encode(raw, pieces)
            bounds = tokens_at[np.searchsorted(pieces, edges)]  # a piece begins where a text does
            starts = np.cumsum(self.sizes[ids]) - self.sizes[ids] - np.repeat(edges[:-1], np.diff(bounds))
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.int32)) for values in (ids, starts)]
            parts.append(pa.StructArray.from_arrays(lists, ["ids", "starts"]))
        empty = pa.array([], pa.struct({"ids": pa.list_(pa.int32()), "starts": pa.list_(pa.int32())}))
        return pa.concat_arrays(parts) if parts else empty

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        out = []
        for i in range(0, len(ids), 256):
            lists = ids.slice(i, 256)
            raw, at = gather(self.bytes, self.starts, self.sizes, lists.flatten().to_numpy())
            size = lists.value_lengths().fill_null(0).to_numpy()
            bounds = at[np.concatenate([[0], np.cumsum(size)])].tolist()
            out += [raw[a:z].tobytes() for a, z in zip(bounds, bounds[1:])]
        return pa.array(out, pa.binary())


class TextCodec:
    """Column functions that encode and decode with one vocabulary.

    A null text is empty and has no tokens. Strings that look like special
    tokens are ordinary text. Other columns never leave Spark, whatever their names.
    """

    def __init__(self, spark: SparkSession, definition: bytes):
        shipped = spark.sparkContext.broadcast((definition, character_classes()))

        @arrow_udf("struct<ids:array<int>,starts:array<int>>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = ByteCodec(*shipped.value)
            yield from map(codec.encode, batches)

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = ByteCodec(*shipped.value)
            yield from map(codec.decode, batches)

        @arrow_udf("struct<ids:array<int>,decoded:binary>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = ByteCodec(*shipped.value)
            for texts in batches:
                ids = codec.encode(texts).field("ids")
                yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Struct of ``ids`` and ``starts``, the byte of the text at which each token begins."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of the text that the ids stand for."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Struct of ``ids`` and ``decoded``, the bytes they stand for, made in one pass: half the memory of two."""
        return self._round_trip(text)


def document_codec_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both, per document."""
    codec = TextCodec(spark, tokenizer_file(RANKS))
    encoded = load(spark, base_dir, "documents").select("doc_id", codec.round_trip("text").alias("_")).select("doc_id", "_.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
