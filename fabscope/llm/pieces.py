"""Texts of an Arrow batch as one array of bytes, cut into pieces that are looked up instead of encoded again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds of the memory that a task needs for its texts and for the pieces it remembers.
BYTES_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 1_000
KNOWN_PIECES = 250_000


def joined_texts(texts: pa.Array, size: int = BYTES_AT_ONCE, rows: int = ROWS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, edges) of groups of texts: text i of a group is ``bytes[edges[i]:edges[i + 1]]``.

    A group has up to ``rows`` texts and about ``size`` bytes, or one text if that is longer. A null text is empty.
    """
    for at in range(0, len(texts), rows):
        part = pa.concat_arrays([pc.fill_null(texts.slice(at, rows), "").cast(pa.large_binary())])
        edges = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        raw = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(part):
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + size, side="right")) - 1)
            yield raw[edges[first]:edges[last]], edges[first:last + 1] - edges[first]
            first = last


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]`` for every i in ``which``, joined, and the edges between them."""
    count = sizes[which]
    edges = np.concatenate([[0], np.cumsum(count)])
    return values[np.arange(edges[-1]) + np.repeat(starts[which] - edges[:-1], count)], edges


class PieceIds:
    """Token ids of pieces of text. New pieces go to ``merge`` all at once; up to KNOWN_PIECES are remembered.

    ``merge`` returns the ids of a list of pieces, joined, and the edges between them.
    """

    def __init__(self, merge: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.merge = merge
        self.known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        ids, edges = self.merge(pieces)
        raw, at = ids.astype("<u4").tobytes(), (4 * edges).tolist()
        self.known.update(zip(pieces, map(raw.__getitem__, map(slice, at, at[1:]))))

    def encode(self, raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces ``raw[edges[i]:edges[i + 1]]``, and the edges between those of one piece and the next."""
        if len(edges) < 2:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        parts = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw))]
        coded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, parts).dictionary_encode()
        _, at, texts = coded.dictionary.buffers()
        at, texts = np.frombuffer(at, np.int64)[:len(coded.dictionary) + 1].tolist(), texts.to_pybytes()
        pieces = list(map(texts.__getitem__, map(slice, at, at[1:])))  # quicker than to_pylist
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = pieces
        if new:
            self._learn(new)
        ids = list(map(self.known.__getitem__, pieces))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return gather(np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes, sizes, coded.indices.to_numpy())


def with_odd_pieces(
    merge: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    encode_odd: Callable[[bytes], np.ndarray],
    marks: tuple[bytes, ...] = (b"\0",),
) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A ``merge`` that leaves pieces with one of the ``marks`` to ``encode_odd``; ``merge`` sees them empty."""
    def both(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        everything = b"\n".join(pieces)
        odd = sorted({i for m in marks if m in everything for i, p in enumerate(pieces) if m in p})
        if not odd:
            return merge(pieces)
        plain = pieces.copy()
        for i in odd:
            plain[i] = b""
        ids, edges = merge(plain)
        found = [encode_odd(pieces[i]) for i in odd]
        more = np.array([len(f) for f in found])
        ids = np.insert(ids, np.repeat(edges[odd], more), np.concatenate(found))
        edges = edges.copy()
        for i, n in zip(odd, more):
            edges[i + 1:] += n
        return ids, edges

    return both
