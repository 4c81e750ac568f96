"""Stores token ids in a compact binary format and reads them back.

Ids are replaced by their rank in order of frequency, so that common ones are
small numbers, and written in as few whole bytes as each needs. The lengths
are kept apart from the data: one control byte tells the lengths of four ids,
so a reader finds all positions with one table lookup per control byte.

A file is a sequence of blocks: a header of four little-endian 64-bit numbers
(documents, ids, data bytes, documents without a doc_id, which come first), the doc_ids, the number of ids of each
document, the control bytes and the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fabscope.llm.common import load, stored, tokenizer_file
from fabscope.llm.files import new_file, open_file
from fabscope.llm.pieces import PieceIds, joined_texts
from fabscope.llm.tokenizing import word_bpe, word_edges
from fabscope.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
TEXT_AT_ONCE = 1 << 24
# Lengths in bytes of the four numbers that each control byte describes, two bits each.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


def pack_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data) of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def unpack_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_numbers`` wrote."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(size) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = np.zeros(n, np.uint32)
    for i in range(int(size.max(initial=0))):
        out |= np.where(size > i, raw[start + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return out


def _token_ids(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """(doc_id, ids, wide) with the ids as little-endian bytes, two each if the vocabulary allows."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("struct<ids:binary,wide:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = PieceIds(word_bpe(shipped.value))
        for texts in batches:
            out: list[bytes] = []
            wide: list[bool] = []
            for raw, edges in joined_texts(texts, TEXT_AT_ONCE, len(texts)):
                pieces = word_edges(raw, edges)
                ids, at = words.encode(raw, pieces)
                bounds = at[np.searchsorted(pieces, edges)].tolist()
                for part in (np.append(ids[a:z], np.uint32(end_id)) for a, z in zip(bounds, bounds[1:])):
                    wide.append(bool(part.max() > 0xFFFF))
                    out.append(part.astype("<u4" if wide[-1] else "<u2").tobytes())
            yield pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(wide, pa.bool_())], ["ids", "wide"])

    return docs.select("doc_id", encode("text").alias("_")).select("doc_id", "_.ids", "_.wide")


def _numbers(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2")


def _frequency_order(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; at most one per vocabulary entry."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, np.int64)
        for b in batches:
            for ids, wide in zip(b["ids"], b["wide"]):
                more = np.bincount(_numbers(ids, wide))
                if len(more) > len(counts):
                    counts, more = more, counts
                counts[:len(more)] += more
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"id": seen, "n": counts[seen]})

    counted = encoded.select("wide", "ids").mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counted.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, tokenizer: bytes, end_id: int = END_ID) -> tuple[DataFrame, np.ndarray]:
    """Write the ids of all documents in ascending doc_id order.

    Returns the list of files, (part, path, ids) with part in ascending order
    of doc_id, and the ids by rank that a reader needs. A null text is empty
    and has only its end id. Documents without a doc_id come first.
    """
    encoded = stored(_token_ids(docs, tokenizer, end_id), "token-ids")
    by_rank = _frequency_order(encoded)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    shipped = docs.sparkSession.sparkContext.broadcast(rank)
    folder = scratch_path(docs.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank, part, total = shipped.value, None, 0
        with new_file(folder, "tokens") as (path, out):
            for b in batches:
                part = int(b["part"].iloc[0]) if part is None and len(b) else part
                ids = [_numbers(i, w) for i, w in zip(b["ids"], b["wide"])]
                size = np.array([len(i) for i in ids], np.int64)
                edges = np.flatnonzero(np.diff(np.cumsum(size) // BLOCK_IDS)) + 1
                for rows in np.split(np.arange(len(b)), edges):
                    if len(rows):
                        control, data = pack_numbers(rank[np.concatenate([ids[r] for r in rows])])
                        keys, unnamed = b["doc_id"].to_numpy("<i8")[rows], int(b["unnamed"].to_numpy()[rows].sum())
                        header = np.array([len(rows), size[rows].sum(), len(data), unnamed], "<i8")
                        for piece in (header.tobytes(), keys.tobytes(), size[rows].astype("<i8").tobytes(), control, data):
                            out.write(piece)
                total += int(size.sum())
        if part is not None:
            yield pd.DataFrame({"part": [part], "path": [path], "ids": [total]})

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(
        # pandas would turn a column with nulls into floating point and round large ids
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "ids", "wide",
        F.spark_partition_id().alias("part"))
    return stored(ordered.mapInPandas(write, "part int, path string, ids long"), "token-file-list"), by_rank


def read_token_files(files: DataFrame, by_rank: np.ndarray) -> DataFrame:
    """One row per document: doc_id, the ids of all documents before it, its ids and their checksum."""
    # one row per file, each of many thousand documents
    parts = files.orderBy("part").toPandas()
    first = dict(zip(parts["path"], np.cumsum(parts["ids"]) - parts["ids"]))
    shipped = files.sparkSession.sparkContext.broadcast((first, by_rank))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, by_rank = shipped.value
        for path in (p for b in batches for p in b["path"]):
            start = int(first[path])
            with open_file(path) as f:
                while header := f.read(32):
                    docs, n, size, unnamed = np.frombuffer(header, "<i8").tolist()
                    keys, counts = np.frombuffer(f.read(8 * docs), "<i8"), np.frombuffer(f.read(8 * docs), "<i8")
                    ids = by_rank[unpack_numbers(f.read(-(-n // 4)), f.read(size), n)].astype("<u4")
                    ends = np.cumsum(counts)
                    yield pd.DataFrame({
                        "doc_id": pd.arrays.IntegerArray(keys.astype(np.int64), np.arange(docs) < unnamed), "start": start + ends - counts, "n_tokens": counts,
                        "ids_crc32": [zlib.crc32(ids[e - c:e].tobytes()) for e, c in zip(ends.tolist(), counts.tolist())]})
                    start += n

    return files.repartition(max(1, len(parts))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and describe what the files hold."""
    return read_token_files(*write_token_files(load(spark, base_dir, "documents"), tokenizer_file(TOKENIZER)))
