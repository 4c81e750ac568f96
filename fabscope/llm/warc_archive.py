"""Web archives with a two-level capture index.

Pages are written as WARC records in the order of their index key, the URL
with its host reversed. The index holds one line per record in compressed
blocks, and a sparse directory holds the first key of every block. A lookup
searches the directory by bisection, reads one block of the index, and then
reads only the records it needs from the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fabscope.llm.common import load, stored
from fabscope.llm.files import new_file, open_file
from fabscope.session import scratch_path

MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 512
PART_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no capture time


def url_key(url: str | None) -> str:
    """Key that sorts a site's pages together: reversed host, then the rest, without scheme and ``www``."""
    host, slash, rest = re.sub(r"^[a-z][a-z0-9+.-]*://(www\.)?", "", url or "", flags=re.I).partition("/")
    name, colon, port = host.lower().partition(":")
    return ",".join(reversed(name.split("."))) + colon + port + ")" + slash + rest


@F.pandas_udf(StringType())
def _key(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def _span(firsts: list[str], key: str) -> range:
    """Indexes of the sorted ranges, given by their first keys, that may hold ``key``.

    A key may fill several ranges and may begin at the end of the one before.
    """
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def _record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit that has the response's header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url)}", "Content-Type: application/http;msgtype=response",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), f"Content-Length: {len(block)}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(raw: bytes) -> dict:
    """Fields of one record; a stored payload is checked against its digest."""
    header, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> int | None:
        return int(fields[name][len("<urn:page:"):-1]) if name in fields else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def write_archive(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, block_lines: int = BLOCK_LINES,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the sparse directory of the index.

    Of pages with an equal payload of at least ``min_revisit_bytes`` the one
    with the largest page_id is stored in full and the others refer to it. A
    null html is an empty payload and a null url an empty one. Each row of the
    directory is one index block: its part, first key, path, offset and size.

    The archive is cut into parts of about ``part_bytes`` by ranges of
    (key, page_id), so a site or URL of any size spreads over many parts. The
    cuts are found on narrow rows; the pages themselves move once.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    narrow = stored(pages.select(_key(url).alias("key"), "page_id", F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("size")), "captures")
    parts = int((narrow.agg(F.sum("size")).first()[0] or 0) // part_bytes + 1)
    captures = stored(narrow.repartitionByRange(parts, "key", "page_id").withColumn("part", F.spark_partition_id()), "captures-in-parts")
    cuts = [tuple(r["first"]) for r in captures.groupBy("part").agg(F.min(F.struct("key", "page_id")).alias("first")).orderBy("part").collect()]
    repeated = captures.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # each part needs a repeated payload's original once, however many copies it holds
    part = F.pandas_udf(lambda keys, ids: pd.Series([bisect_right(cuts, x) - 1 for x in zip(keys, ids)], dtype="int32"), "int")
    originals = captures.select("digest", part("key", "page_id").alias("part")).distinct().join(repeated, "digest")
    placed = pages.select(_key(url).alias("key"), "page_id", url.alias("url"), html.alias("html")).withColumn("part", part("key", "page_id"))
    folder = scratch_path(pages.sparkSession, "web-archive")

    def write(rows: pd.DataFrame, originals: pd.DataFrame) -> pd.DataFrame:
        first = dict(zip(originals["digest"], originals["original"]))
        lines, directory = [], []
        with new_file(folder, "records") as (records, out), new_file(folder, "index") as (index, cdx):
            for r in rows.sort_values(["key", "page_id"]).itertuples():
                payload = r.html.encode()
                digest = hashlib.sha1(payload).hexdigest()
                original = first.get(digest, r.page_id)
                raw = _record(r.page_id, r.url, payload, digest, None if original == r.page_id else original)
                lines.append((r.key, r.page_id, records, out.tell(), len(raw)))
                out.write(raw)
            for i in range(0, len(lines), block_lines):
                block = gzip.compress("\n".join(map(json.dumps, lines[i:i + block_lines])).encode(), 1, mtime=0)
                directory.append((rows["part"].iloc[0], *lines[i][:2], index, cdx.tell(), len(block)))
                cdx.write(block)
        return pd.DataFrame(directory, columns=["part", "key", "page_id", "path", "offset", "size"])

    # about a task for each part: the default would merge tasks by the size of their rows
    return stored(placed.repartition(4 * parts, "part").groupBy("part").cogroup(originals.groupBy("part")).applyInPandas(
        write, "part int, key string, page_id long, path string, offset long, size long"), "capture-directory")


def look_up(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the ``url`` values of ``urls``, as the fields of their records.

    URLs that differ only in scheme or ``www`` are one. The wanted keys are
    dealt to the parts of the index by the first key of each part. Within a
    part the block directory is searched by bisection, and every block and
    record needed is read once.
    """
    # one row per part of the archive
    edges = directory.groupBy("part").agg(F.min("key").alias("first")).orderBy("part").collect()
    firsts = [r["first"] for r in edges]

    @F.pandas_udf("array<int>")
    def parts_with(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: [edges[i]["part"] for i in _span(firsts, k)])

    wanted = urls.select(_key(F.coalesce("url", F.lit(""))).alias("key")).distinct()
    routed = wanted.select("key", F.explode(parts_with("key")).alias("part"))

    def read(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["key", "page_id"])
        first, needed = blocks["key"].tolist(), defaultdict(set)
        for k in wanted["key"]:
            for i in _span(first, k):
                needed[i].add(k)
        found = []
        for i in sorted(needed):
            with open_file(blocks["path"].iloc[i]) as index:
                lines = gzip.decompress(index.read_at(int(blocks["size"].iloc[i]), int(blocks["offset"].iloc[i])))
            hits = [x for x in map(json.loads, lines.decode().split("\n")) if x[0] in needed[i]]
            if hits:
                # records lie in the order of the index, so those of a block are one short range
                begin, end = hits[0][3], hits[-1][3] + hits[-1][4]
                with open_file(hits[0][2]) as records:
                    raw = records.read_at(end - begin, begin)
                found += [parse_record(raw[offset - begin:offset - begin + size]) for *_, offset, size in hits]
        return pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"refers_to": "Int64"})

    # the rows are few but each part is read from its files, so parts should rarely share a task
    return routed.repartition(4 * len(edges) + 1, "part").groupBy("part").cogroup(directory.groupBy("part")).applyInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then look all of them up again."""
    pages = load(spark, base_dir, "pages")
    return look_up(write_archive(pages), pages)
