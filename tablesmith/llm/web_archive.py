"""WARC archives: a writer that stores equal payloads once, and a reader that survives damage.

Records are gzip members of their own. A page whose payload another page holds becomes a
``revisit`` record, which names that page's ``response`` and repeats its HTTP header, so length
and digest of the full payload stay known.

The reader checks each member and record. Where a check fails it looks for the next gzip member
or version line that holds up, goes on from there, and reports the bytes in between as a gap. It
does so within members too, so a bad record doesn't take the others of its member with it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.binary_files import write_binary
from tablesmith.llm.common import new_folder, text_or_empty
from tablesmith.session import read_table

RECORD = (
    "file string, offset long, length long, kind string, record_id string, uri string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)
#: Kind of the rows that stand for bytes no record could be read from.
GAP = "gap"
_ID = "<urn:page:{}>"


def _record(kind: str, page: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One WARC record as a gzip member, padded so that it ends in a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    head = {
        "WARC-Type": kind, "WARC-Record-ID": _ID.format(page), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", url or "").strip() or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if kind == "response" else _ID.format(original),
        "WARC-Profile": None if kind == "response" else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    member = packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()
    return member if member.endswith(b"\0") else member + b"\0"  # gzip readers skip zeros after a member


def write_pages(
    pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
    min_bytes: int = 0, captured: datetime | None = None, records_per_file: int = 20_000,
) -> None:
    """Writes a record for each row of ``pages`` below ``path``.

    Of the rows with equal payloads of ``min_bytes`` or more, that with the largest id is the
    response. NULL html is an empty payload; a NULL url leaves the address out. Rows that repeat
    an id and its payload are written each time, as what the id's record is.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(f"`{id}`").alias("page"), F.col(f"`{url}`").alias("url"), text_or_empty(html).alias("html")
    ).withColumn("digest", F.sha1("html"))
    originals = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page").alias("original"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"record": [
                _record("response" if o is None or o == p else "revisit", p, u, h.encode(), o, date)
                for p, u, h, o in zip(b["page"], b["url"], b["html"], b["original"])
            ]})

    joined = rows.join(originals, "digest", "left").select(
        F.col("page").cast("string"), "url", "html", F.col("original").cast("string")
    )
    write_binary(joined.mapInPandas(pack, "record binary"), "record", path, maxRecordsPerFile=str(records_per_file))


#: Compressed bytes that are unpacked at a time.
_CHUNK = 1 << 14


def _member(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds, where reading it ended, and whether it is whole.

    A damaged member gives what comes before the damage. Only a chunk at a time is unpacked, since
    whatever follows the member in it is copied.
    """
    unpack, pieces, view = zlib.decompressobj(31), [], memoryview(data)
    while at < len(data) and not unpack.eof:
        chunk, before = view[at : at + _CHUNK], unpack.copy()
        try:
            pieces.append(unpack.decompress(chunk))
        except zlib.error:
            for i in range(len(chunk)):  # up to the very byte that can't be read
                try:
                    pieces.append(before.decompress(chunk[i : i + 1]))
                except zlib.error:
                    return b"".join(pieces), at + i, False
        at += len(chunk)
    return b"".join(pieces), at - len(unpack.unused_data), unpack.eof


def _parse(data: bytes, at: int) -> tuple[dict, int, bool] | None:
    """The record at ``at``, where it ends and whether a digest proves its payload; None if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not head.get("content-length", "").isdecimal():
        return None
    start = head_end + 4
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    http, _, payload = data[start:end].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    kind, digest, proven = head.get("warc-type"), head.get("warc-payload-digest"), False
    if digest and digest.lower().startswith("sha1:"):  # optional, and of any algorithm
        digest = digest[5:]
        sha1 = hashlib.sha1(payload)
        proven = digest.upper() in (base64.b32encode(sha1.digest()).decode(), sha1.hexdigest().upper())
        if kind == "response" and not proven:
            return None
    return {
        "kind": kind, "record_id": head.get("warc-record-id"), "uri": head.get("warc-target-uri"),
        "payload_bytes": int(size[1]) if size else len(payload), "payload_digest": digest,
        "refers_to": head.get("warc-refers-to"), "payload": payload if kind == "response" else None,
    }, end + 4, proven


def _records(content: bytes, whole: bool) -> tuple[list[dict], int]:
    """The records in a member's content that pass their checks, and the number of bytes in none of them.

    After a bad record the search goes on at the next version line. In a member that is not ``whole``,
    only records whose payload a digest proves are trusted.
    """
    found, at, lost = [], 0, 0
    while at < len(content):
        record = _parse(content, at)
        if record and (whole or record[2]):
            found.append(record[0])
            at = record[1]
        else:
            version = content.find(b"WARC/1.", at + 1)
            start, at = at, version if version > 0 else len(content)
            lost += at - start
    return found, lost


_MEMBER = re.compile(rb"\x1f\x8b\x08")
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.")


def salvage(data: bytes) -> Iterator[dict]:
    """Every record of an archive that passes its checks, and the gaps between them, in order.

    A damaged gzip member counts as a gap, also if some of its records could be saved; these come before
    the gap. Where a whole member holds bad records beside good ones, a gap with the member's place
    follows its records, and ``payload_bytes`` says how many unpacked bytes were left out.
    """
    at = gap = 0
    while at < len(data):
        found, lost, stop, sound = [], 0, at, False
        if _MEMBER.match(data, at):
            content, stop, whole = _member(data, at)
            found, lost = _records(content, whole)
            sound = whole and (bool(found) or not content)
        elif record := _parse(data, at):
            found, stop, sound = [record[0]], record[1], True
        if gap < at and (found or sound):
            yield {"kind": GAP, "offset": gap, "length": at - gap}
            gap = at
        for record in found:
            yield record | {"offset": at, "length": stop - at}
        if sound:
            if lost:
                yield {"kind": GAP, "offset": at, "length": stop - at, "payload_bytes": lost}
            while data.startswith(b"\0", stop):
                stop += 1
            at = gap = stop
        else:
            # Version lines within a member whose records are saved would give them again.
            step = (_MEMBER if found else _NEXT).search(data, at + 1)
            at = step.start() if step else len(data)
    if gap < len(data):
        yield {"kind": GAP, "offset": gap, "length": len(data) - gap}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records and gaps of all archives below ``path``, one row each.

    Every file counts as an archive, in subfolders too, unless its name starts with ``_`` or ``.``.
    ``offset`` and ``length`` give the place of a record's gzip member, or of a gap, in its file.
    Without ``payloads`` that column is NULL, which saves carrying the pages.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file, data in zip(b["path"], b["content"]):
                rows, size = [], 0
                for r in salvage(data):
                    rows.append(dict.fromkeys(columns) | r | {"file": file} | ({} if payloads else {"payload": None}))
                    size += len(rows[-1].get("payload") or b"")
                    if size > 1 << 25 or len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(run, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to archives and read back: its payload's size and digest, its kind of
    record and, for a revisit, the page that holds the payload."""
    path = new_folder(spark, "web-archive")
    write_pages(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).where(F.col("kind") != GAP).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"),
    )
