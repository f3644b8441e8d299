"""Web archives: writing pages as WARC records and reading archives that may be damaged.

Every record is a gzip member of its own. The reader checks each record's framing, length and
digest. After a failed check it searches for the next byte that starts a valid record, goes on
from there, and reports the bytes between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.linking import lookup
from procurelake.session import StageTables, write_stage

DATE = "2024-01-01T00:00:00Z"
# The most records and bytes of pages in an archive file, so that it fits into a reading task's
# memory. A page that is larger has a file of its own.
RECORDS_PER_FILE, FILE_BYTES = 4096, 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_FEED = 1 << 16
_SCHEMA = (
    "path string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    digest = f"WARC-Block-Digest: sha1:{sha1_base32(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + (lines + digest).encode() + block + b"\r\n\r\n") + packer.flush()


def _page_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        members = []
        for page, url, html, original in zip(batch["page_id"], batch["url"], batch["html"], batch["original"], strict=True):
            payload = html or b""
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            is_revisit = not pd.isna(original)
            headers = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": f"<urn:page:{int(page)}>",
                "WARC-Date": DATE,
                "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]+", "%20", url.strip()) if url and url.strip() else f"urn:page:{int(page)}",
                "Content-Type": "application/http; msgtype=response",
                "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            }
            if is_revisit:
                headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{int(original)}>"}
            members.append(make_record(headers, http.encode() + (b"" if is_revisit else payload)))
        yield pd.DataFrame({"ends_in_zero": [m[-1] == 0 for m in members], "member": members})


def write_archives(pages: DataFrame, path: str, stages: StageTables, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes only the one with the
    largest id is stored as a response; the others become revisits that refer to it. A null
    ``html`` is an empty payload. Pages need an id.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("payload", F.sha1("html"))
    repeated = (
        rows.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("payload")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    rows = lookup(rows, stages.write(repeated, "repeated-payloads"), "payload", "copies")
    rows = rows.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))
    size = F.octet_length("html")
    most = rows.agg(F.max(size)).first()[0] or 0
    usual = FILE_BYTES // RECORDS_PER_FILE
    _write_members(rows.where(size <= usual), f"{path}/pages", RECORDS_PER_FILE)
    if most > usual:
        _write_members(rows.where(size > usual), f"{path}/large-pages", max(1, FILE_BYTES // most))


def _write_members(rows: DataFrame, path: str, records_per_file: int) -> None:
    members = rows.select("page_id", "url", "html", "original").mapInPandas(_page_records, "ends_in_zero boolean, member binary")
    # The text writer puts a separator, here a zero byte, after each row. A gzip member ends in
    # the high byte of its size, which is zero below 16 MB: it is left to the writer. Larger
    # members are followed by a zero byte, which gzip allows as padding.
    text = F.when(F.col("ends_in_zero"), F.substring("member", F.lit(1), F.octet_length("member") - 1)).otherwise(F.col("member"))
    members.select(text.cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


@dataclass
class Record:
    """A valid record, or with ``problem`` a quarantined gap, at ``start`` to ``end`` of a file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes = b""
    problem: str | None = None


def _unpack(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        parts.append(unpacker.decompress(data[at : at + _FEED]))
        at = min(at + _FEED, len(data))
    return b"".join(parts), at - len(unpacker.unused_data)


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the plain record at ``start``."""
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, start):
        raise ValueError("no version line")
    split = data.find(b"\r\n\r\n", start)
    if split < 0:
        raise ValueError("headers are cut off")
    lines = data[start:split].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not {"warc-type", "warc-record-id"} <= headers.keys():
        raise ValueError("no record type or id")
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    first, last = split + 4, split + 4 + int(size)
    if data[last : last + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    block = data[first:last]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise ValueError("block digest does not fit")
    return headers, block, last + 4


def _records_at(data: bytes, view: memoryview, start: int) -> list[Record]:
    """The plain record at ``start``, or what the gzip member there holds."""
    if data[start : start + 2] != b"\x1f\x8b":
        headers, block, end = _parse(data, start)
        return [Record(start, end, headers, block)]
    content, end = _unpack(view, start)
    inside = [Record(start, end, r.headers, r.block, r.problem) for r in salvage(content)]
    if all(r.problem for r in inside):
        raise ValueError(inside[0].problem if inside else "gzip member is empty")
    return inside


def salvage(data: bytes) -> Iterator[Record]:
    """The valid records of an archive, plain or in gzip members, and the gaps between them.

    A gzip member usually holds one record. Of one that holds more, also of an archive packed as a
    single member, the records and gaps inside are given, each with the member's own bytes.
    """
    view, at = memoryview(data), 0
    gap: Record | None = None
    while at < len(data):
        if gap is None and data[at] == 0:  # padding between gzip members
            at += 1
            continue
        try:
            records = _records_at(data, view, at)
        except (ValueError, zlib.error) as error:
            gap = gap or Record(at, at, {}, problem=str(error))
            following = _STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap:
            gap.end = at
            yield gap
            gap = None
        yield from records
        at = records[-1].end
    if gap:
        gap.end = len(data)
        yield gap


def _described(path: str, record: Record, with_payload: bool) -> tuple:
    headers, payload = record.headers, record.block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    kind, digest, size = headers.get("warc-type"), sha1_base32(payload), len(payload)
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http) if payload is not record.block else None
        size = int(stated[1]) if stated else None
    if record.problem:
        digest = size = None
    return (
        path, record.start, record.end - record.start, record.problem, kind, headers.get("warc-record-id"),
        headers.get("warc-refers-to"), headers.get("warc-target-uri"), size, digest,
        payload if with_payload and not record.problem else None,
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record and per quarantined gap of the WARC files under ``path``.

    A gap has a ``problem``, the first failed check, and null record fields; ``offset`` and
    ``length`` say which bytes of the file it covers. ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) are computed from the payload; for revisits they are those its record
    states of the full payload. An archive is held in a task's memory as a whole, its records
    one at a time. Empty files have no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in _SCHEMA.split(", ")]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for record in salvage(bytes(content)):
                    rows.append(_described(name, record, with_payload))
                    if len(rows) >= 256:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, _SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table under ``root`` and report each record as read back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")

    def page_of(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias(column)

    with StageTables(spark) as stages:
        folder = stages.new_folder("archives")
        write_archives(pages, folder, stages)
        records = read_archives(spark, folder, with_payload=False)
        return write_stage(
            records.select(
                page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                page_of("refers_to"), "problem", "offset", "length",
            ),
            "archived-pages",
        )
