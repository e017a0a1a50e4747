"""Web pages in WARC records, packed into ZIP archives that are read in place.

An archive is a ZIP file whose members are stored, not compressed: one WARC file of
separately gzipped records, and an index with the place of every record.  A reader
finds the members through the central directory (with the ZIP64 fields of large
archives), reads the index, and then fetches single records by byte range; nothing
is extracted.

Pages with the same payload of at least ``MIN_SHARED_BYTES`` are written once, as
the response with the greatest page id; the others become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.session import prepare_text_session
from connlens.session import fresh_folder, stored
from connlens.sources.tables import read_table

MIN_SHARED_BYTES = 1000
#: A task starts a new archive when the current one reaches this size.
ARCHIVE_BYTES = 256 << 20
#: Records that one task reads at a time.
RECORDS_PER_RANGE = 2000
RECORDS_MEMBER, INDEX_MEMBER = "archive/pages.warc.gz", "indexes/pages.jsonl"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def warc_record(page: dict) -> bytes:
    """One gzipped record.  A revisit keeps the HTTP header but not the payload."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (b"" if revisit else payload)
    url = "".join(c for c in page["url"] or "" if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
            f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
            f"Page-ID: {'' if page['page_id'] is None else page['page_id']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if revisit:
        head.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.insert(3, f"Refers-To-Page-ID: {page['refers_to']}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(raw: bytes) -> dict:
    """The page of one gzipped record; the payload is None for a revisit."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length
                        or hashlib.sha1(payload).hexdigest() != fields["WARC-Payload-Digest"][5:]):
        raise ValueError(f"damaged record of page {fields['Page-ID']}")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"][5:], "record_type": fields["WARC-Type"],
            "refers_to": number("Refers-To-Page-ID"), "payload": None if revisit else payload}


class ArchiveWriter:
    """Writes records, and at the end their index, as stored members of one ZIP file."""

    def __init__(self, stream):
        self.zip = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS_MEMBER, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append(json.dumps({"page_id": page_id, "offset": self.size, "length": len(record)}))
        self.member.write(record)
        self.size += len(record)

    def close(self) -> int:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, "\n".join(self.index))
        self.zip.close()
        return len(self.index)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as archives under ``folder``.

    Returns path and number of records of each archive.  Every attempt of a task
    writes files of its own names, and only those of the attempt that succeeded are
    listed, so lost executors and repeated tasks leave no record twice.
    """
    def write(batches):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        writer = None
        for batch in batches:
            done = []
            for page in batch.to_pylist():
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.zip"
                    stream = store.open_output_stream(f"{root}/{name}")
                    writer = ArchiveWriter(stream)
                writer.add(page["page_id"], warc_record(page))
                if writer.size >= ARCHIVE_BYTES:
                    done.append((f"{folder}/{name}", writer.close()))
                    stream.close()
                    writer = None
            yield _listing(done)
        if writer is not None:
            yield _listing([(f"{folder}/{name}", writer.close())])
            stream.close()

    return stored(pages.select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, "path string, n_records long"), "archives")


def _listing(done: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                       pa.array([n for _, n in done], pa.int64())], ["path", "n_records"])


def _read(file, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Place and size of every stored member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (0xFFFF == count or 0xFFFFFFFF in (length, start)) and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = _read(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = _read(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8", "replace")
        extra, k = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # ZIP64: only the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            k += 4 + n
        if method == 0:
            members[name] = (header, packed)
        at += 46 + n_name + n_extra + n_note
    return members


def member_start(file, header: int) -> int:
    """Where a member's bytes begin, behind its local header."""
    n_name, n_extra = struct.unpack("<HH", _read(file, header + 26, 4))
    return header + 30 + n_name + n_extra


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record ranges of each archive, from its index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = zip_members(file)
                base = member_start(file, members[RECORDS_MEMBER][0])
                header, length = members[INDEX_MEMBER]
                lines = _read(file, member_start(file, header), length).splitlines()
            places = [(json.loads(line)["offset"], json.loads(line)["length"]) for line in lines]
            groups = [places[k:k + RECORDS_PER_RANGE] for k in range(0, len(places), RECORDS_PER_RANGE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(groups)), pa.array([base + g[0][0] for g in groups], pa.int64()),
                 pa.array([[n for _, n in g] for g in groups], pa.list_(pa.int64()))],
                ["path", "start", "lengths"])


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("payload", pa.binary())])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the records of each range."""
    for batch in batches:
        for group in batch.to_pylist():
            store, name = open_store(group["path"])
            with store.open_input_file(name) as file:
                file.seek(group["start"])
                for k in range(0, len(group["lengths"]), 100):
                    yield pa.RecordBatch.from_pylist(
                        [parse_record(file.read(n)) for n in group["lengths"][k:k + 100]], _PAGE)


def read_archives(archives: DataFrame) -> DataFrame:
    """All pages of the archives in column ``path``.

    Columns page_id, url, payload_bytes and payload_digest (both of the full
    payload), record_type, refers_to, and payload (null for revisits).  Responses
    are checked against their digest.
    """
    width = archives.sparkSession.sparkContext.defaultParallelism
    ranges = archives.select("path").repartition(width).mapInArrow(
        _ranges, "path string, start long, lengths array<long>")
    return ranges.repartition(4 * width).mapInArrow(
        _pages, "page_id long, url string, payload_bytes long, payload_digest string, "
                "record_type string, refers_to long, payload binary")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page that holds the payload.

    It is null for pages that hold their own: all small ones, and of equal payloads
    the page with the greatest id (every row of it, if that page is repeated).  A
    null html is an empty payload.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.col("html").cast("binary")).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (rows.join(shared, "digest", "left")
            .select("page_id", "url", "html",
                    F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")))


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back from the archives."""
    prepare_text_session(spark)
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    return read_archives(write_archives(pages, fresh_folder(spark, "warc"))).drop("payload")
