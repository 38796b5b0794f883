"""Writing and reading web archives (WARC 1.1, one gzip member per record).

Pages are written by Spark tasks into archive files in a shared folder, each
page as a response, or as a revisit of another page with the same payload. The
reader walks an archive from front to back: it inflates member by member in
small chunks, cuts records by their content length, and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table
from churnlab.session import new_work_dir

SMALLEST_REVISIT = 1000
FILE_BYTES = 1 << 30
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member; a revisit holds the headers only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": _base32(digest),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": _RECORD_ID.format(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as pieces of inflated data."""
    rest = stream.read(_CHUNK)

    def pieces(inflater):
        nonlocal rest
        while not inflater.eof:
            rest = rest or stream.read(_CHUNK)
            if not rest:
                raise ValueError("the archive ends within a record")
            piece = inflater.decompress(rest, _CHUNK)
            rest = inflater.unconsumed_tail or inflater.unused_data
            if piece:
                yield piece

    while rest:
        yield pieces(zlib.decompressobj(31))
        rest = rest or stream.read(_CHUNK)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, HTTP headers and payload of each record, in order.

    Raises ValueError where a record is cut short, longer than its content
    length says, or does not match its digests.
    """
    for member in _members(stream):
        data = bytearray()
        for piece in member:
            data += piece
        head, found, body = bytes(data).partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers.get("Content-Length", -1))
        if not found or not first.startswith("WARC/") or body[size:] != b"\r\n\r\n":
            raise ValueError(f"broken record {headers.get('WARC-Record-ID')}")
        block = body[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (headers["WARC-Type"] == "response")
        for name, content in checks:
            if name in headers and headers[name] != _base32(hashlib.sha1(content).hexdigest()):
                raise ValueError(f"{name} of {headers.get('WARC-Record-ID')} does not match")
        yield headers, http, payload


def revisited_pages(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Pages whose payload another page with a larger id has too.

    ``pages`` has ``id``, ``digest`` and ``size``. Returns ``id``, ``digest`` and
    ``refers_to``, the largest id with that payload. Ids are counted before
    they are joined back, so a payload shared by millions of pages is
    summed up where it lies.
    """
    large = pages.filter(F.col("size") >= smallest).select("id", "digest")
    last = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first"))
    return large.join(last.filter("first < refers_to").drop("first"), "digest").filter("id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> list[str]:
    """Write a record for every page and return the archives' paths.

    A null payload is empty. ``folder`` must be storage that all executors
    share. A task that is run again writes new files; only the files of tasks
    that ended well are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    sizes = rows.select("id", "digest", F.octet_length("payload").alias("size"))
    rows = (rows.join(revisited_pages(sizes), ["id", "digest"], "left")
            .select("id", "url", "payload", "digest", "refers_to"))

    def write(batches):
        files, base = _file_system(folder)
        files.create_dir(base, recursive=True)
        out, written, names = None, 0, []
        for batch in batches:
            for page_id, url, content, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or written >= FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz")
                    out, written = files.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
                record = record_bytes(page_id, url, content, digest, refers_to, date)
                out.write(record)
                written += len(record)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    return sorted(f"{folder}/{r['name']}" for r in rows.mapInArrow(write, "name string").collect())


def read_archives(spark: SparkSession, paths: list[str], with_payload: bool = True) -> DataFrame:
    """Read archives from front to back, one task per file.

    Returns per record ``page_id``, ``record_type``, ``url``, ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) of the full payload, ``refers_to`` and,
    if wanted, ``payload`` (null for revisits, which hold none).
    """

    def number(record_id: str | None):
        digits = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
        return int(digits[1]) if digits else None

    def rows(path: str):
        files, name = _file_system(path)
        with files.open_input_stream(name, compression=None) as stream:
            for headers, http, payload in read_records(stream):
                size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
                digest = base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2]).hex()
                revisit = headers["WARC-Type"] == "revisit"
                yield (number(headers["WARC-Record-ID"]), headers["WARC-Type"], headers["WARC-Target-URI"],
                       int(size[1]) if size else len(payload), digest, number(headers.get("WARC-Refers-To")),
                       payload if with_payload and not revisit else None)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[-1] or b"") + 100
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    found = files.mapInArrow(read, "page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
                                   "refers_to long, payload binary")
    return found if with_payload else found.drop("payload")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list what reading the archives back gives."""
    paths = write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(spark, paths, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
