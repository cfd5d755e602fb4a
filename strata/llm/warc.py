"""WARC archives of web pages: parallel writing, and sequential reading with verified digests.

Each task writes its pages as gzip-compressed WARC/1.1 files, one gzip member per record, and reports the files
it finished; only reported files are read, so what a lost or repeated attempt left behind does not count.  The
reader streams a file: it inflates member by member in small blocks, cuts records by their content length and
checks the digests.  A payload that another page has already is stored once; the others refer to it.

* Null html is an empty payload.  Payloads shorter than ``min_bytes`` are always stored.
* Of equal payloads, the page with the smallest id is the response; rows repeating that id are responses too.
* A page without an id is a response of its own.
* A damaged or truncated record raises ``ValueError`` naming the file.

Archives lie in a folder every executor can reach: a path or URI that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import pages, stored
from strata.session import new_work_dir

FILE_BYTES = 256 << 20  # a file ends after the record that reaches this size
BLOCK = 1 << 16
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    name = record_id.strip("<>").rpartition(":")[2]
    return None if name == "none" else int(name)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()), "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Length": len(block)}
    if revisit:
        header |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _gzip_member(data: bytes) -> bytes:
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    return coder.compress(data) + coder.flush()


def _writer(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, size, records = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [records], "n_bytes": [size]})

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, size, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = _gzip_member(record_bytes(page_id, url, html.encode(), digest, refers_to))
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()
    return write


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated blocks of each gzip member of a file."""
    waiting = file.read(BLOCK)

    def blocks() -> Iterator[bytes]:
        nonlocal waiting
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not waiting and not (waiting := file.read(BLOCK)):
                raise ValueError("archive ends within a record")
            data = inflate.decompress(waiting, 16 * BLOCK)
            waiting = inflate.unconsumed_tail or inflate.unused_data
            if data:
                yield data

    while waiting or (waiting := file.read(BLOCK)):
        yield blocks()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and verified content block of each record of an archive."""
    for blocks in _members(file):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            part = next(blocks, None)
            if part is None:
                raise ValueError("record header has no end")
            data += part
        first, *lines = data[:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError("no WARC record")
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(header["content-length"])
        del data[:end + 4]
        for part in blocks:
            data += part
        if len(data) != length + 4 or data[length:] != b"\r\n\r\n":
            raise ValueError("record length differs from its content")
        block = bytes(data[:length])
        if header.get("warc-block-digest", "").removeprefix("sha256:") != hashlib.sha256(block).hexdigest():
            raise ValueError("block digest differs")
        yield header, block


def _page(header: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in http.decode().split("\r\n")[1:])}
    digest, revisit = header["warc-payload-digest"].removeprefix("sha256:"), header["warc-type"] == "revisit"
    if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != int(fields["content-length"])):
        raise ValueError("payload digest differs")
    return (_page_id(header["warc-record-id"]), header["warc-target-uri"], header["warc-type"],
            _page_id(header["warc-refers-to"]) if revisit else None, None if revisit else payload, int(fields["content-length"]), digest)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, base = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(base, compression=None) as file:
                try:
                    for header, block in read_records(file):
                        rows.append(_page(header, block))
                        held += len(block)
                        if held > 64 * BLOCK or len(rows) == 1000:
                            yield as_batch(rows)
                            rows, held = [], 0
                except (ValueError, KeyError, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error
            if rows:
                yield as_batch(rows)


def write_archives(web_pages: DataFrame, folder: str, min_bytes: int = 100, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files below ``folder``.

    Returns the files written: ``path``, ``n_records``, ``n_bytes``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = web_pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = F.octet_length("html") >= min_bytes
    copies = stored(rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first"), "page-copies")
    refers_to: Column = F.when(large & (F.col("page_id") != F.col("first")), F.col("first"))
    records = rows.join(copies, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return stored(records.mapInArrow(_writer(folder, file_bytes), "path string, n_records long, n_bytes long"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives listed in a column ``path``.

    A revisit has no ``payload``; its ``payload_bytes`` and ``payload_digest`` are those of the page it refers to.
    There is a task for each archive: left to itself, Spark would put so short a table into one.
    """
    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(_read_files, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload size, digest and record type."""
    files = write_archives(pages(spark, root), new_work_dir(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
