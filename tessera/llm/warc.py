"""WARC archives: parallel writer and splittable reader.

Every record is a gzip member of its own.  A reading task gets a byte range,
looks for the gzip magic in it and decodes each candidate's first bytes to see
whether a WARC record begins there; it owns the records that start inside its
range and reads the last one to its end, past the range if need be.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import slices
from tessera.llm.lineage import cut
from tessera.session import new_folder
from tessera.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
RECORD = (
    "record_id string, uri string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path with or without a scheme, and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: forty bits, ten hexadecimal digits, make eight of its digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(
        F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def plan_revisits(pages: DataFrame, id_col: str, html_col: str, min_bytes: int) -> DataFrame:
    """For each page whose payload a page with a smaller id has too: ``id_col`` and ``refers_to``, that smallest id."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    keys = pages.select(id_col, base32_sha1(payload).alias("digest"), F.length(payload).alias("size"))
    keys = keys.where(F.col("size") >= min_bytes).select(id_col, "digest")
    firsts = keys.groupBy("digest").agg(F.min(id_col).alias("refers_to"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1").drop("copies")
    return keys.join(firsts, "digest").where(F.col(id_col) != F.col("refers_to")).select(id_col, "refers_to")


def record_bytes(record_id: str, uri: str, html: str | None, refers_to: str | None, when: str) -> bytes:
    """One gzip member holding a response, or a revisit with the response's HTTP head alone."""
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {when}",
        f"WARC-Target-URI: {''.join((uri or 'about:blank').splitlines())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> DataFrame:
    """Write one record per page into archives under ``folder``; returns ``path`` and ``records`` of each file.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is a response and the others are revisits of it.  A null page
    has an empty payload, a null URL becomes ``about:blank``.  Rows with one id
    and one payload are all written, as what that id is.  Each task attempt
    writes a file of its own, and only files of the attempts that Spark counts
    are listed in the result, so read those.  An empty table gives no file.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.join(plan_revisits(rows, "id", "html", min_bytes), "id", "left")
    rows = rows.select(F.col("id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    when = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = open_filesystem(folder)
        store.create_dir(inside, recursive=True)
        name, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in (part for whole in batches for part in slices(whole, "html")):
            out = out or store.open_output_stream(f"{inside}/{name}", compression=None)
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                out.write(record_bytes(page, url, html, refers_to, when))
                records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return cut(rows.mapInArrow(write, "path string, records long"))


class Range:
    """Buffered reading of a file from any place on."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.data += data
        return bool(data)

    def skip(self, n: int) -> None:
        self.data = self.data[n:]
        self.at += n


def starts_record(data: bytes) -> bool:
    """Whether a gzip member begins here whose content is a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The content of all records that start in [start, end)."""
    source = Range(file, start)
    while source.at < end:
        while len(source.data) < 4096 and source.more():
            pass
        if not source.data:
            return
        if not starts_record(source.data):
            at = source.data.find(MAGIC, 1)
            source.skip(at if at > 0 else max(len(source.data) - len(MAGIC) + 1, 1))
            continue
        start, member, content = source.at, zlib.decompressobj(31), []
        try:
            while not member.eof:
                given = len(source.data)
                content.append(member.decompress(source.data))
                source.skip(given - len(member.unused_data))
                if not member.eof and not source.more():
                    break
        except zlib.error:
            pass
        if member.eof:
            yield from split_records(b"".join(content))
        else:  # damaged or cut off; another member may start anywhere behind its first byte
            source = Range(file, start + 1)


def split_records(content: bytes) -> Iterator[bytes]:
    """The records of a member, by their stated lengths."""
    at = 0
    while content.startswith(b"WARC/", at):
        body = content.find(b"\r\n\r\n", at) + 4
        length = CONTENT_LENGTH.search(content, at, body) if body > 3 else None
        if not length:
            return
        end = body + int(length[1])
        yield content[at:end]
        at = end
        while content.startswith(b"\r\n", at):
            at += 2


def parse_record(content: bytes) -> tuple:
    """The columns of RECORD from a record's content."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    }
    block = rest[: int(fields.get("content-length", 0))]
    kind, size = fields.get("warc-type"), None
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = [line[15:] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size = int(lengths[0]) if lengths else None
    name = lambda key: fields[key].strip("<>").removeprefix("urn:page:") if key in fields else None
    if kind == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return name("warc-record-id"), fields.get("warc-target-uri"), kind, name("warc-refers-to"), digest, size, None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return name("warc-record-id"), fields.get("warc-target-uri"), kind, None, digest, len(payload), payload


def read_warc(files: DataFrame, split_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """All records of gzip-compressed archives, one row each, with the columns of ``RECORD``.

    ``files`` holds their ``path``; other columns are ignored and repeated rows
    are read again.  Files are cut into ranges of ``split_bytes``, so one large
    archive occupies many tasks.  A response's digest and size come from its
    payload, a revisit's from its headers.  A member may hold several records;
    damaged or cut-off members are passed over.  Without ``with_payload`` the payload is null.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist() if path):
            store, inside = open_filesystem(path)
            cuts = range(0, store.get_file_info(inside).size, split_bytes)
            yield pa.RecordBatch.from_pydict(
                {"path": [path] * len(cuts), "start": list(cuts)}, pa.schema([("path", pa.string()), ("start", pa.int64())])
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                store, inside = open_filesystem(path)
                with store.open_input_file(inside) as file:
                    rows, held = [], 0
                    for content in read_range(file, start, start + split_bytes):
                        row = parse_record(content)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(content) * with_payload
                        if held > 16 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    parts = files.select("path").mapInArrow(ranges, "path string, start long")
    # These rows are tiny, so without a stated number adaptive execution would give all of them to one task.
    return parts.repartition(max(1, parts.count()), "path", "start").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and list the records read back, without their payloads."""
    files = write_warc(read_table(spark, tables_dir, "pages"), new_folder(spark, "archive"))
    found = read_warc(files, with_payload=False)
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
