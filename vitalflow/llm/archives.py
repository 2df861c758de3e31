"""Web archives (WARC 1.1): one gzip member per record, written and read back in sequence.

A page's payload is stored once: later records of the same payload are ``revisit`` records
that refer to it. Archives of other crawlers are read too, with all their kinds of records. Files are written by the executors through Arrow's file systems, so the
folder may be local to all (a shared mount) or an object store.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import shared_folder, written

LINE = b"\r\n"
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
READ_SCHEMA = ("page_id bigint, record_type string, refers_to bigint, url string, payload_digest string, "
               "payload_bytes bigint, payload binary, record_id string, refers_to_id string, dated string, status int")


class ArchiveError(ValueError):
    """A record that breaks off, has no valid head, or does not match its digest."""


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the response's HTTP head but not its payload."""
    http = LINE.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8",
                      b"Content-Length: %d" % len(payload), b"", b""])
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID}{page_id}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{ID}{refers_to}>"), ("WARC-Profile", PROFILE)]
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in head), b"", b""]
    pack = zlib.compressobj(wbits=31)
    return pack.compress(LINE.join(lines) + block + LINE + LINE) + pack.flush()


def members(file) -> Iterator[bytes]:
    """The unpacked bytes of each gzip member, from a file that is read forward in small steps."""
    data = file.read(CHUNK)
    while data:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else file.read(CHUNK)
        yield b"".join(parts)
        data = data or file.read(CHUNK)


def fields_of(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name. A line that begins with white space continues the one before."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def matches(data: bytes, stated: str | None) -> bool:
    """Whether ``data`` has the digest stated as ``algorithm:value``, in hex or base 32.

    Nothing stated, or an algorithm that is not known here, contradicts nothing.
    """
    algorithm, _, value = (stated or "").partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    if len(value) == 2 * len(digest):
        return value.lower() == digest.hex()
    try:
        return base64.b32decode(value.upper() + "=" * (-len(value) % 8)) == digest
    except binascii.Error:
        return False


def read_record(data: bytes) -> dict:
    """Fields of one record. Its length and the digests that it states are checked.

    The payload is the body of an HTTP message, else the whole block. A body sent in chunks is
    kept as stored; its payload digest may be that of the joined chunks, so only the block's
    is checked.
    """
    head, _, rest = data.partition(LINE + LINE)
    first, *lines = head.split(LINE)
    if not first.startswith(b"WARC/"):
        raise ArchiveError(f"not a record: {first[:40]!r}")
    fields = fields_of(lines)
    name, kind = fields.get("warc-record-id", "a record without id"), fields.get("warc-type", "").lower()
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ArchiveError(f"{name} states no length")
    block, end = rest[:int(length)], rest[int(length):]
    if len(block) != int(length) or end != LINE + LINE or not matches(block, fields.get("warc-block-digest")):
        raise ArchiveError(f"{name} does not match its length or block digest")
    http, payload, status = {}, block, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = block.partition(LINE + LINE)
        first, *lines = top.split(LINE)
        http, code = fields_of(lines), first.split(b" ")[1:2]
        status = int(code[0]) if first.startswith(b"HTTP/") and code and code[0].isdigit() else None
    whole, stated = kind != "revisit", fields.get("warc-payload-digest")
    cut = fields.get("warc-truncated") is not None or "transfer-encoding" in http
    if whole and not cut and not matches(payload, stated):
        raise ArchiveError(f"{name} does not match its payload digest")
    size = http.get("content-length", "")
    bare = lambda field: fields[field].strip("<>") if field in fields else None
    number = lambda uri: int(uri[len(ID):]) if uri and uri.startswith(ID) and uri[len(ID):].lstrip("-").isdecimal() else None
    ids = bare("warc-record-id"), bare("warc-refers-to")
    return {"page_id": number(ids[0]), "record_type": kind, "refers_to": number(ids[1]), "url": bare("warc-target-uri"),
            "payload_digest": stated and stated.removeprefix("sha256:"),
            "payload_bytes": len(payload) if whole else int(size) if size.isdecimal() else None,
            "payload": payload if whole else None, "record_id": ids[0], "refers_to_id": ids[1],
            "dated": fields.get("warc-date"), "status": status}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, archive_bytes: int = 1 << 28) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) and returns ``path`` and ``n_records`` per archive.

    Of pages with equal payloads of at least ``least_bytes``, the smallest ``page_id`` is the
    response that the others refer to. A NULL html is an empty payload; rows with a NULL page_id
    have no record; a page_id that repeats with the same payload has one record for each row. A
    task that is run again writes files of its own, and only the ones listed here count.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = (pages.where("page_id IS NOT NULL")
            .select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest")))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
             .select(F.col("digest").alias("of"), "first"))
    rows = rows.join(first, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", F.encode("html", "UTF-8").alias("html"), "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, n, size = None, "", 0, 0
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, n, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = record(*page)
                out.write(member)
                n, size = n + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    return written(rows.mapInArrow(write, "path string, n_records bigint"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives at ``path``, one task reading an archive from its start to its end.

    Raises ``ArchiveError`` for a damaged archive. ``payloads``: False leaves them out once they
    are verified. A revisit has no payload of its own. ``record_id`` and ``refers_to_id`` are the
    ids as written; ``page_id`` and ``refers_to`` are NULL unless ``write_archives`` made them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split() for field in READ_SCHEMA.split(", "))])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for member in members(file):
                        row = read_record(member)
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(row["payload"] or b"") if payloads else 100
                        if size >= CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, READ_SCHEMA)


def archived(pages: DataFrame) -> DataFrame:
    """``pages`` written as archives in the shared folder and read back, without payloads."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "archives")), payloads=False)
