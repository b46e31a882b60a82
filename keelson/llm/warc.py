"""WARC archives as a Spark data source, read and written.

Archives are written one gzip member per record. Every member names its own compressed length in
the ``sl`` extra field of the gzip header, so the reader can inflate the first bytes of a record,
parse its headers, and jump over the rest when a filter rejects the record or no payload is asked
for. Archives without that field are read as well, by inflating through, and so are plain ``.warc``
files. A write is complete once its manifest exists; files of failed or repeated tasks are not in
it and are never read.

Options: ``path`` (a folder or a file), ``payload`` (``false``: leave payloads out, undecoded),
``splitBytes`` (how much to give one task).
"""

from __future__ import annotations

import base64
import json
import posixpath
import struct
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)

from keelson.llm.exact_dedup import mark_duplicates
from keelson.session import fresh_folder, storage_root

SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "payload_digest string, refers_to string, payload_bytes long, payload binary")
#: Columns taken from record headers.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
#: How the names of manifests begin; each write adds one, and the reader takes all of them.
MANIFEST = "_manifest"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes read from a file at once, and given to a decompressor at once.
BLOCK, STEP = 1 << 16, 1 << 12


def _files(path: str):
    """The file system of ``path`` and the path within it; a bare path is a local one."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/")
                                  and not path.startswith("file://") else path)


def _line(value: str) -> str:
    """A header value on one line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


# ---------------------------------------------------------------------------------- writing

def encode_record(row) -> bytes:
    """One gzip member with the WARC record of ``row`` (the columns of ``SCHEMA``).

    ``payload_digest`` comes as hex and is stored as base32. The payload of a revisit is not stored. ``payload_bytes`` is the length of the full payload.
    """
    revisit = row["record_type"] == "revisit"
    body = b"" if revisit or row["payload"] is None else bytes(row["payload"])
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"] or "")).decode()
    names = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"),
             ("WARC-Date", row["date"]), ("WARC-Target-URI", row["target_uri"]),
             ("WARC-Payload-Digest", digest and f"sha1:{digest}"),
             ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
             ("WARC-Profile", IDENTICAL if revisit else None),
             ("Content-Type", "application/http; msgtype=response"),
             ("Content-Length", str(len(http) + len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {_line(v)}\r\n" for k, v in names if v is not None)
    plain = head.encode() + b"\r\n" + http + body + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(plain) + deflate.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size,
                                                           len(plain) & 0xFFFFFFFF)
            + packed + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def _manifests(files, folder: str) -> dict[str, dict]:
    """The manifests in ``folder``: sizes by archive, and None by replaced manifest."""
    from pyarrow import fs

    found = {}
    for x in files.get_file_info(fs.FileSelector(folder)):
        if x.base_name.startswith(MANIFEST):
            with files.open_input_stream(x.path) as f:
                found[x.base_name] = json.loads(f.read())
    return found


@dataclass
class Written(WriterCommitMessage):
    """The archive that one task wrote, if it had rows."""

    name: str | None
    size: int


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, rows) -> Written:
        """Write the rows of one task to a file of its own."""
        files, folder = _files(self.path)
        name, out, size = f"part-{uuid.uuid4().hex}.warc.gz", None, 0
        for row in rows:
            if out is None:
                files.create_dir(folder, recursive=True)
                out = files.open_output_stream(posixpath.join(folder, name), compression=None)
            record = encode_record(row)
            out.write(record)
            size += len(record)
        if out is None:
            return Written(None, 0)
        out.close()
        return Written(name, size)

    def commit(self, messages) -> None:
        """List the new archives in a manifest of their own; an overwrite names those it replaces."""
        files, folder = _files(self.path)
        files.create_dir(folder, recursive=True)
        listed = {m.name: m.size for m in messages if m is not None and m.name}
        if self.overwrite:
            listed |= dict.fromkeys(_manifests(files, folder))
        name = f"{MANIFEST}-{uuid.uuid4().hex}.json"
        with files.open_output_stream(posixpath.join(folder, name), compression=None) as out:
            out.write(json.dumps(listed).encode())


# ---------------------------------------------------------------------------------- reading

class _Window:
    """A seekable file seen through a buffer; ``at`` may be moved freely."""

    def __init__(self, file):
        self.file, self.at, self.base, self.data = file, 0, 0, b""

    def peek(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer at the end of the file."""
        offset = self.at - self.base
        if not 0 <= offset <= len(self.data):
            self.file.seek(self.at)
            self.base, self.data, offset = self.at, b"", 0
        if len(self.data) - offset < n:
            self.base, self.data, offset = self.at, self.data[offset:], 0
            while len(self.data) < n and (more := self.file.read(max(BLOCK, n - len(self.data)))):
                self.data += more
        return self.data[offset:offset + n]

    def take(self, n: int) -> bytes:
        got = self.peek(n)
        self.at += len(got)
        return got


class _Plain:
    """An uncompressed record."""

    def __init__(self, window: _Window):
        self.window, self.ready = window, b""

    def more(self) -> bool:
        got = self.window.take(STEP)
        self.ready += got
        return bool(got)

    def close(self, unread: int) -> None:
        self.window.at += unread - len(self.ready)
        while self.window.peek(2) == b"\r\n":
            self.window.at += 2


class _Member:
    """A record in a gzip member of its own, inflated only as far as it is read."""

    def __init__(self, window: _Window):
        self.window, self.ready, self.start, self.length = window, b"", window.at, None
        self.inflate = zlib.decompressobj(31)
        if window.peek(4)[3] & 4:
            extra = window.peek(12 + struct.unpack("<H", window.peek(12)[10:])[0])[12:]
            while len(extra) >= 4:
                size = struct.unpack("<H", extra[2:4])[0]
                if extra[:2] == b"sl" and size == 8:
                    self.length = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + size:]

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        given = self.inflate.unconsumed_tail or self.window.take(STEP)
        if not given:
            raise EOFError("the archive ends within a record")
        self.ready += self.inflate.decompress(given, 4 * STEP)
        return True

    def close(self, unread: int) -> None:
        if self.length:
            self.window.at = self.start + self.length
            return
        while self.more():
            self.ready = b""
        self.window.at -= len(self.inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _head(record) -> bytes:
    while b"\r\n\r\n" not in record.ready and record.more():
        pass
    head, _, record.ready = record.ready.partition(b"\r\n\r\n")
    return head


def read_records(file, wanted=lambda row: True, payload: bool = True):
    """Rows of ``SCHEMA`` from an open archive.

    ``wanted`` sees a row as its headers give it. Of rejected records nothing more is read; of the
    others the payload is left out unless ``payload``. ``payload_bytes`` is the HTTP
    Content-Length, which a revisit states as well, or else the length of the stored block.
    """
    window = _Window(file)
    while start := window.peek(2):
        record = _Member(window) if start == b"\x1f\x8b" else _Plain(window)
        fields = _fields(_head(record))
        unread = int(fields.get("content-length", 0))
        row = {k: fields.get(name) for k, name in HEADERS.items()}
        for k in ("record_id", "refers_to"):
            row[k] = row[k] and row[k].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if wanted(row):
            http = "application/http" in fields.get("content-type", "")
            if http:
                head = _head(record)
                unread -= len(head) + 4
            size = _fields(head).get("content-length") if http else None
            row["payload_bytes"] = int(size) if size and size.isdigit() else max(unread, 0)
            row["payload"] = None
            if payload and row["record_type"] != "revisit":
                while len(record.ready) < unread and record.more():
                    pass
                row["payload"] = record.ready[:unread]
            yield row
        record.close(unread)


@dataclass
class Archives(InputPartition):
    """The archives that one task reads."""

    names: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, split: int):
        self.path, self.payload, self.split = path, payload, split
        self.equal: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        """Take over equality, IN and not-null tests of header columns; return the rest."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo):
                self.equal.append((column, frozenset([f.value])))
            elif column in HEADERS and isinstance(f, In):
                self.equal.append((column, frozenset(f.value)))
            elif not (column in HEADERS and isinstance(f, IsNotNull)):
                yield f
            else:
                self.equal.append((column, frozenset()))

    def wanted(self, row) -> bool:
        """Whether headers pass the pushed filters; an empty set stands for any value."""
        return all(row[c] is not None and (not values or row[c] in values)
                   for c, values in self.equal)

    def partitions(self):
        """Whole archives, packed into tasks of about ``splitBytes``."""
        from pyarrow import fs

        files, path = _files(self.path)
        if files.get_file_info(path).type == fs.FileType.File:
            return [Archives((path,))]
        if manifests := _manifests(files, path):
            replaced = {k for listed in manifests.values() for k, size in listed.items() if size is None}
            found = [(posixpath.join(path, k), size) for name, listed in manifests.items()
                     if name not in replaced for k, size in listed.items() if size is not None]
        else:
            found = [(x.path, x.size) for x in files.get_file_info(fs.FileSelector(path))
                     if x.path.endswith((".warc", ".warc.gz"))]
        tasks, names, size = [], [], 0
        for name, length in sorted(found):
            if names and size + length > self.split:
                tasks.append(Archives(tuple(names)))
                names, size = [], 0
            names.append(name)
            size += length
        return [*tasks, Archives(tuple(names))]

    def read(self, partition):
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        files, _ = _files(self.path)
        for name in partition.names:
            with files.open_input_file(name) as file:
                for row in read_records(file, self.wanted, self.payload):
                    yield tuple(row[c] for c in columns)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false",
                          int(self.options.get("splitBytes", 128 << 20)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to ``spark`` and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# ---------------------------------------------------------------------------------- archiving

def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is a
    response and the others are revisits that refer to it; shorter ones are all responses. A null
    html is an empty payload; a null url leaves out the target header. Rows that repeat both
    page_id and html share one verdict. Other columns are ignored. An empty table makes an archive
    without records. Only pages whose digest may repeat are shuffled.
    """
    register(pages.sparkSession)
    plain = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = mark_duplicates(plain, "page_id", "html")
    body = F.col("html").cast("binary")
    revisit = ~F.col("kept") & (F.length(body) >= least_bytes)
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = marked.select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"),
        kind.alias("record_type"), F.col("url").alias("target_uri"), F.lit(date).alias("date"),
        F.sha1(body).alias("payload_digest"), F.when(revisit, urn("keep_id")).alias("refers_to"),
        F.length(body).cast("long").alias("payload_bytes"),
        F.when(~revisit, body).alias("payload"))
    records.write.format("warc").mode("append").save(path)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """What the archives at ``path`` say about each page, from record headers alone."""
    register(spark)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return (spark.read.format("warc").option("payload", "false").load(path)
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", number("refers_to").alias("refers_to")))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a fresh shared folder and read the records back."""
    spark = pages.sparkSession
    path = fresh_folder(storage_root(spark), "warc")
    archive_pages(pages, path)
    return page_records(spark, path)
