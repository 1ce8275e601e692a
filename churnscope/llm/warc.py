"""WARC archives as a Spark data source: ``format("warc")``.

Writing makes one archive per task, each record a gzip member of its own whose
header states the member's size.  Reading plans partitions of whole archives,
checks pushed-down conditions on a record's headers, and steps over payloads
that nobody asked for without decompressing them.  Archives by other writers,
plain or compressed, are read too; there unwanted payloads are decompressed
but not decoded.

Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
``payload_digest`` (lower-case hex SHA-256), ``payload_length`` and
``payload``.  A read whose schema leaves out ``payload`` skips all payloads.
"""

from __future__ import annotations

import hashlib
import re
import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length bigint, payload binary")
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
#: Small archives are read together up to this size.
PARTITION_BYTES = 64 << 20
#: Lists the archives of a finished write, so leftovers of lost tasks are not read.
MANIFEST = "archives.txt"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
#: Gzip header with one extra field, "SL", that holds the size of the member.
_MEMBER = struct.Struct("<4sIBBH2sHI")
_BATCH_BYTES = 8 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local or remote folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if "://" in uri or uri.startswith("file:") else uri)


def gzip_member(data: bytes) -> bytes:
    """One gzip member that states its own size."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"SL", 4, _MEMBER.size + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record_bytes(row: dict, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is set."""
    payload = row["payload"] or b""
    digest = hashlib.sha256(payload).hexdigest()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"] or "urn:unknown")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}"]
    lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8") + block + b"\r\n\r\n"


@dataclass
class WrittenArchive(WriterCommitMessage):
    """Name of an archive that a task finished."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id``, ``target_uri``, ``refers_to`` and ``payload``, one archive per task."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchive:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(gzip_member(record_bytes(row, date)))
        return WrittenArchive(name)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{MANIFEST}", compression=None) as out:
            out.write("\n".join(m.name for m in messages if m).encode())

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        """Unfinished archives stay unlisted, so no read sees them."""


class Archive:
    """Reads one archive record by record, headers first."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.buffer, self.inflater = file, b"", None
        self.packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)

    def _fill(self) -> bool:
        """Add some more bytes of the record to the buffer; False at the end of the archive or member."""
        if not self.packed:
            data = self.file.read(1 << 16)
            self.buffer += data
            return bool(data)
        while not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.file.read(1 << 14)
            if not data:
                return False
            made = self.inflater.decompress(data, 1 << 20)
            if self.inflater.eof:
                self.file.seek(self.file.tell() - len(self.inflater.unused_data))
            if made:
                self.buffer += made
                return True
        return False

    def _until(self, mark: bytes) -> bytes:
        while mark not in self.buffer:
            if not self._fill():
                break
        head, _, self.buffer = self.buffer.partition(mark)
        return head

    def _take(self, size: int) -> bytes:
        parts, have = [self.buffer], len(self.buffer)
        while have < size:
            self.buffer = b""
            if not self._fill():
                break
            parts.append(self.buffer)
            have += len(self.buffer)
        data = b"".join(parts)
        self.buffer = data[size:]
        return data[:size]

    def records(self, wanted, payloads: bool) -> Iterator[tuple[dict, int | None, bytes | None]]:
        """Headers, payload length and payload of each record whose headers are ``wanted``."""
        while True:
            after = None
            if self.packed:
                start = self.file.tell()
                head = self.file.read(_MEMBER.size)
                if len(head) < 18:
                    return
                if head[3] == 4 and head[12:14] == b"SL" and len(head) == _MEMBER.size:
                    after = start + _MEMBER.unpack(head)[-1]
                self.file.seek(start)
                self.buffer, self.inflater = b"", zlib.decompressobj(31)
            lines = self._until(b"\r\n\r\n").decode("utf-8", "replace").strip().split("\r\n")
            if len(lines) < 2:
                if self.packed and self.inflater.eof:
                    continue
                return
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            left = int(headers.get("content-length", 0))
            if wanted(headers):
                length, payload = None, None
                if headers.get("content-type", "").startswith("application/http"):
                    http = self._until(b"\r\n\r\n")
                    left -= len(http) + 4
                    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                    length = int(stated[1]) if stated else None
                if headers.get("warc-type") != "revisit":
                    length = left
                    if payloads:
                        payload, left = self._take(left), 0
                yield headers, length, payload
            if after is not None:
                self.file.seek(after)
            elif self.packed:
                while self._fill():
                    self.buffer = b""
            else:
                skip = left + 4 - len(self.buffer)
                self.buffer = self.buffer[left + 4:]
                if skip > 0:
                    self.file.seek(skip, 1)


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans archives into partitions and applies conditions on record headers."""

    def __init__(self, folder: str, schema: StructType) -> None:
        self.folder, self.columns = folder, schema.names
        self.conditions: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take conditions on the header columns; Spark applies the others."""
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "starts", IsNotNull: "present"}
        for condition in filters:
            column = getattr(condition, "attribute", ("",))
            if type(condition) in kinds and len(column) == 1 and column[0] in _HEADERS:
                self.conditions.append((column[0], kinds[type(condition)], getattr(condition, "value", None)))
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        system, path = open_folder(self.folder)
        files = {f.base_name: f for f in system.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File}
        if MANIFEST in files:
            with system.open_input_stream(f"{path}/{MANIFEST}", compression=None) as listed:
                files = {n: files[n] for n in listed.read().decode().split()}
        out, size = [Archives([])], 0
        for info in (files[n] for n in sorted(files) if re.search(r"\.warc(\.gz)?$", n)):
            if size and size + info.size > PARTITION_BYTES:
                out, size = [*out, Archives([])], 0
            out[-1].paths.append(info.path)
            size += info.size
        return out

    def wanted(self, headers: dict[str, str]) -> bool:
        """Whether a record's headers meet all conditions taken from the query."""
        for column, kind, value in self.conditions:
            own = header_value(headers, column)
            if own is None or kind == "equal" and own != value or kind == "in" and own not in value or kind == "starts" and not own.startswith(value):
                return False
        return True

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(self.folder)
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        rows: list[dict] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], types.get(c, pa.string())) for c in self.columns], self.columns)

        for path in partition.paths:
            with system.open_input_file(path) as file:
                for headers, length, payload in Archive(file).records(self.wanted, "payload" in self.columns):
                    digest = headers.get("warc-payload-digest", "")
                    rows.append({c: header_value(headers, c) for c in _HEADERS} | {
                        "payload_digest": digest[7:].lower() if digest.startswith("sha256:") else None, "payload_length": length, "payload": payload})
                    size += 500 + len(payload or b"")
                    if size > _BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        yield batch()


def header_value(headers: dict[str, str], column: str) -> str | None:
    """Value of a header column; record ids lose their angle brackets."""
    value = headers.get(_HEADERS[column])
    return value.strip("<>") if value and column in ("record_id", "refers_to") else value


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(records: DataFrame) -> DataFrame:
    """Set ``refers_to`` on records whose payload an earlier ``record_no`` holds.

    Takes ``record_no`` (unique), ``target_uri`` and ``payload``; a null payload
    is an empty one.  Only digests are shuffled by content, so a payload that
    many records share makes no large group of payloads.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    digests = records.where(F.octet_length("payload") >= REVISIT_BYTES).select("record_no", F.unhex(F.sha2("payload", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("record_no").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(firsts, "digest").where("record_no > first").select("record_no", "first")
    return records.join(repeats, "record_no", "left").withColumnRenamed("first", "refers_to")


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records (``record_no``, ``target_uri``, ``payload``) to WARC archives in a new folder."""
    use_warc(records.sparkSession)
    ids = [F.concat(F.lit("urn:record:"), c).alias(name) for c, name in (("record_no", "record_id"), ("refers_to", "refers_to"))]
    (with_revisits(records).select(*ids, "target_uri", "payload")
     .write.format("warc").mode("append").save(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder; see the module for the columns."""
    use_warc(spark)
    # Spark keeps the filters of an earlier query on the same DataFrame unless the next one has some too.
    return spark.read.format("warc").load(folder).where("record_id IS NOT NULL")
