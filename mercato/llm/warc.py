"""Web archives (WARC) as a Spark data source, with copies stored as revisit records.

Each record is a gzip member of its own, whose header states the member's length (the
``sl`` field). A reader decompresses a member only up to the end of the record's
headers, tests the pushed filters on them, and goes on to the payload only if the
query asks for that column and the record passes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from mercato.llm.ordering import stored
from mercato.session import work_folder
from mercato.sources.tables import read_table

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, stored_digest string, stored_bytes long, payload binary")
#: Columns that need the stored payload itself; all others come from a record's headers.
STORED = {"stored_digest", "stored_bytes", "payload"}
#: The header that holds each column.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
FILE_BYTES = 1 << 30
PARTITION_BYTES = 128 << 20
_MEMBER = struct.Struct("<4sIBBH2sHII")  # magic and flags, time, level, system, extra length, "sl", 8, both lengths
_PIECE = 4096


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and the path within it; ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    scheme, colon, rest = path.partition(":/")
    if not colon:
        return fs.FileSystem.from_uri(f"file://{path}")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{rest}")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default store if it names none, as everywhere in Spark."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = _MEMBER.size + len(body) + 8
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(row: dict) -> bytes:
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    named = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row["record_id"],
             "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": row["target_uri"],
             "WARC-Refers-To": row["refers_to"], "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
             "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{k}: {_one_line(v)}" for k, v in named.items() if v is not None)]
    return _member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes ``record_id, target_uri, refers_to, payload``; a row with ``refers_to`` becomes a revisit without payload.

    A task writes files with names of its own under ``_temporary``; they move to the
    folder only once every task has succeeded, so a repeated task leaves no copies.
    """

    def __init__(self, path: str):
        self.path, self.run = path.rstrip("/"), uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _filesystem(self.path)
        store.create_dir(f"{root}/_temporary/{self.run}", recursive=True)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/_temporary/{self.run}/{files[-1]}", compression=None)
                out.write(_record(row))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _filesystem(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{root}/_temporary/{self.run}/{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _filesystem(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{root}/_temporary/{self.run}/{name}")


@dataclass
class Files(InputPartition):
    names: list[str]


class _Member:
    """One gzip member: gives the start of its content piece by piece, then knows where the next one starts."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.length = file, at, 0
        file.seek(at)
        head = file.read(_MEMBER.size)
        if len(head) == _MEMBER.size and head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl":
            self.length = _MEMBER.unpack(head)[7]
        file.seek(at)
        self.unpacker, self.data, self.read = zlib.decompressobj(31), b"", 0

    def more(self, size: int) -> bool:
        piece = self.file.read(size)
        self.read += len(piece)
        self.data += self.unpacker.decompress(piece)
        return bool(piece) and not self.unpacker.eof

    def upto(self, mark: bytes, start: int = 0) -> int:
        """The position after the next ``mark``, or -1 if there is none."""
        while (found := self.data.find(mark, start)) < 0 and self.more(_PIECE):
            pass
        found = self.data.find(mark, start) if found < 0 else found
        return found + len(mark) if found >= 0 else -1

    def whole(self) -> bytes:
        parts = [self.data]
        while not self.unpacker.eof and (piece := self.file.read(1 << 20)):
            self.read += len(piece)
            parts.append(self.unpacker.decompress(piece))
        self.data = b"".join(parts)
        return self.data

    def next(self) -> int:
        if not self.length:
            self.whole()
        return self.at + (self.length or self.read - len(self.unpacker.unused_data))


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


class WarcReader(DataSourceReader):
    """Plans partitions of whole files, and filters records by their headers."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path, schema.fieldNames(), {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = set(f.value if isinstance(f, In) else [f.value])
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = _filesystem(self.path)
        found = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".warc.gz")]
        plan, room = [], 0
        for f in sorted(found, key=lambda f: f.size, reverse=True):
            if not plan or room < f.size:
                plan.append(Files([]))
                room = PARTITION_BYTES
            plan[-1].names.append(f.path)
            room -= f.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = _filesystem(self.path)
        for name in partition.names:
            with store.open_input_file(name) as file:
                at, size = 0, file.size()
                while at < size:
                    member = _Member(file, at)
                    row = self._row(member)
                    if row is not None:
                        yield row
                    at = member.next()

    def _row(self, member: _Member) -> tuple | None:
        head = member.upto(b"\r\n\r\n")
        fields = _fields(member.data[:head])
        row = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        if any(row[column] not in values for column, values in self.wanted.items()):
            return None
        if STORED & {*self.columns} or "payload_bytes" in self.columns:
            end = head + int(fields.get("content-length", 0))
            body = member.upto(b"\r\n\r\n", head) if "http" in fields.get("content-type", "") else head
            body = body if 0 <= body <= end else head  # no header of its own before the payload
            length = _fields(member.data[head:body]).get("content-length") if body > head else None
            row["payload_bytes"] = int(length) if length is not None else end - body
            if STORED & {*self.columns} and row["record_type"] != "revisit":
                payload = member.whole()[body:end]
                row |= {"payload": payload, "stored_bytes": len(payload), "stored_digest": payload_digest(payload)}
        return tuple(row.get(c) for c in self.columns)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; name the columns with ``.schema()`` to leave payloads packed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """The records of a folder's archives; switches on filter pushdown to Python sources for the session.

    ``payload_digest`` and ``payload_bytes`` are what a record's headers state. ``stored_digest`` and ``stored_bytes`` are measured on
    the payload itself, and null for revisits, which have none. A damaged payload is an error as soon as it is read.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(_qualified(spark, folder))


def write_archives(records: DataFrame, folder: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    (records.select("record_id", "target_uri", "refers_to", "payload")
     .write.format("warc").mode("append").save(_qualified(records.sparkSession, folder)))


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: of equal payloads, all but the last by ``order`` refer to that one.

    Payloads under ``least_bytes`` bytes are never replaced. A null payload counts as empty. The last
    record of each payload is written as a small table first, so the join that follows
    can split a payload that very many records share.
    """
    records = records.drop("refers_to").withColumn("_digest", F.sha1(F.coalesce("payload", F.lit(b""))))
    kept = stored(records.where(F.coalesce(F.octet_length("payload"), F.lit(0)) >= least_bytes)
                  .groupBy(F.col("_digest").alias("_same"))
                  .agg(F.max_by("record_id", order).alias("_kept"), F.count("*").alias("_n")).where("_n > 1"), "payloads")
    large = F.coalesce(F.octet_length("payload"), F.lit(0)) >= least_bytes
    refers = F.when(F.col("_kept") != F.col("record_id"), F.col("_kept"))
    return (records.join(kept, (F.col("_digest") == F.col("_same")) & large, "left")
            .withColumn("refers_to", refers).drop("_digest", "_same", "_kept", "_n"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to archives, copies as revisits, and lists the records as read back.

    Size and digest are measured on the payloads as stored; a revisit has only what its headers state. A page without html
    has an empty payload; an empty table gives an empty list.
    """
    urn = "urn:page:"
    pages = read_table(spark, folder, "pages").select(
        F.concat(F.lit(urn), F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"), "page_id")
    archives = work_folder(spark, "archives")
    write_archives(with_revisits(pages, F.col("page_id")), archives)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    records = read_archives(spark, archives, SCHEMA.rpartition(",")[0])
    return records.select(
        page("record_id").alias("page_id"), F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("stored_digest", "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
