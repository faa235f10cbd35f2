"""WARC archives as a Spark data source.

Each record that is written is a gzip member of its own whose header says how long
the member is.  A reader unpacks a record's headers first and jumps to the next
member without unpacking the payload if a pushed-down predicate rules the record out
or no payload column is asked for.  Archives from elsewhere, packed or not, are read
from start to end.
"""

from __future__ import annotations

import io
import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from citaflow.session import ensure_checkpoint_dir
from citaflow.sources.tables import read_table

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: WARC header behind each column but the payload.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Lists the files of a finished write; other files in the folder are left over from lost tasks.
FILE_LIST = "files.json"
FILE_BYTES = 64 << 20
FIRST_READ = 16 << 10
#: gzip header with an extra field: compressed and full length of the member.
_GZIP_HEAD = struct.Struct("<4sIBBH2sHII")
_SAME_BYTES_FROM = 100


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def pack_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{name}: {_one_line(value)}" for name, value in headers.items() if value is not None)]
    data = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(data) + packer.flush()
    size = _GZIP_HEAD.size + len(packed) + 8
    head = _GZIP_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _one_line(value: str) -> str:
    return "".join(f"%{ord(letter):02X}" if letter < " " else letter for letter in value)


def read_records(file: pa.NativeFile, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and HTTP payload of the records that ``wanted`` accepts by their headers."""
    size, position = file.size(), 0
    while position < size:
        file.seek(position)
        packed = file.read(FIRST_READ)
        unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = unpacker.decompress(packed, 4096)

        def more(limit: int) -> bytes:
            rest = unpacker.unconsumed_tail or file.read(FIRST_READ * 8)
            found = unpacker.decompress(rest, limit)
            if not found and not rest and not unpacker.eof:
                raise EOFError("the archive ends inside a record")
            return found

        while b"\r\n\r\n" not in data:
            if unpacker.eof:
                raise ValueError("a record has no headers")
            data += more(4096)
        head, _, data = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        asked = wanted(headers)
        if asked and with_payload:
            parts = [data]
            while not unpacker.eof:
                parts.append(more(1 << 20))
            data = b"".join(parts)[: int(headers["Content-Length"])]
        if asked:
            yield headers, data.partition(b"\r\n\r\n")[2] if with_payload and data else None
        position += struct.unpack_from("<I", packed, 16)[0]
        if position > size:
            raise EOFError("the archive ends inside a record")


def read_plain_records(file: BinaryIO, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """As :func:`read_records`, for the unpacked text of any archive; the payload of HTTP messages is their body."""
    names = {name.lower(): name for name in (*HEADERS.values(), "Content-Length", "Content-Type")}
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[names.get(name.strip().lower(), name.strip())] = value.strip()
        length = int(headers.get("Content-Length", 0))
        block = file.read(length)
        if not line or len(block) < length:
            raise EOFError("the archive ends inside a record")
        if wanted(headers):
            is_message = headers.get("Content-Type", "").startswith("application/http")
            yield headers, (block.partition(b"\r\n\r\n")[2] if is_message else block) if block else None


class WarcFile(InputPartition):
    """The files that one task reads."""


class WarcReader(DataSourceReader):
    """Reads the archives listed in a folder, one task for each file."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.accepted = path, columns, {}

    def pushFilters(self, filters):
        """Take over equality tests on text headers; Spark applies the others."""
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if name in HEADERS and name not in ("payload_bytes", "payload_digest"):
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.accepted[HEADERS[name]] = self.accepted.get(HEADERS[name], values) & values
            else:
                yield one

    def partitions(self):
        store, folder = _open_folder(self.path)
        listed = posixpath.join(folder, FILE_LIST)
        if store.get_file_info(listed).type == fs.FileType.NotFound:
            found = (one.base_name for one in store.get_file_info(fs.FileSelector(folder)))
            return [WarcFile(name) for name in sorted(found) if name.endswith((".warc", ".warc.gz"))]
        with store.open_input_stream(listed) as names:
            return [WarcFile(name) for name in json.loads(names.read())]

    def _records(self, store: fs.FileSystem, path: str, wanted):
        with store.open_input_file(path) as file:
            head = file.read(14)
            if head[:2] == b"\x1f\x8b" and head[3] & 4 and head[12:] == b"sl":
                yield from read_records(file, wanted, "payload" in self.columns)
                return
        packing = "gzip" if head[:2] == b"\x1f\x8b" else None
        with store.open_input_stream(path, compression=packing) as stream:
            yield from read_plain_records(io.BufferedReader(stream, 1 << 20), wanted)

    def read(self, partition):
        if partition is None or partition.value is None:
            return
        store, folder = _open_folder(self.path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.columns])

        def wanted(headers):
            return all(headers.get(name) in values for name, values in self.accepted.items())

        rows, size = [], 0
        for headers, payload in self._records(store, posixpath.join(folder, partition.value), wanted):
            row = {name: headers.get(HEADERS.get(name)) for name in self.columns}
            if "payload_bytes" in row:
                row["payload_bytes"] = int(row["payload_bytes"] or len(payload or b""))
            if row.get("payload_digest"):
                row["payload_digest"] = row["payload_digest"].removeprefix("sha256:")
            if "payload" in row:
                row["payload"] = payload
            rows.append(row)
            size += len(payload or b"") + 500
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class Written(WriterCommitMessage):
    """Names of the files that a task has finished."""

    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Writes archives into a new folder and lists the finished ones at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        store, folder = _open_folder(self.path)
        store.create_dir(folder, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, file = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if file is None or file.tell() > FILE_BYTES:
                        if file is not None:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = store.open_output_stream(posixpath.join(folder, names[-1]), compression=None)
                    file.write(_packed_row(row, date))
        finally:
            if file is not None:
                file.close()
        return Written(names)

    def commit(self, messages):
        store, folder = _open_folder(self.path)
        store.create_dir(folder, recursive=True)
        names = sorted(name for message in messages if message is not None for name in message.names)
        with store.open_output_stream(posixpath.join(folder, FILE_LIST), compression=None) as file:
            file.write(json.dumps(names).encode())

    def abort(self, messages):
        """Leave the folder without a list: no reader takes its files."""


def _packed_row(row: dict, date: str) -> bytes:
    headers = {header: row[name] if row[name] is None else str(row[name]) for name, header in HEADERS.items()}
    headers["WARC-Payload-Digest"] = f"sha256:{row['payload_digest']}"
    headers["WARC-Date"] = date
    headers["Content-Type"] = "application/http; msgtype=response"
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = SAME_PAYLOAD
        return pack_record(headers, b"")
    return pack_record(headers, HTTP_HEAD + (row["payload"] or b""))


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema without ``payload`` skips the payloads.

    Load the folder anew for each query with predicates of its own: Spark 4.1
    keeps the predicates that were first pushed into a loaded DataFrame.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only written to a new folder; use mode('append')")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with predicate push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One record per page: the first of equal payloads as a response, later ones as revisits to it.

    Payloads under 100 bytes are always responses.  NULL html is an empty payload.
    Rows that share an id and a payload are all responses, and so are those without id.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    hashed = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    firsts = (
        hashed.where(F.col("payload_bytes") >= _SAME_BYTES_FROM).groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    )
    repeated = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    name = "<urn:page:{}>".format
    return hashed.join(firsts, "payload_digest", "left").select(
        F.when(repeated, "revisit").otherwise("response").alias("record_type"),
        F.format_string(name("%s"), F.col("id").cast("string")).alias("record_id"), "target_uri",
        F.when(repeated, F.format_string(name("%s"), F.col("first").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~repeated, F.col("payload")).alias("payload"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and describe them as read back."""
    register_warc(spark)
    folder = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    archive_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    response = F.col("record_type") == "response"
    page = r"<urn:page:(-?\d+)>"
    return records.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.when(~response, F.regexp_extract("refers_to", page, 1).cast("long")).alias("refers_to"),
    )
