"""Web archives compressed with Zstandard: one frame per record, dictionary in front.

``write_archives`` writes pages as WARC records. A file begins with a skippable frame that
holds the dictionary its records are compressed with; each record is a frame of its own, so
a reader can start at any of them. Of records with equal payloads of at least
``REVISIT_BYTES`` bytes, the one with the largest id is a ``response`` with the payload; the
others are ``revisit`` records that name it. ``read_archives`` loads the dictionary, decodes
frame after frame, checks header and lengths, and returns a row per record.

Files are written by the tasks themselves, below a folder that every executor reaches, under
a new name for each attempt. The written list names the files of finished tasks only, and is
checkpointed: a lost executor or a repeated task leaves at most an unlisted file behind. A
task holds one record and a small dictionary sample at a time.

Defined results: a null payload is empty. Null ids and addresses are left out of the record
and read back as null. A record that fails a check is returned with the reason in
``problem``; what could not be read is null. Rows that repeat the largest id of equal
payloads are all written as responses.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
FILE_BYTES = 512 << 20
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
CHUNK = 1 << 20
ID_PREFIX = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, records long, bytes long"
RECORDS = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary, problem string"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI of any supported store."""
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def record_bytes(record_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record, a revisit if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{record_id}>" if record_id is not None else f"<{uuid.uuid4().urn}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>" if refers_to is not None else None),
        ("WARC-Profile", REVISIT_PROFILE if refers_to is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one file; the first records also train its dictionary."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.path, self.records = path, 0
        self._file = filesystem.open_output_stream(path)
        self._waiting: list[bytes] = []
        self._held = 0
        self._compress = None

    def add(self, record: bytes) -> None:
        self.records += 1
        if self._compress:
            self._file.write(self._compress(record))
            return
        self._waiting.append(record)
        self._held += len(record)
        if self._held >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self._waiting)
        except zstandard.ZstdError:  # too few or too uniform records: one of them serves as it is
            trained = zstandard.ZstdCompressionDict(self._waiting[0][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content = trained.as_bytes()
        self._file.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True).compress
        for record in self._waiting:
            self._file.write(self._compress(record))
        self._waiting = []

    def size(self) -> int:
        return self._file.tell()

    def close(self) -> None:
        if self._waiting:
            self._start()
        self._file.close()


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page below ``folder``; returns the files as ``(path, records, bytes)``."""
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    records = pages.select(F.col(record_id).alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload")).withColumn("digest", F.sha1("payload"))
    # One row per payload that occurs more than once, however many copies it has.
    repeated = (
        records.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", F.col("kept"))
    )
    rows = records.join(repeated, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        writer, task = None, TaskContext.get()
        done: list[tuple[str, int, int]] = []

        def finish() -> None:
            writer.close()
            done.append((writer.path, writer.records, filesystem.get_file_info(writer.path).size))

        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    writer = ArchiveWriter(filesystem, f"{root}/{task.partitionId():06d}-{len(done):04d}-{uuid.uuid4().hex}.warc.zst")
                writer.add(record_bytes(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"], date))
                if writer.size() >= FILE_BYTES:
                    finish()
                    writer = None
        if writer is not None:
            finish()
        columns = list(zip(*done)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["path", "records", "bytes"])

    return rows.mapInArrow(write, ARCHIVES).checkpoint()


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, with the dictionary of its leading frame."""
    head = stream.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("no dictionary frame in front")
    content = stream.read(size)
    if content[:4] == ZSTD_MAGIC:
        content = zstandard.ZstdDecompressor().decompress(content)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    frame, parts, rest = decoder.decompressobj(), [], b""
    while data := rest or stream.read(CHUNK):
        rest = b""
        parts.append(frame.decompress(data))
        if frame.eof:
            yield b"".join(parts)
            rest, frame, parts = frame.unused_data, decoder.decompressobj(), []
    if any(parts):
        raise ValueError("the last frame is cut off")


def parse_record(data: bytes) -> dict:
    """The fields of one record, or the reason why it cannot be trusted."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    inner = lambda name: fields[name].strip("<>").removeprefix(ID_PREFIX) if name in fields else None
    row = {
        "record_id": None if (inner("warc-record-id") or "urn:uuid:").startswith("urn:uuid:") else inner("warc-record-id"),
        "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"), "refers_to": inner("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    length = fields.get("content-length", "")
    if not found or not lines[0].startswith("WARC/1."):
        return row | {"problem": "no WARC header"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "length differs from the header"}
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if not found or not declared:
        return row | {"problem": "no HTTP header"}
    row["payload_bytes"] = int(declared[1])
    if row["record_type"] == "revisit":
        return row
    if len(payload) != row["payload_bytes"] or hashlib.sha1(payload).hexdigest() != row["payload_digest"]:
        return row | {"problem": "payload differs from its digest or length"}
    return row | {"payload": payload}


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """A row per record of the listed ``archives`` (a ``path`` column) of a store's ``folder``."""
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "url", "record_type", "refers_to")]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with filesystem.open_input_stream(path) as stream:
                    try:
                        for data in frames(stream):
                            rows.append(parse_record(data))
                            held += len(data)
                            if held >= 4 * CHUNK:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, held = [], 0
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append({"problem": f"{path}: {error}"})
                yield pa.RecordBatch.from_pylist(rows, schema)

    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(read, RECORDS)
