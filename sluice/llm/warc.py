"""WARC archives: a writer with revisit records and a splittable reader.

Every record is a gzip member of its own. A reading task gets a byte range of a
file, looks for the gzip magic number, and accepts a place only if what it
decompresses begins like a WARC record. It owns the records that start in its
range and reads the last one past the range's end.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_dir, stored

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS = "record_id string, record_type string, uri string, refers_to string, digest string, payload binary"


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, for any scheme that Arrow knows."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def with_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to records (record_id, uri, payload).

    Of records whose payloads are equal and have at least ``least_bytes``, the
    one with the least record_id keeps its payload; the others refer to it.
    A null payload is an empty one.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = records.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    large = records.where(F.octet_length("payload") >= least_bytes).select("digest", "record_id")
    repeated = large.groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return records.join(stored(repeated, "repeated"), "digest", "left").withColumn("refers_to", refers).drop("first")


def _member(record_id, uri, refers_to, digest: str, payload: bytes, level: int) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    body = _HTTP % len(payload) + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Payload-Digest: sha256:{digest}"]
    if uri is not None:  # a line break would end the header
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Write records (record_id, uri, payload, digest, refers_to) as one archive for each partition.

    Returns the files written: (path, n_bytes). ``folder`` must be one that all
    executors share. An archive appears under its name only when complete, so a
    repeated task replaces it whole. An empty partition writes no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        fs.create_dir(base, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}.warc.gz"
        size, part = 0, f"{base}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    size += out.write(_member(*[x.as_py() for x in row], level))
        if size:
            fs.move(part, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_bytes": [size]})
        else:
            fs.delete_file(part)

    columns = [F.col("record_id").cast("string"), "uri", F.col("refers_to").cast("string"), "digest", "payload"]
    return stored(records.select(*columns).mapInArrow(write, "path string, n_bytes long"), "archives")


def _unpack(f, at: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The gzip member at a place and where it ends, or only its first ``most`` bytes; None if there is none."""
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    f.seek(at)
    try:
        while not unpacker.eof and (most is None or size < most) and (data := f.read(_CHUNK if most is None else 4096)):
            at += len(data)
            parts.append(unpacker.decompress(data, 0 if most is None else most))
            size += len(parts[-1])
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpacker.unused_data)


def _starts_record(f, at: int) -> bool:
    head = _unpack(f, at, 5)
    return head is not None and head[0].startswith(b"WARC/")


def _next_record(f, at: int, end: int) -> int | None:
    """Where the first record that starts in [at, end) starts."""
    while at < end:
        f.seek(at)
        data = f.read(min(_CHUNK, end - at) + len(_MAGIC) - 1)
        found = -1
        while (found := data.find(_MAGIC, found + 1)) >= 0:
            if _starts_record(f, at + found):
                return at + found
        at += _CHUNK
    return None


def _parsed(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    body = body[: int(fields.get("content-length", len(body)))]
    name = lambda key: re.sub("^<(urn:record:)?|>$", "", fields[key]) if key in fields else None
    http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": name("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload": body.partition(b"\r\n\r\n")[2] if http else body,
    }


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Records of archives (path, n_bytes): record_id, record_type, uri, refers_to, digest, payload.

    A task reads ``split_bytes`` of a file, so one large archive is read by many
    tasks. Bytes that begin no record are skipped up to the next one that does.
    Memory holds one batch of records. A revisit record has an empty payload.
    """
    splits = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(split_bytes).cast("long"))))
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in re.findall(r"(\w+) \w+", _RECORDS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
            fs, name = _open(path)
            rows, held, end = [], 0, start + split_bytes
            with fs.open_input_file(name) as f:
                at = _next_record(f, start, end)
                while at is not None:
                    record, after = _unpack(f, at)
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                    at = _next_record(f, after, end)
            yield pa.RecordBatch.from_pylist(rows, schema)

    count = splits.count()
    return splits.select("path", "start").repartition(max(1, count)).mapInArrow(read, _RECORDS)


def resolved(read: DataFrame) -> DataFrame:
    """Give revisits the payload facts of the record that they refer to.

    ``read`` has page_id, record_type, refers_to and the facts payload_bytes and
    payload_digest of the payload that was read.
    """
    read = stored(read, "records")
    facts = ["payload_bytes", "payload_digest"]
    revisits = read.where("record_type = 'revisit'").drop(*facts)
    first = read.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
    first = first.select(F.col("page_id").alias("refers_to"), *facts)
    columns = ["page_id", *facts, "record_type", "refers_to"]
    return read.where("record_type <> 'revisit'").select(columns).union(revisits.join(first, "refers_to").select(columns))


def archived(records: DataFrame, name: str = "archives") -> DataFrame:
    """Write records (record_id, uri, payload) to archives in the shared folder and read them back."""
    folder = scratch_dir(records.sparkSession, name)
    return read_archives(write_archives(with_revisits(records), folder))
