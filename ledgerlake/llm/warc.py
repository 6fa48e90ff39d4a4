"""Web archives (WARC): written through Spark's own file commit, read by byte ranges.

Each record is a gzip member of its own. The reader cuts the files into ranges; a task looks for the
gzip magic from its range's start, takes a find for a record only if it decodes to a WARC header, and
owns the records that start inside its range, wherever they end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches
from ledgerlake.llm.linking import look_up

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RANGE_BYTES = 32 * 1024 * 1024
SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as gzip members; the last byte is always zero."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to else payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", uri) if uri is not None else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def link_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` (record_id, target_uri, payload, rank) with ``refers_to``: of equal payloads of at least

    ``least_bytes``, the record of the highest rank is kept whole and the others refer to it.
    """
    digested = records.withColumn("_digest", F.sha1("payload"))
    first = F.max(F.struct("rank", "record_id")).alias("_first")
    groups = digested.where(F.length("payload") >= least_bytes).groupBy("_digest").agg(first, F.count("*").alias("_n"))
    groups = groups.where("_n > 1").select("_digest", F.col("_first.record_id").alias("_kept")).checkpoint()
    joined = look_up(digested, groups, ["_digest"], F.col("record_id"))
    return joined.select(*records.columns, F.when(F.col("_kept") != F.col("record_id"), F.col("_kept")).alias("refers_to"))


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``records`` (record_id, target_uri, payload, refers_to) as archives to the new folder ``path``.

    The files go through Spark's text writer, so that only committed tasks leave any: every record
    ends in a zero byte, which the writer puts there as its line end.
    """
    bound_batches(records.sparkSession)

    def encode(ids: pa.Array, uris: pa.Array, payloads: pa.Array, others: pa.Array) -> pa.Array:
        columns = (x.to_pylist() for x in (ids, uris, payloads, others))
        return pa.array([_record(i, u, p or b"", o, date)[:-1] for i, u, p, o in zip(*columns, strict=True)], pa.binary())

    encoded = F.arrow_udf(encode, "binary")("record_id", "target_uri", "payload", "refers_to")
    records.select(encoded.cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(block),
        "payload_bytes": int(size) if size and size.isdigit() else len(block),
        "payload": None if fields.get("warc-type") == "revisit" else block,
    }


def _member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``start``, and where the member ends; None if there is none."""
    file.seek(start)
    unzip, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unzip.eof:
            if not (block := file.read(BLOCK if parts else 1 << 14)):
                return None
            read += len(block)
            parts.append(unzip.decompress(block))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), start + read - len(unzip.unused_data)


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """The records that start at a byte from ``start`` to before ``end``."""
    position = start
    while position < end:
        file.seek(position)
        window = file.read(min(BLOCK, end - position) + len(MAGIC) - 1)
        if len(window) < len(MAGIC):
            return
        if (place := window.find(MAGIC)) < 0:
            position += len(window) - len(MAGIC) + 1
            continue
        position += place
        if found := _member(file, position):
            yield _parse(found[0])
            position = found[1]
        else:
            position += 1


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives under ``path``, as ``SCHEMA``; a revisit has no payload, but its size and digest.

    The executors must reach ``path`` through a file system that Arrow opens.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"))
    ranges = ranges.repartition(max(ranges.count(), 1))  # a task each: their rows are too small for Spark to judge the work by

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in SCHEMA.split(", "))])
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", row["path"]))
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in(file, row["start"], row["start"] + range_bytes):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size > BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, SCHEMA)
