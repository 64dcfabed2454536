"""Web archives (WARC 1.1): writing with revisits and segments, and reading them back.

Payloads that were archived before become ``revisit`` records, which name the record they
repeat. Records longer than a segment are cut: the first part is the ``response`` and each
further part a ``continuation`` with the first part's id and its own segment number. Bodies
are sent in chunked transfer framing.

The reader takes one record after another from each file by its stated length, so that no
archive is unpacked as a whole. It brings the segments of a record together, puts them in
order, checks the total length, and removes the framing.

Nulls are archived as empty payloads. Any text is allowed in a payload, also one that looks
like a record. An empty table gives archives without records. Rows with a null key are never
revisits, and record ids must be unique. Other columns are left out of the archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CHUNK = 4096
#: Records in one file, and bytes of a record in one segment.
FILE_RECORDS = 5_000
SEGMENT_BYTES = 32_768
#: Bytes of records that a reader hands on together.
BATCH_BYTES = 16 << 20
RECORD = "record_id string, type string, url string, refers_to string, digest string, segment int, origin string, total bigint, block binary"


def base32_sha1(payload: bytes) -> str:
    """The digest that WARC headers have."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_revisits(df: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``key`` with an equal payload, null for that row itself.

    Payloads under ``least_bytes`` are never revisits. Only keys and digests are shuffled to
    find repeats, and payloads that differ are told apart by two digests and their length.
    """
    column = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = df.select(F.col(key).alias("_key"), F.sha2(column, 256).alias("a"), F.xxhash64(column).alias("b"), F.octet_length(column).alias("n")).where(F.col("n") >= least_bytes)
    first = rows.groupBy("a", "b", "n").agg(F.min("_key").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeats = rows.join(first, ["a", "b", "n"]).where("_key <> refers_to").select("_key", "refers_to")
    return df.join(repeats, df[key] == repeats["_key"], "left").drop("_key")


def _chunked(body: bytes) -> bytes:
    parts = (body[i : i + CHUNK] for i in range(0, len(body), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """Remove chunked transfer framing; sizes may have extensions, and trailers are left out."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(framed) < line + 4 + size:
            raise ValueError("the last chunk is cut off")
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}{END}".encode() + block


def records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one payload, without the blank lines that end a record."""
    digest = "sha1:" + base32_sha1(payload)
    target = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    common = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": digest, "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile}, http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        yield _record(
            {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}/{number}>", "WARC-Date": date, "WARC-Target-URI": target, "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number, **last},
            part,
        )


def write_archives(df: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES, file_records: int = FILE_RECORDS, compression: str = "gzip") -> None:
    """Write columns ``record_id``, ``url``, ``payload`` (text) and ``refers_to`` (a record id or null) as archives.

    Spark's text writer puts the blank lines that end a WARC record after each row, so the
    files can go to any file system that Spark writes to. It compresses each file as a whole.
    For readers that want every record compressed on its own, write with ``compression="none"``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("record_id", "url", "payload", "refers_to"))
            made = [r for i, url, payload, refers in zip(*columns) for r in records(i, url, payload or b"", refers, date, segment_bytes)]
            yield pa.RecordBatch.from_pydict({"value": pa.array(made, pa.binary())})

    (
        df.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
        .mapInArrow(rows, "value binary")
        .select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", END)
        .option("compression", compression)
        .option("maxRecordsPerFile", file_records)
        .text(path)
    )


def _cut_off() -> NoReturn:
    raise ValueError("the last record is cut off")


def parse(archive: BinaryIO) -> Iterator[dict]:
    """The records of an uncompressed archive, each read when it is asked for."""
    while line := archive.readline():
        if line == b"\r\n":  # between records
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        lines = [text.decode("utf-8", "replace") for text in iter(archive.readline, b"\r\n") if text or _cut_off()]
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(head["content-length"])
        block = archive.read(size)
        if len(block) < size:
            _cut_off()
        bare = lambda name: head[name].strip("<>") if name in head else None
        yield {
            "record_id": bare("warc-record-id"),
            "type": head["warc-type"],
            "url": bare("warc-target-uri"),
            "refers_to": bare("warc-refers-to"),
            "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "segment": int(head.get("warc-segment-number", 0)),
            "origin": bare("warc-segment-origin-id"),
            "total": int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None,
            "block": block,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: ``record_id``, ``type``, ``url``, ``refers_to``, ``digest``, ``payload_bytes`` and ``payload``.

    A revisit has no payload of its own; its ``payload_bytes`` is the length it states. A
    record with a missing segment, a wrong total length or a wrong digest is an error.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, t) for n, t in zip("record_id type url refers_to digest segment origin total block".split(), [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()])])
        held, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                packed = io.BytesIO(content.as_py())
                archive = gzip.GzipFile(fileobj=packed) if packed.getbuffer()[:2] == b"\x1f\x8b" else packed
                for record in parse(archive):
                    held.append(record)
                    size += len(record["block"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,txt,warc}").load(path).select("content").mapInArrow(split, RECORD)
    part = F.col("segment") > 0
    fields = ["record_id", "type", "url", "refers_to", "digest"]
    joined = (
        found.where(part)
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in fields[1:]],
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
            F.max("total").alias("total"),
        )
        .withColumn("bytes", F.expr("aggregate(segments, 0L, (sum, s) -> sum + octet_length(s.block))"))
        .withColumn("complete", (F.col("bytes") == F.col("total")) & (F.element_at("segments", -1)["segment"] == F.size("segments")))
        .select(*fields, F.when(F.coalesce("complete", F.lit(False)), F.col("segments.block")).otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "record_id"))).alias("blocks"))
    )

    @F.arrow_udf("struct<payload:binary,payload_bytes:bigint>")
    def body(blocks: pa.Array, digests: pa.Array, kinds: pa.Array) -> pa.Array:
        result = []
        for segments, digest, kind in zip(blocks, digests.to_pylist(), kinds.to_pylist()):
            head, _, rest = b"".join(segments.as_py()).partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
            if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head):
                rest = unchunked(rest)
            if digest and kind != "revisit" and base32_sha1(rest) != digest:
                raise ValueError("a payload doesn't have its stated digest")
            result.append({"payload": rest, "payload_bytes": int(stated[1]) if stated and not rest else len(rest)})
        return pa.array(result, pa.struct([("payload", pa.binary()), ("payload_bytes", pa.int64())]))

    whole = found.where(~part).select(*fields, F.array("block").alias("blocks")).union(joined).withColumn("body", body("blocks", "digest", "type"))
    return whole.select(*fields, "body.payload_bytes", F.when(F.col("type") != "revisit", F.col("body.payload")).alias("payload"))
