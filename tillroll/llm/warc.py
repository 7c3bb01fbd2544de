"""Web archives (WARC 1.1): written by Spark's text writer, read back whole.

A record ends with two line breaks, which are the text writer's separator here, so
archives go to any storage that Spark can write, and a lost task leaves no half
archive behind.  Payloads are sent in chunks, as servers send them.  Records with long blocks are cut
into segments, each a record of its own.

The reader streams through archives of any size.  Segments are grouped by the
record that they continue, put in order and checked against the total length that the
last one states; then the chunked framing is taken off the payload.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of a record's block; longer ones go on in the next record.
SEGMENT_BYTES = 1 << 14
# Bytes that a server sends at once.
CHUNK_BYTES = 1 << 12

BREAK = b"\r\n"
RECORD_END = b"\r\n\r\n"

_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i : i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = body.find(BREAK, at)
        if end < 0:
            return None
        digits = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", digits):
            return None
        size, start = int(digits, 16), end + 2
        if not size:
            return b"".join(parts)
        if body[start + size : start + size + 2] != BREAK:
            return None
        parts.append(body[start : start + size])
        at = start + size + 2


def _head(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "".join([first, "\r\n", *(f"{name}: {value}\r\n" for name, value in fields if value is not None), "\r\n"]).encode()


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str, segment: int = SEGMENT_BYTES) -> list[bytes]:
    """The records, without their ends, that hold one page: a revisit or a response in segments."""
    digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
    about = [
        ("WARC-Date", date), ("WARC-Target-URI", url and _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", digest), ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        block = _head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        own = [("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", profile)]
        return [_head("WARC/1.1", [*own, *about, ("Content-Length", len(block))]) + block]
    block = _head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Transfer-Encoding", "chunked")]) + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    records = []
    for number, part in enumerate(parts, 1):
        own = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), *about]
        if number > 1:
            own = [
                ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}#{number}>"), ("WARC-Date", date),
                ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Total-Length", len(block) if number == len(parts) else None),
            ]
        own += [("WARC-Segment-Number", number if len(parts) > 1 else None), ("Content-Length", len(part))]
        records.append(_head("WARC/1.1", own) + part)
    return records


def refer_to_copies(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (record_id, payload, sequence, ...) with ``refers_to``: the record that holds the same payload.

    Of equal payloads of ``least_bytes`` or more, the row with the largest ``sequence``
    keeps its payload, and the others refer to it.  All others, and rows without a
    sequence, have NULL.
    """
    digest = F.sha1("payload")
    long_enough = F.octet_length("payload") >= least_bytes
    newest = pages.where(long_enough).groupBy(digest.alias("_digest")).agg(
        F.max(F.struct("sequence", "record_id")).alias("_newest"), F.count(F.lit(1)).alias("_copies")
    ).where("_copies > 1").drop("_copies")
    joined = pages.withColumn("_key", F.when(long_enough, digest)).join(newest, F.col("_key") == F.col("_digest"), "left")
    refers_to = F.when(F.col("sequence") < F.col("_newest.sequence"), F.col("_newest.record_id"))
    return joined.withColumn("refers_to", refers_to).drop("_key", "_digest", "_newest")


def write_warc(pages: DataFrame, path: str, date: str) -> None:
    """Write ``pages`` (record_id, url, payload, refers_to) as gzip-compressed archives below ``path``, one a task.

    ``record_id`` is a URI that names one payload; ``date`` is the capture's time
    in ISO 8601.  Rows with ``refers_to`` become revisit records.  A NULL payload
    is empty and a NULL url left out.
    """

    def build(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "refers_to")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for i, url, payload, to in rows for r in page_records(i, url, payload or b"", to, date)], pa.binary())], ["record"]
            )

    records = pages.select("record_id", "url", F.col("payload").cast("binary"), "refers_to").mapInArrow(build, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


_RECORD = [
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
    ("origin", pa.string()), ("number", pa.int64()), ("total", pa.int64()), ("block", pa.binary()),
]


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(fields: dict[str, str], block: bytes) -> tuple:
    own, refers_to, origin = (fields.get(f"warc-{name}", "").strip("<>") or None for name in ("record-id", "refers-to", "segment-origin-id"))
    number, total = (int(fields[name]) if name in fields else None for name in ("warc-segment-number", "warc-segment-total-length"))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return own, fields.get("warc-type"), fields.get("warc-target-uri"), refers_to, digest, origin or own, number, total, block


def _parse(batches):
    """Records from the pieces of archives that lie between record ends, in order."""
    data, archive = b"", None
    for batch in batches:
        found, pieces = [], batch.column("piece").to_pylist()
        archives = batch.column("archive").to_pylist()
        cuts = [i for i in range(len(pieces)) if i == 0 or archives[i] != archives[i - 1]]
        for low, high in zip(cuts, [*cuts[1:], len(pieces)]):
            if archives[low] != archive:
                data, archive = b"", archives[low]
            data, at = b"".join([data, *(part for piece in pieces[low:high] for part in (piece, RECORD_END))]), 0
            while (end := data.find(RECORD_END, at)) >= 0:
                fields = _fields(data[at:end].lstrip())
                start = end + 4
                stop = start + int(fields.get("content-length", 0))
                if len(data) < stop + 4:
                    break
                if "warc-type" in fields:
                    found.append(_record(fields, data[start:stop]))
                at = stop + 4
            data = data[at:]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, (_, t) in enumerate(_RECORD)], [n for n, _ in _RECORD])


def http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP response, None if it is cut off, and the length that its header states."""
    head, _, body = block.partition(RECORD_END)
    fields = _fields(head)
    stated = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
    if fields.get("transfer-encoding", "").lower() == "chunked":
        return unchunked(body), stated
    return (body if stated in (None, len(body)) else None), stated


def _decode(batches):
    """One row per whole record from rows with all its segments."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            segments = sorted(row["segments"], key=lambda s: s["number"])
            # A record that is stored several times has each of its segments as often.
            copies = sum(s["number"] == 1 for s in segments) or 1
            for one in (segments[i::copies] for i in range(copies)):
                block, first = b"".join(s["block"] for s in one), one[0]
                whole = [s["number"] for s in one] == list(range(1, len(one) + 1)) and (
                    one[-1]["total"] == len(block) or len(one) == 1 and not first["segmented"]
                )
                payload, size = http_payload(block) if whole else (None, None)
                digest = first["digest"]
                if first["record_type"] == "revisit":
                    payload = None
                elif payload is not None:
                    size, own = len(payload), hashlib.sha1(payload).hexdigest()
                    whole, digest = digest in (None, own), own
                else:
                    whole, size = False, None
                rows.append((row["origin"], first["record_type"], first["url"], first["refers_to"], payload, size, digest, whole))
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = ["record_id", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest", "whole"]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the gzip-compressed archives below ``path``.

    Returns record_id, record_type, url, refers_to, payload, payload_bytes,
    payload_digest (hexadecimal SHA-1) and whole.  Revisits have no payload, and the length
    and digest that they state.  A record with missing segments, a wrong total
    length, broken framing or another digest than it states has ``whole`` false; its payload is NULL unless only the digest is wrong.

    Archives are read twice: once for whole records and once for segments, so that only segments are shuffled.
    """
    pieces = spark.read.option("lineSep", RECORD_END.decode()).text(path).select(
        F.col("value").cast("binary").alias("piece"), F.xxhash64("_metadata.file_path").alias("archive")
    )
    records = pieces.mapInArrow(_parse, ", ".join(f"{n} {'long' if t == pa.int64() else t}" for n, t in _RECORD))
    records = records.where(F.col("record_type").isin("response", "revisit", "continuation"))
    segment = F.struct(
        F.coalesce("number", F.lit(1)).alias("number"), F.col("number").isNotNull().alias("segmented"), "total", "block",
        "record_type", "url", "refers_to", "digest",
    )
    single = records.where("number IS NULL").select("origin", F.array(segment).alias("segments"))
    grouped = records.where("number IS NOT NULL").groupBy("origin").agg(F.collect_list(segment).alias("segments"))
    return single.union(grouped).mapInArrow(
        _decode, "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string, whole boolean"
    )
