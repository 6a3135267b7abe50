"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file starts with a version block that names the fields of each record's
header line: five in version 1, ten in version 2.  The declared length says where a
record ends; behind a damaged header the next good one is looked for.  The converter derives what WARC asks for and ARC lacks: stable
record identifiers, ISO timestamps, record types and digests.  Records whose payload
occurred before become revisit records without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.tables import sized, written
from skein.session import scratch_path

#: Header fields after the URL, by ARC version.
ARC_FIELDS = {1: ("ip", "date", "type", "length"),
              2: ("ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length")}
#: Records of one WARC file, at most.
FILE_RECORDS = 4_000

_END = "\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(line: bytes, names: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of a record's header line; nothing if they do not fit the version."""
    values = line.decode("utf-8", "replace").strip().rsplit(" ", len(names))
    if len(values) != len(names) + 1 or not values[-1].isdecimal() or not values[2].isdecimal():
        return None
    return dict(zip(("url", *names), values, strict=True))


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes | str]]:
    """``(offset, header, block)`` of every record of an ARC file, gzipped or not, without the version block.

    Where a header does not fit the version, or declares more bytes than there are, the
    next line that is a header is looked for.  What lies between comes as ``(offset, None,
    reason)``.
    """
    if content.startswith(b"\x1f\x8b"):
        content = unpacked(content)
    first = content[:content.find(b"\n")]
    names, at, lost = ARC_FIELDS[2 if first.count(b" ") >= 9 else 1], 0, False
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        head = _header(content[at:end], names)
        if head and end + int(head["length"]) < len(content) + (not int(head["length"])):
            block = content[end + 1:end + 1 + int(head["length"])]
            if at == 0 and head["url"].startswith("filedesc:"):
                names = ARC_FIELDS.get(int(block[:1]) if block[:1].isdigit() else 1, names)
            else:
                yield at, head, block
            at, lost = end + 1 + len(block), False
        else:
            if content[at:end].strip() and not lost:
                yield at, None, "cut off" if head else "no header"
                lost = True
            at = end + 1


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Headers (with the empty line) and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(block.find(e) + len(e)) for e in (b"\r\n\r\n", b"\n\n") if e in block]
    cut = min(ends, default=len(block))
    return block[:cut], block[cut:]


def http_field(headers: bytes, name: str) -> str | None:
    """The value of an HTTP header field, if there is one."""
    for line in headers.decode("latin-1").splitlines()[1:]:
        key, colon, value = line.partition(":")
        if colon and key.strip().lower() == name.lower():
            return value.strip()
    return None


def unread_parts(archives: DataFrame) -> DataFrame:
    """``(name, offset, reason)`` of the parts of ARC files (``name``, binary ``content``) that ``convert`` leaves out."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content"), strict=True):
                rows = [(at, why) for at, head, why in arc_records(content.as_py() or b"") if head is None]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                                                  pa.array([r[1] for r in rows], pa.string())], ["name", "offset", "reason"])

    return archives.select("name", "content").mapInArrow(of, "name string, offset long, reason string")


def convert(archives: DataFrame, order_field: str | None = None) -> DataFrame:
    """The records of ARC files (``name``, binary ``content``) as ``record_id``, ``rank``, ``digest``, ``fields`` (WARC header
    lines), ``http`` and ``payload``.

    ``rank`` decides which of several equal payloads is kept: the number in the HTTP
    header field ``order_field``, else the capture date.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content"), strict=True):
                rows = []
                for offset, head, block in arc_records(content.as_py() or b""):
                    if head is None:
                        continue
                    http, payload = http_parts(block)
                    made = digest(payload)
                    record = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}"
                    day = head["date"].ljust(14, "0")
                    when = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
                    fields = [f"WARC-Record-ID: <{record}>", f"WARC-Date: {when}", f"WARC-Target-URI: {head['url']}",
                              f"WARC-IP-Address: {head['ip']}", f"WARC-Payload-Digest: sha1:{made}",
                              f"Content-Type: {'application/http; msgtype=response' if http else head['type']}"]
                    rank = (http_field(http, order_field) if order_field else day) or ""
                    rows.append((record, int(rank) if rank.lstrip("-").isdigit() else None, made, "\r\n".join(fields), http, payload))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary()))],
                    ["record_id", "rank", "digest", "fields", "http", "payload"])

    return archives.select("name", "content").mapInArrow(
        of, "record_id string, rank long, digest string, fields string, http binary, payload binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted ``records`` as gzipped WARC files under ``path``.

    Of the records with one digest, that with the smallest rank (then record_id; a
    missing rank comes last) is a response.  The others are revisits: they refer to
    it and keep only their HTTP headers.
    """
    rank = F.struct(F.col("rank").isNull(), "rank", "record_id")
    first = records.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = sized(written(first.select("digest", F.col("first.record_id").alias("first_id")), "repeated-payloads"))
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    kind = F.when(again, F.concat(
        F.lit(f"WARC-Type: revisit\r\nWARC-Profile: {_SAME}\r\nWARC-Refers-To: <"), "first_id", F.lit(">"))).otherwise(
        F.lit("WARC-Type: response"))
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), kind, "fields", F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    whole = records.join(first, "digest", "left").withColumn("block", block).select(
        F.concat(F.encode(F.concat(lines, F.lit(_END)), "utf-8"), "block").cast("string").alias("value"))
    whole.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields by lower-case name, block)`` of every record of an unpacked WARC file."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + length]
        at = end + 4 + length + 4


def unpacked(content: bytes) -> bytes:
    """A gzip file's content; it may have several members.  It ends where the file is damaged."""
    out = []
    while content:
        member = zlib.decompressobj(31)
        try:
            out.append(member.decompress(content))
        except zlib.error:
            break
        content = member.unused_data
    return b"".join(out)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped WARC files under ``path``: ``record_id``, ``type``, ``refers_to_id``, ``url``, ``date``,
    ``digest``, ``http`` (headers as text) and ``payload`` (binary; null for revisits)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for f, block in warc_records(unpacked(content.as_py())):
                    http, payload = http_parts(block)
                    revisit = f["warc-type"] == "revisit"
                    rows.append((f["warc-record-id"].strip("<>"), f["warc-type"], f.get("warc-refers-to", "").strip("<>") or None,
                                 f.get("warc-target-uri"), f.get("warc-date"), f["warc-payload-digest"].removeprefix("sha1:"),
                                 http.decode("latin-1"), None if revisit else payload))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i == 7 else pa.string())
                                                  for i in range(8)], names)

    names = ["record_id", "type", "refers_to_id", "url", "date", "digest", "http", "payload"]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(of, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def rewritten(archives: DataFrame, id_field: str) -> DataFrame:
    """Convert ARC files to WARC files in the scratch folder, read them back and describe each record.

    ``id_field`` names the HTTP header field that identifies a capture by number.
    Returns ``page_id`` (that number), ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (the response's page_id for a revisit, else null).  The length of a
    revisit's payload comes from its HTTP headers.
    """
    spark = archives.sparkSession
    path = scratch_path(spark, "warc")
    write_warc(convert(archives, id_field), path)
    field = lambda name: F.regexp_extract("http", rf"(?i)\n{name}: *(-?[0-9]+)", 1).try_cast("long")
    records = read_warc(spark, path).select(
        "record_id", "type", "refers_to_id", "digest", field(id_field).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), field("Content-Length")).alias("bytes"))
    records = written(records, "warc-records")
    targets = records.where("type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    return records.join(targets, "refers_to_id", "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")
