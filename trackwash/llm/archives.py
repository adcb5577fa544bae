"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

An ARC file begins with a record that names its version.  Every record has one
line of fields, which depend on the version and end with the length of what
follows.  The WARC record gets what ARC lacks: an identifier made from the place
in the archive, a timestamp with separators, a type, and digests.  Of records
with equal payloads one keeps it; the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's line, by version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
RECORDS_PER_FILE = 5_000
ARC_RECORDS = (
    "archive string, offset long, url string, ip string, date string, content_type string, http_head binary, "
    "payload binary, payload_digest string"
)
WARC_RECORDS = (
    "record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, "
    "refers_to string, http_head binary, payload binary"
)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head and payload of an HTTP response; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, mark, payload = block.partition(b"\r\n\r\n")
    return head + mark, payload


def parse_arc(data: bytes) -> Iterator[dict]:
    """Records of an ARC file, compressed or not, without the version record.

    A file that ends within a record raises ValueError, as does an unknown version.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, fields = 0, None
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        # Only the first field may hold blanks: old crawlers did not always escape them.
        size = int(line.rsplit(" ", 1)[1])
        block = data[end + 1 : end + 1 + size]
        if len(block) < size:
            raise ValueError(f"the archive ends within the record at byte {at}")
        if fields is None:
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown version of the ARC format: {version!r}")
            fields = ARC_FIELDS[version]
        else:
            record = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
            head, payload = _split_http(block)
            yield record | {"offset": at, "http_head": head, "payload": payload}
        at = end + 1 + size


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in ddl.split(", ")])


def arc_records(archives: DataFrame) -> DataFrame:
    """Records of whole ARC files ``path, content``, as Spark's ``binaryFile`` source reads them."""
    schema = _schema(ARC_RECORDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = [r | {"archive": path, "payload_digest": digest(r["payload"])} for r in parse_arc(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("path", "content").mapInArrow(parse, ARC_RECORDS)


def record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def _warc_date(date: str) -> str:
    """From the 14 digits of ARC; shorter dates are filled up with the earliest time."""
    return datetime.strptime(date + "00000101000000"[len(date) :], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def one_line(value: object) -> str:
    """The value with control characters as in URLs, since a line feed would end its field."""
    return _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", str(value))


def _warc_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {one_line(value)}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str, *order: str, min_payload: int = 0) -> None:
    """Write rows of ``arc_records`` as WARC files.

    Of records with equal payloads of at least ``min_payload`` bytes, the first by
    the columns ``order`` (nulls last), then by place in the archives, is the
    response, and the others revisit it.
    """
    place = F.struct(*(x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))), "archive", "offset")
    first = records.groupBy("payload_digest").agg(F.min(place).alias("first"))
    marked = records.join(first, "payload_digest").select(
        *ARC_COLUMNS, F.col("first.archive").alias("first_archive"), F.col("first.offset").alias("first_offset")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                own, original = (record_id(r[f"{of}archive"], r[f"{of}offset"]) for of in ("", "first_"))
                revisit = own != original and len(r["payload"]) >= min_payload
                block = r["http_head"] if revisit else r["http_head"] + r["payload"]
                out.append(_warc_record({
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": own,
                    "WARC-Date": _warc_date(r["date"]),
                    "WARC-Target-URI": r["url"],
                    "WARC-IP-Address": r["ip"],
                    "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                    "WARC-Block-Digest": f"sha1:{digest(block)}",
                    "WARC-Refers-To": original if revisit else None,
                    "WARC-Profile": PROFILE if revisit else None,
                    "WARC-Truncated": "length" if revisit else None,
                    "X-Payload-Length": len(r["payload"]),
                    "Content-Type": "application/http; msgtype=response" if r["http_head"] else r["content_type"],
                }, block)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    # The writer of text lines adds the last line feed of every record.
    written = marked.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    written.write.options(lineSep="\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


ARC_COLUMNS = _schema(ARC_RECORDS).names


def parse_warc(data: bytes) -> Iterator[dict]:
    """Responses and revisits of a WARC file, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        if fields["warc-type"] in ("response", "revisit"):
            head, payload = _split_http(data[end + 4 : end + 4 + size])
            yield {
                "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "payload_digest": fields.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
                "payload_bytes": int(fields.get("x-payload-length", len(payload))),
                "refers_to": fields.get("warc-refers-to"), "http_head": head, "payload": payload,
            }
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all WARC files in a folder; a revisit has no payload of its own."""
    schema = _schema(WARC_RECORDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(parse_warc(content.as_py())), schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, WARC_RECORDS)
