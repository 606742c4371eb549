"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a block that names its version, which fixes the
fields of the header line before each record: five in version 1, ten in
version 2. The last field is the length of the content that follows. From
these the converter makes what WARC asks for: a record id taken from the
file's name and the record's place in it, so that copies of a record have ids of
their own and every run gives the same ones, an ISO time stamp, a content type, and the SHA-1 of the payload
(what follows the HTTP header, if there is one).

Records with equal payloads of at least ``least_bytes`` become one ``response``
and ``revisit`` records that refer to it. Archives may be gzip-compressed,
as a whole or record by record. Damaged header lines raise an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by version of the archive.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORDS = "uri string, ip string, date string, mime string, record_id string, http string, payload binary, payload_digest string"
WARC_RECORDS = "record_id string, type string, uri string, date string, payload_digest string, payload_length long, refers_to string, payload binary"


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with the empty line that ends it, and the payload."""
    if content[:5] == b"HTTP/" and (end := content.find(b"\r\n\r\n")) >= 0:
        return content[: end + 4], content[end + 4 :]
    return b"", content


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(content: bytes, name: str = "") -> Iterator[dict]:
    """The records of one archive called ``name``, without the version block at its start."""
    file, fields = _opened(content), None
    while line := file.readline():
        if not line.strip():
            continue
        place = file.tell()
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        length = int(parts[-1])
        body = file.read(length)
        if len(body) != length:
            raise ValueError(f"archive ends inside the record of {parts[0]}")
        if fields is None:
            version = body.split(b" ", 1)[0].decode()
            if not parts[0].startswith("filedesc:") or version not in ARC_FIELDS:
                raise ValueError("not an ARC file of version 1 or 2")
            fields = ARC_FIELDS[version]
            continue
        if len(parts) != len(fields):
            raise ValueError(f"{len(parts)} fields in a header line, {len(fields)} expected")
        row = dict(zip(fields, parts))
        http, payload = _split_http(body)
        d = row["date"].ljust(14, "0")
        own = digest(payload)
        yield {
            "uri": row["url"], "ip": row["ip"], "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", "mime": row["mime"],
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join((name, str(place), row['url'], row['date'], own)))}",
            "http": http.decode("utf-8", "replace"), "payload": payload, "payload_digest": own,
        }


def parse_warc(content: bytes, name: str = "") -> Iterator[dict]:
    """Response, resource and revisit records of one WARC archive."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        _, payload = _split_http(file.read(int(fields["content-length"])))
        kind = fields["warc-type"]
        if kind in ("response", "resource", "revisit"):
            revisit = kind == "revisit"
            yield {
                "record_id": fields["warc-record-id"].strip("<>"), "type": kind, "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
                "payload_length": int(fields["x-payload-length"]) if revisit else len(payload),
                "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None, "payload": None if revisit else payload,
            }


def _read(spark: SparkSession, path: str, parse, schema: str, batch_bytes: int = 4 << 20) -> DataFrame:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, path in zip(batch.column("content"), batch.column("path")):
                rows, size = [], 0
                for row in parse(content.as_py(), path.as_py().rsplit("/", 1)[-1]):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, with what WARC needs to know about them."""
    return _read(spark, path, parse_arc, RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder; a revisit has the digest and length of the payload it refers to."""
    return _read(spark, path, parse_warc, WARC_RECORDS)


def write_warc(records: DataFrame, path: str, order: Column, least_bytes: int = 0) -> None:
    """Write records (as ``read_arc`` returns them) as gzip-compressed WARC files.

    ``order`` says which of the records with one payload is the response: the
    smallest; the record id decides between equals.
    """
    rows = records.withColumn("place", F.struct(order.alias("order"), "record_id"))
    large = F.octet_length("payload") >= least_bytes
    firsts = rows.where(large).groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(firsts.select("payload_digest", "first"), "payload_digest", "left")
    revisit = F.coalesce(large & (F.col("first") != F.col("place")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", F.col("payload").cast("string")))
    only = lambda *lines: F.when(revisit, F.concat(*lines)).otherwise(F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).when(F.col("http") != "", F.lit("response")).otherwise(F.lit("resource"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        only(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
            line("X-Payload-Length", F.octet_length("payload").cast("string")),
        ),
        line("Content-Type", F.when(F.col("http") != "", F.lit("application/http;msgtype=response")).otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a WARC record, as a line separator closes a line of text.
    write_text(rows.select(F.concat(header, block).alias("value")), path, "\r\n\r\n")


def write_text(rows: DataFrame, path: str, end: str) -> None:
    """Write a string column as gzip-compressed files, each value followed by ``end``."""
    rows.write.option("lineSep", end).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)
