"""Converting legacy ARC web archives to WARC.

An ARC file begins with a version block, whose body names the fields of the
header lines that follow: five in version 1, ten in version 2.  The last
field is the length of what follows the line.  Each record becomes a WARC
record with an identifier, an ISO timestamp, a type and digests.  Of records
with equal payloads one keeps its payload and the others refer to it.

Archives are folders of files that Spark writes and reads, so they may lie in
any store that it reaches.  A WARC record ends with two line ends, which the
text writer puts between rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.frames import broadcast_if_small
from tonality.session import ensure_checkpoint_dir

RECORD_END = "\r\n\r\n"
#: Records in a WARC file at most, since a file is read as a whole.
RECORDS_IN_FILE = 10_000
#: Fields of a header line by version of the archive.
FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
RECORD = (
    "record_id string, number long, url string, ip string, date string, type string, "
    "digest string, block_digest string, payload_bytes long, head binary, payload binary"
)
READ = "record_id string, number long, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """(header fields, block) of each record of an ARC file but its version
    block.  The last fields are split off first: a URL may hold spaces."""
    file, fields = _open(content), None
    while line := file.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "surrogateescape").rstrip("\r\n")
        if text.startswith("filedesc://"):
            block = file.read(int(text.rsplit(" ", 1)[1]))
            fields = FIELDS[block.split(b" ", 1)[0].decode()]
            continue
        if fields is None:
            raise ValueError("an ARC file must begin with its version block")
        header = dict(zip(fields, text.rsplit(" ", len(fields) - 1), strict=True))
        block = file.read(int(header["length"]))
        if len(block) < int(header["length"]):
            raise ValueError(f"the record of {header['url']} is shorter than it declares")
        yield header, block


def _http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and payload; what is no HTTP response
    is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    empty_line = re.search(rb"\r?\n\r?\n", block)
    end = empty_line.end() if empty_line else len(block)
    return block[:end], block[end:]


def _field(head: bytes, name: bytes) -> str | None:
    for line in head.splitlines():
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower():
            return value.strip().decode("latin-1")
    return None


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("content")


def read_arc(spark: SparkSession, folder: str, number_header: str, payloads: bool = True) -> DataFrame:
    """``RECORD`` for each record of the ARC files in ``folder``.  Records are
    numbered by the HTTP header ``number_header``, null where it is missing."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in RECORD.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for header, block in arc_records(content.as_py()):
                    head, payload = _http(block)
                    number, digest = _field(head, number_header.encode()), _sha1(payload)
                    at = header["date"].ljust(14, "0")
                    date = f"{at[:4]}-{at[4:6]}-{at[6:8]}T{at[8:10]}:{at[10:12]}:{at[12:14]}Z"
                    url = header["url"].encode("utf-8", "surrogateescape").decode("utf-8", "replace")
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {number} {digest}")
                    held.append(
                        (f"<urn:uuid:{name}>", int(number) if number else None, url, header["ip"], date,
                         header["type"], digest, _sha1(block) if payloads else None, len(payload),
                         head if payloads else None, payload if payloads else None)
                    )
                    size += len(block) if payloads else 100
                    if size > 1 << 22:
                        yield told()
                        held, size = [], 0
                if held:
                    yield told()

    return _files(spark, folder).mapInArrow(scan, RECORD)


def convert(spark: SparkSession, arc: str, warc: str, number_header: str, least_bytes: int = 0) -> None:
    """Write the records of the ARC files in ``arc`` as WARC files to ``warc``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest number is a response and the others revisit it.  Records
    without a number, and smaller ones, are responses.  A revisit keeps its
    HTTP head and tells the length and digest of the payload.
    """
    ensure_checkpoint_dir(spark)
    last = (
        read_arc(spark, arc, number_header, payloads=False)
        .where((F.col("payload_bytes") >= least_bytes) & F.col("number").isNotNull())
        .groupBy("digest")
        .agg(F.max(F.struct("number", "record_id")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "kept")
        .checkpoint()
    )
    full = read_arc(spark, arc, number_header).join(broadcast_if_small(last), "digest", "left")
    revisits = F.coalesce(
        (F.col("payload_bytes") >= least_bytes) & (F.col("kept.record_id") != F.col("record_id")) & F.col("number").isNotNull(),
        F.lit(False),
    )
    http = F.octet_length("head") > 0

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    length = F.octet_length("head") + F.when(revisits, 0).otherwise(F.octet_length("payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisits, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.col("kept.record_id")),
        )).otherwise(line("WARC-Block-Digest", F.lit("sha1:"), F.col("block_digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("type"))),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
    )
    nothing = F.lit("").cast("binary")
    record = F.concat(header.cast("binary"), F.col("head"), F.when(revisits, nothing).otherwise(F.col("payload")))
    full.select(record.cast("string").alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", RECORDS_IN_FILE).text(warc)


def read_warc(spark: SparkSession, folder: str, number_header: str) -> DataFrame:
    """``READ`` for each record of the WARC files in ``folder``.  Length and
    digest are those of the whole payload: computed from it where the record
    holds it, told by its header in a revisit."""
    names = [c.split()[0] for c in READ.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, file = [], _open(content.as_py())
                while line := file.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    fields = {}
                    while (line := file.readline().rstrip(b"\r\n")):
                        key, _, value = line.decode().partition(": ")
                        fields[key] = value
                    head, payload = _http(file.read(int(fields["Content-Length"])))
                    file.read(len(RECORD_END))
                    number, kind = _field(head, number_header.encode()), fields["WARC-Type"]
                    told = (
                        (int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        if kind == "revisit" else (len(payload), _sha1(payload))
                    )
                    rows.append((fields["WARC-Record-ID"], int(number) if number else None, kind, fields.get("WARC-Refers-To"), *told))
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return _files(spark, folder).mapInArrow(scan, READ)


def with_targets(records: DataFrame) -> DataFrame:
    """``records`` as from ``read_warc``, with the number of the record that a
    revisit refers to in place of its identifier."""
    responses = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("number").alias("target")
    )
    used = records.where("refers_to is not null").select("refers_to").distinct()
    targets = responses.join(used, "refers_to", "left_semi")
    return records.join(targets, "refers_to", "left").select(
        "number", "payload_bytes", "payload_digest", "record_type", F.col("target").alias("refers_to")
    )
