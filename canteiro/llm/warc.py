"""Writing web pages to WARC archives and reading archives in parallel.

Every record is a gzip member of its own. A reader task gets a byte range of
an archive, looks for the gzip magic, takes a member for a record once its
header decodes, and owns the records that start inside its range, reading on
past the end for the last one. So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
RECORD_ID = "<urn:page:{}>"
RECORDS = ("archive string, offset long, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host of the file system it lies in."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^file:/+", "file:///", qualified)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit that holds only
    the HTTP header if the payload stands in record ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {RECORD_ID.format(page_id)}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        header.append("WARC-Target-URI: " + re.sub(r"\s", "%20", uri))
    if refers_to is not None:
        header += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page under ``folder`` and return the archives
    written: ``archive`` and ``size``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id becomes a response and the others revisit it. A null page body
    is an empty payload, a null address is left out, a null id is written as
    ``None``; rows that repeat id and payload are alike. ``folder`` must be
    reachable from every executor; one without a scheme lies in Spark's default
    file system, and ``archive`` is always a full address. A repeated task writes a file of
    a new name, and only files of successful tasks are returned.
    """
    from pyspark import TaskContext
    folder = full_address(pages.sparkSession, folder)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.filter(F.length("payload") >= least_bytes).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    revisits = (large.join(first.filter("copies > 1").drop("copies"), "digest")
                .filter(F.col("id") != F.col("refers_to")).distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as archive:
            for batch in batches:
                for page_id, uri, payload, refers_to in zip(*batch.columns):
                    archive.write(warc_record(page_id.as_py(), uri.as_py(), payload.as_py(), refers_to.as_py(), date))
            size = archive.tell()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "size": [size]})

    return (rows.join(revisits, ["id", "digest"], "left").select("id", "uri", "payload", "refers_to")
            .mapInArrow(write, "archive string, size long").checkpoint())


def decode_member(archive: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """The content of the WARC record whose gzip member starts at ``offset``
    and the offset after it; ``None`` if no record starts there."""
    archive.seek(offset)
    unpacker, content, read = zlib.decompressobj(31), bytearray(), 0
    while not unpacker.eof:
        chunk = archive.read(CHUNK)
        if not chunk:
            if content.startswith(b"WARC/"):
                raise EOFError(f"the record at byte {offset} is cut off")
            return None
        read += len(chunk)
        try:
            content += unpacker.decompress(chunk)
        except zlib.error:
            return None
        if len(content) >= 5 and not content.startswith(b"WARC/"):
            return None
    return (bytes(content), offset + read - len(unpacker.unused_data)) if content.startswith(b"WARC/") else None


def records_starting_in(archive: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record that starts in ``start``..``end``."""
    at = start
    while at < end:
        archive.seek(at)
        window = archive.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        record = decode_member(archive, at + found)
        if record is None:
            at += found + 1
        else:
            yield at + found, record[0]
            at = record[1]


def parse_record(content: bytes) -> dict[str, object]:
    """Header fields and HTTP payload of a record; a revisit has no payload,
    and its size is that which the HTTP header states."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {"record_type": fields["warc-type"], "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
            else payload_digest(payload),
            "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
            "payload": None if revisit else payload}


def read_warc(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of the archives (``archive`` path, ``size``).

    Each range of ``range_bytes`` is read by itself. Responses carry their
    payload and its computed digest, revisits the digest and size they state.
    An archive that ends inside a record fails the job; no archives, no rows.
    """
    ranges = archives.select("archive", "size", F.explode(F.sequence(F.lit(0), F.greatest(
        F.col("size") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))
    columns = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem
        schema = pa.schema([(c, pa.int64() if c in ("offset", "payload_bytes") else
                             pa.binary() if c == "payload" else pa.string()) for c in columns])
        for batch in batches:
            for part in batch.to_pylist():
                store, path = FileSystem.from_uri(part["archive"])
                with store.open_input_file(path) as archive:
                    end = min(part["start"] + range_bytes, part["size"])
                    for offset, content in records_starting_in(archive, part["start"], end):
                        row = {"archive": part["archive"], "offset": offset, **parse_record(content)}
                        yield pa.RecordBatch.from_pylist([row], schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)
