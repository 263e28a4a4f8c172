"""Write pages as WARC archives, normalise monolithic gzip archives, read them back.

Spark writes one gzip stream per archive file, which can only be read from
its start.  ``normalise`` inflates such a stream once, writes every record as
a gzip member of its own, and a sidecar index with each member's offset, so a
record can be read without the ones before it.  All files are written and
read by Spark, so they can lie in any store that Spark knows.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.bloom import bloom_filter, might_contain
from cinestat.llm.common import saved

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_ARCHIVE = 20_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GZIP = 31  # zlib's window setting for gzip members


def _base32(sha1: Column) -> Column:
    """A SHA-1 in upper-case base32, converted from five hexadecimal digits at a time."""
    groups = [F.lpad(F.conv(F.substring(sha1, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _DIGITS, _BASE32)


def warc_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z", least_revisit: int = 0) -> DataFrame:
    """One WARC record per page, as text (column ``record``).

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is a ``response``; the others are ``revisit`` records
    without payload that refer to it.  A NULL html is an empty payload.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    keyed = pages.select(F.col(page_id).alias("id"), payload.alias("html")).where(F.octet_length("html") >= least_revisit)
    # A cheap hash finds the pages whose payload may be repeated; SHA-1 decides.
    first = keyed.groupBy(F.sha1("html").alias("sha1"), F.xxhash64("html").alias("hash")).agg(F.max("id").cast("string").alias("first"), F.count("*").alias("n"))
    repeated = saved(first.where("n > 1").drop("n"), "repeated-payloads")
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", " ")
    rows = pages.select(F.col(page_id).cast("string").alias("id"), address.alias("url"), payload.alias("html")).withColumn("sha1", F.sha1("html"))
    # Only pages whose payload may be repeated are moved to find their response.
    possible = might_contain(bloom_filter(repeated, "hash"), F.xxhash64("html"))
    rows = rows.where(possible).join(repeated.drop("hash"), "sha1", "left").unionByName(rows.where(~possible).withColumn("first", F.lit(None).cast("string")))

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("sha1"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    return rows.withColumn("block", block).select(F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), "block", F.lit("\r\n")).alias("record"))


def write_monolithic(records: DataFrame, path: str) -> None:
    """Write records as archives of one gzip stream each."""
    # The line separator is the second of the two line breaks that end a record.
    writer = records.write.option("compression", "gzip").option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    writer.text(path)


def inflate_records(archive: bytes) -> Iterator[bytes]:
    """Records of an archive of one or many gzip members, inflated in one pass."""
    buffer, rest, stream = bytearray(), memoryview(archive), zlib.decompressobj(_GZIP)
    while len(rest) or len(buffer):
        while (size := _record_size(buffer)) is None or size > len(buffer):
            if not len(rest):
                raise ValueError("the archive ends within a record")
            buffer += stream.decompress(rest[: 1 << 16])
            tail, rest = stream.unused_data, rest[1 << 16 :]
            if stream.eof:
                rest = memoryview(bytes(tail) + bytes(rest)) if tail else rest
                stream = zlib.decompressobj(_GZIP)
                if not len(rest) and not buffer:
                    return
        yield bytes(buffer[:size])
        del buffer[:size]


def _record_size(buffer: bytearray) -> int | None:
    end = buffer.find(b"\r\n\r\n")
    return None if end < 0 else end + 4 + int(_fields(bytes(buffer[:end]))["content-length"]) + 4


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


#: An empty member ends every file.  Its last byte is 0, which Spark's text
#: writer adds as the line separator, so the file is exactly valid gzip.
_LAST = _member(b"")[:-1]


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives below ``source`` with one gzip member per record.

    ``target`` gets a folder per archive with the new archive (``kind=data``)
    and its index (``kind=index``, gzip): a line per record with the member's
    offset and length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                members, index, offset = [], [], 0
                for record in inflate_records(content.as_py()):
                    members.append(_member(record))
                    index.append(f"{offset} {len(members[-1])}\n")
                    offset += len(members[-1])
                name = path.rsplit("/", 1)[-1].split(".")[0]
                blobs = [b"".join(members) + _LAST, _member("".join(index).encode()) + _LAST]
                yield pa.RecordBatch.from_arrays([pa.array([name] * 2), pa.array(["data", "index"]), pa.array(blobs, pa.binary())], ["archive", "kind", "blob"])

    archives = spark.read.format("binaryFile").load(source).select("path", "content")
    rows = archives.mapInArrow(rewrite, "archive string, kind string, blob binary")
    rows.select("archive", "kind", F.col("blob").cast("string").alias("value")).write.partitionBy("archive", "kind").option("lineSep", "\0").text(target)


def read_member(archive: bytes, offset: int, length: int) -> bytes:
    """The record whose gzip member lies at ``offset``."""
    return zlib.decompress(archive[offset : offset + length], _GZIP)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives, read member by member through the index.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to,
    archive, offset and length.  A response's payload is checked against its
    length and digest; a mismatch is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("archive", "kind", "content")
    data = files.where("kind = 'data'").select("archive", "content")
    index = files.where("kind = 'index'").select("archive", F.col("content").alias("index"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, lines in zip(*(batch.column(c) for c in ("archive", "content", "index")), strict=True):
                content, found = content.as_py(), []
                for line in zlib.decompress(lines.as_py(), _GZIP).splitlines():
                    offset, length = map(int, line.split())
                    found.append((*_read_record(read_member(content, offset, length)), name.as_py(), offset, length))
                columns = list(zip(*found, strict=True)) or [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    kinds |= {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
    return data.join(index, "archive").mapInArrow(rows, schema)


def _read_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    fields, size = _fields(head), int(_fields(http)["content-length"])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its header")
    page, refers = (fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") for f in ("warc-record-id", "warc-refers-to"))
    return int(page) if page else None, size, digest, kind, int(refers) if refers else None
