"""Converting legacy ARC web archives to WARC.

An ARC file begins with a version block that tells how its record lines read: version 1 has
five fields, version 2 ten. Every record line declares the length of what follows. The
converter parses both and synthesises what WARC asks for: record ids, ISO timestamps, record types and
SHA-256 payload digests. Payloads of at least ``min_revisit`` bytes that occur again are
written once; later captures become revisit records that point to the first.

Archives are parsed a record at a time, WARC files are written by Spark's own text
writer to any storage it knows (gzip, one record after the other), and at most
``RECORDS_PER_FILE`` records go to a file.

Defined results: an archive without content has no records. A record line that does not
fit its version, or a declared length beyond the end of the file, raises an error that names
the archive and the place. Records without an HTTP head are resources, not responses; their
payload is all of their content.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.session import scratch_path

FIELDS = {1: 5, 2: 10}  # per ARC version: url, ip, date, type, ..., length
MIN_REVISIT = 100
RECORDS_PER_FILE = 10_000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(content: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def read_arc(path: str, content: bytes) -> Iterator[tuple]:
    """(position, url, ip, date, type, content) of every record after the version block."""
    source, fields, position = _opened(content), None, 0
    while line := source.readline():
        if not line.strip():
            position += len(line)
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        extra = len(parts) - (fields or len(parts))
        if extra < 0 or len(parts) < min(FIELDS.values()) or not parts[-1].isdigit():
            raise ValueError(f"{path}: no ARC record line at byte {position}")
        body = source.read(int(parts[-1]))
        if len(body) < int(parts[-1]):
            raise ValueError(f"{path}: the record at byte {position} is shorter than declared")
        if fields is None:
            version = int(body[:1]) if body[:1].isdigit() else 0
            if version not in FIELDS:
                raise ValueError(f"{path}: unknown ARC version")
            fields = FIELDS[version]
        else:
            url, rest = " ".join(parts[: extra + 1]), parts[extra + 1 :]  # some old crawlers left spaces in URLs
            yield position, url, rest[0], rest[1], rest[2], body
        position += len(line) + len(body)


def arc_records(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (path, content): id, uri, ip, date, type, head and payload."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for position, url, ip, date, kind, body in read_arc(path, content or b""):
                    head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{position}")
                    moment = f"{date:0<14}"[:14]
                    stamp = f"{moment[:4]}-{moment[4:6]}-{moment[6:8]}T{moment[8:10]}:{moment[10:12]}:{moment[12:]}Z"
                    rows.append((f"<urn:uuid:{name}>", url, ip, stamp, kind, head + gap, payload))
                yield pd.DataFrame(rows, columns=["id", "uri", "ip", "date", "type", "head", "payload"])

    return archives.select("path", "content").mapInPandas(parse, "id string, uri string, ip string, date string, type string, head binary, payload binary")


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def convert_archives(archives: DataFrame, path: str, first_by: Column | None = None, min_revisit: int = MIN_REVISIT) -> None:
    """Write every record of ``archives`` as WARC to the folder ``path``.

    Of equal payloads, the least by ``first_by`` (date, then uri, unless given) is written in full.
    """
    spark = archives.sparkSession
    scratch = scratch_path(spark, "archive-keys")
    records = arc_records(archives).withColumn("digest", F.sha2("payload", 256))
    order = F.struct("date", "uri") if first_by is None else first_by
    (
        records.where(F.octet_length("payload") >= min_revisit)
        .select("digest", F.struct(order.alias("order"), "id", "uri", "date").alias("record"))
        .write.parquet(scratch)
    )
    keys = spark.read.parquet(scratch)
    firsts = keys.groupBy("digest").agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = keys.join(firsts, "digest").where("record.id != first.id").select("record.id", "first")

    http, again = F.octet_length("head") > 0, F.col("first").isNotNull()
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(again, "revisit").when(http, "response").otherwise("resource")
    refers = F.concat(
        _header("WARC-Refers-To", F.col("first.id")), _header("WARC-Refers-To-Target-URI", F.col("first.uri")),
        _header("WARC-Refers-To-Date", F.col("first.date")), _header("WARC-Profile", _PROFILE),
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", kind), _header("WARC-Record-ID", F.col("id")), _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("uri")), _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), F.when(again, refers).otherwise(""),
        _header("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("type"))),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    (
        records.join(repeats, "id", "left")
        .select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", _END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of one WARC file."""
    source = _opened(content)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the WARC files in a folder.

    The digest is taken from the payload itself where the record holds it. A revisit has the
    length that its HTTP head declares and the digest of its header.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_warc(content):
                    head, _, payload = block.partition(b"\r\n\r\n") if fields["content-type"].startswith("application/http") else (b"", b"", block)
                    if fields["warc-type"] == "revisit":
                        declared = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                        size, digest, payload = int(declared[1]) if declared else None, fields["warc-payload-digest"].partition(":")[2], None
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], size, digest,
                                 fields.get("warc-refers-to-target-uri"), payload if with_payload else None))
                yield pd.DataFrame(rows, columns=["id", "record_type", "uri", "date", "payload_bytes", "payload_digest", "refers_to_uri", "payload"]).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(
        parse, "id string, record_type string, uri string, date string, payload_bytes long, payload_digest string, refers_to_uri string, payload binary"
    )
