"""WARC archives: writing with payload deduplication, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every member and record; after
a failed check it searches for the next valid member or version line, goes on from there,
and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_dir
from ..shipping import ship_package
from ..sources.tables import read_table

LEAST_SHARED = 1000  # payloads below this many bytes are always stored
# Ends each row that Spark's text writer puts out: a gzip member without content, which readers pass over.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
MEMBER_START = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
CHUNK = 1 << 16
BATCH_BYTES = 4 << 20
FIELDS = ("path string, offset long, length long, problem string, record_id string, record_type string, "
          "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def write_archives(payloads: DataFrame, target: str, records_per_file: int = 50_000) -> None:
    """Writes one record per row of ``payloads (record_id, target_uri, payload)`` under ``target``.

    ``record_id`` is a number, ``payload`` a text (null: empty). Of equal payloads of at least
    ``LEAST_SHARED`` bytes the one with the largest id is stored; the others are revisit
    records that refer to it. Spark's own writer puts out the files, to any store it reaches.
    """
    ship_package(payloads.sparkSession)
    rows = payloads.withColumn("payload", F.coalesce("payload", F.lit(""))).select(
        "record_id", "target_uri", "payload", F.sha1("payload").alias("digest"),
        F.octet_length("payload").alias("bytes"))
    shared = (rows.filter(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("record_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda number: F.concat(F.lit("<urn:record:"), number.cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("record_id") != F.col("stored"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn(F.col("record_id"))),
        line("WARC-Target-URI", F.regexp_replace("target_uri", r"[\x00-\x20]", "%20")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", urn(F.col("stored"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")))
        .otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1("block"))),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"),
        F.lit("\r\n\r\n"))
    members = (rows.join(shared, "digest", "left").withColumn("block", block)
               .select(record.cast("binary").alias("record")).mapInArrow(_compress, "member binary"))
    # A binary value cast to text keeps its bytes, and the text writer puts them out as they are.
    (members.select(F.col("member").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).text(target))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [gzip.compress(r, 6, mtime=0) for r in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def parse_record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes]:
    """End, header fields and block of the record at ``start``; ValueError if any check fails."""
    version = VERSION.match(data, start)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("header without end")
    fields = {}
    for line in data[version.end():head_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("header line without colon")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    block_end = head_end + 4 + int(fields["content-length"])
    if data[block_end:block_end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[head_end + 4:block_end]
    digest = fields.get("warc-block-digest", "")
    if re.fullmatch(r"sha1:[0-9a-f]{40}", digest) and digest[5:] != hashlib.sha1(block).hexdigest():
        raise ValueError("block digest differs")
    return block_end + 4, fields, block


def _inflate(data: bytes, start: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``start``; ValueError if it is damaged or cut short."""
    member, parts, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= len(data):
            raise ValueError("member cut short")
        try:
            parts.append(member.decompress(data[at:at + CHUNK]))
        except zlib.error as e:
            raise ValueError("damaged member") from e
        at += CHUNK
    return min(at, len(data)) - len(member.unused_data), b"".join(parts)


def _read_at(data: bytes, start: int) -> tuple[int, list[tuple[dict[str, str], bytes]]]:
    """End of the member or plain record at ``start``, and the records it holds."""
    if not data.startswith(MEMBER_START, start):
        end, fields, block = parse_record(data, start)
        return end, [(fields, block)]
    end, content = _inflate(data, start)
    records, at = [], 0
    while at < len(content):
        at, fields, block = parse_record(content, at)
        records.append((fields, block))
    return end, records


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Offset, length, problem, fields and block of each record or gap in one archive file.

    A record has no problem; a gap has the reason of the first failed check and no fields.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            end, records = _read_at(data, at)
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            following = RECORD_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, reason, {}, b""
            gap = None
        for fields, block in records:
            yield at, end - at, None, fields, block
        at = end
    if gap is not None:
        yield gap, len(data) - gap, reason, {}, b""


def _rows(path: str, data: bytes) -> Iterator[dict]:
    for offset, length, problem, fields, block in salvage(data):
        row = {"path": path, "offset": offset, "length": length, "problem": problem}
        if problem is None:
            http, split, payload = block.partition(b"\r\n\r\n")
            if not fields.get("content-type", "").startswith("application/http") or not split:
                http, payload = b"", block
            kind = fields.get("warc-type")
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            row |= {"record_id": fields.get("warc-record-id"), "record_type": kind,
                    "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    "payload_bytes": int(told[1]) if told and kind == "revisit" else len(payload),
                    "payload": None if kind == "revisit" else payload}
        yield row


SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in (f.split() for f in FIELDS.split(", "))])


def _salvage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            held, size = [], 0
            for row in _rows(path.as_py(), content.as_py()):
                held.append(row)
                size += row["length"] + len(row.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, SCHEMA)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, SCHEMA)


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """All records and gaps of the archive files under ``source``, gzipped or plain.

    Rows with a ``problem`` are gaps: that many bytes from ``offset`` on could not be read.
    A revisit has no payload; its digest and length are those of the payload it refers to.
    One task reads one file, so files should stay below a few hundred megabytes.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    return files.mapInArrow(_salvage_files, FIELDS)


def archived_pages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archives every page and reads the archives back: type, size and digest of each payload."""
    target = target or f"{run_dir(spark, 'warc')}/archives"
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                F.col("html").alias("payload")), target)
    number = lambda urn: F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("long")
    records = read_archives(spark, target).filter("problem IS NULL")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
