"""Write web captures as WARC archives, read archives, and assemble their transactions.

A capture is written as three records: its response, the request that asked for it and
metadata, which name the response in WARC-Concurrent-To.  A payload that another capture
holds as well is written once; the other captures become revisit records.
"""

from __future__ import annotations

import io
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import read_corpus, stored
from courtside.session import scratch_dir

# Shorter payloads are always written in full.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 30_000
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_END = "\r\n"
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, http_header string, payload binary")


def _record(kind: str | Column, name: Column, fields: list[Column | str], mime: str, block: Column) -> Column:
    """One WARC record up to the two line ends that close it, which the writer adds."""
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    text = lambda x: F.lit(x) if isinstance(x, str) else x
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), text(kind), F.lit("\r\nWARC-Record-ID: "), name,
                    F.lit("\r\nWARC-Date: "), now, *[text(f) for f in fields],
                    F.lit(f"\r\nContent-Type: {mime}\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def record_name(capture: Column, part: str, tail: Column | str = "") -> Column:
    """``tail`` tells captures apart that share an id."""
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(f":{part}"),
                    F.lit(tail), F.lit(">"))


def write_archives(captures: DataFrame, path: str, id_col: str, url_col: str, payload_col: str) -> None:
    """Write every row as a capture to gzipped archives in the new folder ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes one with the greatest id is the
    response that the others revisit.  A null payload is an empty one and a null url an
    empty address; line ends in an address become spaces.  Of rows that repeat an id, null
    ones too, all but one have a digest of the row and its number among equal rows at the
    end of their record names, so each is a capture of its own.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", " ").alias("url"),
                           F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    rows = rows.withColumn("key", F.sha1(F.to_json(F.struct("id", "url", "sha1")).cast("binary")))
    distinct = stored(rows.groupBy("key", "id", "sha1", F.octet_length("payload").alias("size"))
                      .agg(F.count(F.lit(1)).alias("n")), "capture-digests")
    plain = distinct.groupBy("id").agg(F.min("key").alias("key")).select("key", F.lit("").alias("tail"))
    named = stored(distinct.join(plain, "key", "left").withColumn("tail", F.coalesce("tail", F.concat(F.lit(":"), "key"))),
                   "capture-names")
    long = named.where(F.col("size") >= REVISIT_BYTES)
    shared = (long.groupBy("sha1").agg(F.max(F.struct("id", "key", "tail")).alias("original"), F.sum("n").alias("copies"))
              .where("copies > 1").drop("copies"))
    named = named.select("key", "tail").join(long.join(shared, "sha1").select("key", "original"), "key", "left")
    # Equal rows travel as one with their number.
    rows = (rows.groupBy("key").agg(*[F.first(c).alias(c) for c in ("id", "url", "payload", "sha1")], F.count(F.lit(1)).alias("n"))
            .join(named, "key").withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "n"))))
    again = F.col("original").isNotNull() & ((F.col("original.key") != F.col("key")) | (F.col("nth") > 1))
    tail = F.when(F.col("nth") == 1, F.col("tail")).otherwise(F.concat(F.lit(":"), "key", F.lit("-"), F.col("nth").cast("string")))
    response = record_name(F.col("id"), "response", tail)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    target = F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url"))
    refers = F.when(again, F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        record_name(F.col("original.id"), "response", F.col("original.tail")))).otherwise(F.lit(""))
    concurrent = F.concat(F.lit("\r\nWARC-Concurrent-To: "), response)
    records = F.array(
        _record(F.when(again, "revisit").otherwise("response"), response,
                [target, refers, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1")],
                "application/http; msgtype=response", F.concat(http, F.when(again, "").otherwise(F.col("payload")))),
        _record("request", record_name(F.col("id"), "request", tail), [target, concurrent],
                "application/http; msgtype=request", F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record("metadata", record_name(F.col("id"), "metadata", tail), [target, concurrent],
                "application/warc-fields", F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit(_END))))
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", 2 * _END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class _Plain(io.RawIOBase):
    """An archive's bytes, unpacked piece by piece if they are gzip members."""

    def __init__(self, data: bytes):
        self.data, self.at, self.packed = memoryview(data), 0, data[:2] == b"\x1f\x8b"
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        piece = b""
        while not piece and (self.at < len(self.data) or self.packed and self.member.unconsumed_tail):
            if not self.packed:
                piece = self.data[self.at:self.at + len(out)]
                self.at += len(piece)
                break
            tail = self.member.unconsumed_tail
            given = tail or self.data[self.at:self.at + _READ_BYTES]
            self.at += 0 if tail else len(given)
            piece = self.member.decompress(given, len(out))
            if self.member.eof:
                self.at -= len(self.member.unused_data)
                self.member = zlib.decompressobj(31)
        out[:len(piece)] = piece
        return len(piece)


def parse_records(data: bytes, name: str = "archive"):
    """The records of one archive as dicts with the fields of ``RECORD_SCHEMA``.

    Raises ValueError, with the archive's name, where the data is no WARC record or ends
    inside one.
    """
    stream = io.BufferedReader(_Plain(data), _READ_BYTES)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record at {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        size = int(head.get("content-length", 0))
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{name}: the last record is cut short")
        http = None
        if head.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest")
        yield {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "payload_digest": digest and digest.partition(":")[2],
               "http_header": http if http is None else http.decode("utf-8", "replace"), "payload": block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives, gzipped or not, in folder ``path``; see ``RECORD_SCHEMA``."""
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])

    def parse(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for record in parse_records(content.as_py(), name):
                    rows.append(record)
                    size += len(record["payload"]) + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row (capture_id, response, requests, metadata) per capture.

    ``response`` is the response or revisit record, the others are lists of the records
    whose concurrent-to names it.  Records of other types are left out.  A capture whose
    response is missing has a null one; of responses that repeat a record id one is kept.
    Every column of ``records`` is nested, so drop payloads first where they aren't needed.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    main = F.col("type").isin("response", "revisit")
    owner = F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    return (records.where(F.col("type").isin("response", "revisit", "request", "metadata"))
            .groupBy(owner.alias("capture_id")).agg(
                F.max(F.when(main, whole)).alias("response"),
                F.collect_list(F.when(F.col("type") == "request", whole)).alias("requests"),
                F.collect_list(F.when(F.col("type") == "metadata", whole)).alias("metadata")))


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture's payload."""
    path = scratch_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path, "page_id", "url", "html")
    records = read_archives(spark, path)
    revisit = F.col("type") == "revisit"
    stated = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast("long")
    described = records.select(
        "record_id", "type", "concurrent_to", "refers_to",
        F.when(revisit, stated).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"))
    number = lambda name: F.regexp_extract(name, r"capture:(-?\d+):", 1).try_cast("long")
    return assemble_captures(described).select(
        number("capture_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), number("response.refers_to").alias("refers_to"),
        F.size("requests").alias("n_requests"), F.size("metadata").alias("n_metadata"))
