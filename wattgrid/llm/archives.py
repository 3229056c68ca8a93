"""Web archives of crawled pages, compressed record by record with a shared dictionary.

Pages are alike, and one page alone compresses badly.  A Zstandard dictionary
built from archived records gives each record the benefit of the others while
it can still be read on its own.  Each archive carries the dictionary in a
leading skippable frame, so a file is complete by itself.

A payload is stored once: records with an equal payload refer to the one with
the largest page id.  Every task writes its own files, under names that no
other attempt uses; only files named in the returned record list belong to
the archive, so lost and repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.session import materialize, ship_package, work_path
from wattgrid.sources.files import create_file, open_file
from wattgrid.sources.tables import read_table

DICTIONARY_BYTES = 64 << 10
# About as many pages the dictionary is built from, and how much of each; the dictionary only affects sizes.
DICTIONARY_PAGES = 500
DICTIONARY_PAGE_BYTES = 16 << 10
# A new file is begun after so many compressed bytes.
FILE_BYTES = 1 << 30
# Repeated payloads whose digests every task may hold, and parts over which the pages of one are spread beyond that.
BROADCAST_PAYLOADS = 500_000
PARTS = 32
# The skippable frame that the WARC Zstandard convention reserves for a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response it equals."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    own = digest(payload)
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}:{own}>", f"WARC-Date: {date}",
        # Line ends in an address would end the header.
        f"WARC-Target-URI: {''.join((url or 'about:blank').splitlines())}", f"WARC-Payload-Digest: sha1:{own}",
        "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}:{own}>"]
    block = http + (payload if refers_to is None else b"")
    return "\r\n".join([*headers, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Record(NamedTuple):
    """What an archive says about one page, its payload checked against its digest."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def parse(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    own = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(x) if (x := fields[name].split(":")[2]) else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != own):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = page("WARC-Refers-To") if "WARC-Refers-To" in fields else None
    return Record(page("WARC-Record-ID"), size, own, fields["WARC-Type"], refers_to)


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from records; with too few to train on, their own text serves as one."""
    if sum(map(len, records)) >= 10 * size and len(records) >= 10:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    return b"".join(records)[-size:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def start_archive(out: BinaryIO, dictionary: bytes) -> None:
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)


def read_records(source: BinaryIO) -> Iterator[bytes]:
    """The records of one archive in order, one in memory at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = _dictionary(source.read(size))
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = b""
    while rest or (rest := source.read(1 << 16)):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(1 << 16)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def with_first(pages: DataFrame, broadcast_rows: int = BROADCAST_PAYLOADS) -> DataFrame:
    """Adds ``first``: the largest page id of the payloads that occur again, null for the others.

    Only these are looked up, in a narrow table.  Up to ``broadcast_rows`` of
    them go to every task, so no payload is moved; with more, pages are joined by
    digest and a part of their own, so that a very common page is spread.
    """
    repeated = materialize(pages.groupBy("sha1").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 1).drop("n"))
    if repeated.count() <= broadcast_rows:
        return pages.join(F.broadcast(repeated), "sha1", "left")
    everywhere = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    own = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int")
    return pages.withColumn("part", own).join(everywhere, ["sha1", "part"], "left").drop("part")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder``; returns the files and their records.

    A null page is an empty payload, a null address is ``about:blank``, a null
    id stays unknown.  Rows that repeat an id and a payload are each a
    response if that id is the largest of its payload.  An empty table writes
    no file.  Further columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    # Drawn by hash, so each task returns only its share of them.
    share = min(1.0, DICTIONARY_PAGES / max(1, pages.count()))
    some = pages.where(F.pmod(F.xxhash64("sha1", "page_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        "page_id", "url", F.substring("payload", 1, DICTIONARY_PAGE_BYTES).alias("payload")).collect()
    dictionary = build_dictionary([record(r["page_id"], r["url"], bytes(r["payload"]), None, date) for r in some])
    shared = spark.sparkContext.broadcast(dictionary)
    joined = with_first(pages)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(dict_data=_dictionary(shared.value))
        out, path, size, n = None, "", 0, 0
        done = []
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns, strict=True):
                if out is None:
                    path, size, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = create_file(path)
                    start_archive(out, shared.value)
                size += out.write(encoder.compress(
                    record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)))
                n += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = done.append((path, n))
        if out is not None:
            out.close()
            done.append((path, n))
        for path, n in done:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], names=["path", "n"])

    return materialize(joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))
                       .mapInArrow(write, "path string, n bigint"))


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives in ``files`` (path, n): see ``Record``."""
    ship_package(files.sparkSession)
    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
               "record_type": pa.string(), "refers_to": pa.int64()}

    def batch_of(rows: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), columns.values(), strict=True)], names=list(columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, seen = [], 0
                with open_file(path) as source:
                    for data in read_records(source):
                        rows.append(parse(data))
                        if len(rows) == 10_000:
                            seen += len(rows)
                            yield batch_of(rows)
                            rows = []
                if seen + len(rows) != n:
                    raise ValueError(f"{path} has {seen + len(rows)} of {n} records")
                if rows:
                    yield batch_of(rows)

    # One row is one file, so that files, not blocks of their list, are dealt out.
    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages in the session's shared folder and returns what the archives contain."""
    files = write_archives(read_table(spark, tables_dir, "pages"), work_path(spark, "warc"))
    return read_archives(files)
