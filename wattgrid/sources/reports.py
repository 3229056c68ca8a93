"""Landed report archives: unzip, decode and flatten XML reports, distributed over payload rows.

A landed payload is the body of one HTTP answer: a ZIP archive holding an XML
report.  The document is the first member, in archive order, whose name ends
in ``.xml`` (case-sensitive), decoded as strict UTF-8.  Its records are the
``REPORT_DATA`` elements at any depth below the root that share the root's
namespace; each direct child is a field (local name -> text of the first
child of that name in the root's namespace; empty or text-less children are
null, white space is kept, attributes are ignored).

ZIP and XML decoding have no Spark equivalent, so they run in Python workers
through ``mapInArrow``, one payload at a time, in batches that Spark limits by
their bytes; archives are not splittable, so parallelism comes from the number
of payloads.  Everything downstream
(filters, the interchange filter, staging, quarantine counts) is built-in
Spark on the flattened rows.
"""

from __future__ import annotations

import codecs
import io
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions import ntz_from_micros, ntz_micros
from wattgrid.session import ship_package
from wattgrid.sources.tables import REPORT_FIELDS

RECORD_TAG = "REPORT_DATA"
NOT_ZIP, NO_XML_MEMBER, NOT_UTF8, BAD_XML = "not_zip", "no_xml_member", "not_utf8", "bad_xml"

# Decoded documents leave a task in batches of about this many characters.
DOCUMENT_BATCH_CHARS = 1 << 24
# Reports are decompressed and parsed in pieces of about this size.
READ_BYTES = 1 << 18

ARCHIVE_SCHEMA = "payload_id bigint, member string, document string, error string"
PARSED_SCHEMA = ("payload_id bigint, feed string, fetched_us bigint, record_pos int, "
                 "fields map<string,string>, error string")


def _xml_member(archive: zipfile.ZipFile) -> str | None:
    return next((i.filename for i in archive.infolist() if i.filename.endswith(".xml")), None)


def open_archive(content: bytes) -> tuple[str | None, str | None, str | None]:
    """(member, document, error) for one archive body."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = _xml_member(archive)
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None, None, NOT_ZIP
    if member is None:
        return None, None, NO_XML_MEMBER
    try:
        raw = archive.read(member)
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError, RuntimeError, zlib.error):
        return member, None, NOT_ZIP
    try:
        return member, raw.decode("utf-8", errors="strict"), None
    except UnicodeDecodeError:
        return member, None, NOT_UTF8


def _split(tag: str) -> tuple[str, str]:
    if tag.startswith("{"):
        ns, _, local = tag[1:].partition("}")
        return ns, local
    return "", tag


def iter_records(chunks: Iterable[str]) -> Iterator[tuple[int, dict[str, str | None]]]:
    """(position, field map) of each record of a report that arrives in pieces of text.

    Holds one record at a time.  Raises ``ET.ParseError`` where the text is
    malformed; without any text there are no records.
    """
    parser = ET.XMLPullParser(("start", "end"))
    root = record_tag = ns = None
    path: list[ET.Element] = []
    positions: list[int] = []  # of the open records
    count, empty = 0, True
    for chunk in chain(chunks, (None,)):
        if chunk:
            parser.feed(chunk)
            empty = False
        elif chunk is None and not empty:
            parser.close()
        for event, element in parser.read_events():
            if event == "start":
                if root is None:
                    root = element
                    ns, _ = _split(root.tag)
                    record_tag = f"{{{ns}}}{RECORD_TAG}" if ns else RECORD_TAG
                elif element.tag == record_tag:
                    positions.append(count)
                    count += 1
                path.append(element)
                continue
            path.pop()
            if element.tag == record_tag and element is not root:
                yield positions.pop(), _fields(element, ns)
            if path and not positions:
                del path[-1][:]  # done with, and outside of any open record


def _fields(record: ET.Element, ns: str) -> dict[str, str | None]:
    fields: dict[str, str | None] = {}
    taken: set[str] = set()
    for child in record:
        child_ns, local = _split(child.tag)
        fields.setdefault(local, None)
        if child_ns == ns and local not in taken:
            fields[local] = child.text or None
            taken.add(local)
    return fields


def report_records(document: str) -> list[dict[str, str | None]]:
    """Field maps of the records of one report document; raises ``ET.ParseError`` when malformed."""
    return [fields for _, fields in sorted(iter_records([document]), key=itemgetter(0))]


def document_chunks(content: bytes) -> Iterator[str]:
    """The text of an archive's report in pieces; the archive must have passed ``check_archive``."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(_xml_member(archive)) as member:
        while piece := member.read(READ_BYTES):
            yield decoder.decode(piece)
    yield decoder.decode(b"", final=True)


class _Ignore:
    """Takes parsed XML and keeps nothing."""

    def close(self) -> None:
        pass


def check_text(chunks: Iterable[str]) -> str | None:
    """``bad_xml`` if the whole text is not well-formed XML; an empty text is fine.  Reads to the end."""
    parser, error, empty = ET.XMLParser(target=_Ignore()), None, True
    for chunk in chunks:
        empty = empty and not chunk
        if error is None:
            try:
                parser.feed(chunk)
            except ET.ParseError:
                error = BAD_XML
    if error is None and not empty:
        try:
            parser.close()
        except ET.ParseError:
            error = BAD_XML
    return error


def check_archive(content: bytes) -> str | None:
    """The error code of an archive body, found without holding its document."""
    try:
        if _xml_member(zipfile.ZipFile(io.BytesIO(content))) is None:
            return NO_XML_MEMBER
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return NOT_ZIP
    try:
        return check_text(document_chunks(content))
    except UnicodeDecodeError:
        # A damaged archive counts as such, whatever its text.
        return open_archive(content)[2]
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError, RuntimeError, zlib.error):
        return NOT_ZIP


_ARCHIVE_ARROW = pa.schema([
    ("payload_id", pa.int64()), ("member", pa.string()), ("document", pa.string()), ("error", pa.string())])


def _archive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for pid, content in zip(batch.column("payload_id"), batch.column("content"), strict=True):
            member, document, error = open_archive(content.as_py())
            rows.append({"payload_id": pid.as_py(), "member": member, "document": document, "error": error})
            size += len(document or "")
            if size >= DOCUMENT_BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARCHIVE_ARROW)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_ARCHIVE_ARROW)


_PARSED_ARROW = pa.schema([
    ("payload_id", pa.int64()), ("feed", pa.string()), ("fetched_us", pa.int64()), ("record_pos", pa.int32()),
    ("fields", pa.map_(pa.string(), pa.string())), ("error", pa.string()),
])


def _parsed_batches(batches: Iterator[pa.RecordBatch], max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    out = {"payload_id": [], "feed": [], "fetched_us": [], "record_pos": [], "fields": [], "error": []}

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_PARSED_ARROW)
        for v in out.values():
            v.clear()
        return batch

    def emit(pid, pos, fields, error):
        out["payload_id"].append(pid)
        out["feed"].append(feed)
        out["fetched_us"].append(fetched)
        out["record_pos"].append(pos)
        out["fields"].append(None if fields is None else list(fields.items()))
        out["error"].append(error)

    for batch in batches:
        ids = batch.column("payload_id").to_pylist()
        is_doc = "document" in batch.schema.names
        payloads = batch.column("document" if is_doc else "content")
        feeds = batch.column("feed").to_pylist()
        fetched_list = batch.column("fetched_us").to_pylist()
        for pid, feed, fetched, payload in zip(ids, feeds, fetched_list, payloads):
            payload = payload.as_py()
            whole = [payload or ""]
            error = check_text(whole) if is_doc else check_archive(payload)
            if error is not None:
                emit(pid, None, None, error)
                continue
            # The document is known to be sound, so its records can leave before its end is read.
            found = False
            for pos, fields in iter_records(whole if is_doc else document_chunks(payload)):
                emit(pid, pos, fields, None)
                found = True
                if len(out["payload_id"]) >= max_rows:
                    yield flush()
            if not found:
                emit(pid, None, None, None)
    if out["payload_id"]:
        yield flush()


def landed(payloads: DataFrame) -> DataFrame:
    """Payloads that answered 200 with a non-empty body."""
    return payloads.where((F.col("status") == 200) & F.col("content").isNotNull() & (F.length("content") > 0))


def spread(payloads: DataFrame) -> DataFrame:
    """Archives ready for decoding over all cores.

    A large payload table has more files than there are cores and is decoded
    where it is read.  Only a table of so few files that cores would stay idle
    is dealt out again; a fixed count is not coalesced away by adaptive
    execution.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    return payloads if len(payloads.inputFiles()) >= cores else payloads.repartition(2 * cores, "payload_id")


def extract_archives(payloads: DataFrame) -> DataFrame:
    """Per landed payload: the first '.xml' member, its UTF-8 text, or an error code."""
    ship_package(payloads.sparkSession)
    return spread(landed(payloads).select("payload_id", "content")).mapInArrow(_archive_batches, ARCHIVE_SCHEMA)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten landed payloads in one Python pass.

    One row per record (``record_pos`` set, ``fields`` the field map), plus
    one marker row per payload without records (``record_pos`` null): either
    a readable report with no records (``error`` null) or an unreadable one
    (``error`` is ``not_zip``, ``no_xml_member``, ``not_utf8`` or ``bad_xml``).
    A zero-byte document is readable and has no records.
    """
    ship_package(payloads.sparkSession)
    ntz = _is_ntz(payloads, "fetched_at")
    return _with_fetch_time(spread(landed(payloads).select(
        "payload_id", "feed", _micros("fetched_at", ntz).alias("fetched_us"), "content"
    )).mapInArrow(_parsed_batches, PARSED_SCHEMA), ntz)


def parse_documents(documents: DataFrame) -> DataFrame:
    """As ``parse_payloads``, for rows of (payload_id, document[, feed, fetched_at]) of decoded text."""
    ship_package(documents.sparkSession)
    feed = F.col("feed") if "feed" in documents.columns else F.lit(None).cast("string")
    ntz = "fetched_at" in documents.columns and _is_ntz(documents, "fetched_at")
    fetched = (_micros("fetched_at", ntz) if "fetched_at" in documents.columns
               else F.lit(None).cast("bigint"))
    return _with_fetch_time(spread(documents.select(
        "payload_id", feed.alias("feed"), fetched.alias("fetched_us"), "document"
    )).mapInArrow(_parsed_batches, PARSED_SCHEMA), ntz)


def _is_ntz(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "timestamp_ntz"


def _micros(name: str, ntz: bool):
    return ntz_micros(name) if ntz else F.unix_micros(F.col(name))


def _with_fetch_time(parsed: DataFrame, ntz: bool) -> DataFrame:
    back = ntz_from_micros("fetched_us") if ntz else F.timestamp_micros("fetched_us")
    return parsed.withColumn("fetched_at", back).drop("fetched_us")


def with_report_fields(records: DataFrame, fields=REPORT_FIELDS) -> DataFrame:
    """Adds one text column per report field, null where a record lacks it."""
    return records.select("*", *[F.try_element_at("fields", F.lit(f)).alias(f) for f in fields])


def xml_records(payloads: DataFrame) -> DataFrame:
    """One row per report record of every readable landed payload, with the field map and report columns."""
    parsed = parse_payloads(payloads).where(F.col("record_pos").isNotNull())
    return with_report_fields(parsed.select("payload_id", "record_pos", "fields"))


def read_xml_folder(spark, folder: str) -> DataFrame:
    """Plain XML report files of one folder as (payload_id, document), payload_id from ``<id>.xml``.

    Files are read whole (``binaryFile``), one row per file; the payload id is
    the file name without its extension.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder)
    name = F.regexp_extract(F.col("path"), r"([^/]+)[.]xml$", 1)
    return files.select(
        F.col("path"), name.alias("file_name"), name.try_cast("bigint").alias("payload_id"),
        F.col("content").alias("document"))
