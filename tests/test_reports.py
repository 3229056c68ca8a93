"""Archive and XML edge cases; every archive and document here is made up for the test."""

import io
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from wattgrid.plans import ingest as I
from wattgrid.sources import reports as R

DOC = """<Report xmlns="urn:example:grid">
  <REPORT_DATA><VALUE>1.5</VALUE><DATA_ITEM>A</DATA_ITEM></REPORT_DATA>
  <Group>
    <REPORT_DATA><DATA_ITEM>B</DATA_ITEM><NOTE/></REPORT_DATA>
  </Group>
</Report>"""


def zipped(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_first_xml_member_in_archive_order():
    content = zipped(("note.txt", b"hi"), ("b.xml", DOC.encode()), ("a.xml", b"<x/>"))
    assert R.open_archive(content) == ("b.xml", DOC, None)


@pytest.mark.parametrize("content,error", [
    (zipped(("A.XML", DOC.encode())), "no_xml_member"),
    (b"not a zip at all", "not_zip"),
    (zipped(("r.xml", "<R>é</R>".encode("latin-1"))), "not_utf8"),
])
def test_unreadable_archives(content, error):
    assert R.open_archive(content)[2] == error


def test_zero_byte_member_is_an_empty_document():
    assert R.open_archive(zipped(("r.xml", b""))) == ("r.xml", "", None)


def test_records_at_any_depth_with_null_empty_children():
    records = R.report_records(DOC)
    assert records == [{"VALUE": "1.5", "DATA_ITEM": "A"}, {"DATA_ITEM": "B", "NOTE": None}]


def test_namespace_rules():
    prefixed = '<g:R xmlns:g="u"><g:REPORT_DATA a="1"><g:V> 7 \n</g:V><g:V>8</g:V></g:REPORT_DATA></g:R>'
    assert R.report_records(prefixed) == [{"V": " 7 \n"}]
    foreign = '<R xmlns="u" xmlns:o="w"><o:REPORT_DATA><V>1</V></o:REPORT_DATA><REPORT_DATA><V>2</V></REPORT_DATA></R>'
    assert R.report_records(foreign) == [{"V": "2"}]


def test_malformed_document_raises():
    with pytest.raises(Exception):
        R.report_records("<R><REPORT_DATA></R>")


def test_parse_payloads_rows_and_quarantine(spark):
    import datetime as dt
    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        (1, "load", 200, when, zipped(("r.xml", DOC.encode()))),
        (2, "gen", 200, when, b"garbage"),
        (3, "trans", 200, when, zipped(("r.xml", b"<R><REPORT_DATA></R>"))),
        (4, "load", 404, when, None),
        (5, "load", 200, when, zipped(("r.xml", b""))),
    ]
    payloads = spark.createDataFrame(rows, "payload_id bigint, feed string, status int, fetched_at timestamp_ntz, "
                                           "content binary")
    parsed = R.parse_payloads(payloads).collect()
    records = [r for r in parsed if r["record_pos"] is not None]
    assert [(r["payload_id"], r["record_pos"], r["fetched_at"]) for r in records] == [(1, 0, when), (1, 1, when)]
    errors = {r["payload_id"]: r["error"] for r in parsed if r["error"] is not None}
    assert errors == {2: "not_zip", 3: "bad_xml"}
    assert any(r["payload_id"] == 5 and r["record_pos"] is None and r["error"] is None for r in parsed)


def test_interchange_filter_applies_to_trans_only(spark):
    parsed = spark.createDataFrame([
        (1, "trans", 0, {"DATA_ITEM": "ISO_TOT_IMP_MW", "RESOURCE_NAME": "Caiso_Totals"}, None),
        (1, "trans", 1, {"DATA_ITEM": "ISO_TOT_IMP_MW", "RESOURCE_NAME": "TIE_1"}, None),
        (2, "load", 0, {"DATA_ITEM": "X", "RESOURCE_NAME": "CA ISO-TAC"}, None),
    ], "payload_id bigint, feed string, record_pos int, fields map<string,string>, error string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz"))
    staged = I.staged_records(parsed).collect()
    assert sorted((r["payload_id"], r["record_pos"]) for r in staged) == [(1, 0), (2, 0)]
    assert "TRADING_HUB" in I.staged_records(parsed).columns


def test_a_long_report_is_never_held_whole():
    """Two million made-up characters of records leave in pieces, in bounded memory."""
    records = 20_000
    text = "<R>" + "<X><REPORT_DATA><VALUE>1</VALUE><DATA_ITEM>made up</DATA_ITEM></REPORT_DATA></X>" * records + "</R>"
    content = zipped(("r.xml", text.encode()))
    assert R.check_archive(content) is None
    tracemalloc.start()
    try:
        found = sum(fields["VALUE"] == "1" for _, fields in R.iter_records(R.document_chunks(content)))
        held = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == records
    assert held < 8 * R.READ_BYTES + len(content) + 4_000_000


def test_nested_records_keep_their_order():
    """An outer record comes before the one inside it."""
    text = "<R><REPORT_DATA><V>1</V><REPORT_DATA><V>2</V></REPORT_DATA></REPORT_DATA><REPORT_DATA><V>3</V></REPORT_DATA></R>"
    assert [r["V"] for r in R.report_records(text)] == ["1", "2", "3"]
