"""Ingest jobs against a plain-Python decoder of the same landed payloads (zipfile + minidom)."""

import io
import os
import zipfile
from collections import Counter
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from wattgrid import jobs

REQUIRED = ("RESOURCE_NAME", "TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM", "OPR_DATE", "INTERVAL_NUM",
            "INTERVAL_START_GMT", "INTERVAL_END_GMT", "MARKET_RUN_ID", "VALUE")


def decode(content):
    """(member, text, error) by hand: first '.xml' member in archive order, strict UTF-8."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None, None, "not_zip"
    names = [n for n in zf.namelist() if n.endswith(".xml")]
    if not names:
        return None, None, "no_xml_member"
    try:
        return names[0], zf.read(names[0]).decode("utf-8"), None
    except UnicodeDecodeError:
        return names[0], None, "not_utf8"


def records(text):
    """Records of one document: REPORT_DATA below the root in the root's namespace, first child per name."""
    root = minidom.parseString(text).documentElement
    ns = root.namespaceURI
    out = []
    for rec in root.getElementsByTagNameNS(ns if ns else "", "REPORT_DATA") if ns else \
            root.getElementsByTagName("REPORT_DATA"):
        fields = {}
        for child in rec.childNodes:
            if child.nodeType != child.ELEMENT_NODE:
                continue
            name = child.localName
            fields.setdefault(name, None)
            if child.namespaceURI == ns and name not in fields.get("\0taken", set()):
                text_nodes = []
                for n in child.childNodes:
                    if n.nodeType == n.ELEMENT_NODE:
                        break
                    if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE):
                        text_nodes.append(n.data)
                fields[name] = "".join(text_nodes) or None
                fields.setdefault("\0taken", set()).add(name)
        fields.pop("\0taken", None)
        out.append(fields)
    return out


@pytest.fixture(scope="module")
def landed(data_dir):
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "payloads.parquet")).to_pylist()
    result = {}
    for p in table:
        if p["status"] != 200 or not p["content"]:
            continue
        member, text, error = decode(p["content"])
        recs = None
        if error is None and text:
            try:
                recs = records(text)
            except Exception:
                error = "bad_xml"
        result[p["payload_id"]] = dict(feed=p["feed"], member=member, text=text, error=error, records=recs or [])
    return result


def test_extract_archives(spark, data_dir, landed):
    got = {r["payload_id"]: (r["member"], r["document"], r["error"])
           for r in jobs.extract_archives(spark, os.path.join(data_dir, "sf0.01")).collect()}
    want = {pid: (v["member"], v["text"], v["error"] if v["error"] != "bad_xml" else None) for pid, v in landed.items()}
    assert got == want


def test_xml_records(spark, data_dir, landed):
    got = Counter((r["payload_id"], r["record_pos"], *[r[f] for f in REQUIRED])
                  for r in jobs.xml_records(spark, os.path.join(data_dir, "sf0.01")).collect())
    want = Counter((pid, i, *[rec.get(f) for f in REQUIRED])
                   for pid, v in landed.items() for i, rec in enumerate(v["records"]))
    assert got == want and sum(want.values()) > 0


def test_discover_fields(spark, data_dir, landed):
    got = [(r["feed"], r["field"], r["payloads"], r["records"])
           for r in jobs.discover_fields(spark, os.path.join(data_dir, "sf0.01")).collect()]
    counts, payloads = Counter(), {}
    for pid, v in landed.items():
        for rec in v["records"]:
            for name in rec:
                counts[(v["feed"], name)] += 1
                payloads.setdefault((v["feed"], name), set()).add(pid)
    want = sorted((f, n, len(payloads[(f, n)]), c) for (f, n), c in counts.items())
    assert got == want


def test_ingest_applies_interchange_filter_and_quarantines(spark, data_dir, landed):
    staged = jobs.ingest_landed_payloads(spark, os.path.join(data_dir, "sf0.01")).collect()
    want = Counter()
    for pid, v in landed.items():
        for i, rec in enumerate(v["records"]):
            if v["feed"] == "trans" and not (rec.get("DATA_ITEM") in ("ISO_TOT_IMP_MW", "ISO_TOT_EXP_MW")
                                             and rec.get("RESOURCE_NAME") == "Caiso_Totals"):
                continue
            want[(pid, i, rec.get("VALUE"))] += 1
    assert Counter((r["payload_id"], r["record_pos"], r["VALUE"]) for r in staged) == want


def test_stage_xml_files_equals_xml_records(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    a = Counter(tuple(r) for r in jobs.stage_xml_files(spark, tables).collect())
    b = Counter(tuple(r) for r in jobs.xml_records(spark, tables).drop("fields").collect())
    assert a == b


def test_preview_and_coverage(spark, data_dir, landed):
    tables = os.path.join(data_dir, "sf0.01")
    preview = Counter((r["payload_id"], r["record_pos"]) for r in jobs.preview_rows(spark, tables).collect())
    want = Counter((pid, i) for pid, v in landed.items() if v["feed"] == "load"
                   for i in range(min(5, len(v["records"]))))
    assert preview == want
    coverage = jobs.payload_field_coverage(spark, tables).collect()
    readable = {pid for pid, v in landed.items() if v["error"] is None}
    assert {r["payload_id"] for r in coverage} == readable
    for r in coverage:
        recs = landed[r["payload_id"]]["records"]
        assert r["records"] == len(recs)
        assert r["missing"] == sum(1 for rec in recs if rec.get(r["field"]) is None)
