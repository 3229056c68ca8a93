import glob

from wattgrid.llm import archives
from wattgrid.sources.files import open_file

SCHEMA = "page_id bigint, url string, html string"


def test_pages_come_back_as_they_were(spark, tmp_path):
    page = "<html><body>{}</body></html>"
    rows = [(k, f"http://host.example.com/{k}", page.format("word " * (k % 7))) for k in range(50)]
    rows += [(50, None, None), (51, "http://a.example.com/\r\nX: y", ""), (52, "u", "a" * 3_000_000), (53, "u", "é\r\n\r\nWARC/1.1"),
             (None, "u", "of no id"), (54, "u", "of no id")]
    files = archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in archives.read_archives(files).collect()}
    assert len(found) == len(rows)
    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(page_id if page_id is not None else -1, last.get(html or "", -1))
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), archives.digest(payload))
        first = last[html or ""]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))

    stored = {}
    for path in glob.glob(str(tmp_path / "warc" / "*.warc.zst")):
        with open_file(path) as source:
            for data in archives.read_records(source):
                head, _, block = data.partition(b"\r\n\r\n")
                if b"WARC-Type: response" in head:
                    stored[archives.parse(data).page_id] = block[:-4].partition(b"\r\n\r\n")[2]
    assert stored == {i: (h or "").encode() for i, _, h in rows if last[h or ""] == i}


def test_repeated_payloads_are_found_alike_by_broadcast_and_in_parts(spark):
    pages = spark.createDataFrame([(k if k % 10 else None, f"u{k}", bytes([k % 7 if k % 3 else 0])) for k in range(300)],
                                  "page_id bigint, url string, sha1 binary").union(
        spark.createDataFrame([(1000, "alone", b"alone")], "page_id bigint, url string, sha1 binary"))
    small, large = (sorted(map(repr, archives.with_first(pages, limit).select("page_id", "url", "sha1", "first").collect()))
                    for limit in (1000, 0))
    assert small == large and len(small) == 301
    assert sum("first=None" in r for r in small) == 1


def test_an_empty_table_writes_nothing(spark, tmp_path):
    files = archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "warc"))
    assert files.count() == 0 and archives.read_archives(files).count() == 0
