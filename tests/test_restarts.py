"""Restarts, empty outputs and order after saving; services and rows here are made up for the tests."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from wattgrid import jobs
from wattgrid.operators.joins import combinations
from wattgrid.plans import analytics, ingest, maintenance
from wattgrid.session import work_path
from wattgrid.sources import reports

WHEN = dt.datetime(2024, 1, 2, 3, 4, 5)
ROWS = ("payload_id bigint, record_pos int, fetched_at timestamp_ntz, RESOURCE_NAME string, TRADING_HUB string, RENEWABLE_TYPE string, "
        "DATA_ITEM string, OPR_DATE string, INTERVAL_NUM string, INTERVAL_START_GMT string, INTERVAL_END_GMT string, "
        "MARKET_RUN_ID string, VALUE string")


def row(pos, end, resource="CA ISO-TAC", item="SYS", run="ACTUAL", value="1.0", payload=1):
    return (payload, pos, WHEN, resource, "NP15", "Solar", item, end[:10], "1", end, end, run, value)


def test_a_saved_grid_comes_back_in_order(spark, tmp_path):
    ends = [f"2024-01-{d:02d}T{h:02d}:00:00-00:00" for d in range(1, 20) for h in range(24)]
    load = spark.createDataFrame([row(k, e) for k, e in enumerate(ends)], ROWS)
    for name, rows in (("load_rows", load), ("gen_rows", load.limit(0)), ("trans_rows", load.limit(0))):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = [r["INTERVAL_END_GMT"] for r in jobs.hourly_grid(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set(setting, "true")
    assert len(found) == len(ends) and found == sorted(found)


def test_validation_without_rejects(spark):
    good = spark.createDataFrame([row(1, "2024-01-02T03:00:00-00:00")], ROWS)
    paths = maintenance.validate_staged_rows(spark, {"load_rows": good}, work_path(spark, "validated"))
    rejected = maintenance.read_quarantine(spark, paths["quarantine"])
    assert rejected.count() + spark.read.parquet(paths["clean"]).count() == 1


def test_validation_writes_without_sorting(spark, tmp_path):
    rows = spark.createDataFrame([row(1, "2024-01-02T03:00:00-00:00"), row(2, "2024-01-02T04:00:00-00:00", value="x")], ROWS)
    context, runs = spark.sparkContext._jsc.sc(), spark._jsparkSession.sharedState().statusStore()
    context.listenerBus().waitUntilEmpty()
    before = runs.executionsCount()
    paths = maintenance.validate_staged_rows(spark, {"load_rows": rows, "gen_rows": rows}, str(tmp_path / "validated"))
    context.listenerBus().waitUntilEmpty()
    plans = [runs.executionsList().apply(k).physicalPlanDescription() for k in range(before, runs.executionsCount())]
    with_rows = [p for p in plans if "LocalTableScan <empty>" not in p]
    assert len(with_rows) >= 4 and not any("Sort" in p for p in with_rows)
    found = maintenance.read_quarantine(spark, paths["quarantine"]).select("table_name", "record_pos", "reason")
    assert sorted(map(tuple, found.collect())) == [("gen_rows", 2, "bad_value"), ("load_rows", 2, "bad_value")]
    assert spark.read.parquet(paths["clean"]).count() == 2


def test_the_quarantine_summary_stores_no_parsed_reports(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([row(1, "2024-01-02T03:00:00-00:00", value="x")], ROWS)
    payloads = spark.createDataFrame([(1, "load", 200, WHEN, b"not an archive")],
                                     "payload_id bigint, feed string, status int, fetched_at timestamp_ntz, content binary")
    for name, table in (("load_rows", rows), ("gen_rows", rows.limit(0)), ("trans_rows", rows.limit(0)), ("payloads", payloads)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(jobs, "materialize", None)
    found = jobs.quarantine_summary(spark, str(tmp_path)).select("kind", "feed", "reason", "count").collect()
    assert sorted(map(tuple, found)) == [("payload", "load", "not_zip", 1), ("record", "load", "bad_value", 1)]


def test_reconciliation_leaves_out_records_of_no_series(spark):
    end = "2024-01-02T03:00:00-00:00"
    rows = spark.createDataFrame([row(1, end, "Caiso_Totals", "ISO_TOT_IMP_MW", "RTM", "5"), row(2, end, "T1", "ISO_TOT_IMP_MW", "RTM", "3"),
                                  row(3, end, "T2", "ISO_TOT_IMP_MW", None, "9")], ROWS)
    found = analytics.interchange_reconciliation(rows).first()
    assert (found["total"], found["ties_sum"], found["ties"], found["diff"]) == (5.0, 3.0, 1, 2.0)


def archive(text):
    body = io.BytesIO()
    with zipfile.ZipFile(body, "w") as out:
        out.writestr("r.xml", text)
    return body.getvalue()


def test_reports_of_drifting_schemas_and_missing_documents(spark):
    record = "<R><REPORT_DATA><VALUE>{}</VALUE>{}</REPORT_DATA></R>"
    rows = [(1, "gen", 200, archive(record.format(1, ""))), (2, "gen", 200, archive(record.format(2, "<EXTRA>x</EXTRA>"))),
            (3, "gen", 200, archive("")), (4, "gen", 404, None), (5, "gen", 200, b""), (6, "gen", 200, b"no archive")]
    payloads = spark.createDataFrame([(*r, WHEN, "a", "b") for r in rows], "payload_id bigint, feed string, status int, content binary, "
                                     "fetched_at timestamp_ntz, startdatetime string, enddatetime string")
    assert sorted(r["payload_id"] for r in ingest.drop_missing_payloads(payloads).collect()) == [1, 2]
    together = ingest.append_batches(reports.parse_payloads(payloads), "gen")
    assert together.columns == ["payload_id", "record_pos", "VALUE", "EXTRA"]
    assert sorted(map(tuple, together.collect()), key=lambda r: r[0]) == [(1, 0, "1", None), (2, 0, "2", "x")]


def test_combinations_of_rows(spark):
    frame = lambda name, n: spark.range(n).select(F.col("id").alias(name))
    found = combinations([frame("a", 7), frame("b", 0), frame("c", 5), frame("d", 3)])
    assert sorted(map(tuple, found.collect())) == [(a, c, d) for a in range(7) for c in range(5) for d in range(3)]
    assert combinations([frame("a", 0), frame("b", 0)]) is None
