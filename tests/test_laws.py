"""Queries without a single fixed answer, checked against the laws they promise."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wattgrid import jobs
from wattgrid.functions import parse_instant, parse_number_lenient
from wattgrid.plans import grid as G
from tests.helpers import rows


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quantiles_within_rank_error(spark, sf):
    approx = {(r["RESOURCE_NAME"], r["DATA_ITEM"], r["month"]): r for r in jobs.approx_value_quantiles(spark, sf).collect()}
    trans = spark.read.parquet(os.path.join(sf, "trans_rows.parquet"))
    vals = trans.select("RESOURCE_NAME", "DATA_ITEM", F.date_format(parse_instant("INTERVAL_END_GMT"), "yyyy-MM").alias("month"),
                        parse_number_lenient("VALUE").alias("v")).where(F.col("month").isNotNull() & F.col("v").isNotNull())
    groups = vals.groupBy("RESOURCE_NAME", "DATA_ITEM", "month").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        r = approx[(g["RESOURCE_NAME"], g["DATA_ITEM"], g["month"])]
        vs, n = g["vs"], len(g["vs"])
        assert r["n"] == n and r["p50"] <= r["p95"]
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = sum(1 for v in vs if v < r[col])
            hi = sum(1 for v in vs if v <= r[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_distinct_counts_within_five_percent(spark, sf):
    approx = {r["day"]: r for r in jobs.approx_daily_resources(spark, sf).collect()}
    trans = spark.read.parquet(os.path.join(sf, "trans_rows.parquet")).withColumn("t", parse_instant("INTERVAL_END_GMT"))
    exact = trans.where(F.col("t").isNotNull()).groupBy(F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("RESOURCE_NAME").alias("resources"),
        F.count_distinct("INTERVAL_END_GMT").alias("intervals")).collect()
    assert {e["day"] for e in exact} == set(approx)
    ok = 0
    for e in exact:
        a = approx[e["day"]]
        assert a["rows"] == e["rows"] and a["resources"] <= a["rows"] and a["intervals"] <= a["rows"]
        ok += abs(a["resources"] - e["resources"]) <= 0.05 * e["resources"] and \
            abs(a["intervals"] - e["intervals"]) <= 0.05 * e["intervals"]
    assert ok >= 0.95 * len(exact)


def test_forecast_not_worse_than_naive(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        out = jobs.load_forecast_day_ahead(spark, os.path.join(data_dir, scale))
        got = out.collect()
        assert got and all(r["forecast"] is not None for r in got)
        hours = jobs._A().current_series_values(spark.read.parquet(os.path.join(data_dir, scale, "load_rows.parquet")),
                                                None, None, ("LOAD",))
        load = {r["INTERVAL_END_GMT"]: r["v"] for r in hours.groupBy("INTERVAL_END_GMT").agg(
            F.max("value").alias("v")).where(F.col("v").isNotNull()).collect()}
        import datetime as dt
        naive_err, model_err = [], []
        for r in got:
            t = r["INTERVAL_END_GMT"]
            naive = load.get(t - dt.timedelta(hours=168), load.get(t - dt.timedelta(hours=24)))
            if naive is not None:
                naive_err.append(abs(naive - r["actual"]))
                model_err.append(abs(r["forecast"] - r["actual"]))
        assert len(got) == math.ceil(len(load) * 0.1)
        assert sum(model_err) <= sum(naive_err) + 1e-6


def test_order_by_interval_positions(spark, sf):
    got = jobs.order_by_interval(spark, sf).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
    ends = [r["INTERVAL_END_GMT"] for r in got]
    non_null = [e for e in ends if e is not None]
    assert non_null == sorted(non_null) and ends[:len(non_null)] == non_null


def test_fill_short_gaps_against_brute_force(spark, sf):
    filled = jobs.hourly_grid_filled(spark, sf).orderBy("INTERVAL_END_GMT").collect()
    got = {r["INTERVAL_END_GMT"]: r for r in jobs.fill_short_gaps(spark, sf).collect()}
    assert len(got) == len(filled)
    for c in G.GRID_MEASURES:
        vals = [r[c] for r in filled]
        i = 0
        while i < len(vals):
            if vals[i] is not None:
                assert got[filled[i][0]][c] == vals[i]
                i += 1
                continue
            j = i
            while j < len(vals) and vals[j] is None:
                j += 1
            fill = 0 < i and j < len(vals) and (j - i) <= 3
            for k in range(i, j):
                want = vals[i - 1] + (vals[j] - vals[i - 1]) * (k - i + 1) / (j - i + 1) if fill else None
                have = got[filled[k][0]][c]
                assert (have is None and want is None) or abs(have - want) < 1e-6
            i = j


def test_streaming_equals_batch(spark, sf):
    assert rows(jobs.stream_ingest_payloads(spark, sf)) == rows(jobs.ingest_landed_payloads(spark, sf))
    assert rows(jobs.stream_refresh_hourly_grid(spark, sf)) == rows(jobs.hourly_grid_current(spark, sf))


def test_incremental_grid_equals_recompute_over_staged_and_landed(spark, sf):
    from wattgrid.plans import ingest as I
    from wattgrid.session import work_path
    load, gen, trans = (spark.read.parquet(os.path.join(sf, f"{t}.parquet")) for t in ("load_rows", "gen_rows", "trans_rows"))
    paths = I.ingest_landed_payloads(spark, spark.read.parquet(os.path.join(sf, "payloads.parquet")), work_path(spark, "t"))
    plus = {t: base.unionByName(I.read_staged(spark, paths[t]).select(*base.columns))
            for t, base in (("load_rows", load), ("gen_rows", gen), ("trans_rows", trans))}
    expected = G.hourly_grid_current(plus["load_rows"], plus["gen_rows"], plus["trans_rows"])
    assert rows(jobs.incremental_hourly_grid(spark, sf)) == rows(expected)
    refreshed = G.hourly_grid(plus["load_rows"], plus["gen_rows"], plus["trans_rows"])
    assert Counter(rows(jobs.refresh_hourly_grid(spark, sf))) == Counter(rows(refreshed))


def test_quarantine_summary_counts(spark, sf):
    summary = {(r["kind"], r["feed"], r["reason"]): r["count"] for r in jobs.quarantine_summary(spark, sf).collect()}
    records = Counter((r["table_name"].replace("_rows", ""), r["reason"]) for r in jobs.validate_staged_rows(spark, sf).collect())
    assert {k[1:]: v for k, v in summary.items() if k[0] == "record"} == dict(records)
    assert all(k[2] in ("not_zip", "no_xml_member", "not_utf8", "bad_xml") for k in summary if k[0] == "payload")


def test_streaming_late_arrivals_over_many_batches_equals_batch(spark, sf, tmp_path):
    from wattgrid.plans.analytics import late_arrivals
    from wattgrid.streaming.jobs import stream_late_arrivals
    trans = spark.read.parquet(os.path.join(sf, "trans_rows.parquet"))
    source = str(tmp_path / "source")
    # Rows dealt round-robin into four files: each day's rows arrive over four micro-batches.
    trans.repartition(4).write.parquet(source)
    result = str(tmp_path / "result")
    stream_late_arrivals(spark, source, result, str(tmp_path / "checkpoint"))
    cols = ["end_date", "rows", "late_rows", "max_lateness_hours", "mean_lateness_hours"]
    got = {r["end_date"]: r for r in spark.read.parquet(result).select(*cols).collect()}
    want = {r["end_date"]: r for r in late_arrivals(trans).select(*cols).collect()}
    assert got.keys() == want.keys()
    for day, w in want.items():
        g = got[day]
        assert (g["rows"], g["late_rows"]) == (w["rows"], w["late_rows"]), day
        assert math.isclose(g["max_lateness_hours"], w["max_lateness_hours"], rel_tol=1e-12)
        assert math.isclose(g["mean_lateness_hours"], w["mean_lateness_hours"], rel_tol=1e-9)
