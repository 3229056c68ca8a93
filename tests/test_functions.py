import pytest
from pyspark.sql import functions as F

from wattgrid.functions import (
    ceil_hour, floor_hour, instant_micros, instant_ok, number_status, pacific_offset_hours, parse_instant,
    parse_number, parse_number_lenient, to_pacific,
)
from wattgrid.plans import analytics


def test_number_status_and_values(spark):
    cases = [(" 12.5\n", "number", 12.5), ("-3.5", "number", -3.5), ("1e3", "number", 1000.0),
             (".5", "number", 0.5), ("inf", "number", float("inf")), ("-Infinity", "number", float("-inf")),
             ("NaN", "missing", None), ("", "missing", None), (None, "missing", None), ("#N/A", "missing", None),
             ("1,234.5", "malformed", None), ("12.3MW", "malformed", None), ("n.a.", "malformed", None),
             ("--", "malformed", None), ("nan ", "malformed", None), ("  ", "malformed", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(number_status("v").alias("s"), parse_number_lenient("v").alias("x")).collect()
    for (text, status, value), row in zip(cases, got):
        assert row["s"] == status, text
        assert row["x"] == value, text


def test_strict_number_parse_fails_on_malformed(spark):
    df = spark.createDataFrame([("1",), ("12.3MW",)], "v string")
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_number("v")).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_instants_do_not_depend_on_session_zone(spark, session_zone, zone):
    session_zone(zone)
    df = spark.createDataFrame([(t,) for t in [
        "2024-03-10T10:00:00-00:00", "2024-03-10T03:00:00-07:00", "2024-03-10T10:55:00Z",
        "2023-11-05T09:30:00+00:00", "bad", "2023-13-01T00:00:00-00:00", None]], "t string")
    got = df.select(parse_instant("t").cast("string").alias("u"), floor_hour(parse_instant("t")).cast("string").alias("f"),
                    ceil_hour(parse_instant("t")).cast("string").alias("c"), instant_ok("t").alias("ok"),
                    to_pacific(parse_instant("t")).cast("string").alias("p"),
                    pacific_offset_hours(parse_instant("t")).alias("o")).collect()
    assert [r["u"] for r in got] == ["2024-03-10 10:00:00", "2024-03-10 10:00:00", "2024-03-10 10:55:00",
                                     "2023-11-05 09:30:00", None, None, None]
    assert [r["f"] for r in got[:4]] == ["2024-03-10 10:00:00", "2024-03-10 10:00:00", "2024-03-10 10:00:00",
                                         "2023-11-05 09:00:00"]
    assert [r["c"] for r in got[:4]] == ["2024-03-10 10:00:00", "2024-03-10 10:00:00", "2024-03-10 11:00:00",
                                         "2023-11-05 10:00:00"]
    assert [r["ok"] for r in got] == [True, True, True, True, False, False, True]
    # 2024-03-10 10:00Z is 03:00 daylight time (the spring change happened at 02:00 local).
    assert got[0]["p"] == "2024-03-10 03:00:00" and got[0]["o"] == -7
    assert got[3]["p"] == "2023-11-05 01:30:00" and got[3]["o"] == -8


def test_strict_instant_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string")
    with pytest.raises(Exception, match="invalid"):
        df.select(parse_instant("t", strict=True)).collect()
    assert df.select(F.lit(1)).count() == 1


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_instant_offsets_agree_with_spark_offset_cast(spark, session_zone, zone):
    session_zone(zone)
    texts = ["2024-03-10T03:00:00-07:00", "2024-03-10T15:30:00+05:30", "2024-01-01T00:00:00+18:00",
             "2024-01-01T00:00:00-18:00", "2024-01-01T00:00:00+18:01", "2024-01-01T00:00:00+19:00",
             "2024-01-01T00:00:00+05:60", "2024-01-01T00:00:00-12:45", "2024-02-29T23:59:59Z",
             "2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:00+0000", "2024-1-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    c = F.col("t")
    offset_cast = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"),
                         F.unix_micros(c.try_cast("timestamp")))
    got = df.select("t", instant_micros("t").alias("m"), offset_cast.alias("want")).collect()
    for r in got:
        assert r["m"] == r["want"], r["t"]
    assert sum(r["m"] is not None for r in got) == 6


def _parsings(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("RLIKE")


@pytest.fixture()
def interval(spark, tmp_path):
    texts = ", ".join(f"'2024-01-02T03:{m}:00-00:00' AS INTERVAL_{name}_GMT" for name, m in (("START", "00"), ("END", "07")))
    spark.sql(f"SELECT 1L AS payload_id, 2 AS record_pos, TIMESTAMP_NTZ'2024-01-02 04:07:00' AS fetched_at, {texts}").write.parquet(
        str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_alignment_parses_each_text_once(interval, capsys):
    check = analytics.interval_alignment_check(interval.limit(0), interval.limit(0), interval)
    assert [tuple(r) for r in check.collect()] == [("trans_rows", 1, 2, 7, False)]
    once = _parsings(interval.select(instant_micros("INTERVAL_START_GMT").alias("s"), instant_micros("INTERVAL_END_GMT").alias("e")), capsys)
    assert 0 < _parsings(check, capsys) <= 3 * once


def test_lateness_parses_each_text_once(interval, capsys):
    late = analytics.lateness_rows(interval)
    assert [r["h"] for r in late.collect()] == [1.0]
    assert _parsings(late, capsys) == _parsings(interval.select(instant_micros("INTERVAL_END_GMT").alias("m")), capsys)
