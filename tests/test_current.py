"""Copies of records and latest values; all rows are made up for the tests."""

from pyspark.sql import functions as F

from tests.helpers import rows as collected
from wattgrid.operators.current import by_series_and_day, distinct_records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moved_before_sorted(df):
    """Whether rows are dealt out as they were read, not sorted and combined first."""
    return "Sort" not in plan(df).split("Exchange", 1)[1]


def trans_rows(spark, n=10_000):
    k = F.col("id")
    return spark.range(n).select(
        (k % 3).alias("payload_id"), k.cast("int").alias("record_pos"), F.lit("2024-01-03").cast("timestamp_ntz").alias("fetched_at"),
        F.lit("R").alias("RESOURCE_NAME"), F.lit("D").alias("DATA_ITEM"), F.lit("RTM").alias("MARKET_RUN_ID"),
        F.date_format(F.timestamp_seconds(k * 300), "yyyy-MM-dd'T'HH:mm:ss'-00:00'").alias("INTERVAL_END_GMT"),
        F.when(k == 7, "9999").otherwise((k % 10).cast("string")).alias("VALUE"))


def test_one_copy_of_each_record_is_kept_and_sorted_once(spark):
    rows = trans_rows(spark)
    once = distinct_records(rows.unionByName(rows))
    assert moved_before_sorted(once)
    assert once.columns == rows.columns
    assert collected(once) == collected(rows)


def parts_of(rows, *group):
    """The tasks that hold each group's rows."""
    found = {}
    for *key, part in rows.select(*group, F.spark_partition_id()).distinct().collect():
        found.setdefault(tuple(key), set()).add(part)
    return found.values()


def test_neighbours_in_a_report_stay_together(spark):
    parts = parts_of(distinct_records(trans_rows(spark)), "payload_id", F.shiftright("record_pos", 12))
    assert {len(p) for p in parts} == {1}


def test_a_series_is_spread_by_whole_days(spark):
    parts = parts_of(by_series_and_day(trans_rows(spark), ["RESOURCE_NAME", "DATA_ITEM"]), "_day")
    assert {len(p) for p in parts} == {1}
