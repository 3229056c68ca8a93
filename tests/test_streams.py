"""Streams over tables of many files; all rows are made up for the tests."""

import os

import pytest

from tests.test_restarts import ROWS, row
from wattgrid.plans import maintenance
from wattgrid.streaming import jobs as streaming

FILES = 6


@pytest.fixture
def source(spark, tmp_path):
    """A staged interchange table of many small files, one UTC day each."""
    rows = [row(k, f"2024-01-{k + 1:02d}T03:00:00-00:00", "Caiso_Totals", "ISO_TOT_IMP_MW", "RTM") for k in range(FILES)]
    path = str(tmp_path / "trans_rows")
    for r in rows:
        spark.createDataFrame([r], ROWS).coalesce(1).write.mode("append").parquet(path)
    return path


def batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_hourly_means_take_small_files_together(spark, source, tmp_path):
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    streaming.stream_hourly_interchange(spark, source, result, checkpoint)
    assert spark.read.parquet(result).count() == FILES
    assert batches(checkpoint) == 1


def test_lateness_takes_small_files_together(spark, source, tmp_path):
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    streaming.stream_late_arrivals(spark, source, result, checkpoint)
    assert spark.read.parquet(result).count() == FILES
    assert batches(checkpoint) == 1


def test_validation_stores_each_row_once(spark, source, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    bad = row(FILES, "2024-01-09T03:00:00-00:00", value="no number")
    spark.createDataFrame([bad], ROWS).coalesce(1).write.mode("append").parquet(source)
    streaming.stream_validate_rows(spark, source, "trans_rows", out, checkpoint)
    assert sorted(os.listdir(out)) == ["clean", "quarantine"]
    assert spark.read.parquet(os.path.join(out, "clean")).count() == FILES
    assert [r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["bad_value"]
    assert batches(checkpoint) == 1


def counting(rows):
    """The same rows, and a count of those that were computed."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(counted, rows.schema), seen


def test_a_new_store_of_current_values_reads_its_batch_once(spark, source, tmp_path):
    rows, seen = counting(spark.read.parquet(source))
    maintenance.merge_latest(spark, rows, str(tmp_path / "store"))
    assert seen.value == FILES


def test_current_values_are_kept_in_one_table(spark, source, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.read.parquet(source)
    for batch in (rows, rows.unionByName(rows)):
        maintenance.merge_latest(spark, batch, store)
    assert [name for name in os.listdir(store) if not name.startswith("_")] == ["current"]
    assert [r["versions"] for r in maintenance.read_current(spark, store).collect()] == [1] * FILES


def test_current_values_take_small_files_together(spark, source, tmp_path):
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    streaming.stream_upsert_latest(spark, source, store, checkpoint)
    assert maintenance.read_current(spark, store).count() == FILES
    assert batches(checkpoint) == 1
