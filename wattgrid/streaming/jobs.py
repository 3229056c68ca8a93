"""Streaming versions of the staging, validation, current-value and grid jobs.

Every job reads its input with ``readStream`` and writes through
``foreachBatch`` into tables whose updates are idempotent per micro-batch:

* appends go to a folder named by the micro-batch id (``epoch=<id>``) with
  overwrite, so a batch replayed after a restart replaces its own output;
* merges (current values, grid days, hourly means) are pure functions of
  stored rows and batch rows, so replays change nothing.

Progress and aggregation state live in the checkpoint folder, so a stopped
query resumes where it left off without losing or duplicating rows.  Late
records are never dropped: there is no watermark, and the streaming state is
bounded by the number of hours, not by the number of records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions import floor_hour
from wattgrid.operators.joins import semi_join_keys
from wattgrid.operators.series import interchange_5min
from wattgrid.plans import ingest as I
from wattgrid.plans.analytics import lateness_rows, validate_rows
from wattgrid.plans.incremental import TABLES, GridStore
from wattgrid.plans.maintenance import merge_latest, overwrite_partitions
from wattgrid.session import path_exists, staging_folder

# A micro-batch takes files of about this many bytes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream, about ``batch_bytes`` of files per micro-batch.

    Every micro-batch has a fixed cost (progress, state, a merge into the
    result), so a backlog is cut by its bytes, not by its number of files.
    New files landing in the folder are picked up by later micro-batches; a
    single-file table is watched through its folder with a name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Replace rows of ``path`` whose keys appear in ``updates``; only touched partitions are rewritten."""
    schema = updates.schema
    with staging_folder(spark, os.path.join(os.path.dirname(path.rstrip("/")), "_upsert")) as staging:
        updates.write.parquet(os.path.join(staging, "updates"))
        combined = upd = spark.read.parquet(os.path.join(staging, "updates"))
        if path_exists(spark, path):
            # Declared schemas, since a table without rows has no files to read them from.
            stored = semi_join_keys(spark.read.schema(schema).parquet(path), upd.select(part).distinct(), part)
            kept = stored.join(upd.select(*keys), keys, "left_anti")
            combined = kept.unionByName(upd.select(*stored.columns))
        combined.write.parquet(os.path.join(staging, "merged"))
        overwrite_partitions(spark, spark.read.schema(schema).parquet(os.path.join(staging, "merged")), path, part)


HOURLY_SCHEMA = "direction string, HOUR timestamp_ntz, HOURLY_AVG double, n_values bigint"
LATENESS_SCHEMA = ("end_date date, rows bigint, late_rows bigint, max_lateness_hours double, "
                   "mean_lateness_hours double")


def stream_hourly_interchange(spark: SparkSession, source: str, result: str, checkpoint: str):
    """Hourly mean imports and exports kept up to date as five-minute records stream in.

    The stream keeps per (direction, hour) the running sum and count of
    non-null values; each micro-batch emits the hours it changed (update mode)
    and upserts them into the result table, partitioned by month.
    """
    rows = interchange_5min(stream_table(spark, source)).where(F.col("INTERVAL_END_GMT").isNotNull())
    totals = rows.groupBy("direction", floor_hour("INTERVAL_END_GMT").alias("HOUR")).agg(
        F.sum("VALUE").alias("_sum"), F.count("VALUE").alias("n_values"))

    def write(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "direction", "HOUR",
            F.when(F.col("n_values") > 0, F.col("_sum") / F.col("n_values")).alias("HOURLY_AVG"),
            "n_values", F.concat(F.lit("m"), F.date_format("HOUR", "yyyy-MM")).alias("month"))
        upsert_by_key(spark, out, result, ["direction", "HOUR"], "month")

    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_late_arrivals(spark: SparkSession, source: str, result: str, checkpoint: str,
                         threshold_hours: float = 48.0):
    """Lateness per UTC day of the interval end, kept up to date as staged interchange records stream in.

    The stream keeps per day the running row count, late-row count, maximum
    and sum of lateness (state bounded by the number of days, not records);
    each micro-batch upserts the days it changed into the result table,
    partitioned by month.  Late records are never dropped.
    """
    rows = lateness_rows(stream_table(spark, source))
    totals = rows.groupBy("end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("h") > threshold_hours, F.lit(1))).alias("late_rows"),
        F.max("h").alias("max_lateness_hours"),
        F.sum("h").alias("_sum"))

    def write(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "end_date", "rows", "late_rows", "max_lateness_hours",
            (F.col("_sum") / F.col("rows")).alias("mean_lateness_hours"),
            F.concat(F.lit("m"), F.date_format("end_date", "yyyy-MM")).alias("month"))
        upsert_by_key(spark, out, result, ["end_date"], "month")

    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_upsert_latest(spark: SparkSession, source: str, store: str, checkpoint: str):
    """Merge each micro-batch of staged interchange records into the current-value store."""
    def write(batch: DataFrame, epoch: int) -> None:
        merge_latest(spark, batch, store)
    return _run(stream_table(spark, source).writeStream.foreachBatch(write), checkpoint)


def stream_validate_rows(spark: SparkSession, source: str, table_name: str, out_dir: str, checkpoint: str):
    """Validate streamed staged records into ``quarantine`` and ``clean``, one folder per micro-batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        # Checking a row again costs less than storing every row once more.
        checked = validate_rows(batch, table_name)
        checked.where(F.col("reason").isNotNull()).select(
            "table_name", "payload_id", "record_pos", "reason").write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"epoch={epoch}"))
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            os.path.join(out_dir, "clean", f"epoch={epoch}"))
    return _run(stream_table(spark, source).writeStream.foreachBatch(write), checkpoint)


def stream_ingest_payloads(spark: SparkSession, source: str, staged_root: str, checkpoint: str):
    """Stage landed payloads as they arrive; each micro-batch is one idempotent staging batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        I.ingest_landed_payloads(spark, batch, staged_root, batch=f"e{epoch}")
    return _run(stream_table(spark, source).writeStream.foreachBatch(write), checkpoint)


def stream_refresh_hourly_grid(spark: SparkSession, sources: dict[str, str], store: str, checkpoint: str):
    """Keep the current hourly grid up to date as staged rows of the three feeds stream in.

    Each feed is a stream of its own with its progress in a folder of
    ``checkpoint``.  A micro-batch holds rows of one feed only, so none has to
    be kept to pick the feeds apart.  It is merged into the grid store, which
    recomputes only the UTC months that the batch touches.
    """
    grid_store = GridStore(spark, store)

    def merge_into(table: str):
        return lambda batch, epoch: grid_store.merge({table: batch})

    for t in TABLES:
        query = _run(stream_table(spark, sources[t]).writeStream.foreachBatch(merge_into(t)), os.path.join(checkpoint, t))
    return query
