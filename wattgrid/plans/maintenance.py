"""Keeping staged and current tables: typing checks, validation, dedupe, merges of current values.

Merges never rewrite a whole table.  Current-value tables are partitioned by
the UTC month of the interval end (``end_month``); a batch rewrites only the months
it touches, through dynamic partition overwrite, and the merge is a pure
function of (stored rows, batch rows), so applying a batch twice, or in
parts and in any order, gives the same table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattgrid.functions import floor_hour, ntz_micros, number_status, parse_instant, parse_number_lenient
from wattgrid.operators.current import FETCH_ORDER, distinct_records
from wattgrid.operators.joins import semi_join_keys
from wattgrid.plans.analytics import SERIES_KEY, validate_rows
from wattgrid.session import path_exists, staging_folder
from wattgrid.sources.tables import read_stored


def _tables(load_rows, gen_rows, trans_rows):
    return {"load_rows": load_rows, "gen_rows": gen_rows, "trans_rows": trans_rows}


def parse_number_table(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Every staged VALUE typed: status 'number', 'missing' or 'malformed', and its double."""
    parts = [df.select(F.lit(n).alias("table_name"), "payload_id", "record_pos",
                       parse_number_lenient("VALUE").alias("value"), number_status("VALUE").alias("status"))
             for n, df in _tables(load_rows, gen_rows, trans_rows).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def parse_instant_table(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Interval start and end of every staged row as UTC wall times, with validity and duration."""
    def one(n, df):
        s, e = parse_instant("INTERVAL_START_GMT"), parse_instant("INTERVAL_END_GMT")
        ok = ((F.col("INTERVAL_START_GMT").isNull() | s.isNotNull())
              & (F.col("INTERVAL_END_GMT").isNull() | e.isNotNull()))
        return df.select(F.lit(n).alias("table_name"), "payload_id", "record_pos", s.alias("start_utc"),
                         e.alias("end_utc"), ok.alias("ok")).withColumn(
            "duration_minutes",
            ((ntz_micros("end_utc") - ntz_micros("start_utc")) / F.lit(60_000_000)).cast("int"))
    parts = [one(n, df) for n, df in _tables(load_rows, gen_rows, trans_rows).items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "payload_id", "record_pos", "start_utc", "end_utc", "duration_minutes", "ok")


def floor_hour_table(trans_rows: DataFrame) -> DataFrame:
    """Each interchange interval's end and the UTC hour it falls in (rounded down)."""
    rows = trans_rows.select("payload_id", "record_pos", parse_instant("INTERVAL_END_GMT").alias("end_utc"))
    return rows.where(F.col("end_utc").isNotNull()).withColumn("hour_utc", floor_hour("end_utc"))


def drop_time_zone_table(gen_rows: DataFrame) -> DataFrame:
    """Generation interval ends as zone-free UTC wall-clock readings."""
    return gen_rows.select("payload_id", "record_pos", parse_instant("INTERVAL_END_GMT").alias("wall_utc")).where(
        F.col("wall_utc").isNotNull())


def validate_staged_rows(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Split staged rows into a clean table and a quarantine with the first failed reason.

    ``<out_dir>/outcome=clean`` is the clean table (all columns, a folder per
    table) and ``<out_dir>/outcome=quarantine`` the quarantine (with
    ``reason``).  Every part is written by itself: checking a row again costs
    less than sorting all rows by the folder they go to.
    """
    parts = {name: validate_rows(df, name).select("table_name", *df.columns, "reason") for name, df in tables.items()}
    shape = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts.values()).limit(0)
    # Replaces whatever the folder held.
    shape.withColumn("outcome", F.lit("clean")).write.mode("overwrite").partitionBy("outcome", "table_name").parquet(out_dir)
    paths = {name: os.path.join(out_dir, f"outcome={name}") for name in ("quarantine", "clean")}
    for name, part in parts.items():
        checked = shape.unionByName(part, allowMissingColumns=True).drop("table_name")
        for outcome, belongs in (("quarantine", F.col("reason").isNotNull()), ("clean", F.col("reason").isNull())):
            checked.where(belongs).write.parquet(os.path.join(paths[outcome], f"table_name={name}"))
    return paths


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """A quarantine written by ``validate_staged_rows``."""
    return spark.read.option("basePath", path).parquet(path).select(
        "table_name", "payload_id", "record_pos", "reason", "fetched_at")


def dedupe_staged_rows(rows: DataFrame, path: str) -> None:
    """Keep one copy of each record identity (payload_id, record_pos) and save, replacing the target."""
    distinct_records(rows).write.mode("overwrite").parquet(path)


# --- current-value store -----------------------------------------------------

CURRENT_COLUMNS = ("RESOURCE_NAME", "DATA_ITEM", "MARKET_RUN_ID", "INTERVAL_END_GMT", "INTERVAL_START_GMT",
                   "VALUE", "payload_id", "record_pos", "fetched_at")
CURRENT_SCHEMA = (", ".join(f"{c} string" for c in CURRENT_COLUMNS[:6])
                  + ", payload_id bigint, record_pos int, fetched_at timestamp_ntz, versions bigint, end_month string")

# A month of current values is dealt to at most this many tasks, and so gets no more files from a merge.
MONTH_SLICES = 32


def _end_month(c="INTERVAL_END_GMT"):
    # Partition values carry a prefix so partition discovery keeps them as text (never as dates).
    return F.concat(F.lit("m"), F.coalesce(F.substring(F.col(c), 1, 7), F.lit("none")))


def merge_latest(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Merge staged interchange records into the current-value store at ``store``.

    The store's table ``current`` is partitioned by ``end_month`` and has, per
    key, the row of the latest fetch and ``ids``, the identities of all records
    seen for the key, without copies; ``versions`` is their number.  Only months
    present in the batch are read and rewritten.  The latest row of a key is
    the latest of its stored current row and the batch rows, so replays and
    batch order change nothing.

    Rows move once: each month is dealt out in a fixed number of slices by
    series, which splits a large month over many tasks, and rows are sorted,
    compared and written where they are.
    """
    key = list(SERIES_KEY)
    value_cols = [c for c in CURRENT_COLUMNS if c not in key]
    rows = batch.where(F.col("RESOURCE_NAME").isNotNull() & F.col("DATA_ITEM").isNotNull()
                       & F.col("MARKET_RUN_ID").isNotNull() & F.col("INTERVAL_END_GMT").isNotNull())
    rows = rows.select(_end_month().alias("end_month"), *CURRENT_COLUMNS,
                       F.array(F.struct("payload_id", "record_pos")).alias("ids"))
    path = os.path.join(store, "current")
    # Read with this schema, since a table without rows has no files to read it from.
    schema = StructType([*rows.schema.fields, StructField("versions", LongType())])

    def latest_of(candidates: DataFrame) -> DataFrame:
        series = [c for c in key if c != "INTERVAL_END_GMT"]
        # Sorted by a number first, as comparing rows by their long texts is slow.
        placed = candidates.withColumn("_series", F.hash(*series)).withColumn("_slice", F.pmod("_series", F.lit(MONTH_SLICES)))
        latest_first = Window.partitionBy("end_month", "_slice", "_series", "INTERVAL_END_GMT", *series).orderBy(
            *[F.col(c).desc() for c in FETCH_ORDER])
        all_rows = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = placed.repartition("end_month", "_slice").withColumns({
            "_n": F.row_number().over(latest_first), "_ids": F.collect_set("ids").over(all_rows)})
        # Most keys come once, and their identities need no merging.
        ids = F.when(F.size("_ids") == 1, F.element_at("_ids", 1)).otherwise(F.array_distinct(F.flatten("_ids")))
        latest = ranked.where(F.col("_n") == 1).withColumn("ids", ids)
        return latest.select("end_month", *key, *value_cols, "ids", F.size("ids").cast("bigint").alias("versions"))

    def save(latest: DataFrame) -> None:
        latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("end_month").parquet(path)

    if not path_exists(spark, path):
        # A new store is written in place.
        save(latest_of(rows))
        return
    # The touched months (one row per month of the batch) prune the stored partitions.
    months = rows.select("end_month").distinct()
    stored = semi_join_keys(spark.read.schema(schema).parquet(path), months, "end_month")
    # A store being read is rewritten through a staging copy.
    with staging_folder(spark, os.path.join(store, "_merge")) as staging:
        latest_of(stored.select(*rows.columns).unionByName(rows)).write.partitionBy("end_month").parquet(staging)
        save(spark.read.schema(schema).parquet(staging))


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, column: str = "end_month") -> None:
    """Replace the partitions of ``path`` present in ``df`` (dynamic overwrite); others stay.

    The rows go through a rebalance on ``column``: adaptive execution splits a
    large partition over several tasks and files and packs small ones together, so
    a hot one never lands in a single task and quiet ones make no tiny files.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current-value table of a store, also of one without rows."""
    current = read_stored(spark, os.path.join(store, "current"), CURRENT_SCHEMA)
    return current.select(*SERIES_KEY, *[c for c in CURRENT_COLUMNS if c not in SERIES_KEY], "versions")
