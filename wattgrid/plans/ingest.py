"""Staging landed report archives into raw tables, with a quarantine for unreadable payloads.

The Python decoding pass runs once per payload: its flattened output (records
plus one marker row per payload without records) is written to a work table
and every later step — staged tables per feed, quarantine, field discovery —
reads that table, so no archive is decoded twice.

Staging is idempotent: each batch of payloads is written under a batch folder
derived from its payload ids (``batch=<id>``) with overwrite, so rerunning a
batch after a stop replaces its own rows instead of duplicating them, while
other batches stay untouched (append semantics across batches).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.series import INTERCHANGE_ITEMS, TOTALS_RESOURCE
from wattgrid.session import materialize, ship_package
from wattgrid.sources import reports as R
from wattgrid.sources.files import create_file
from wattgrid.sources.tables import FEED_FIELDS, FEED_TABLES, REPORT_FIELDS

STAGED_COLUMNS = ("payload_id", "feed", "record_pos", "fetched_at") + REPORT_FIELDS

def interchange_filter_condition(items: Sequence[str] = INTERCHANGE_ITEMS, resource: str = TOTALS_RESOURCE):
    """Interchange rows keep only system totals of the listed codes; other feeds pass."""
    return (F.col("feed") != "trans") | (
        F.col("DATA_ITEM").isin(*items) & (F.col("RESOURCE_NAME") == F.lit(resource)))


def staged_records(parsed: DataFrame, items: Sequence[str] = INTERCHANGE_ITEMS) -> DataFrame:
    """Staged raw rows from parsed payloads, interchange filter applied, all report columns present."""
    records = R.with_report_fields(parsed.where(F.col("record_pos").isNotNull()))
    return records.where(interchange_filter_condition(items)).select(*STAGED_COLUMNS)


def quarantined_payloads(parsed: DataFrame) -> DataFrame:
    """Unreadable payloads with their reason: not_zip, no_xml_member, not_utf8 or bad_xml."""
    return parsed.where(F.col("error").isNotNull()).select(
        "payload_id", "feed", F.col("error").alias("reason"), "fetched_at")


def batch_id(payloads: DataFrame) -> str:
    """A deterministic id for a set of payloads (count and order-free hash of their ids)."""
    row = payloads.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.xxhash64("payload_id").cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{int(row['h'] or 0) % (1 << 63):x}"


def write_batch(df: DataFrame, table_path: str, batch: str) -> None:
    """Write one batch of a staged table under ``batch=<batch>``, replacing only that batch."""
    df.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch}"))


def read_staged(spark: SparkSession, table_path: str) -> DataFrame:
    """All batches of a staged table (the ``batch`` partition column is dropped)."""
    return spark.read.parquet(table_path).drop("batch")


def ingest_landed_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    staged_root: str,
    items: Sequence[str] = INTERCHANGE_ITEMS,
    batch: str | None = None,
) -> dict[str, str]:
    """Stage the records of landed payloads into one table per feed and quarantine unreadable ones.

    Writes ``<staged_root>/parsed/batch=<b>`` (the decoded pass), then
    ``<staged_root>/<feed table>/batch=<b>`` for each feed (the required
    report columns are always present, even with no rows) and
    ``<staged_root>/quarantine/batch=<b>``.  Returns the table paths.
    """
    batch = batch or batch_id(payloads)
    paths = {name: os.path.join(staged_root, name) for name in
             ("parsed", "quarantine", *FEED_TABLES.values())}
    write_batch(R.parse_payloads(payloads), paths["parsed"], batch)
    parsed = spark.read.parquet(os.path.join(paths["parsed"], f"batch={batch}"))
    records = staged_records(parsed, items)
    for feed, table in FEED_TABLES.items():
        write_batch(records.where(F.col("feed") == feed), paths[table], batch)
    write_batch(quarantined_payloads(parsed), paths["quarantine"], batch)
    return paths


def staged_union(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The staged rows of all feeds as one table with the staged column order."""
    tables = [read_staged(spark, paths[t]).select(*STAGED_COLUMNS) for t in FEED_TABLES.values()]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def discover_fields(parsed: DataFrame) -> DataFrame:
    """Per feed, each distinct record field name with the payloads and records where it appears."""
    names = parsed.where(F.col("record_pos").isNotNull()).select(
        "feed", "payload_id", "record_pos", F.explode(F.map_keys("fields")).alias("field"))
    return names.groupBy("feed", "field").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.count(F.lit(1)).alias("records"),
    ).orderBy("feed", "field")


def payload_field_coverage(parsed: DataFrame) -> DataFrame:
    """Per readable payload and required field: records, records missing the field, and extra field names.

    Extra fields are names outside every feed's required set, counted once per
    document.  One aggregation per payload; the required fields of its feed
    are then expanded as rows.
    """
    readable = parsed.where(F.col("error").isNull())
    all_required = sorted({f for fs in FEED_FIELDS.values() for f in fs})
    per_payload = readable.groupBy("payload_id", "feed").agg(
        F.count("record_pos").alias("records"),
        *[F.count(F.when(F.col("record_pos").isNotNull()
                         & F.try_element_at("fields", F.lit(f)).isNull(), F.lit(1))).alias(f"m_{f}")
          for f in all_required],
    )
    extra = (readable.select("payload_id", F.explode(F.map_keys("fields")).alias("field"))
             .where(~F.col("field").isin(*all_required))
             .groupBy("payload_id").agg(F.count_distinct("field").alias("extra_fields")))

    def entries(fields):
        return F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing")) for f in fields])

    expanded = per_payload.select(
        "payload_id", "feed", "records",
        F.explode(F.when(F.col("feed") == "gen", entries(FEED_FIELDS["gen"]))
                  .when(F.col("feed") == "load", entries(FEED_FIELDS["load"]))
                  .otherwise(entries(FEED_FIELDS["trans"]))).alias("e"))
    return expanded.join(extra, "payload_id", "left").select(
        "payload_id", "feed", F.col("e.field").alias("field"), "records", F.col("e.missing").alias("missing"),
        F.coalesce("extra_fields", F.lit(0)).cast("bigint").alias("extra_fields"))


def drop_missing_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose answer was 200 with a body and a readable, non-empty document."""
    docs = R.extract_archives(payloads).where(
        F.col("error").isNull() & (F.length("document") > 0)).select("payload_id")
    return (R.landed(payloads).join(docs, "payload_id", "left_semi")
            .select("payload_id", "feed", "startdatetime", "enddatetime", "fetched_at"))


def preview_rows(parsed: DataFrame, feed: str = "load", n: int = 5) -> DataFrame:
    """The first ``n`` records of each landed report of a feed."""
    records = R.with_report_fields(parsed.where((F.col("feed") == feed) & (F.col("record_pos") < n)))
    return records.select("payload_id", "record_pos", *REPORT_FIELDS)


def append_batches(parsed: DataFrame, feed: str) -> DataFrame:
    """Union by name of one feed's payload batches: every field seen becomes a column, absent ones null.

    The column set is discovered with one small distinct over field names;
    rows are never collected.
    """
    records = parsed.where((F.col("feed") == feed) & F.col("record_pos").isNotNull())
    names = [r["field"] for r in records.select(F.explode(F.map_keys("fields")).alias("field"))
             .distinct().orderBy("field").collect()]
    order = [f for f in REPORT_FIELDS if f in names] + sorted(n for n in names if n not in REPORT_FIELDS)
    return records.select("payload_id", "record_pos",
                          *[F.try_element_at("fields", F.lit(f)).alias(f) for f in order])


def payload_status_summary(payloads: DataFrame) -> DataFrame:
    """Per feed and request window: attempts, successes, failures by status and the latest status."""
    ok = (F.col("status") == 200) & F.col("content").isNotNull() & (F.length("content") > 0)
    return payloads.groupBy("feed", "startdatetime", "enddatetime").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
        F.count(F.when(F.col("status") == 404, F.lit(1))).alias("n404"),
        F.count(F.when(F.col("status") == 429, F.lit(1))).alias("n429"),
        F.count(F.when(F.col("status") == 500, F.lit(1))).alias("n500"),
        F.max_by("status", F.struct("fetched_at", "payload_id")).alias("last_status"),
    ).withColumn("has_data", F.col("ok") > 0)


def write_xml_files(archives: DataFrame, folder: str) -> None:
    """Save each readable document unchanged as ``<folder>/<payload_id>.xml``.

    Files are written by the executors (one task per partition of documents),
    straight to the shared folder; no document passes through the driver.
    """
    readable = archives.where(F.col("error").isNull()).select("payload_id", "document")

    def write_partition(rows):
        for row in rows:
            with create_file(f"{folder}/{row['payload_id']}.xml") as out:
                out.write(row["document"].encode("utf-8"))

    ship_package(archives.sparkSession)
    readable.foreachPartition(write_partition)


def stage_xml_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records of every XML file of a folder, and the list of unreadable files.

    Returns (records, unreadable): records as in ``xml_records`` without the
    field map, payload_id from the file name; unreadable lists file names that
    are not well-formed XML.  A bad file never stops the job.
    """
    # The field that holds a payload's feed carries the file's name, since not every name is a payload id.
    files = R.read_xml_folder(spark, folder).select("payload_id", F.col("file_name").alias("feed"), "document")
    parsed = materialize(R.parse_documents(files))
    records = R.with_report_fields(parsed.where(F.col("record_pos").isNotNull())).select(
        "payload_id", "record_pos", *REPORT_FIELDS)
    unreadable = parsed.where(F.col("error").isNotNull()).select(F.col("feed").alias("file_name"), "error")
    return records, unreadable
