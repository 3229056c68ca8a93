"""Reading and writing the staged raw tables and the hourly result.

Staged tables keep every report field as text; lineage columns
(``payload_id``, ``record_pos``, ``fetched_at``) say which fetch delivered a
record.  Writes replace their target (``overwrite``), never append, unless a
job says otherwise.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Report fields every staged table can carry, in staging order.
REPORT_FIELDS = (
    "RESOURCE_NAME", "TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM", "OPR_DATE", "INTERVAL_NUM",
    "INTERVAL_START_GMT", "INTERVAL_END_GMT", "MARKET_RUN_ID", "VALUE",
)
FEED_FIELDS = {
    "load": ("RESOURCE_NAME",) + REPORT_FIELDS[3:],
    "gen": ("TRADING_HUB", "RENEWABLE_TYPE") + REPORT_FIELDS[3:],
    "trans": ("RESOURCE_NAME",) + REPORT_FIELDS[3:],
}
FEED_TABLES = {"load": "load_rows", "gen": "gen_rows", "trans": "trans_rows"}

GRID_SCHEMA = T.StructType(
    [T.StructField("INTERVAL_END_GMT", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "IMP_HOURLY_AVG", "WIND_SP15", "WIND_NP15", "WIND_ZP26", "SOLAR_SP15", "SOLAR_NP15",
        "SOLAR_ZP26", "EXP_HOURLY_AVG", "LOAD")]
    + [T.StructField("INTERVAL_END_PST", T.TimestampNTZType())]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_raw_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A staged raw table by column name, every report field as text, no index column.

    CSV exports are read with a header and without type inference or null
    tokens, so texts such as 'NaN' or '' stay exactly as stored.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("nullValue", None).option("emptyValue", "").csv(path))
    raise ValueError(f"unknown raw table format {fmt!r}")


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table saved by a job; a partitioned one without rows has no files and gets its columns from ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def write_raw_table(df: DataFrame, path: str) -> None:
    """Save a staged raw table, replacing the previous one; Parquet keeps nulls, empties and types."""
    df.write.mode("overwrite").parquet(path)


def write_result_table(grid: DataFrame, path: str, fmt: str = "csv") -> None:
    """Save the hourly grid in column order, with a header and no index, replacing the previous result."""
    writer = grid.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
         .option("nullValue", "").csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown result format {fmt!r}")


def read_result_table(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a saved hourly grid back with its declared column types, in order of its interval ends, nulls last.

    Several files come back in any order, so the order has to be made on reading.
    """
    reader = spark.read.schema(GRID_SCHEMA)
    if fmt == "parquet":
        grid = reader.parquet(path)
    else:
        grid = (reader.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
                .option("nullValue", "").csv(path))
    return grid.orderBy(F.col("INTERVAL_END_GMT").asc_nulls_last())


def opr_date_partition(df: DataFrame) -> DataFrame:
    """Adds ``opr_day``: OPR_DATE when it is a valid YYYY-MM-DD date, else the catch-all partition."""
    valid = F.col("OPR_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(
        F.col("OPR_DATE"), "yyyy-MM-dd").isNotNull()
    return df.withColumn("opr_day", F.when(valid, F.col("OPR_DATE")).otherwise(F.lit("invalid")))


def write_partitioned_raw(df: DataFrame, path: str) -> None:
    """Write a staged table partitioned by operating day, replacing only the days being written.

    Rows with a null or invalid OPR_DATE share one partition of their own.
    Dynamic partition overwrite leaves days not present in ``df`` untouched.
    """
    # A rebalance lets adaptive execution split a large day over several
    # tasks and files and pack small days together.
    (opr_date_partition(df).hint("rebalance", "opr_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("opr_day").parquet(path))


def read_partitioned_raw(spark: SparkSession, path: str, days=None) -> DataFrame:
    """Read a day-partitioned staged table, optionally only some days (partition pruning)."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col("opr_day").isin(*days))
    return df.drop("opr_day")


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per distinct OPR_DATE text of a day-partitioned table, read back."""
    return spark.read.parquet(path).groupBy("OPR_DATE").agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "FEED_FIELDS", "FEED_TABLES", "GRID_SCHEMA", "REPORT_FIELDS",
    "opr_date_partition", "partition_row_counts", "read_partitioned_raw", "read_raw_table",
    "read_result_table", "read_stored", "read_table", "write_partitioned_raw", "write_raw_table", "write_result_table",
]
