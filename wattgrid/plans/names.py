"""Series names that differ only in case or in white space around them.

Selections match names exactly, so a record whose name is written otherwise is
in no series.  Names that are equal without that difference are one name, and
the spelling that most staged rows have is the right one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.session import materialize

NAME_COLUMNS = {
    "load_rows": ("RESOURCE_NAME", "DATA_ITEM"),
    "gen_rows": ("TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM"),
    "trans_rows": ("RESOURCE_NAME", "DATA_ITEM"),
}
BROADCAST_SPELLINGS = 100_000


def folded_name(name: str) -> Column:
    """A name in lower case without white space at its ends, by Unicode's rules; white space inside counts."""
    return F.lower(F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def odd_spellings(rows: DataFrame, column: str) -> DataFrame:
    """Each spelling of a name that is not the usual one, with the usual one and its number of rows.

    The usual spelling has the most rows; of equals, the first in code-point
    order.  Names are counted before anything is moved.  Null and blank names
    are left alone.
    """
    counts = rows.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts.withColumn("_name", folded_name("spelling")).where(F.col("_name") != ""))
    usual = counts.groupBy("_name").agg(F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("preferred"))
    return counts.join(usual, "_name").where(F.col("spelling") != F.col("preferred")).select("spelling", "preferred", "rows")


def repair_series_names(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Save each staged table as ``<out_dir>/<table>`` with every name in its usual spelling.

    No row is added or dropped and nothing else changes; repairing the
    repaired tables changes nothing more.  Returns the replaced spellings of
    every table and column.
    """
    reports = []
    for table, rows in tables.items():
        repaired = rows
        for column in NAME_COLUMNS[table]:
            odd = materialize(odd_spellings(rows, column))
            reports.append(odd.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
            found = odd.count()
            if not found:
                continue
            usual = odd.select(F.col("spelling").alias("_spelling"), F.col("preferred").alias("_preferred"))
            usual = F.broadcast(usual) if found <= BROADCAST_SPELLINGS else usual
            repaired = repaired.join(usual, F.col(column) == F.col("_spelling"), "left").withColumn(
                column, F.coalesce("_preferred", column)).drop("_spelling", "_preferred")
        repaired.write.parquet(os.path.join(out_dir, table))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report
