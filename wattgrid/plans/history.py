"""Every value the staged series ever had, and taking faulty fetches back out.

A *key* is one interval of one series in one staged table, compared as exact
text.  Its value at any moment is the VALUE text of the row fetched last up to
then; ties go to the larger ``payload_id`` and then the larger ``record_pos``.
Rows without an interval end have no key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.operators.current import FETCH_ORDER, by_series_and_day, fetch_order
from wattgrid.session import materialize

NAME_FIELDS = ("RESOURCE_NAME", "TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM", "MARKET_RUN_ID")
VALUE_KEY = ("table_name", *NAME_FIELDS, "INTERVAL_END_GMT")
WEDNESDAY = 4


def keyed_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all staged tables under one set of key columns, null where a table lacks one."""
    parts = []
    for name, rows in tables.items():
        fields = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in NAME_FIELDS]
        parts.append(rows.where(F.col("INTERVAL_END_GMT").isNotNull()).select(
            F.lit(name).alias("table_name"), *fields, "INTERVAL_END_GMT", "VALUE", *FETCH_ORDER))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def value_history(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key and unbroken stretch of time with the same value text, null included.

    ``known_from`` is when the value arrived and ``known_until`` when the next
    one did, null for the value that still holds.  Fetches that repeat the
    value add no row.  Rows are partitioned by their key once; no key has more
    rows than its interval has fetches.
    """
    rows = keyed_values(tables).repartition(*VALUE_KEY)
    arrived = rows.groupBy(*VALUE_KEY, "fetched_at").agg(
        F.max_by("VALUE", F.struct("payload_id", "record_pos")).alias("VALUE"))
    in_time = Window.partitionBy(*VALUE_KEY).orderBy("fetched_at")
    before = F.lag(F.struct("VALUE")).over(in_time)
    changes = arrived.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("VALUE").eqNullSafe(F.col("_before.VALUE")))
    return changes.select(*VALUE_KEY, "VALUE", F.col("fetched_at").alias("known_from"),
                          F.lead("fetched_at").over(in_time).alias("known_until"))


def values_at(history: DataFrame, moment: Column) -> DataFrame:
    """The value that each key had at ``moment``; keys that had not arrived by then are absent."""
    holds = (F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment))
    return history.where(holds).select(*VALUE_KEY, "VALUE")


def current_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The row fetched last of each key."""
    return keyed_values(tables).groupBy(*VALUE_KEY).agg(
        F.max_by(F.struct("VALUE", *FETCH_ORDER), fetch_order()).alias("_last")).select(*VALUE_KEY, "_last.*")


def fetched_on_weekday(day: int = WEDNESDAY) -> Column:
    """Whether a row was fetched on this day of the week (1 is Sunday), in UTC."""
    return F.dayofweek("fetched_at") == day


def withdraw_fetches(spark: SparkSession, tables: dict[str, DataFrame], faulty: Column, out_dir: str) -> DataFrame:
    """Take the rows that are ``faulty`` out of the staged tables and of the current values.

    ``faulty`` is a condition on ``fetched_at``.  Saves the remaining rows of
    each table as ``<out_dir>/staged/<table>``, the withdrawn ones as
    ``<out_dir>/withdrawn/<table>`` and the current values of the remaining
    rows as ``<out_dir>/current``.  Returns one row per key whose current
    value is withdrawn, with the value that takes its place; ``gone`` is true
    where none is left.

    Staging the withdrawn rows again restores the former values, since a
    key's current row does not depend on the order in which rows are staged.
    """
    is_faulty = F.coalesce(faulty, F.lit(False))
    for name, rows in tables.items():
        rows.where(~is_faulty).write.parquet(os.path.join(out_dir, "staged", name))
        rows.where(is_faulty).write.parquet(os.path.join(out_dir, "withdrawn", name))
    row = F.struct("VALUE", *FETCH_ORDER)
    series = VALUE_KEY[:-1]
    values = by_series_and_day(keyed_values(tables).withColumn("_faulty", is_faulty), series)
    keys = materialize(values.groupBy(*series, "_day", "INTERVAL_END_GMT").agg(
        F.max_by(F.struct("_faulty", F.when(F.col("_faulty"), F.col("VALUE")).alias("VALUE")), fetch_order()).alias("_last"),
        F.max_by(row, F.when(~F.col("_faulty"), fetch_order())).alias("_left")).drop("_day"))
    keys.where(F.col("_left").isNotNull()).select(
        *VALUE_KEY, *[F.col(f"_left.{c}").alias(c) for c in ("VALUE", *FETCH_ORDER)]
    ).write.parquet(os.path.join(out_dir, "current"))
    return keys.where(F.col("_last._faulty")).select(
        *VALUE_KEY, F.col("_last.VALUE").alias("withdrawn_value"), F.col("_left.VALUE").alias("restored_value"),
        F.col("_left").isNull().alias("gone"))
