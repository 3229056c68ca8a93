"""Training rows for forecasts that see only what had arrived when they would have been made.

Each version of an interval's value holds from the fetch that brought it to
the next one.  The latest interval known at a moment is a running maximum over
intervals in the order in which they became known; long series are cut by
time, and each part begins with the maximum of those before it.  The few
values that were later taken back count only while they held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions import MICROS_PER_HOUR, instant_micros, ntz_from_micros, parse_number_lenient
from wattgrid.operators.series import named_series_rows
from wattgrid.plans.analytics import utc_micros
from wattgrid.session import materialize

DAY = 24 * MICROS_PER_HOUR
PART = 30 * DAY


def value_versions(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """(series, end, since, until, value) of each named series; ``until`` is null for what still holds."""
    rows = named_series_rows(load_rows, gen_rows, trans_rows)
    fetched = utc_micros(F.col("fetched_at"), rows.schema["fetched_at"].dataType)
    arrived = rows.select("series", instant_micros("INTERVAL_END_GMT").alias("end"), fetched.alias("since"), "payload_id",
                          "record_pos", "VALUE").where(F.col("end").isNotNull()).groupBy("series", "end", "since").agg(
        F.max_by("VALUE", F.struct("payload_id", "record_pos")).alias("VALUE"))
    until = F.lead("since").over(Window.partitionBy("series", "end").orderBy("since"))
    return arrived.select("series", "end", "since", until.alias("until"), parse_number_lenient("VALUE").alias("value"))


def latest_known(targets: DataFrame, versions: DataFrame, clock: Column, name: str) -> DataFrame:
    """(series, end, name): the latest end with a value that was known when each target was issued.

    Only ends of the same ``clock``, an expression of ``end``, count.
    """
    valued = versions.withColumn("_clock", clock).where(F.col("value").isNotNull())
    known_from = F.greatest("end", "since")
    lasting = valued.where(F.col("_lost").isNull() | (F.col("since") > F.col("_lost"))).groupBy("series", "_clock", "end").agg(
        F.min("since").alias("since"))
    asked = targets.select("series", clock.alias("_clock"), F.col("issued").alias("_at"), F.lit(1).alias("_asks"),
                           F.lit(None).cast("bigint").alias("_known"), "end")
    both = asked.unionByName(lasting.select(
        "series", "_clock", known_from.alias("_at"), F.lit(0).alias("_asks"), F.col("end").alias("_known"), "end"))
    both = both.withColumn("_part", F.floor(F.col("_at") / PART))
    earlier = Window.partitionBy("series", "_clock").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("series", "_clock", "_part").agg(F.max("_known").alias("_most")).select(
        "series", "_clock", "_part", F.max("_most").over(earlier).alias("_before"))
    so_far = Window.partitionBy("series", "_clock", "_part").orderBy("_at", "_asks").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_now", F.max("_known").over(so_far)).where(F.col("_asks") == 1).join(
        before, ["series", "_clock", "_part"]).select("series", "end", F.greatest("_now", "_before").alias("_lasting"))

    passing = valued.where(F.col("since") < F.col("_lost")).select(
        "series", "_clock", F.col("end").alias("_known"), known_from.alias("_from"), "until").where(F.col("_from") < F.col("until"))
    passing = passing.withColumn("_day", F.explode(F.sequence(F.floor(F.col("_from") / DAY), F.floor((F.col("until") - 1) / DAY))))
    passing = asked.drop("_known").withColumn("_day", F.floor(F.col("_at") / DAY)).join(passing, ["series", "_clock", "_day"]).where(
        (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("until"))).groupBy("series", "end").agg(F.max("_known").alias("_passing"))
    return found.join(passing, ["series", "end"], "left").select("series", "end", F.greatest("_lasting", "_passing").alias(name))


def with_value_of(rows: DataFrame, versions: DataFrame, end: str, name: str) -> DataFrame:
    """Adds ``name``: the value that the interval ``end`` had when each row was issued."""
    held = versions.select("series", F.col("end").alias(end), "since", "until", F.col("value").alias(name))
    known = rows.select("series", "end", "issued", end).join(held, ["series", end]).where(
        (F.col("since") <= F.col("issued")) & (F.col("until").isNull() | (F.col("until") > F.col("issued"))))
    return rows.join(known.select("series", "end", name), ["series", "end"], "left")


def forecast_training_table(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame, lead_hours: int = 24) -> DataFrame:
    """One row per interval with a value: the ``target`` and what was known ``lead_hours`` before its end.

    That is the latest interval with a value, the latest one at the same time
    of day, and the one a week before the target, each as it stood then.
    Records that arrived later change nothing but the target.
    """
    lost = F.max(F.when(F.col("value").isNull(), F.col("since"))).over(Window.partitionBy("series", "end"))
    versions = materialize(value_versions(load_rows, gen_rows, trans_rows).withColumn("_lost", lost))
    targets = versions.where(F.col("until").isNull() & F.col("value").isNotNull()).select(
        "series", "end", F.col("value").alias("target"), (F.col("end") - lead_hours * MICROS_PER_HOUR).alias("issued"))
    rows = targets.join(latest_known(targets, versions, F.lit(0), "latest_end"), ["series", "end"])
    rows = rows.join(latest_known(targets, versions, F.pmod("end", F.lit(DAY)), "same_time_end"), ["series", "end"])
    rows = materialize(rows.withColumn("_week_ago", F.when(F.lit(lead_hours <= 168), F.col("end") - 7 * DAY)))
    for end, name in (("latest_end", "latest_value"), ("same_time_end", "same_time_value"), ("_week_ago", "week_ago_value")):
        rows = with_value_of(rows, versions, end, name)
    return rows.select("series", ntz_from_micros("end").alias("INTERVAL_END_GMT"), ntz_from_micros("issued").alias("issued_at"), "target",
                       ntz_from_micros("latest_end").alias("latest_end"), "latest_value",
                       ntz_from_micros("same_time_end").alias("same_time_end"), "same_time_value", "week_ago_value")
