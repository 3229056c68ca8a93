"""Estimates for missing hours of the grid, learned from the hours that are known.

A value is estimated from those that its series has at the same time of the
days around it.  How much each of them counts is fitted per series by least
squares, once for each block of days, on days so far from the block that
nothing of it enters.  So the estimate of a known value tells how well an
outage of its whole day would be filled.  Where weights fitted on one half of
the time are not clearly better on the other than the plain mean of the days
before and after, that mean is the estimate.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions import MICROS_PER_HOUR, ntz_micros
from wattgrid.operators.regression import least_squares
from wattgrid.operators.series import GRID_MEASURES
from wattgrid.plans.grid import GRID_COLUMNS, KEY, with_local_time
from wattgrid.session import materialize

# How many days before and after a value are looked at, and how many blocks of days get their own weights.
REACH = 3
BLOCKS = 10
# The fitted weights must have at most this share of the plain mean's error.
CLEARLY_BETTER = 0.97
NEAR = tuple(f"near{k}" for k in range(1, REACH + 1))


def with_near_values(grid: DataFrame) -> DataFrame:
    """One row per hour and measure: its day, ``actual``, and what other days say about it.

    ``near<k>`` is the mean of the values ``k`` days before and after,
    ``usual`` the mean at this time of all other days and ``any`` that of all
    values of other days.  None of them uses a value of the same UTC day.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("actual")) for m in GRID_MEASURES])
    micros_per_day = F.lit(24 * MICROS_PER_HOUR)
    rows = grid.select(KEY, F.inline(values)).withColumns({
        "day": F.floor(ntz_micros(KEY) / micros_per_day), "_time": F.pmod(ntz_micros(KEY), micros_per_day)})
    days = Window.partitionBy("measure", "_time").orderBy("day")
    every = Window.partitionBy("measure").orderBy("day")

    def near(k: int) -> Column:
        before, after = (F.max("actual").over(days.rangeBetween(d, d)) for d in (-k, k))
        return F.coalesce((before + after) / 2, before, after)

    def mean_of_others(window) -> Column:
        sides = [window.rangeBetween(Window.unboundedPreceding, -1), window.rangeBetween(1, Window.unboundedFollowing)]
        total = sum((F.coalesce(F.sum("actual").over(s), F.lit(0.0)) for s in sides), F.lit(0.0))
        number = sum((F.count("actual").over(s) for s in sides), F.lit(0))
        return F.when(number > 0, total / number)

    return rows.select("*", *[near(k).alias(f"near{k}") for k in range(1, REACH + 1)],
                       mean_of_others(days).alias("usual"), mean_of_others(every).alias("any")).drop("_time")


def _weighted() -> Column:
    return sum((F.col(f"coef_{c}") * F.col(c) for c in NEAR), F.col("base"))


def with_fitted_weights(rows: DataFrame) -> DataFrame:
    """The rows with the weights of their measure and block of days, null where their plain mean is as good.

    A block's weights are fitted on days more than ``REACH`` days away from it,
    so neither their values nor those near them lie in the block.
    """
    span = rows.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, size = span["first"] or 0, ((span["last"] or 0) - (span["first"] or 0)) // BLOCKS + 1
    begins = F.lit(first) + F.col("block") * size
    known = rows.where(F.col("actual").isNotNull())
    for c in NEAR:
        known = known.where(F.col(c).isNotNull())
    training = known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).where(
        (F.col("day") < begins - REACH) | (F.col("day") >= begins + size + REACH))
    # Each half of the time is also fitted alone and tried on the other.
    late = (F.col("day") - first >= size * BLOCKS // 2).cast("int")
    training = training.withColumns({"fit": F.concat_ws("/", "measure", "block"), "_half": late})
    parts = training.withColumn("_part", F.explode(F.array(F.lit("all"), F.col("_half").cast("string"))))
    fits = least_squares(parts.withColumn("fit", F.concat_ws("/", "fit", "_part")), "fit", list(NEAR), "actual")
    # One row per measure, block and part.
    fits = materialize(fits.drop("rows", "rmse"))
    tried = training.withColumn("fit", F.concat_ws("/", "fit", 1 - F.col("_half"))).join(F.broadcast(fits), "fit")
    errors = tried.groupBy("measure", "block", "_half").agg(
        F.avg(F.abs(_weighted() - F.col("actual"))).alias("_fitted"), F.avg(F.abs(F.col("near1") - F.col("actual"))).alias("_plain"))
    better = errors.where(F.col("_fitted") <= CLEARLY_BETTER * F.col("_plain")).groupBy("measure", "block").agg(
        F.count(F.lit(1)).alias("_halves")).where(F.col("_halves") == 2)
    better = better.select(F.concat_ws("/", "measure", "block", F.lit("all")).alias("fit"))
    own = F.floor((F.col("day") - first) / size)
    return rows.withColumn("fit", F.concat_ws("/", "measure", own, F.lit("all"))).join(F.broadcast(fits.join(better, "fit")), "fit", "left")


def estimate_missing_hours(spark: SparkSession, grid: DataFrame, out_dir: str) -> DataFrame:
    """Complete an hourly grid and show on its known values how good the estimates are.

    Saves ``<out_dir>/grid``, the grid with every missing value estimated and
    known values as they were, and ``<out_dir>/report``, each measure's mean
    absolute error beside that of the mean of the days before and after.
    Returns one row per hour and measure with ``actual`` and ``estimate``; the
    latter is null only where no other day has a value.
    """
    rows = materialize(with_near_values(grid))
    estimated = with_fitted_weights(rows).withColumn("estimate", F.coalesce(_weighted(), *NEAR, "usual", "any"))
    estimated = materialize(estimated.select(KEY, "measure", "actual", "estimate", "near1"))
    completed = estimated.groupBy(KEY).agg(*[
        F.max(F.when(F.col("measure") == m, F.coalesce("actual", "estimate"))).alias(m) for m in GRID_MEASURES])
    with_local_time(completed).select(*GRID_COLUMNS).write.parquet(os.path.join(out_dir, "grid"))
    estimated.where(F.col("actual").isNotNull() & F.col("near1").isNotNull()).groupBy("measure").agg(
        F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("mean_error"),
        F.avg(F.abs(F.col("near1") - F.col("actual"))).alias("baseline_error"),
        F.count(F.lit(1)).alias("values")).write.parquet(os.path.join(out_dir, "report"))
    return estimated.drop("near1")
