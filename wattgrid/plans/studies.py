"""Studies on the current hourly grid: representative days, interchange response, renewable share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions import floor_hour, to_pacific
from wattgrid.operators.medoids import assign_medoids, choose_medoids
from wattgrid.operators.regression import least_squares
from wattgrid.operators.series import GRID_MEASURES, HUBS
from wattgrid.plans.analytics import pacific_day_hours
from wattgrid.plans.grid import KEY, SOLAR_COLUMNS, WIND_COLUMNS
from wattgrid.session import materialize


def operating_day(end: str = KEY) -> Column:
    """The US Pacific date on which an interval lies; one that ends at midnight belongs to the day before."""
    return F.to_date(to_pacific(F.timestamp_add("SECOND", F.lit(-1), F.col(end))))


def _total(columns) -> Column:
    """The sum of all columns, null where one is null."""
    return sum([F.col(c) for c in columns[1:]], F.col(columns[0]))


def _present(columns) -> Column:
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return present


def day_profiles(grid: DataFrame) -> DataFrame:
    """Complete 24-hour days as ``id`` (the date) and ``profile``: 24 loads, 24 solar sums, 24 wind sums.

    Each of the three is divided by its largest absolute value over all these
    days.  Days of clock changes and days without one of the seven values in
    any hour are left out.
    """
    values = ("LOAD", *SOLAR_COLUMNS, *WIND_COLUMNS)
    hours = grid.where((F.col(KEY) == floor_hour(KEY)) & _present(values)).select(
        operating_day().alias("id"),
        F.struct(KEY, "LOAD", _total(SOLAR_COLUMNS).alias("solar"), _total(WIND_COLUMNS).alias("wind")).alias("hour"))
    days = hours.groupBy("id").agg(F.array_sort(F.collect_list("hour")).alias("hours"))
    days = materialize(days.where((F.size("hours") == 24) & (pacific_day_hours(F.col("id")) == 24)))
    parts = ("LOAD", "solar", "wind")
    largest = days.agg(*[F.max(F.array_max(F.transform(f"hours.{p}", F.abs))).alias(p) for p in parts]).first()

    def scaled(part: str) -> Column:
        top = largest[part] or 1.0
        return F.transform(f"hours.{part}", lambda v: v / F.lit(top))

    return days.select("id", F.concat(*map(scaled, parts)).alias("profile"))


def representative_days(grid: DataFrame, k: int = 12) -> DataFrame:
    """``k`` real days that best stand for all complete days, and the day that stands for each.

    ``grid`` is an hourly grid with short gaps filled.  One row per complete
    day: the chosen day nearest to it, the distance of their profiles, and
    how many days that chosen day stands for.
    """
    days = materialize(day_profiles(grid))
    ids, chosen = choose_medoids(days, k)
    if not ids:
        return days.select(F.col("id").alias("day"), F.col("id").alias("representative"),
                           F.lit(0.0).alias("distance"), F.lit(0).cast("bigint").alias("weight"))
    assigned = materialize(assign_medoids(days, ids, chosen))
    weights = assigned.groupBy("medoid").agg(F.count(F.lit(1)).alias("weight"))
    return assigned.join(F.broadcast(weights), "medoid").select(
        F.col("id").alias("day"), F.col("medoid").alias("representative"), "distance", "weight")


def interchange_response(grid: DataFrame, least_hours: int = 5) -> DataFrame:
    """Per Pacific month, how hourly net imports follow system load, wind and solar.

    Net imports are estimated as ``base_mw`` plus a multiple of each, by least
    squares over the hours in which all measures are known.  Months with
    fewer than ``least_hours`` such hours are left out.
    """
    hours = grid.where(_present(GRID_MEASURES)).select(
        F.date_format("INTERVAL_END_PST", "yyyy-MM").alias("month"), F.col("LOAD").alias("load"),
        _total(WIND_COLUMNS).alias("wind"), _total(SOLAR_COLUMNS).alias("solar"),
        (F.col("IMP_HOURLY_AVG") - F.col("EXP_HOURLY_AVG")).alias("net_imports"))
    fits = least_squares(hours, "month", ["load", "wind", "solar"], "net_imports")
    return fits.where(F.col("rows") >= least_hours).select(
        "month", F.col("rows").alias("hours"), F.col("base").alias("base_mw"),
        F.col("coef_load").alias("load_coef"), F.col("coef_wind").alias("wind_coef"),
        F.col("coef_solar").alias("solar_coef"), "rmse")


def renewable_share_daily(grid: DataFrame) -> DataFrame:
    """Per Pacific operating day: solar plus wind energy, load energy, their ratio, and hubs without any value."""
    columns = SOLAR_COLUMNS + WIND_COLUMNS
    values = F.array_compact(F.array(*columns))
    hourly = F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda total, v: total + v))
    silent = [F.when(F.count(F.coalesce(f"SOLAR_{hub}", f"WIND_{hub}")) == 0, F.lit(hub)) for hub in HUBS]
    days = grid.groupBy(operating_day().alias("day")).agg(
        F.sum(hourly).alias("renewable_mwh"), F.sum("LOAD").alias("load_mwh"),
        F.array_compact(F.array(*silent)).alias("missing_hubs"))
    share = F.when(F.col("load_mwh") != 0, F.col("renewable_mwh") / F.col("load_mwh"))
    return days.select("day", "renewable_mwh", "load_mwh", share.alias("share"), "missing_hubs")
