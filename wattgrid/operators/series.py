"""Selecting and typing the named series out of the staged raw tables.

The hourly grid is built from nine series: system load, solar and wind at three
trading hubs, and system-total imports and exports.  Matching on area, hub,
type, resource and measure code is exact (case and spaces matter, null never
matches).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions import floor_hour, ceil_hour, parse_instant, parse_number

# Values the grid selects on: the system load area, the totals resource, the
# interchange measure codes, the trading hubs and the renewable types.
LOAD_AREA = "CA ISO-TAC"
TOTALS_RESOURCE = "Caiso_Totals"
IMPORT_ITEM = "ISO_TOT_IMP_MW"
EXPORT_ITEM = "ISO_TOT_EXP_MW"
INTERCHANGE_ITEMS = (IMPORT_ITEM, EXPORT_ITEM)
HUBS = ("NP15", "SP15", "ZP26")
RENEWABLE_TYPES = ("Solar", "Wind")

# Output names of the nine series, in the column order of the hourly grid.
GRID_MEASURES = (
    "IMP_HOURLY_AVG", "WIND_SP15", "WIND_NP15", "WIND_ZP26",
    "SOLAR_SP15", "SOLAR_NP15", "SOLAR_ZP26", "EXP_HOURLY_AVG", "LOAD",
)
GENERATION_SERIES = tuple(m for m in GRID_MEASURES if m.startswith(("WIND_", "SOLAR_")))
INTERCHANGE_SERIES = ("IMP_HOURLY_AVG", "EXP_HOURLY_AVG")

# The six text keys on which the hubs of one renewable type are joined.
GEN_JOIN_KEYS = ("DATA_ITEM", "INTERVAL_END_GMT", "INTERVAL_NUM", "INTERVAL_START_GMT", "OPR_DATE", "RENEWABLE_TYPE")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals value exactly; null never matches, a null value gives no rows."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def filter_interchange(
    trans_rows: DataFrame,
    items: Sequence[str] = INTERCHANGE_ITEMS,
    resource: str = TOTALS_RESOURCE,
) -> DataFrame:
    """System-total interchange rows: DATA_ITEM in items and RESOURCE_NAME equal to resource."""
    return trans_rows.where(F.col("DATA_ITEM").isin(*items) & (F.col("RESOURCE_NAME") == F.lit(resource)))


def load_series(load_rows: DataFrame, area: str = LOAD_AREA, strict: bool = True) -> DataFrame:
    """The load area's rows typed: INTERVAL_END_GMT as UTC wall time and LOAD as double."""
    return filter_equals(load_rows, "RESOURCE_NAME", area).select(
        parse_instant("INTERVAL_END_GMT", strict=strict).alias("INTERVAL_END_GMT"),
        parse_number("VALUE").alias("LOAD"),
        "payload_id",
        "record_pos",
    )


def direction_of(item: Column) -> Column:
    return F.when(item == IMPORT_ITEM, F.lit("IMP")).when(item == EXPORT_ITEM, F.lit("EXP"))


def interchange_5min(trans_rows: DataFrame, items: Sequence[str] = INTERCHANGE_ITEMS, strict: bool = True) -> DataFrame:
    """Five-minute system import and export rows, typed, with direction 'IMP' or 'EXP'."""
    return filter_interchange(trans_rows, items).select(
        direction_of(F.col("DATA_ITEM")).alias("direction"),
        parse_instant("INTERVAL_END_GMT", strict=strict).alias("INTERVAL_END_GMT"),
        parse_number("VALUE").alias("VALUE"),
        "payload_id",
        "record_pos",
    )


def hourly_mean(
    trans_rows: DataFrame,
    items: Sequence[str] = INTERCHANGE_ITEMS,
    hour_ending: bool = False,
) -> DataFrame:
    """Unweighted hourly mean of five-minute imports and exports.

    The bucket of an interval is its end floored to the UTC hour (so hour H
    holds the intervals ending H:00 to H:55), or with ``hour_ending`` the
    smallest whole hour at or after the end (intervals ending H-55min to H).
    Null times are dropped, null values skipped, repeats counted.  Only the
    four needed columns are read and the mean is combined map-side before the
    one shuffle.
    """
    rows = interchange_5min(trans_rows, items).where(F.col("INTERVAL_END_GMT").isNotNull())
    bucket = ceil_hour("INTERVAL_END_GMT") if hour_ending else floor_hour("INTERVAL_END_GMT")
    name = "HOUR_ENDING" if hour_ending else "HOUR"
    return rows.groupBy("direction", bucket.alias(name)).agg(
        F.avg("VALUE").alias("HOURLY_AVG"),
        F.count("VALUE").alias("n_values"),
    )


def hourly_interchange_wide(trans_rows: DataFrame, items: Sequence[str] = INTERCHANGE_ITEMS) -> DataFrame:
    """One row per floored hour with IMP_HOURLY_AVG and EXP_HOURLY_AVG side by side.

    Each direction has at most one mean per hour, so conditional aggregation
    replaces the outer join of the two series and needs a single shuffle.
    """
    rows = interchange_5min(trans_rows, items).where(F.col("INTERVAL_END_GMT").isNotNull())
    return rows.groupBy(floor_hour("INTERVAL_END_GMT").alias("INTERVAL_END_GMT")).agg(
        F.avg(F.when(F.col("direction") == "IMP", F.col("VALUE"))).alias("IMP_HOURLY_AVG"),
        F.avg(F.when(F.col("direction") == "EXP", F.col("VALUE"))).alias("EXP_HOURLY_AVG"),
        F.count(F.when(F.col("direction") == "IMP", F.lit(1))).alias("imp_rows"),
        F.count(F.when(F.col("direction") == "EXP", F.lit(1))).alias("exp_rows"),
    )


def generation_series_name(hub: Column, renewable_type: Column) -> Column:
    return F.concat(F.upper(renewable_type), F.lit("_"), hub)


def select_generation(gen_rows: DataFrame) -> DataFrame:
    """Generation rows of the three hubs and two renewable types (exact match)."""
    return gen_rows.where(F.col("TRADING_HUB").isin(*HUBS) & F.col("RENEWABLE_TYPE").isin(*RENEWABLE_TYPES))


def named_series_rows(load_rows: DataFrame | None, gen_rows: DataFrame | None,
                      trans_rows: DataFrame | None) -> DataFrame:
    """Every selected record labelled with the series it feeds, all fields kept as text.

    Columns: source_table, series, payload_id, record_pos, fetched_at, OPR_DATE,
    INTERVAL_NUM, INTERVAL_START_GMT, INTERVAL_END_GMT, VALUE.  A table given
    as None contributes no rows.
    """
    common = ["payload_id", "record_pos", "fetched_at", "OPR_DATE", "INTERVAL_NUM",
              "INTERVAL_START_GMT", "INTERVAL_END_GMT", "VALUE"]
    parts = []
    if load_rows is not None:
        parts.append(filter_equals(load_rows, "RESOURCE_NAME", LOAD_AREA).select(
            F.lit("load_rows").alias("source_table"), F.lit("LOAD").alias("series"), *common))
    if gen_rows is not None:
        parts.append(select_generation(gen_rows).select(
            F.lit("gen_rows").alias("source_table"),
            generation_series_name(F.col("TRADING_HUB"), F.col("RENEWABLE_TYPE")).alias("series"),
            *common))
    if trans_rows is not None:
        parts.append(filter_interchange(trans_rows).select(
            F.lit("trans_rows").alias("source_table"),
            F.when(F.col("DATA_ITEM") == IMPORT_ITEM, F.lit("IMP_HOURLY_AVG"))
            .otherwise(F.lit("EXP_HOURLY_AVG")).alias("series"),
            *common))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_series(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Label each selected record with its output series name (LOAD, WIND_SP15, ..., EXP_HOURLY_AVG)."""
    return named_series_rows(load_rows, gen_rows, trans_rows).select(
        "source_table", "payload_id", "record_pos", "series", "INTERVAL_END_GMT", "VALUE")


def project_measures(load_rows: DataFrame, area: str = LOAD_AREA) -> DataFrame:
    """The load series reduced to its time key (as text) and measure; repeats are kept."""
    return filter_equals(load_rows, "RESOURCE_NAME", area).select(
        "INTERVAL_END_GMT", parse_number("VALUE").alias("LOAD"))
