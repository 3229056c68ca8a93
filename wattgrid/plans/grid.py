"""The hourly grid: load, solar and wind per hub, and interchange means, aligned by UTC hour.

Two forms are offered.

* ``hourly_grid`` keeps the original spreadsheet semantics exactly: every
  staged row counts, hubs of one renewable type are full-outer-joined on six
  text keys, and the series are then full-outer-joined on the parsed instant,
  with null keys matching each other and repeated keys multiplying rows.
* ``hourly_grid_current`` first resolves revisions and repeats to the latest
  fetch, giving exactly one row per hour.

Instead of a fold of eight joins (each one or two shuffles), the multiplying
form is computed as: one map-side-combined aggregation for the interchange
means, one grouping of the generation rows on the six text keys, and one
grouping of all series on the instant, after which each group's lists are
expanded into their cross product with ``explode_outer``.  Every group is
bounded by the number of fetches of one interval.  Rows without an interval end
are the one group that grows with the data, so they take a path of their own
that deals their combinations to many tasks and gathers nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions import (
    MICROS_PER_HOUR,
    floor_hour,
    ntz_from_micros,
    ntz_micros,
    parse_instant,
    parse_number,
    to_pacific,
)
from wattgrid.operators.current import fetch_order
from wattgrid.operators.joins import combinations
from wattgrid.operators.ranking import global_positions, join_null_safe
from wattgrid.operators.series import (
    EXPORT_ITEM,
    GEN_JOIN_KEYS,
    GRID_MEASURES,
    HUBS,
    IMPORT_ITEM,
    INTERCHANGE_ITEMS,
    LOAD_AREA,
    RENEWABLE_TYPES,
    TOTALS_RESOURCE,
    filter_equals,
    filter_interchange,
    hourly_interchange_wide,
    load_series,
    select_generation,
)
from wattgrid.session import materialize

GRID_COLUMNS = ("INTERVAL_END_GMT",) + GRID_MEASURES + ("INTERVAL_END_PST",)
WIND_COLUMNS = ("WIND_SP15", "WIND_NP15", "WIND_ZP26")
SOLAR_COLUMNS = ("SOLAR_SP15", "SOLAR_NP15", "SOLAR_ZP26")
KEY = "INTERVAL_END_GMT"


def combine_hubs(gen_rows: DataFrame) -> DataFrame:
    """Per renewable type, the three hub series full-outer-joined on the six text keys.

    Output: the six keys, then NP15, SP15 and ZP26 values.  Equivalent to
    ``outer_join_many`` over the hub slices (null keys match, repeats
    multiply), computed with a single grouping and a cross product per key.
    """
    sel = select_generation(gen_rows).select(
        *GEN_JOIN_KEYS, "TRADING_HUB", parse_number("VALUE").alias("v"))
    lists = [
        F.collect_list(F.when(F.col("TRADING_HUB") == h, F.struct(F.col("v").alias("v")))).alias(h)
        for h in HUBS
    ]
    grouped = sel.groupBy(*GEN_JOIN_KEYS).agg(*lists)
    for h in HUBS:
        grouped = grouped.withColumn(h, F.explode_outer(h))
    return grouped.select(*GEN_JOIN_KEYS, *[F.col(f"{h}.v").alias(h) for h in HUBS])


def combine_endless_hubs(gen_rows: DataFrame, parts: int = 64) -> DataFrame:
    """As ``combine_hubs``, for rows without an interval end.

    Any number of these can share their keys, so no key is gathered: the rows
    of the first hub are dealt to ``parts`` tasks and those of the others go
    to each of them.  A hub without rows for a key takes part with one empty row.
    """
    keys, first = list(GEN_JOIN_KEYS), HUBS[0]
    rows = select_generation(gen_rows)
    if rows.isEmpty():
        return combine_hubs(rows)
    rows = rows.select(*keys, "TRADING_HUB", parse_number("VALUE").alias("v"),
                       F.pmod(F.xxhash64("payload_id", "record_pos"), F.lit(parts)).cast("int").alias("_part"))
    absent = [F.when(F.count(F.when(F.col("TRADING_HUB") == h, F.lit(1))) == 0, F.lit(h)) for h in HUBS]
    silent = rows.groupBy(*keys).agg(F.array_compact(F.array(*absent)).alias("_hubs")).select(
        *keys, F.explode("_hubs").alias("TRADING_HUB"), F.lit(None).cast("double").alias("v"),
        F.lit(0).alias("_part"))
    rows = rows.unionByName(silent)
    combined = rows.where(F.col("TRADING_HUB") == first).select(*keys, "_part", F.col("v").alias(first))
    for h in HUBS[1:]:
        everywhere = rows.where(F.col("TRADING_HUB") == h).select(
            *keys, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"), F.col("v").alias(h))
        combined = join_null_safe(combined, everywhere, [*keys, "_part"])
    return combined.drop("_part")


def widen_hubs(combined: DataFrame, renewable_type: str) -> DataFrame:
    """The rows of one renewable type with its hub values named like TYPE_HUB, keyed by instant."""
    prefix = renewable_type.upper()
    return combined.where(F.col("RENEWABLE_TYPE") == renewable_type).select(
        parse_instant(KEY, strict=True).alias(KEY),
        *[F.col(h).alias(f"{prefix}_{h}") for h in ("SP15", "NP15", "ZP26")],
    )


def assemble(interchange: DataFrame, wind: DataFrame, solar: DataFrame, load: DataFrame,
             null_wind: DataFrame, null_solar: DataFrame, null_load: DataFrame) -> DataFrame:
    """Full outer join of imports/exports, wind, solar and load on the instant, null keys matching.

    ``interchange`` has at most one row per (non-null) hour; ``wind``,
    ``solar`` and ``load`` have non-null instants that may repeat.  The
    ``null_*`` inputs hold the rows whose instant is null: they all match each
    other, and their combinations are spread over many tasks.
    """
    f_null = F.lit(None)
    long = (
        interchange.select(KEY, F.struct("IMP_HOURLY_AVG", "EXP_HOURLY_AVG").alias("f"),
                           f_null.alias("w"), f_null.alias("s"), f_null.alias("l"))
        .unionByName(wind.select(KEY, f_null.alias("f"), F.struct(*WIND_COLUMNS).alias("w"),
                                 f_null.alias("s"), f_null.alias("l")))
        .unionByName(solar.select(KEY, f_null.alias("f"), f_null.alias("w"),
                                  F.struct(*SOLAR_COLUMNS).alias("s"), f_null.alias("l")))
        .unionByName(load.select(KEY, f_null.alias("f"), f_null.alias("w"), f_null.alias("s"),
                                 F.struct("LOAD").alias("l")))
    )
    keyed = long.groupBy(KEY).agg(
        F.first("f", ignorenulls=True).alias("f"),
        F.collect_list("w").alias("w"),
        F.collect_list("s").alias("s"),
        F.collect_list("l").alias("l"),
    )
    for c in ("w", "s", "l"):
        keyed = keyed.withColumn(c, F.explode_outer(c))
    keyed = keyed.select(
        KEY,
        F.col("f.IMP_HOURLY_AVG").alias("IMP_HOURLY_AVG"),
        *[F.col(f"w.{c}").alias(c) for c in WIND_COLUMNS],
        *[F.col(f"s.{c}").alias(c) for c in SOLAR_COLUMNS],
        F.col("f.EXP_HOURLY_AVG").alias("EXP_HOURLY_AVG"),
        F.col("l.LOAD").alias("LOAD"),
    )
    nulls = combinations([null_wind.select(*WIND_COLUMNS), null_solar.select(*SOLAR_COLUMNS), null_load.select("LOAD")])
    if nulls is None:
        return keyed
    return keyed.unionByName(nulls.withColumn(KEY, F.lit(None).cast("timestamp_ntz")), allowMissingColumns=True)


def with_local_time(grid: DataFrame) -> DataFrame:
    return grid.withColumn("INTERVAL_END_PST", to_pacific(KEY))


def hourly_grid(
    load_rows: DataFrame,
    gen_rows: DataFrame,
    trans_rows: DataFrame,
    interchange_items: Sequence[str] = INTERCHANGE_ITEMS,
    ordered: bool = True,
) -> DataFrame:
    """The 11-column hourly table: every staged row counts, repeats multiply, gaps stay.

    ``interchange_items`` is the list applied to the interchange feed; passing
    only the export code twice reproduces the original export-only behaviour.
    """
    interchange = hourly_interchange_wide(trans_rows, interchange_items).select(
        KEY, "IMP_HOURLY_AVG", "EXP_HOURLY_AVG")
    # Rows without an interval end are split off on the raw text, so that filter reaches the scans.
    has_end, no_end = F.col(KEY).isNotNull(), F.col(KEY).isNull()
    combined = combine_hubs(gen_rows.where(has_end))
    null_combined = combine_endless_hubs(gen_rows.where(no_end))
    grid = assemble(
        interchange,
        widen_hubs(combined, "Wind"), widen_hubs(combined, "Solar"),
        load_series(load_rows.where(has_end)).select(KEY, "LOAD"),
        widen_hubs(null_combined, "Wind"), widen_hubs(null_combined, "Solar"),
        load_series(load_rows.where(no_end)).select(KEY, "LOAD"),
    )
    grid = with_local_time(grid).select(*GRID_COLUMNS)
    return order_by_interval(grid) if ordered else grid


def order_by_interval(grid: DataFrame) -> DataFrame:
    """Global order by the UTC interval end, nulls last (a range-partitioned sort)."""
    return grid.orderBy(F.col(KEY).asc_nulls_last())


def numbered_by_interval(grid: DataFrame) -> DataFrame:
    """Adds ``pos``, the 1-based position in UTC interval-end order, without a single-task window."""
    return global_positions(grid, [F.col(KEY).asc_nulls_last()]).select("pos", *grid.columns)


# ---------------------------------------------------------------------------
# Current values: one row per hour


def _current_point_series(load_rows: DataFrame, gen_rows: DataFrame) -> DataFrame:
    """Load and generation rows as (instant, series, value, fetch order) for latest-value aggregation."""
    load = filter_equals(load_rows, "RESOURCE_NAME", LOAD_AREA).select(
        parse_instant(KEY, strict=True).alias(KEY), F.lit("LOAD").alias("series"),
        "VALUE", "fetched_at", "payload_id", "record_pos")
    gen = select_generation(gen_rows).select(
        parse_instant(KEY, strict=True).alias(KEY),
        F.concat(F.upper("RENEWABLE_TYPE"), F.lit("_"), F.col("TRADING_HUB")).alias("series"),
        "VALUE", "fetched_at", "payload_id", "record_pos")
    return load.unionByName(gen).where(F.col(KEY).isNotNull())


def current_interchange_hourly(trans_rows: DataFrame, items: Sequence[str] = INTERCHANGE_ITEMS) -> DataFrame:
    """Hourly mean imports and exports over current five-minute values.

    Rows are hash-partitioned once on the floored hour; the latest-per-interval
    reduction and the hourly mean then run in the same stage.
    """
    rows = filter_interchange(trans_rows, items).select(
        "DATA_ITEM", "INTERVAL_END_GMT", "VALUE", "fetched_at", "payload_id", "record_pos",
        parse_instant(KEY, strict=True).alias("_end"),
    ).where(F.col("_end").isNotNull()).withColumn("_hour", floor_hour("_end"))
    latest = rows.repartition("_hour").groupBy("_hour", "DATA_ITEM", "INTERVAL_END_GMT").agg(
        F.max_by(F.col("VALUE"), fetch_order()).alias("VALUE"))
    latest = latest.withColumn("v", parse_number("VALUE"))
    return latest.groupBy(F.col("_hour").alias(KEY)).agg(
        F.avg(F.when(F.col("DATA_ITEM") == IMPORT_ITEM, F.col("v"))).alias("IMP_HOURLY_AVG"),
        F.avg(F.when(F.col("DATA_ITEM") == EXPORT_ITEM, F.col("v"))).alias("EXP_HOURLY_AVG"),
    )


def widen_generation(gen_rows: DataFrame) -> DataFrame:
    """Six generation columns (type x hub) per UTC interval end, from the latest fetch per hub and type.

    One aggregation on the instant: each column is a ``max_by`` over the fetch
    order restricted to its hub and type.
    """
    sel = select_generation(gen_rows).select(
        parse_instant(KEY, strict=True).alias(KEY),
        F.concat(F.upper("RENEWABLE_TYPE"), F.lit("_"), F.col("TRADING_HUB")).alias("series"),
        "VALUE", "fetched_at", "payload_id", "record_pos",
    ).where(F.col(KEY).isNotNull())
    cols = WIND_COLUMNS + SOLAR_COLUMNS
    aggs = [
        F.max_by(F.col("VALUE"), F.when(F.col("series") == s, fetch_order())).alias(s) for s in cols
    ]
    wide = sel.groupBy(KEY).agg(*aggs)
    return wide.select(KEY, *[parse_number(F.col(s), s).alias(s) for s in cols])


def hourly_grid_current(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """One row per UTC hour present in any series, each value from the latest fetch."""
    points = _current_point_series(load_rows, gen_rows).select(
        KEY, "series", "VALUE", fetch_order().alias("_o"), F.lit(None).cast("double").alias("_imp"),
        F.lit(None).cast("double").alias("_exp"))
    hourly = current_interchange_hourly(trans_rows).select(
        KEY, F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("VALUE"),
        F.lit(None).cast(points.schema["_o"].dataType).alias("_o"),
        F.col("IMP_HOURLY_AVG").alias("_imp"), F.col("EXP_HOURLY_AVG").alias("_exp"))
    series = ("LOAD",) + WIND_COLUMNS + SOLAR_COLUMNS
    aggs = [F.max_by(F.col("VALUE"), F.when(F.col("series") == s, F.col("_o"))).alias(s) for s in series]
    aggs += [F.max("_imp").alias("IMP_HOURLY_AVG"), F.max("_exp").alias("EXP_HOURLY_AVG")]
    wide = points.unionByName(hourly).groupBy(KEY).agg(*aggs)
    out = wide.select(
        KEY, "IMP_HOURLY_AVG",
        *[parse_number(F.col(s), s).alias(s) for s in WIND_COLUMNS + SOLAR_COLUMNS],
        "EXP_HOURLY_AVG", parse_number(F.col("LOAD"), "LOAD").alias("LOAD"))
    return with_local_time(out).select(*GRID_COLUMNS)


def hourly_calendar(grid: DataFrame) -> DataFrame:
    """Every whole UTC hour between the smallest and largest interval end of ``grid``.

    The span is found with one global min/max; the hours are generated from it
    (their number is bounded by the time span, not by the data volume).
    """
    bounds = grid.agg(F.min(KEY).alias("lo"), F.max(KEY).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(floor_hour("lo"), floor_hour("hi"), F.expr("INTERVAL 1 HOUR"))).alias(KEY))


def hourly_grid_filled(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """The current grid on a complete hourly calendar; added all-null hours have ``is_gap`` true."""
    # Stored, since both the calendar's span and the join read it.
    current = materialize(hourly_grid_current(load_rows, gen_rows, trans_rows).drop("INTERVAL_END_PST"))
    calendar = hourly_calendar(current)
    filled = calendar.join(current.withColumn("_present", F.lit(True)), KEY, "full")
    return with_local_time(filled).select(
        *GRID_COLUMNS, F.col("_present").isNull().alias("is_gap"))


def fill_short_gaps(filled_grid: DataFrame, max_gap_hours: int = 3, chunk_hours: int = 168) -> DataFrame:
    """Linear interpolation in time of runs of at most ``max_gap_hours`` null hours, per column.

    A run is filled only when it has non-null neighbours on both sides.  The
    calendar is cut into chunks of ``chunk_hours`` hours; rows within
    ``max_gap_hours + 1`` hours of a chunk edge are copied into the neighbour
    chunk as a halo, so every window is local to a chunk and no single task
    sees the whole table.
    """
    if max_gap_hours < 0:
        raise ValueError("max_gap_hours must be >= 0")
    reach = max_gap_hours + 1
    if chunk_hours <= reach:
        chunk_hours = reach + 1
    measures = [c for c in GRID_MEASURES]
    hour_idx = F.floor(ntz_micros(KEY) / F.lit(MICROS_PER_HOUR)).cast("long")
    base = filled_grid.withColumn("_h", hour_idx).withColumn("_chunk", F.floor(F.col("_h") / chunk_hours))
    pos = F.col("_h") - F.col("_chunk") * chunk_hours
    halo = base.withColumn(
        "_targets",
        F.array_distinct(F.array(
            F.col("_chunk"),
            F.when(pos < reach, F.col("_chunk") - 1).otherwise(F.col("_chunk")),
            F.when(pos >= chunk_hours - reach, F.col("_chunk") + 1).otherwise(F.col("_chunk")),
        )),
    ).withColumn("_bucket", F.explode("_targets")).drop("_targets")
    w_prev = Window.partitionBy("_bucket").orderBy("_h").rangeBetween(-reach, -1)
    w_next = Window.partitionBy("_bucket").orderBy("_h").rangeBetween(1, reach)
    out = halo
    filled_flags = []
    for c in measures:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col("_h").alias("h"), F.col(c).alias("v")))
        prev = F.max(point).over(w_prev)  # latest non-null before, within reach
        nxt = F.min(point).over(w_next)  # earliest non-null after, within reach
        out = out.withColumn(f"_p_{c}", prev).withColumn(f"_n_{c}", nxt)
        can_fill = (
            F.col(c).isNull() & F.col(f"_p_{c}").isNotNull() & F.col(f"_n_{c}").isNotNull()
            & ((F.col(f"_n_{c}.h") - F.col(f"_p_{c}.h") - 1) <= max_gap_hours)
        )
        interp = F.col(f"_p_{c}.v") + (F.col(f"_n_{c}.v") - F.col(f"_p_{c}.v")) * (
            (F.col("_h") - F.col(f"_p_{c}.h")) / (F.col(f"_n_{c}.h") - F.col(f"_p_{c}.h")))
        out = out.withColumn(f"_f_{c}", can_fill).withColumn(c, F.when(can_fill, interp).otherwise(F.col(c)))
        filled_flags.append(F.col(f"_f_{c}").cast("int"))
    out = out.where(F.col("_bucket") == F.col("_chunk"))
    return out.select(*GRID_COLUMNS, sum(filled_flags[1:], filled_flags[0]).alias("filled"))
