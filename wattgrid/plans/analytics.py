"""Analyses of the staged series: current values, completeness, revisions, energy and profiles.

Most analyses start from *current values*: per series and interval-end text,
the record of the latest fetch (``fetched_at``, then ``payload_id``, then
``record_pos``).  That is one ``max_by`` aggregation keyed by (series, end
text), so it combines map-side and shuffles once.  Interval ends are parsed to
zone-free UTC wall times; Pacific clocks are derived from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    PACIFIC_ZONE,
    floor_hour,
    instant_micros,
    instants_once,
    is_missing_token,
    is_numeric_text,
    ntz_from_micros,
    ntz_micros,
    number_status,
    parse_instant,
    parse_number,
    parse_number_lenient,
    to_pacific,
)
from wattgrid.operators.current import by_series_and_day, fetch_order, latest_records
from wattgrid.operators.ranking import exact_medians, join_null_safe
from wattgrid.session import materialize
from wattgrid.operators.series import (
    GENERATION_SERIES,
    INTERCHANGE_ITEMS,
    INTERCHANGE_SERIES,
    TOTALS_RESOURCE,
    hourly_interchange_wide,
    named_series_rows,
)

# Length of one interval per series, in minutes.
STEP_MINUTES = {**{s: 60 for s in ("LOAD",) + GENERATION_SERIES}, **{s: 5 for s in INTERCHANGE_SERIES}}
SERIES_KEY = ("RESOURCE_NAME", "DATA_ITEM", "MARKET_RUN_ID", "INTERVAL_END_GMT")


def step_minutes(series: Column) -> Column:
    return F.when(series.isin(*INTERCHANGE_SERIES), F.lit(5)).otherwise(F.lit(60))


def current_series_values(load_rows: DataFrame | None, gen_rows: DataFrame | None,
                          trans_rows: DataFrame | None,
                          series: tuple[str, ...] | None = None) -> DataFrame:
    """Current value per named series and interval-end text, typed; rows without a valid end dropped.

    Columns: series, INTERVAL_END_GMT (UTC wall time), end_text, OPR_DATE, value.
    """
    rows = named_series_rows(load_rows, gen_rows, trans_rows)
    if series is not None:
        rows = rows.where(F.col("series").isin(*series))
    latest = rows.groupBy("series", "INTERVAL_END_GMT").agg(
        F.max_by(F.struct("VALUE", "OPR_DATE"), fetch_order()).alias("_r"))
    typed = latest.select(
        "series",
        parse_instant("INTERVAL_END_GMT").alias("_end"),
        F.col("INTERVAL_END_GMT").alias("end_text"),
        F.col("_r.OPR_DATE").alias("OPR_DATE"),
        F.col("_r.VALUE").alias("VALUE"),
    ).where(F.col("_end").isNotNull())
    return typed.select("series", F.col("_end").alias("INTERVAL_END_GMT"), "end_text", "OPR_DATE",
                        parse_number("VALUE").alias("value"))


def net_interchange_hourly(trans_rows: DataFrame) -> DataFrame:
    """Per floored UTC hour: mean imports, mean exports and their difference."""
    wide = hourly_interchange_wide(trans_rows)
    return wide.select(
        F.col("INTERVAL_END_GMT").alias("HOUR"), F.col("IMP_HOURLY_AVG").alias("imp"),
        F.col("EXP_HOURLY_AVG").alias("exp"),
        (F.col("IMP_HOURLY_AVG") - F.col("EXP_HOURLY_AVG")).alias("net"))


def net_load_ramps(load_rows: DataFrame, gen_rows: DataFrame) -> DataFrame:
    """Hourly net load (load minus the six generation series), its ramp and the renewable share.

    The previous hour is found with an equi-join on the end shifted by one
    hour, so no window spans the whole series.
    """
    cur = current_series_values(load_rows, gen_rows, None, ("LOAD",) + GENERATION_SERIES)
    # Several texts can name one instant; the latest fetch among them wins per series and instant.
    wide = cur.groupBy("INTERVAL_END_GMT").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in ("LOAD",) + GENERATION_SERIES],
        *[F.count(F.when(F.col("series") == s, F.lit(1))).alias(f"_n_{s}") for s in GENERATION_SERIES],
    )
    all_present = F.lit(True)
    for s in GENERATION_SERIES:
        all_present = all_present & F.col(s).isNotNull()
    renewables = F.when(all_present, sum([F.col(s) for s in GENERATION_SERIES[1:]], F.col(GENERATION_SERIES[0])))
    net = wide.select("INTERVAL_END_GMT", "LOAD", renewables.alias("renewables")).withColumn(
        "net_load", F.col("LOAD") - F.col("renewables"))
    prev = net.select(F.timestamp_add("HOUR", F.lit(1), F.col("INTERVAL_END_GMT")).alias("INTERVAL_END_GMT"),
                      F.col("net_load").alias("_prev"))
    return net.join(prev, "INTERVAL_END_GMT", "left").select(
        "INTERVAL_END_GMT", "LOAD", "renewables", "net_load",
        (F.col("net_load") - F.col("_prev")).alias("ramp"),
        F.when(F.col("LOAD").isNull() | (F.col("LOAD") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("renewables") / F.col("LOAD")).alias("share"))


def daily_energy_by_series(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Energy per operating day (OPR_DATE text) and series, in MWh, from current values."""
    cur = current_series_values(load_rows, gen_rows, trans_rows).where(F.col("OPR_DATE").isNotNull())
    hours = step_minutes(F.col("series")) / F.lit(60.0)
    return cur.groupBy("series", "OPR_DATE").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("value").alias("valued"),
        F.sum(F.col("value") * hours).alias("energy_mwh"),
    )


def _present_ends(load_rows, gen_rows, trans_rows) -> DataFrame:
    rows = named_series_rows(load_rows, gen_rows, trans_rows)
    return rows.select("series", instant_micros("INTERVAL_END_GMT").alias("m")).where(
        F.col("m").isNotNull()).distinct()


def missing_intervals(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Every expected interval end missing from a series between its first and last delivered end.

    Expected ends are generated per series and UTC day (two explodes), so the
    calendar is spread over tasks; the missing ones are an anti-join.
    """
    present = _present_ends(load_rows, gen_rows, trans_rows)
    step = step_minutes(F.col("series")).cast("long") * F.lit(MICROS_PER_MINUTE)
    day = F.lit(24 * MICROS_PER_HOUR)
    spans = present.groupBy("series").agg(F.min("m").alias("lo"), F.max("m").alias("hi")).withColumn("_step", step)
    days = spans.select(
        "series", "lo", "hi", "_step",
        F.explode(F.sequence(F.floor(F.col("lo") / day), F.floor(F.col("hi") / day))).alias("_d"))
    days = days.repartition("series", "_d")
    first = F.greatest(F.col("lo"), F.col("lo") + F.ceil((F.col("_d") * day - F.col("lo")) / F.col("_step"))
                       * F.col("_step"))
    last = F.least(F.col("hi"), F.col("_d") * day + day - 1)
    expected = days.select(
        "series", F.explode(F.when(first <= last, F.sequence(first, last, F.col("_step")))).alias("m"))
    missing = expected.join(present, ["series", "m"], "left_anti")
    return missing.select("series", ntz_from_micros("m").alias("missing_end"))


def outage_runs(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Runs of consecutive missing ends per series: start, end, count and duration.

    A missing end starts a run when the end one step earlier is not missing,
    and ends a run when the end one step later is not missing (two anti-joins).
    Starts and ends are then paired in order per series; only run boundaries,
    not every missing interval, meet in that per-series window.
    """
    # Stored, since four branches read it.
    missing = materialize(missing_intervals(load_rows, gen_rows, trans_rows).select(
        "series", ntz_micros("missing_end").alias("m")).withColumn(
        "_step", step_minutes(F.col("series")).cast("long") * F.lit(MICROS_PER_MINUTE)))
    shifted_prev = missing.select("series", (F.col("m") + F.col("_step")).alias("m"))
    shifted_next = missing.select("series", (F.col("m") - F.col("_step")).alias("m"))
    starts = missing.join(shifted_prev, ["series", "m"], "left_anti").select(
        "series", "m", "_step", F.lit(0).alias("_kind"))
    ends = missing.join(shifted_next, ["series", "m"], "left_anti").select(
        "series", "m", "_step", F.lit(1).alias("_kind"))
    bounds = starts.unionByName(ends)
    w = Window.partitionBy("series").orderBy("m", "_kind")
    paired = bounds.withColumn("_next_m", F.lead("m").over(w)).withColumn("_next_kind", F.lead("_kind").over(w))
    runs = paired.where(F.col("_kind") == 0).select(
        "series", F.col("m").alias("_s"),
        F.when(F.col("_next_kind") == 1, F.col("_next_m")).alias("_e"), "_step")
    # A single-interval run is both a start and an end at the same instant: lead finds its own end row.
    return runs.select(
        "series", ntz_from_micros("_s").alias("gap_start"), ntz_from_micros("_e").alias("gap_end"),
        ((F.col("_e") - F.col("_s")) / F.col("_step") + 1).cast("bigint").alias("missing_count"),
        ((F.col("_e") - F.col("_s") + F.col("_step")) / F.lit(MICROS_PER_MINUTE)).cast("bigint")
        .alias("duration_minutes"))


def duplicate_intervals(trans_rows: DataFrame) -> DataFrame:
    """Series intervals delivered more than once: rows, fetches, distinct rows and values, conflicts.

    Rows are hash-partitioned on the key once; a count over each key (a
    window on that partitioning) keeps only keys delivered more than once,
    and the whole-row distinct and the distinct counts then run on those few
    rows, all without further shuffles.  A key is one interval of one series,
    so no key gathers much.
    """
    key = list(SERIES_KEY)
    rows = trans_rows.where(F.col("INTERVAL_END_GMT").isNotNull()).repartition(*key)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key))).where(
        F.col("_n") > 1).drop("_n")
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    return whole.groupBy(*key).agg(
        F.sum("_c").alias("rows"),
        F.count_distinct("payload_id").alias("fetches"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.count_distinct("VALUE") + F.max(F.col("VALUE").isNull().cast("int"))).alias("distinct_values"),
    ).where(F.col("rows") > 1).withColumn("conflicting", F.col("distinct_values") > 1).select(
        *key, F.col("rows").cast("bigint").alias("rows"), "fetches", "distinct_rows",
        F.col("distinct_values").cast("bigint").alias("distinct_values"), "conflicting")


def revision_audit(trans_rows: DataFrame) -> DataFrame:
    """For intervals fetched by two or more payloads: first and latest value, change flag and delay.

    As in ``duplicate_intervals``, one hash partitioning on the key and a
    per-key count keep only keys with more than one row before the
    aggregation; everything after runs on that partitioning.
    """
    key = list(SERIES_KEY)
    rows = trans_rows.where(F.col("INTERVAL_END_GMT").isNotNull()).repartition(*key)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key))).where(
        F.col("_n") > 1).drop("_n")
    first_order = F.struct(F.col("fetched_at"), F.col("payload_id"), F.col("record_pos"))
    agg = rows.groupBy(*key).agg(
        F.count_distinct("payload_id").alias("fetches"),
        F.min_by(F.struct("VALUE", "fetched_at"), first_order).alias("_first"),
        F.max_by(F.struct("VALUE", "fetched_at"), fetch_order()).alias("_last"),
    ).where(F.col("fetches") >= 2)
    return agg.select(
        *key, "fetches",
        F.col("_first.VALUE").alias("first_value"), F.col("_last.VALUE").alias("latest_value"),
        F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("latest_fetched_at"),
        (~F.col("_first.VALUE").eqNullSafe(F.col("_last.VALUE"))).alias("changed"),
        ((utc_micros(F.col("_last.fetched_at"), agg.schema["_last"].dataType["fetched_at"].dataType)
          - utc_micros(F.col("_first.fetched_at"), agg.schema["_first"].dataType["fetched_at"].dataType))
         / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours"))


def utc_micros(c: Column, dtype) -> Column:
    return ntz_micros(c) if dtype.typeName() == "timestamp_ntz" else F.unix_micros(c)


def lateness_rows(trans_rows: DataFrame) -> DataFrame:
    """Per staged row with a valid interval end: its UTC end date and lateness ``h`` (fetch minus end, hours)."""
    dtype = trans_rows.schema["fetched_at"].dataType
    rows = trans_rows.select("fetched_at", instants_once(m="INTERVAL_END_GMT")).where(F.col("m").isNotNull())
    lateness = (utc_micros(F.col("fetched_at"), dtype) - F.col("m")) / F.lit(float(MICROS_PER_HOUR))
    return rows.select(F.to_date(ntz_from_micros("m")).alias("end_date"), lateness.alias("h"))


def late_arrivals(trans_rows: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per UTC day of the interval end: rows, rows later than the threshold, max and mean lateness in hours."""
    return lateness_rows(trans_rows).groupBy("end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("h") > threshold_hours, F.lit(1))).alias("late_rows"),
        F.max("h").alias("max_lateness_hours"),
        F.avg("h").alias("mean_lateness_hours"),
    )


def pacific_day_hours(day: Column) -> Column:
    """Number of hours in a US Pacific calendar day (23, 24 or 25)."""
    start = F.convert_timezone(F.lit(PACIFIC_ZONE), F.lit("UTC"), day.cast("timestamp_ntz"))
    end = F.convert_timezone(F.lit(PACIFIC_ZONE), F.lit("UTC"), F.date_add(day, 1).cast("timestamp_ntz"))
    return F.timestamp_diff("HOUR", start, end).cast("int")


def operating_day_hours(load_rows: DataFrame, area: str = "CA ISO-TAC") -> DataFrame:
    """Per Pacific operating day of system load: distinct valid hours, expected hours, completeness."""
    valid_day = F.col("OPR_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    rows = load_rows.where((F.col("RESOURCE_NAME") == area) & valid_day).select(
        F.try_to_date("OPR_DATE", "yyyy-MM-dd").alias("OPR_DATE"),
        instant_micros("INTERVAL_END_GMT").alias("m"),
        F.when(F.col("INTERVAL_NUM").rlike(r"^[+-]?[0-9]+$"), F.col("INTERVAL_NUM").try_cast("int")).alias("n"),
    ).where(F.col("OPR_DATE").isNotNull())
    return rows.groupBy("OPR_DATE").agg(
        F.count_distinct("m").alias("intervals"), F.max("n").alias("max_interval_num"),
    ).select("OPR_DATE", "intervals", pacific_day_hours(F.col("OPR_DATE")).alias("expected"),
             "max_interval_num", (F.col("intervals") == pacific_day_hours(F.col("OPR_DATE"))).alias("complete"))


def peak_load_days(load_rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` Pacific days (hour ending) with the highest current hourly load."""
    cur = current_series_values(load_rows, None, None, ("LOAD",)).where(F.col("value").isNotNull())
    day = F.to_date(to_pacific(F.timestamp_add("SECOND", F.lit(-1), F.col("INTERVAL_END_GMT"))))
    per_day = cur.groupBy(day.alias("day")).agg(
        F.max_by(F.struct(F.col("value"), F.col("INTERVAL_END_GMT")),
                 F.struct(F.col("value"), F.lit(0) - ntz_micros("INTERVAL_END_GMT"))).alias("_peak"),
        F.min("value").alias("min_mw"))
    ranked = per_day.orderBy(F.col("_peak.value").desc(), F.col("day").asc()).limit(top)
    w = Window.orderBy(F.col("_peak.value").desc(), F.col("day").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "day",
                         F.col("_peak.value").alias("peak_mw"), F.col("_peak.INTERVAL_END_GMT").alias("peak_end"),
                         "min_mw")


def _sum_present(*cols: str) -> Column:
    """Sum of the non-null values of ``cols`` over the group; null when there is none."""
    total = None
    for c in cols:
        part = F.coalesce(F.sum(c), F.lit(0.0))
        total = part if total is None else total + part
    anything = F.lit(False)
    for c in cols:
        anything = anything | (F.count(c) > 0)
    return F.when(anything, total)


def grid_local_day_energy(grid: DataFrame) -> DataFrame:
    """Energy per US Pacific operating day from a current hourly grid (one row per UTC hour).

    An hour belongs to the operating day in which it starts: the Pacific date
    one second before its UTC end, so the hour ending at local midnight closes
    the previous day.  A day has 23, 24 or 25 hours at clock changes;
    ``expected_hours`` states which and ``complete`` tells whether all are
    present.  Hourly megawatt means sum to megawatt-hours; solar and wind add
    their three hubs, and absent values are skipped (a measure with no value
    in the day is null).  One map-side-combined aggregation on the day.
    """
    day = F.to_date(to_pacific(F.timestamp_add("SECOND", F.lit(-1), F.col("INTERVAL_END_GMT"))))
    out = grid.where(F.col("INTERVAL_END_GMT").isNotNull()).groupBy(day.alias("opr_day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("LOAD").alias("load_mwh"),
        _sum_present("SOLAR_SP15", "SOLAR_NP15", "SOLAR_ZP26").alias("solar_mwh"),
        _sum_present("WIND_SP15", "WIND_NP15", "WIND_ZP26").alias("wind_mwh"),
        F.sum("IMP_HOURLY_AVG").alias("import_mwh"),
        F.sum("EXP_HOURLY_AVG").alias("export_mwh"))
    expected = pacific_day_hours(F.col("opr_day"))
    return out.select("opr_day", "hours", expected.alias("expected_hours"),
                      (F.col("hours") == expected).alias("complete"),
                      "load_mwh", "solar_mwh", "wind_mwh", "import_mwh", "export_mwh")


def _all_rows(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame, cols) -> DataFrame:
    def pick(df, name):
        return df.select(F.lit(name).alias("table_name"), *[
            F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols])
    return pick(load_rows, "load_rows").unionByName(pick(gen_rows, "gen_rows")).unionByName(
        pick(trans_rows, "trans_rows"))


def interval_alignment_check(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Records whose interval length or end alignment does not fit the feed's step."""
    rows = _all_rows(load_rows, gen_rows, trans_rows,
                     ["payload_id", "record_pos", "INTERVAL_START_GMT", "INTERVAL_END_GMT"])
    step = F.when(F.col("table_name") == "trans_rows", F.lit(5)).otherwise(F.lit(60)).cast("long")
    typed = rows.select("table_name", "payload_id", "record_pos", step.alias("step"),
                        instants_once(s="INTERVAL_START_GMT", e="INTERVAL_END_GMT"))
    typed = typed.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    minutes = ((F.col("e") - F.col("s")) / F.lit(MICROS_PER_MINUTE)).cast("int")
    aligned = F.pmod(F.col("e"), F.col("step") * F.lit(MICROS_PER_MINUTE)) == 0
    return typed.select("table_name", "payload_id", "record_pos", minutes.alias("minutes"),
                        aligned.alias("aligned"), "step").where(
        (F.col("minutes") != F.col("step")) | ~F.col("aligned")
        | ((F.col("e") - F.col("s")) % F.lit(MICROS_PER_MINUTE) != 0)).drop("step")


def hub_monthly_generation(gen_rows: DataFrame) -> DataFrame:
    """Monthly energy and peak hour per generation series (Pacific month), from current values."""
    cur = current_series_values(None, gen_rows, None, GENERATION_SERIES)
    month = F.date_format(to_pacific("INTERVAL_END_GMT"), "yyyy-MM")
    peak = F.max_by(F.struct(F.col("value"), F.col("INTERVAL_END_GMT")),
                    F.when(F.col("value").isNotNull(),
                           F.struct(F.col("value"), F.lit(0) - ntz_micros("INTERVAL_END_GMT"))))
    return cur.groupBy("series", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("value").alias("energy_mwh"), F.max("value").alias("peak_mw"),
        peak.alias("_peak"),
    ).select("series", "month", "hours", "energy_mwh", "peak_mw", F.col("_peak.INTERVAL_END_GMT").alias("peak_end"))


def diurnal_profile(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Mean of each series by Pacific month and Pacific hour of day, over current values."""
    cur = current_series_values(load_rows, gen_rows, trans_rows).where(F.col("value").isNotNull())
    local = to_pacific("INTERVAL_END_GMT")
    return cur.groupBy("series", F.date_format(local, "yyyy-MM").alias("month"),
                       F.hour(local).alias("local_hour")).agg(
        F.avg("value").alias("mean_mw"), F.count(F.lit(1)).alias("n"))


def interchange_reconciliation(trans_rows: DataFrame) -> DataFrame:
    """Per measure code and five-minute end: system total vs the sum over individual ties."""
    # A record belongs to a series only if no part of its key is missing.
    rows = trans_rows.where(F.col("DATA_ITEM").isin(*INTERCHANGE_ITEMS) & F.col("RESOURCE_NAME").isNotNull()
                            & F.col("MARKET_RUN_ID").isNotNull() & F.col("INTERVAL_END_GMT").isNotNull())
    cur = latest_records(rows, list(SERIES_KEY), ["VALUE"])
    typed = cur.select("RESOURCE_NAME", "DATA_ITEM", parse_instant("INTERVAL_END_GMT").alias("INTERVAL_END_GMT"),
                       parse_number_lenient("VALUE").alias("v")).where(F.col("INTERVAL_END_GMT").isNotNull())
    is_total = F.col("RESOURCE_NAME") == TOTALS_RESOURCE
    out = typed.groupBy("DATA_ITEM", "INTERVAL_END_GMT").agg(
        F.max(F.when(is_total, F.col("v"))).alias("total"),
        F.sum(F.when(~is_total, F.col("v"))).alias("ties_sum"),
        F.count(F.when(~is_total, F.lit(1))).alias("ties"))
    return out.withColumn("diff", F.col("total") - F.col("ties_sum"))


def _broadcast_if_few(per_series: DataFrame, most: int = 1_000_000) -> DataFrame:
    """One row per series, stored and counted; broadcast unless there are too many, as one series can hold most values."""
    stored = materialize(per_series)
    return F.broadcast(stored) if stored.count() <= most else stored


def flag_outlier_values(trans_rows: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Current numeric values more than ``threshold`` median absolute deviations from their series median."""
    group = ["RESOURCE_NAME", "DATA_ITEM", "MARKET_RUN_ID"]
    rows = by_series_and_day(trans_rows.where(F.col("INTERVAL_END_GMT").isNotNull()), group)
    cur = latest_records(rows, [*group, "_day", "INTERVAL_END_GMT"], ["VALUE"])
    vals = materialize(
        cur.select(*SERIES_KEY, parse_number_lenient("VALUE").alias("value")).where(F.col("value").isNotNull()))
    med = _broadcast_if_few(exact_medians(vals, group, "value", "median"))
    with_med = materialize(
        join_null_safe(vals, med, group).withColumn("dev", F.abs(F.col("value") - F.col("median"))))
    mad = _broadcast_if_few(exact_medians(with_med, group, "dev", "mad"))
    scored = join_null_safe(with_med, mad, group)
    return scored.where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad"))).select(
        *SERIES_KEY, "value", "median", "mad", (F.col("dev") / F.col("mad")).alias("score"))


def approx_value_quantiles(trans_rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50 and p95 per resource, code and UTC month (rank error about 1/accuracy of n)."""
    rows = trans_rows.select("RESOURCE_NAME", "DATA_ITEM", parse_instant("INTERVAL_END_GMT").alias("t"),
                             parse_number_lenient("VALUE").alias("v")).where(
        F.col("t").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return rows.groupBy("RESOURCE_NAME", "DATA_ITEM", F.date_format("t", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "RESOURCE_NAME", "DATA_ITEM", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_daily_resources(trans_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: rows, and HyperLogLog counts of distinct resources and interval ends."""
    rows = trans_rows.select("RESOURCE_NAME", "INTERVAL_END_GMT", parse_instant("INTERVAL_END_GMT").alias("t")) \
        .where(F.col("t").isNotNull())
    out = rows.groupBy(F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("RESOURCE_NAME", rsd).alias("resources"),
        F.approx_count_distinct("INTERVAL_END_GMT", rsd).alias("intervals"))
    return out.select("day", "rows", F.least("resources", "rows").alias("resources"),
                      F.least("intervals", "rows").alias("intervals"))


def approx_top_resources(trans_rows: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Resources delivering at least ``threshold`` of all interchange records, with their share.

    Counts per resource combine map-side, so even a resource holding a third
    of all rows costs one partial count per task; the total comes from the
    same small per-resource table.
    """
    counts = trans_rows.groupBy("RESOURCE_NAME").agg(F.count(F.lit(1)).alias("rows"))
    # The total is a scalar subquery: computed once, handed to every task as a constant.
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("RESOURCE_NAME", "rows", (F.col("rows") / total).alias("share")).where(
        F.col("share") >= threshold)


def series_catalog(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Every series key of the staged tables with row counts, time span and value health."""
    cols = ["RESOURCE_NAME", "TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM", "MARKET_RUN_ID",
            "INTERVAL_END_GMT", "VALUE"]
    rows = _all_rows(load_rows, gen_rows, trans_rows, cols)
    key = ["table_name", "RESOURCE_NAME", "TRADING_HUB", "RENEWABLE_TYPE", "DATA_ITEM", "MARKET_RUN_ID"]
    status = number_status("VALUE")
    end = parse_instant("INTERVAL_END_GMT")
    return rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("INTERVAL_END_GMT").alias("distinct_intervals"),
        F.min(end).alias("first_end"), F.max(end).alias("last_end"),
        F.count(F.when(status == "missing", F.lit(1))).alias("null_values"),
        F.count(F.when(status == "malformed", F.lit(1))).alias("bad_values"))


def opr_date_consistency(load_rows: DataFrame, gen_rows: DataFrame) -> DataFrame:
    """Hourly records whose OPR_DATE or INTERVAL_NUM disagrees with their Pacific interval start."""
    cols = ["payload_id", "record_pos", "OPR_DATE", "INTERVAL_NUM", "INTERVAL_START_GMT"]
    pick = lambda df, n: df.select(F.lit(n).alias("table_name"), *cols)
    rows = pick(load_rows, "load_rows").unionByName(pick(gen_rows, "gen_rows"))
    start = parse_instant("INTERVAL_START_GMT")
    typed = rows.withColumn("_s", start).where(
        F.col("_s").isNotNull() & F.col("OPR_DATE").isNotNull() & F.col("INTERVAL_NUM").isNotNull())
    local_day = F.to_date(to_pacific("_s"))
    midnight_utc = F.convert_timezone(F.lit(PACIFIC_ZONE), F.lit("UTC"), local_day.cast("timestamp_ntz"))
    expected_num = (F.floor(F.timestamp_diff("MINUTE", midnight_utc, F.col("_s")) / 60) + 1).cast("int")
    out = typed.select("table_name", "payload_id", "record_pos", "OPR_DATE", "INTERVAL_NUM",
                       local_day.alias("expected_opr_date"), expected_num.alias("expected_interval_num"))
    return out.where((F.col("OPR_DATE") != F.date_format("expected_opr_date", "yyyy-MM-dd"))
                     | (F.col("INTERVAL_NUM") != F.col("expected_interval_num").cast("string")))


# Reasons a staged record fails validation, in the order they are checked.
VALIDATION_REASONS = ("null_time", "bad_time", "bad_value", "missing_value", "bad_interval_num")


def validation_reason(c_end: str = "INTERVAL_END_GMT", c_value: str = "VALUE", c_num: str = "INTERVAL_NUM") -> Column:
    """The first failed check of a staged record, or null when it is valid."""
    end, value, num = F.col(c_end), F.col(c_value), F.col(c_num)
    good_num = num.rlike(r"^[0-9]+$") & (num.try_cast("int") >= 1) & (num.try_cast("int") <= 300)
    return (F.when(end.isNull(), F.lit("null_time"))
            .when(instant_micros(end).isNull(), F.lit("bad_time"))
            .when(~is_missing_token(value) & ~is_numeric_text(value), F.lit("bad_value"))
            .when(is_missing_token(value), F.lit("missing_value"))
            .when(num.isNull() | ~good_num, F.lit("bad_interval_num")))


def validate_rows(rows: DataFrame, table_name: str) -> DataFrame:
    """The rows of one staged table with ``table_name`` and ``reason`` (null when valid)."""
    return rows.withColumn("table_name", F.lit(table_name)).withColumn("reason", validation_reason())


def grid_series_completeness(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Per named series and UTC day with any delivery: distinct valid interval ends against the day's slots.

    A UTC day has 24 hourly slots (load, generation) or 288 five-minute slots
    (interchange).  Repeats and revisions count once.
    """
    rows = named_series_rows(load_rows, gen_rows, trans_rows)
    ends = rows.select("series", instant_micros("INTERVAL_END_GMT").alias("m")).where(F.col("m").isNotNull())
    per_day = ends.groupBy("series", F.to_date(ntz_from_micros("m")).alias("day")).agg(
        F.count_distinct("m").alias("delivered"))
    expected = (F.lit(24 * 60) / step_minutes(F.col("series"))).cast("bigint")
    return per_day.select("series", "day", "delivered", expected.alias("expected"),
                          (expected - F.col("delivered")).alias("missing"),
                          (F.col("delivered") >= expected).alias("complete"))


def stale_series(load_rows: DataFrame, gen_rows: DataFrame, trans_rows: DataFrame) -> DataFrame:
    """Per named series: its latest valid interval end and how far it lags its own table.

    A series whose latest end is hours behind the latest end of the other
    named series of the same table points at a feed that stopped
    delivering.  One aggregation per series (combined map-side); the
    per-table maximum is a window over that table of a few rows.
    """
    rows = named_series_rows(load_rows, gen_rows, trans_rows).select(
        "source_table", "series", instant_micros("INTERVAL_END_GMT").alias("m")).where(F.col("m").isNotNull())
    per = rows.groupBy("source_table", "series").agg(F.max("m").alias("_last"), F.count(F.lit(1)).alias("rows"))
    table_last = F.max("_last").over(Window.partitionBy("source_table"))
    return per.select(
        "source_table", "series", ntz_from_micros("_last").alias("latest_end"),
        ntz_from_micros(table_last).alias("table_latest_end"),
        ((table_last - F.col("_last")) / F.lit(float(MICROS_PER_HOUR))).alias("lag_hours"), "rows")
