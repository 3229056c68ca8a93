"""The hourly grid on a small hand-made day around the autumn clock change (all rows made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattgrid.operators.joins import outer_join_many
from wattgrid.operators.series import GEN_JOIN_KEYS, parse_number
from wattgrid.plans import grid as G

RAW_COLS = ("payload_id bigint, record_pos int, fetched_at timestamp_ntz, RESOURCE_NAME string, "
            "TRADING_HUB string, RENEWABLE_TYPE string, DATA_ITEM string, OPR_DATE string, INTERVAL_NUM string, "
            "INTERVAL_START_GMT string, INTERVAL_END_GMT string, MARKET_RUN_ID string, VALUE string")
FETCH = dt.datetime(2019, 11, 4, 12, 0)


def t(hhmm):
    return None if hhmm is None else f"2019-11-03T{hhmm}:00-00:00"


def start_of(hhmm):
    if hhmm is None:
        return None
    h = int(hhmm[:2]) - 1
    return f"2019-11-03T{h:02d}:{hhmm[3:]}:00-00:00"


def raw(spark, rows):
    return spark.createDataFrame([(i, i, FETCH, *r) for i, r in enumerate(rows)], RAW_COLS)


def load_rows(spark, extra=()):
    rows = [("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("08:00"), "ACTUAL", "20000"),
            ("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("09:00"), "ACTUAL", "19500.5"),
            ("OTHER-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("09:00"), "ACTUAL", "oops"),
            ("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("11:00"), "ACTUAL", "19000")]
    return raw(spark, rows + list(extra))


def gen_rows(spark, extra=()):
    spec = [("NP15", "Solar", "1", "08:00", "0"), ("SP15", "Solar", "1", "08:00", "-3.5"),
            ("ZP26", "Solar", "2", "09:00", "1"), ("NP15", "Wind", "1", "08:00", "300"),
            ("NP15", "Wind", None, "09:00", "310"), ("SP15", "Wind", None, "09:00", "450"),
            ("ZP26", "Wind", "3", "10:00", "7"), ("OTHER", "Wind", "5", "12:00", "999"),
            ("NP15", "solar", "5", "12:00", "999")] + list(extra)
    return raw(spark, [(None, hub, kind, "GEN_MW", "2019-11-03", num, start_of(end), t(end), "ACTUAL", v)
                       for hub, kind, num, end, v in spec])


def trans_rows(spark):
    spec = [("ISO_TOT_IMP_MW", "08:00", "100"), ("ISO_TOT_IMP_MW", "08:05", "200"),
            ("ISO_TOT_IMP_MW", "08:55", "600"), ("ISO_TOT_IMP_MW", "09:00", "50"),
            ("ISO_TOT_IMP_MW", "09:05", None), ("ISO_TOT_IMP_MW", None, "999"),
            ("ISO_TOT_EXP_MW", "08:30", "40"), ("ISO_TOT_EXP_MW", "13:10", None)]
    return raw(spark, [("Caiso_Totals", None, None, item, "2019-11-03", None, None, t(end), "RTM", v)
                       for item, end, v in spec])


def ts(hhmm):
    return dt.datetime(2019, 11, 3, int(hhmm[:2]), int(hhmm[3:]))


EXPECTED = [
    (ts("08:00"), 300.0, None, 300.0, None, -3.5, 0.0, None, 40.0, 20000.0, ts("01:00")),
    (ts("09:00"), 50.0, 450.0, 310.0, None, None, None, 1.0, None, 19500.5, ts("01:00")),
    (ts("10:00"), None, None, None, 7.0, None, None, None, None, None, ts("02:00")),
    (ts("11:00"), None, None, None, None, None, None, None, None, 19000.0, ts("03:00")),
    (ts("13:00"), None, None, None, None, None, None, None, None, None, ts("05:00")),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_golden_hourly_grid(spark, session_zone, zone):
    session_zone(zone)
    grid = G.hourly_grid(load_rows(spark), gen_rows(spark), trans_rows(spark))
    assert tuple(grid.columns) == G.GRID_COLUMNS
    assert [tuple(r) for r in grid.collect()] == EXPECTED


def test_duplicates_multiply_rows(spark):
    dup_load = [("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("08:00"), "ACTUAL", "20000")]
    grid = G.hourly_grid(load_rows(spark, dup_load), gen_rows(spark, [("NP15", "Wind", "1", "08:00", "300")]),
                         trans_rows(spark))
    rows = grid.collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r[0] == ts("08:00")) == 4


def test_export_only_list_leaves_imports_empty(spark):
    grid = G.hourly_grid(load_rows(spark), gen_rows(spark), trans_rows(spark),
                         interchange_items=("ISO_TOT_EXP_MW", "ISO_TOT_EXP_MW"))
    rows = grid.collect()
    assert all(r["IMP_HOURLY_AVG"] is None for r in rows)
    assert [r[0] for r in rows] == [ts("08:00"), ts("09:00"), ts("10:00"), ts("11:00"), ts("13:00")]


def test_null_instants_match_each_other(spark):
    extra_load = [("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, None, "ACTUAL", "1"),
                  ("CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, None, "ACTUAL", "2")]
    grid = G.hourly_grid(load_rows(spark, extra_load), gen_rows(spark, [("SP15", "Wind", "7", None, "5")]),
                         trans_rows(spark))
    nulls = [r for r in grid.collect() if r[0] is None]
    assert sorted(r["LOAD"] for r in nulls) == [1.0, 2.0]
    assert all(r["WIND_SP15"] == 5.0 for r in nulls)
    assert grid.collect()[-1][0] is None  # nulls last


def test_grouped_hub_combination_equals_join_fold(spark):
    extra = [("NP15", "Solar", "1", "08:00", "4"), ("SP15", "Solar", None, "08:00", "2"),
             ("ZP26", "Solar", None, "08:00", "9")]
    gen = gen_rows(spark, extra)
    keys = list(GEN_JOIN_KEYS)
    frames = [gen.where((F.col("RENEWABLE_TYPE") == "Solar") & (F.col("TRADING_HUB") == h))
              .select(*keys, parse_number("VALUE").alias(h)) for h in ("NP15", "SP15", "ZP26")]
    folded = sorted(repr(tuple(r)) for r in outer_join_many(frames, keys).collect())
    grouped = sorted(repr(tuple(r)) for r in G.combine_hubs(gen).where(F.col("RENEWABLE_TYPE") == "Solar").collect())
    assert folded == grouped


def test_current_grid_takes_latest_fetch_and_is_unique(spark):
    later = dt.datetime(2019, 11, 10)
    revised = spark.createDataFrame(
        [(99, 0, later, "CA ISO-TAC", None, None, "SYS_LOAD", "2019-11-03", None, None, t("08:00"), "ACTUAL", "1")],
        RAW_COLS)
    grid = G.hourly_grid_current(load_rows(spark).unionByName(revised), gen_rows(spark), trans_rows(spark))
    rows = {r[0]: r for r in grid.collect()}
    assert len(rows) == grid.count()
    assert rows[ts("08:00")]["LOAD"] == 1.0


def test_fill_short_gaps_interpolates_inside_short_runs(spark):
    base = dt.datetime(2024, 1, 1)
    loads = [10.0, None, None, 40.0, None, None, None, None, 90.0]
    rows = [(base + dt.timedelta(hours=i), *([None] * 8), v, base) for i, v in enumerate(loads)]
    schema = ("INTERVAL_END_GMT timestamp_ntz, IMP_HOURLY_AVG double, WIND_SP15 double, WIND_NP15 double, "
              "WIND_ZP26 double, SOLAR_SP15 double, SOLAR_NP15 double, SOLAR_ZP26 double, EXP_HOURLY_AVG double, "
              "LOAD double, INTERVAL_END_PST timestamp_ntz")
    filled = G.fill_short_gaps(spark.createDataFrame(rows, schema), max_gap_hours=3, chunk_hours=5)
    got = [r["LOAD"] for r in filled.orderBy("INTERVAL_END_GMT").collect()]
    assert got == [10.0, 20.0, 30.0, 40.0, None, None, None, None, 90.0]
    assert [r["filled"] for r in filled.orderBy("INTERVAL_END_GMT").collect()] == [0, 1, 1, 0, 0, 0, 0, 0, 0]
