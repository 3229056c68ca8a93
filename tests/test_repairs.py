"""Name repair, estimates, closed gaps and the forecast's horizon; rows and services are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.test_restarts import ROWS, row
from wattgrid.operators.series import GRID_MEASURES
from wattgrid.plans import estimates, names
from wattgrid.plans.forecast import load_forecast_day_ahead
from wattgrid.plans.grid import KEY


def test_names_get_their_usual_spelling(spark, tmp_path):
    spellings = ["Area"] * 3 + ["AREA", " area ", " Area"] + ["b", "B"] + ["a  b", "a b"] + [" ", "", None] + ["É", "é", "é"]
    load = spark.createDataFrame([row(i, "2024-01-01T00:00:00-00:00", s) for i, s in enumerate(spellings)], ROWS)
    found = names.repair_series_names(spark, {"load_rows": load}, str(tmp_path / "first")).collect()
    assert {(r["column_name"], r["spelling"], r["preferred"], r["rows"]) for r in found} == {
        ("RESOURCE_NAME", s, p, 1) for s, p in (("AREA", "Area"), (" area ", "Area"), (" Area", "Area"), ("b", "B"), ("É", "é"))}
    repaired = spark.read.parquet(str(tmp_path / "first" / "load_rows"))
    right = {r["spelling"]: r["preferred"] for r in found}
    assert {r["record_pos"]: r["RESOURCE_NAME"] for r in repaired.collect()} == {i: right.get(s, s) for i, s in enumerate(spellings)}
    assert rows(repaired.drop("RESOURCE_NAME")) == rows(load.drop("RESOURCE_NAME"))
    assert names.repair_series_names(spark, {"load_rows": repaired}, str(tmp_path / "second")).count() == 0


def made_up_grid(spark, days, changed=None):
    """Daily patterns with noise and outages; ``changed`` is a day whose values are all others."""
    draw, out = np.random.default_rng(2), []
    for h in range(24 * days):
        noise, lost = draw.normal(size=len(GRID_MEASURES)), draw.random(len(GRID_MEASURES)) < 0.05
        values = [float(1000 + 200 * math.sin(h / 24 * 2 * math.pi + m) + 20 * noise[m] + (1e4 if h // 24 == changed else 0))
                  for m in range(len(GRID_MEASURES) - 1)] + [None]
        if 24 * 8 <= h < 24 * 12:
            values[0] = None
        out.append((dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), *[None if x else v for x, v in zip(lost, values)]))
    return spark.createDataFrame(out, f"{KEY} timestamp_ntz, " + ", ".join(f"{m} double" for m in GRID_MEASURES))


def test_estimates_are_good_and_blind_to_their_own_day(spark, tmp_path):
    grid = made_up_grid(spark, 30)
    found = estimates.estimate_missing_hours(spark, grid, str(tmp_path / "a"))
    known = {(r[KEY], r["measure"]): r["estimate"] for r in found.collect()}
    assert len(known) == 30 * 24 * 9
    assert {m for (_, m), v in known.items() if v is None} == {GRID_MEASURES[-1]}
    report = {r["measure"]: r for r in spark.read.parquet(str(tmp_path / "a" / "report")).collect()}
    assert len(report) == 8 and all(r["mean_error"] <= r["baseline_error"] * (1 + 1e-9) for r in report.values())
    assert sum(r["mean_error"] for r in report.values()) < sum(r["baseline_error"] for r in report.values())
    completed = spark.read.parquet(str(tmp_path / "a" / "grid")).collect()
    given = {r[KEY]: r for r in grid.collect()}
    for r in completed:
        assert all(r[m] == (known[r[KEY], m] if given[r[KEY]][m] is None else given[r[KEY]][m]) for m in GRID_MEASURES)
    for day in (0, 17):
        other = estimates.estimate_missing_hours(spark, made_up_grid(spark, 30, changed=day), str(tmp_path / f"b{day}"))
        same_day = other.where((F.dayofyear(KEY) == day + 1) & F.col("actual").isNotNull()).collect()
        assert len(same_day) > 150 and all(r["estimate"] == known[r[KEY], r["measure"]] for r in same_day)


def test_a_forecast_knows_nothing_of_the_last_day(spark, tmp_path):
    def forecast(late_value, name):
        load = []
        for h in range(500):
            end = dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
            value = 1000 + 100 * math.sin(h / 24 * 2 * math.pi) + random.Random(h).random() * 50
            # The 50 last hours are forecast; those just before them are not known a day ahead.
            load.append(row(h, end.isoformat() + "-00:00", value=str(late_value if 450 - 24 < h < 450 else value)))
        out = load_forecast_day_ahead(spark, spark.createDataFrame(load, ROWS), str(tmp_path / name))
        return out.orderBy(KEY).first()["forecast"]

    assert forecast(900, "a") == forecast(5000, "b")
