"""Representative days, least squares and renewable shares against plain Python; all values are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.operators import medoids
from wattgrid.operators.regression import least_squares
from wattgrid.operators.series import GRID_MEASURES
from wattgrid.plans import studies
from wattgrid.plans.grid import KEY, with_local_time

GRID = f"{KEY} timestamp_ntz, " + ", ".join(f"{m} double" for m in GRID_MEASURES)


@pytest.mark.parametrize("k", [1, 4])
def test_no_exchange_of_a_chosen_row_helps(spark, monkeypatch, k):
    # Small blocks and a small start, so that the passes over all rows have to do exchanges.
    monkeypatch.setattr(medoids, "BLOCK_ROWS", 25)
    monkeypatch.setattr(medoids, "START_ROWS", 8)
    data = np.random.default_rng(3).normal(size=(90, 5)) + np.repeat(np.arange(6), 15)[:, None] * 2
    data[7] = data[8]
    points = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)], "id int, profile array<double>")
    ids, chosen = medoids.choose_medoids(points, k)
    assert len(set(ids)) == k and np.allclose(chosen, data[ids])
    table = np.sqrt(((data[:, None] - data[None]) ** 2).sum(axis=2))
    cost = table[:, ids].min(axis=1).sum()
    for place in range(k):
        for other in range(len(data)):
            assert table[:, [*ids[:place], other, *ids[place + 1:]]].min(axis=1).sum() >= cost * (1 - 1e-6)
    assigned = medoids.assign_medoids(points, ids, chosen).collect()
    assert len(assigned) == len(data)
    for r in assigned:
        assert r["distance"] == pytest.approx(table[r["id"], ids].min())
        assert r["medoid"] == (r["id"] if r["id"] in ids else min(ids, key=lambda i: (table[r["id"], i], i)))


def hourly(spark, days, value=lambda day, hour, m: 100.0 + day + hour + m):
    first = dt.datetime(2024, 3, 8, 9)  # 01:00 on a Pacific day; clocks change two days later
    rows = [(first + dt.timedelta(hours=h), *[value(h // 24, h % 24, m) for m in range(len(GRID_MEASURES))])
            for h in range(24 * days)]
    return with_local_time(spark.createDataFrame(rows, GRID))


def test_representative_days_leave_out_clock_changes_and_gaps(spark):
    grid = hourly(spark, 8, lambda day, hour, m: None if (day, hour, m) == (4, 5, 8) else float(day % 3 * 50 + hour))
    found = {r["day"]: r for r in studies.representative_days(grid, k=3).collect()}
    # Not the 23-hour day of the clock change (10), the day with a gap (12) and the last, unfinished one (16).
    assert set(found) == {dt.date(2024, 3, d) for d in (8, 9, 11, 13, 14, 15)}
    assert sum(r["weight"] for r in found.values() if r["day"] == r["representative"]) == len(found)
    assert studies.representative_days(grid.limit(5)).count() == 0
    assert all(r["distance"] == 0 and r["weight"] == 1 for r in studies.representative_days(grid, k=20).collect())


def test_least_squares_also_with_dependent_features(spark):
    draw = np.random.default_rng(5)
    months = {
        "plain": draw.normal(size=(50, 3)) * [2e4, 300, 5] + [3e4, 10, 0],
        "sum": (lambda x: np.column_stack([x, x.sum(axis=1)]))(draw.normal(size=(40, 2)) * 1e3),
        "constant": np.column_stack([np.full(30, 1234.56), draw.normal(size=(30, 2))]),
        "nearly": (lambda x: np.column_stack([x, x[:, 0] + 1e-5 * draw.normal(size=30)]))(draw.normal(size=(30, 2)) * 1e3),
        "few": draw.normal(size=(2, 3)),
    }
    rows, wanted = [], {}
    for month, x in months.items():
        y = x @ [0.3, -1.0, 2.0] + 7 + draw.normal(size=len(x))
        rows += [(month, *map(float, r), float(t)) for r, t in zip(x, y, strict=True)]
        centred = x - x.mean(axis=0)
        best = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
        wanted[month] = (x, y, np.sqrt(np.mean((y - y.mean() - centred @ best) ** 2)))
    found = least_squares(spark.createDataFrame(rows, "g string, a double, b double, c double, y double"),
                          "g", ["a", "b", "c"], "y").collect()
    assert len(found) == len(months)
    for r in found:
        x, y, best = wanted[r["g"]]
        own = np.sqrt(np.mean((y - r["base"] - x @ [r["coef_a"], r["coef_b"], r["coef_c"]]) ** 2))
        assert r["rows"] == len(y)
        assert r["rmse"] == pytest.approx(own, rel=1e-6, abs=1e-6) and own == pytest.approx(best, rel=1e-6, abs=1e-6)


def test_interchange_response_leaves_out_short_months(spark):
    grid = hourly(spark, 3, lambda day, hour, m: float((hour * (m + 3)) % 11 + day))
    row, = studies.interchange_response(grid).collect()
    assert row["month"] == "2024-03" and row["hours"] == 72 and None not in tuple(row)
    assert studies.interchange_response(grid.limit(4)).count() == 0


def test_renewable_share_names_silent_hubs(spark):
    silent = [i for i, m in enumerate(GRID_MEASURES) if m.endswith("NP15")]
    grid = hourly(spark, 2, lambda day, hour, m: None if day == 1 and m in silent else 0.0 if m == 8 and day else 2.0)
    found = {r["day"]: r for r in studies.renewable_share_daily(grid).collect()}
    first, second = found[dt.date(2024, 3, 8)], found[dt.date(2024, 3, 9)]
    assert (first["renewable_mwh"], first["load_mwh"], first["share"], first["missing_hubs"]) == (24 * 12, 48, 6, [])
    assert (second["renewable_mwh"], second["share"], second["missing_hubs"]) == (24 * 8, None, ["NP15"])
    none = studies.renewable_share_daily(grid.select(KEY, *[F.lit(None).cast("double").alias(m) for m in GRID_MEASURES]))
    assert {tuple(r)[1:] for r in none.select("day", "renewable_mwh", "share").collect()} == {(None, None)}
