"""Training rows against a replay of all fetches in plain Python; all rows are made up."""

import datetime as dt
import random

from tests.test_restarts import ROWS
from wattgrid.plans.training import forecast_training_table

HOUR = dt.timedelta(hours=1)


def test_training_rows_see_only_what_had_arrived(spark):
    draw, rows, start = random.Random(6), [], dt.datetime(2024, 1, 20)
    for i in range(1500):
        end = start + HOUR * draw.randrange(24 * 45)
        fetched = end + HOUR * draw.choice([-30, 0, 1, 2, 30, 200, 400])
        rows += [(draw.randrange(50), i, fetched, "CA ISO-TAC", None, None, "I", None, None, None, end.isoformat() + "-00:00", "R",
                  draw.choice([str(i), str(i), "", None, "junk"]))] * draw.choice([1, 1, 2])
    load = spark.createDataFrame(rows, ROWS)

    def known(moment):
        """The number each interval had at the moment."""
        found = {}
        for r in sorted(set(rows), key=lambda r: (r[2], r[0], r[1])):
            if r[2] <= moment:
                found[dt.datetime.fromisoformat(r[10]).replace(tzinfo=None)] = float(r[12]) if (r[12] or "").isdigit() else None
        return {end: value for end, value in found.items() if value is not None}

    wanted = {}
    for end, target in known(dt.datetime(2100, 1, 1)).items():
        issued = end - 24 * HOUR
        then = {e: v for e, v in known(issued).items() if e <= issued}
        latest = max(then, default=None)
        same = max((e for e in then if (end - e).seconds == 0), default=None)
        wanted[end] = ("LOAD", end, issued, target, latest, then.get(latest), same, then.get(same), then.get(end - 168 * HOUR))
    found = forecast_training_table(load, load.limit(0), load.limit(0)).collect()
    assert {r["INTERVAL_END_GMT"]: tuple(r) for r in found} == wanted and len(found) == len(wanted) > 300
    assert sum(r["week_ago_value"] is not None for r in found) > 30
