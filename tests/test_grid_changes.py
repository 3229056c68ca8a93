"""Changes between versions of the grid, refetch windows and empty batches; rows are made up or staged test tables."""

import datetime as dt
import os

from tests.helpers import rows
from tests.test_restarts import ROWS
from wattgrid import jobs
from wattgrid.operators.series import GRID_MEASURES
from wattgrid.plans import grid as G


def test_hubs_without_interval_ends_are_joined_alike(spark):
    none = [(p, 0, None, None, hub, kind, "I", day, None, None, None, "R", str(p)) for p, (hub, kind, day) in enumerate(
        [("NP15", "Solar", None)] * 3 + [("SP15", "Solar", None)] * 2 + [("ZP26", "Wind", None)] * 2 + [("SP15", "Wind", "d")])]
    gen = spark.createDataFrame(none, ROWS)
    assert rows(G.combine_endless_hubs(gen, parts=3)) == rows(G.combine_hubs(gen))
    assert G.combine_endless_hubs(gen).count() == 6 + 2 + 1


def test_decoding_leaves_the_session_as_it_was(spark, data_dir):
    before = spark.conf.getAll
    jobs.xml_records(spark, os.path.join(data_dir, "sf0.001")).count()
    assert {k: v for k, v in spark.conf.getAll.items() if "arrow" in k} == {k: v for k, v in before.items() if "arrow" in k}
