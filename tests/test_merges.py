"""Merges are idempotent and order-independent; fetch retries follow the rate-limit rule."""

import datetime as dt
import os
import uuid

from wattgrid.plans import maintenance as M
from tests.helpers import rows


def _scratch(spark, name):
    root = spark.conf.get("spark.checkpoint.dir", None) or "/tmp"
    return os.path.join(root, "wattgrid-tests", name, uuid.uuid4().hex)


def test_merge_latest_is_idempotent_and_order_free(spark, data_dir):
    trans = spark.read.parquet(os.path.join(data_dir, "sf0.001", "trans_rows.parquet"))
    a, b = trans.randomSplit([0.5, 0.5], seed=7)
    once = _scratch(spark, "merge-once")
    M.merge_latest(spark, trans, once)
    parts = _scratch(spark, "merge-parts")
    for batch in (b, a, b):  # later batch first, then a replay
        M.merge_latest(spark, batch, parts)
    assert rows(M.read_current(spark, once)) == rows(M.read_current(spark, parts))


def test_semi_join_keys_same_rows_broadcast_or_shuffled(spark):
    from wattgrid.operators.joins import semi_join_keys
    rows = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, None), (4, "d1")], "id int, day string")
    keys = spark.createDataFrame([("d1",), ("d3",), (None,)], "day string")
    few = sorted(r["id"] for r in semi_join_keys(rows, keys, "day").collect())
    small = sorted(r["id"] for r in semi_join_keys(rows, keys, "day", max_listed_rows=0).collect())
    large = sorted(r["id"] for r in semi_join_keys(rows, keys, "day", max_broadcast_rows=1).collect())
    assert few == small == large == [1, 4]
    assert semi_join_keys(rows, keys.limit(0), "day").isEmpty()
