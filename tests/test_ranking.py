"""Exact medians and positions against brute force on small built tables."""

import random
import statistics

from pyspark.sql import functions as F

from wattgrid.operators import ranking
from wattgrid.operators.ranking import exact_medians, global_positions, weighted_positions


def _brute(rows):
    groups = {}
    for g1, g2, v in rows:
        if v is not None:
            groups.setdefault((g1, g2), []).append(v)
    return {k: statistics.median(vs) for k, vs in groups.items()}


def _medians(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g1 string, g2 string, v double")
    out = exact_medians(df, ["g1", "g2"], "v", "m", accuracy=accuracy).collect()
    return {(r["g1"], r["g2"]): r["m"] for r in out}


def test_exact_medians_small_groups_with_nulls_and_ties(spark):
    rows = [("a", "x", 1.0), ("a", "x", 3.0), ("a", "x", 2.0), ("a", "x", 2.0),
            ("a", None, 5.0), ("a", None, None), (None, None, 7.0), (None, None, 9.0),
            ("b", "y", -1.5), ("b", "y", None), ("c", "z", None)]
    assert _medians(spark, rows, accuracy=10_000) == _brute(rows)


def test_exact_medians_sketch_path_with_hot_group_and_heavy_ties(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group a third of the rows, most of them the same value.
    rows += [("hot", "k", 0.0)] * 3000 + [("hot", "k", rnd.uniform(-5, 5)) for _ in range(1000)]
    rows += [("wide", "k", rnd.gauss(100, 30)) for _ in range(4001)]
    rows += [("even", "k", float(rnd.randint(0, 40))) for _ in range(3000)]
    rows += [(None, "k", rnd.uniform(0, 1)) for _ in range(555)]
    rows += [("tiny", None, 4.0)]
    rnd.shuffle(rows)
    got = _medians(spark, rows, accuracy=100)
    want = _brute(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9, k


def test_exact_medians_of_values_of_any_size(spark):
    rnd = random.Random(3)
    numbers = [0.0, -0.0, 1e-310, 1e290, 1.7e308, float("inf")] + [rnd.choice([1, -1]) * 10 ** rnd.uniform(-300, 300) for _ in range(500)]
    near = [1 + k * 2.0 ** -52 for k in range(300)] + [1 - k * 2.0 ** -53 for k in range(300)]
    rows = [("any", "k", v) for v in numbers] + [("near", "k", v) for v in near] + [("huge", "k", v) for v in (1e290, 1.1e290, 9.99e289)]
    for accuracy in (100, 10_000):
        assert _medians(spark, rows, accuracy) == _brute(rows)


def test_exact_medians_of_many_groups_sort_no_group(spark, monkeypatch):
    """Quantile sketches of many groups would have all rows sorted by group."""
    stored = []
    monkeypatch.setattr(ranking, "materialize", lambda df: stored.append(df) or df)
    df = spark.range(3_000).select((F.col("id") % 500).cast("string").alias("g"), F.col("id").cast("double").alias("v"))
    found = exact_medians(df, ["g"], "v", "m")
    assert stored and not any("ObjectHashAggregate" in x._jdf.queryExecution().executedPlan().toString() for x in stored)
    assert {int(r["g"]): r["m"] for r in found.collect()} == {g: g + 1250.0 for g in range(500)}


def test_positions_follow_order_and_weights(spark):
    df = spark.createDataFrame([(i % 7, float(i), i % 3 + 1) for i in range(500)], "g int, v double, w int")
    pos = global_positions(df, [F.col("g"), F.col("v")]).orderBy("pos").collect()
    assert [r["pos"] for r in pos] == list(range(1, 501))
    assert [(r["g"], r["v"]) for r in pos] == sorted((r["g"], r["v"]) for r in pos)
    ends = weighted_positions(df, [F.col("g"), F.col("v")], "w", "end").orderBy("end").collect()
    running = 0
    for r in ends:
        running += r["w"]
        assert r["end"] == running


def test_positions_stay_exact_when_rows_carry_wide_columns(spark):
    """Every row keeps its columns and gets one position, over many sort partitions."""
    from pyspark.sql import functions as F

    from wattgrid.operators.ranking import global_positions, weighted_positions

    n = 1_500_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.repeat(F.lit("x"), 40).alias("pad"))
    out = global_positions(df, [F.col("k")])
    got = out.agg(F.count(F.lit(1)), F.count_distinct("pos"), F.min("pos"), F.max("pos"),
                  F.sum(F.when(F.col("pos") != F.col("k") + 1, 1).otherwise(0)), F.min(F.length("pad"))).first()
    assert tuple(got) == (n, n, 1, n, 0, 40)
    ends = weighted_positions(df.limit(50_000).withColumn("w", F.lit(2)), [F.col("k")], "w")
    assert tuple(ends.agg(F.count(F.lit(1)), F.count_distinct("end"), F.max("end")).first()) == (50_000, 50_000, 100_000)
