from pyspark.sql import functions as F

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import sharding


def test_shards_are_nearly_equal_and_keep_equal_texts_together(spark):
    # A third of all rows are copies of one text; others come in pairs.
    rows = [(k, " ".join(prose(0 if k % 3 == 0 else 1 + k // 2, 40 if k % 3 == 0 else 5 + k // 2 % 60))) for k in range(3000)]
    placed = sharding.shard_by_tree(documents(spark, rows), 8).toPandas()
    assert sorted(placed.doc_id) == list(range(3000))
    assert (placed["size"] == placed.text.str.len() + 16).all()
    sizes = placed.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.15 * sizes.mean()
    light = placed[placed.doc_id % 3 != 0]
    assert (light.groupby("text").shard.nunique() == 1).mean() > 0.99


def test_copies_that_fit_into_a_shard_share_one(spark, tmp_path):
    # Groups of copies from a few rows to most of a shard, one larger than a shard, and single texts.
    rows, n = [], 0
    for group, copies in enumerate([700, 260, 180, 150, 120, 90, 60, 40, 20, 10, 5, 3, 2] + [1] * 1500):
        text = " ".join(prose(group, 12))
        rows += [(n + i, text) for i in range(copies)]
        n += copies
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    placed = sharding.shard_by_tree(spark.read.parquet(str(tmp_path / "documents.parquet")), 8).toPandas()
    sizes, groups = placed.groupby("shard")["size"].sum(), placed.groupby("text")
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    fitting = groups["size"].sum() <= sizes.mean()
    assert (~fitting).sum() == 1 and (groups.shard.nunique()[fitting] == 1).all()
    found = sharding.shard_documents(spark, str(tmp_path)).toPandas()
    assert sorted(found.doc_id) == list(range(n)) and set(found.law) == {"bytes"}
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)


def test_slots_have_no_gaps(spark):
    placed = sharding.shard_by_tree(documents(spark, ODD * 5), 4).withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    slots = sharding.with_slots(placed).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(r["slots"]) for r in slots) == 5 * len(ODD)
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in slots)


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, ODD).withColumns({"shard": F.lit("own"), "size": F.lit(None), "length": F.lit("own"), "_length": F.lit("own")})
    found = sharding.shard_by_tree(docs, 3)
    assert found.count() == len(ODD) and {r[c] for r in found.collect() for c in ("length", "_length")} == {"own"}
    assert {r["shard"] for r in found.collect()} <= {0, 1, 2}
    assert sharding.shard_by_tree(documents(spark, []), 3).count() == 0
