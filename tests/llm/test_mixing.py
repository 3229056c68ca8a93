import pytest
from pyspark.sql import functions as F

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import mixing


def poured(sizes, weights, total, epochs):
    """Targets by clamping one round at a time."""
    targets, left = {}, dict(weights)
    while left:
        level = (total - sum(targets.values())) / sum(left.values())
        full = [s for s in left if left[s] * level > sizes[s] * epochs]
        if not full:
            return targets | {s: w * level for s, w in left.items()}
        for s in full:
            targets[s] = sizes[s] * epochs
            del left[s]
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    draws = [(k, "x " * (1 + k * 7919 % 90), "en", [None, "a", "b", "c", "d"][min(4, k % 11)]) for k in range(900)]
    docs = mixing.sized(documents(spark, draws))
    return docs, mixing.mix_sources(docs, mixing.ranked_weights(docs)).toPandas()


def test_targets_equal_plain_water_filling(mix):
    rows = mix[1].assign(source=mix[1].source.fillna("~"))
    sizes = rows.groupby("source")["size"].sum().to_dict()
    wanted = poured(sizes, {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, "~": 2.0}, 1.5 * sum(sizes.values()), 2.0)
    assert rows.groupby("source").target.max().to_dict() == pytest.approx(wanted)
    assert rows.groupby("source").taken.sum().to_dict() == pytest.approx(wanted, rel=0.001)
    assert (rows.taken <= 2 * rows["size"]).all()


def test_reruns_agree_and_seeds_differ(mix):
    docs, first = mix
    weights = mixing.ranked_weights(docs)
    order = lambda df: df.sort_values("doc_id").reset_index(drop=True)
    assert order(mixing.mix_sources(docs.repartition(5), weights).toPandas()).equals(order(first))
    assert not order(mixing.mix_sources(docs, weights, seed=1).toPandas()).equals(order(first))


def test_short_documents_fill_the_gap_of_a_long_one(spark):
    # Each source has one document of 30,000 words that may or may not fit, and 400 short ones.
    sizes = [(1000 * s + k, f"s{s:02}", 30_000 if k == 0 else 50 + k * 7919 % 200) for s in range(12) for k in range(401)]
    docs = spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint")
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0))
    rows = mixing.mix_sources(docs, weights, total_share=0.5).toPandas()
    for _, own in rows.groupby("source"):
        missing = own.target.max() - own.taken.sum()
        assert 0 <= missing < own[own.repeats == 0]["size"].min()


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, ODD).withColumns({"size": F.lit("own"), "row": F.lit(1), "times": F.lit(None)})
    found = mixing.mixed_rows(docs)
    assert found.columns == docs.columns and {r["size"] for r in found.collect()} == {"own"}
    assert mixing.mixed_rows(documents(spark, [])).count() == 0


def test_the_mix_repeats_documents(spark):
    docs = documents(spark, [(k, " ".join(prose(k, 20)), "en", "ab"[k % 2]) for k in range(40)])
    counts = mixing.mixed_rows(docs).groupBy("source", "doc_id").count().toPandas()
    # 800 words in all; the mix has 1200: 800 of "a", which is all it may give, and 400 of "b".
    assert counts.groupby("source")["count"].agg(["sum", "min", "max"]).values.tolist() == [[40, 2, 2], [20, 1, 1]]
