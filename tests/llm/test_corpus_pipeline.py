from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import ODD, documents, prose
from wattgrid.session import materialize


def saved(spark, folder, rows):
    item = " ".join(prose("item", 40))
    docs = documents(spark, rows).withColumns({"score": F.lit("own"), "size": F.lit(1.5), "_id": F.lit(None).cast("int")})
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(folder / "benchmark.parquet"))
    return docs, item


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    texts = [" ".join(prose(k, 150)) for k in range(60)]
    rows = [(100 + k, t, "en", "ab"[k % 2]) for k, t in enumerate(texts)]
    rows += [(500, texts[0] + " end", "en", "a"), (501, " ".join(prose(999, 90) + prose("item", 40)), "en", "a")]
    docs, _ = saved(spark, tmp_path, rows + ODD)
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs_after = materialize(stage(spark, docs, str(tmp_path)))
        assert docs_after.columns == docs.columns
        assert {r["score"] for r in docs_after.select("score").distinct().collect()} == {"own"}
        docs = docs_after
        left.append({r["doc_id"] for r in docs.collect()})
    whole = {100 + k for k in range(60)}
    assert whole | {500, 501} <= left[0] and not {1, 2, 3, 4} & left[0]
    assert whole | {501} <= left[1] and 500 not in left[1]
    assert whole <= left[2] and 501 not in left[2]
    assert left[3] <= left[2] and docs.count() > len(left[3])
    placed = corpus_pipeline.assign_shards(spark, docs, str(tmp_path))
    assert placed.count() == docs.count() and placed.where(~F.col("shard").between(0, 39)).count() == 0


def test_texts_in_languages_that_were_not_learned_go(spark, tmp_path):
    rows = [(k, " ".join(prose(k, 300)), "en", "a") for k in range(60)]
    others = ["Сегодня утром мы пошли на рынок и купили свежие овощи для супа.", "今天早上我们去市场买了新鲜的蔬菜做汤。",
              "Questa mattina siamo andati al mercato e abbiamo comprato verdure fresche per la zuppa della nonna."]
    docs = documents(spark, rows + [(100 + k, text, None, "a") for k, text in enumerate(others)])
    kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_an_empty_table_passes_through(spark, tmp_path):
    saved(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
