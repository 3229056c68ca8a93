from pyspark.sql import functions as F

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import quality
from wattgrid.session import materialize


def verdicts(docs):
    return quality.judge(materialize(quality.with_statistics(docs))).collect()


def test_outliers_of_their_own_language_and_source_are_rejected(spark):
    rows = [(k, " ".join(prose(k, 100 + k)), "en", "web") for k in range(200)]
    # Another source in which symbols are usual.
    rows += [(1000 + k, " ".join(w + "###" for w in prose(k, 100 + k)), "en", "code") for k in range(100)]
    junk = [(2000 + k, " ".join(w + "$$$&&&" for w in prose(k, 120)), "en", "web") for k in range(40)]
    repeats = [(3000, "buy now " * 100, "en", "web"), (3001, " ".join(prose(1, 49)), "en", "web")]
    found = {r["doc_id"]: r for r in verdicts(documents(spark, rows + junk + repeats))}
    assert {i for i, r in found.items() if not r["kept"]} == {*range(2000, 2040), 3000, 3001}
    assert {i for i, r in found.items() if r["base_failed"]} == {3000, 3001}


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, ODD).withColumn("n_words", F.lit("own"))
    found = verdicts(docs)
    assert len(found) == len(ODD)
    assert [r["doc_id"] for r in found if r["kept"]] == [5]
    assert verdicts(documents(spark, [])) == []
