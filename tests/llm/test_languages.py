import random

import numpy as np
import pytest

from tests.llm.tables import ODD, documents
from wattgrid.llm import languages

# Made-up words of three languages, one in another script.
WORDS = {
    "aa": "the then with shing thor ering ought thand whish".split(),
    "bb": "que ción llez aron ñoza doque rrido ción esque".split(),
    "cc": "это что как для пред ность ание ского при".split(),
}


def text(lang, n, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text(lang, 30, k), lang, "web") for lang in WORDS for k in range(30)]
    return languages.learn(documents(spark, rows + [(1, None, "aa", "web"), (2, "x", None, "web")]))


def best_by_trying(scores, penalty):
    """The best labelling among all of them."""
    n, k = scores.shape
    paths = np.indices((k,) * n).reshape(n, -1).T
    total = scores[np.arange(n), paths].sum(axis=1) - penalty * (np.diff(paths, axis=1) != 0).sum(axis=1)
    return total.max()


def test_the_path_is_the_best_of_all_labellings():
    draw = np.random.default_rng(1)
    for _ in range(100):
        scores = draw.normal(size=(draw.integers(1, 8), 3)) * 3
        path = languages.best_path(scores, penalty=2.0)
        got = scores[np.arange(len(path)), path].sum() - 2.0 * np.count_nonzero(np.diff(path))
        assert got == pytest.approx(best_by_trying(scores, 2.0))


def test_held_out_texts_and_mixed_texts(spark, model):
    rows = [(k, text(lang, 12, 1000 + k), lang, "web") for lang in WORDS for k in range(50)]
    found = languages.with_languages(documents(spark, rows), model).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    mixed = text("aa", 40, 5) + " " + text("bb", 20, 6) + " " + text("cc", 15, 7)
    row = languages.with_languages(documents(spark, [(1, mixed)]), model).first()
    assert row["lang_pred"] == "aa" and 0.3 < row["score"] < 0.7
    assert [s["lang"] for s in row["spans"]] == ["aa", "bb", "cc"]
    assert np.abs(np.subtract([s["words"] for s in row["spans"]], [40, 20, 15])).max() <= 2


def test_odd_rows_and_an_empty_table(spark, model):
    found = languages.with_languages(documents(spark, ODD), model).collect()
    assert len(found) == len(ODD)
    for r in found:
        has_letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] != "und") == has_letters and 0 <= r["score"] <= 1
    assert languages.with_languages(documents(spark, []), model).count() == 0
    nothing = languages.learn(documents(spark, []))
    assert {r["lang_pred"] for r in languages.with_languages(documents(spark, ODD), nothing).collect()} == {"und"}


def test_digits_and_symbols_are_no_letters(spark, model):
    texts = ["5 × 4", "÷", "฿ 100", "٣ ٤", "१२", "…", "ª", "5 × a"]
    found = languages.with_languages(documents(spark, list(enumerate(texts))), model).collect()
    assert {r["text"] for r in found if r["lang_pred"] != "und"} == {"ª", "5 × a"}


def test_nothing_is_learned_from_held_out_documents(spark, tmp_path):
    rows = [(k, text(lang, 20, k), lang, "web") for i, lang in enumerate(WORDS) for k in range(100 * i, 100 * i + 60)]
    found = []
    for name, label in (("right", "lang"), ("wrong", "CASE WHEN held THEN 'zz' ELSE lang END")):
        docs = documents(spark, rows).withColumn("held", languages.is_held_out())
        docs.selectExpr("doc_id", "text", f"{label} AS lang", "source").write.parquet(str(tmp_path / name / "documents.parquet"))
        found.append({r["doc_id"]: tuple(r) for r in languages.identify_document_languages(spark, str(tmp_path / name)).collect()})
    assert found[0] == found[1] and {r[1] for r in found[0].values()} == {True, False}
    assert np.mean([found[0][k][2] == lang for k, _, lang, _ in rows]) > 0.98
