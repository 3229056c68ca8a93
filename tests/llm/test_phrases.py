"""Phrases against plain counting; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.tables import ODD, documents
from wattgrid.llm import phrases


def made_up(seed, n):
    draw = random.Random(seed)
    words = ["new", "York", "City", "hall", "the", "a", "Ä", "x\x00y", "ne", "w"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "!"])
                           for _ in range(draw.randrange(40)))
    return [(i, text() + "new york city hall " * draw.randrange(3), draw.choice(["en", "de", None]), "web") for i in range(n)]


def by_counting(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


# With 9 bits most phrases share their fingerprint with others.
@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_equal_plain_counting(spark, monkeypatch, bits):
    rows = made_up(1, 150) + [(i, t, lang, s) for i, t, lang, s in ODD if i != 5]
    found = phrases.collocations(documents(spark, rows), least=5, top=40, bits=bits).collect()
    wanted = by_counting(rows, 5, 40)
    assert len(wanted) > 60 and sorted(tuple(r) for r in found) == wanted


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    text = b"one two three four five. six seven, eight nine ten eleven"
    parts = list(phrases._parts(text))
    assert parts == [b"one two three four five", b" six seven", b" eight nine ten eleven"]


def test_hashes_do_not_depend_on_the_place():
    import numpy as np
    values = np.array([5, 6, 7, 1, 5, 6, 7, 5, 6], np.uint64)
    a, b, c = phrases.polynomial_hashes(values, np.array([0, 4, 7]), np.array([3, 7, 9]))
    assert a == b != c


def test_tables_without_words(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
    assert phrases.collocations(documents(spark, [(1, None), (2, " .. ")]), least=1).count() == 0
    clashing = documents(spark, [(1, "a b a b")]).selectExpr("*", "1 as phrase", "2 as times", "3 as fingerprint")
    assert [r["phrase"] for r in phrases.collocations(clashing, least=2).collect()] == ["a b"]
