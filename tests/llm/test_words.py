import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wattgrid.llm.quality import text_statistics
from wattgrid.llm.words import blocks, shingle_sets, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="abAB \n\t\x0b#é　 |", max_size=60)), min_size=1, max_size=6)


def encoded(texts):
    return [None if t is None else t.encode() for t in texts]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_shingle_sets_have_the_right_sizes_and_overlaps(texts):
    def exact(text):
        found = WORD.findall(ascii_lower(text or ""))
        return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}

    sets, wanted = [set(s.tolist()) for s in shingle_sets(words(encoded(texts)))], [exact(t) for t in texts]
    assert [len(s) for s in sets] == [len(w) for w in wanted]
    for a, x in zip(sets, wanted, strict=True):
        for b, y in zip(sets, wanted, strict=True):
            assert len(a & b) == len(x & y)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_text_statistics_equal_a_plain_count(texts):
    def exact(text):
        found = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
        return [len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated)]

    assert text_statistics(encoded(texts)).tolist() == [exact(t) for t in texts]


def test_blocks_keep_every_text_whole():
    import pyarrow as pa

    texts = ["a" * n for n in (5, 0, 40, 3, 3)] + [None]
    found = list(blocks(pa.array(texts, pa.string()), 10))
    assert [t for _, b in found for t in b] == encoded(texts)
    assert [begin for begin, _ in found] == [0, 2, 3]
