"""Encoding and decoding against the tokenizers library; all texts are made up."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_library(path, text):
    library = bpe._library(path)
    ids = library.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


TEXTS = st.one_of(st.text(max_size=60), st.text(alphabet=" \n\t'stvelmrdSΣσİÉé̈가각가१²5_-!\x1c\x85　\U0001f600֋Ɤ<|>", max_size=60),
                  st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", "Été", "don't", " ", "ing", "the", "TH"]), max_size=12).map("".join))


@settings(max_examples=1500, deadline=None)
@given(text=TEXTS)
def test_texts_are_encoded_as_by_the_library(path, text):
    encoder = bpe._encoder(path)
    ids = encoder.encode(text)
    assert (ids, encoder.decode(ids)) == by_library(path, text)


@settings(max_examples=300, deadline=None)
@given(word=st.text(alphabet="abehinorst", min_size=1, max_size=120))
def test_long_words_are_merged_like_short_ones(path, word):
    encoder = bpe._encoder(path)
    signs, bounds = word + encoder.end, [*range(len(word)), len(word) + len(encoder.end)]
    assert encoder._merged_long(signs, list(bounds)) == encoder._merged_short(signs, list(bounds))


def test_long_texts_and_full_memory(path, monkeypatch):
    text = " ".join(prose(1, 3000)) + "<|endoftext|>" + "漢字" * 2000 + "!" * 5000 + " end"
    monkeypatch.setattr(bpe, "PART_CHARS", 50)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 20)
    assert bpe.WordEncoder(path).encode(text) == by_library(path, text)[0]


def test_odd_rows(spark, path, monkeypatch):
    found = bpe.encoded_texts(documents(spark, ODD), path).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([tuple(r) for r in found], key=key) == sorted([(r[0], *by_library(path, r[1] or "")) for r in ODD], key=key)
    assert bpe.encoded_texts(documents(spark, []), path).count() == 0


def test_digests_of_documents(spark, path, tmp_path):
    documents(spark, [(1, "Two words"), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in bpe.encode_documents(spark, str(tmp_path)).collect()}
    for doc, text in ((1, "Two words"), (2, "")):
        ids, decoded = by_library(path, text)
        assert found[doc] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
