import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.tables import ODD, documents
from wattgrid.llm import tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=" \n\tab.1é▁　 ​<s>/", max_size=80), size=st.integers(1, 20))
def test_pieces_have_as_many_tokens_as_the_whole_text(model_path, text, size):
    model = tokens._tokenizer(model_path)
    assert sum(len(model.encode(p)) for p in tokens.pieces(text, size)) == len(model.encode(text))


def test_counts_of_odd_rows(spark, model_path):
    model = tokens._tokenizer(model_path)
    found = tokens.with_token_counts(documents(spark, ODD), model_path, limit=5).collect()
    wanted = [(r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in ODD]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([tuple(r) for r in found], key=key) == sorted([(*w, w[2] > 5) for w in wanted], key=key)
    assert tokens.with_token_counts(documents(spark, []), model_path).count() == 0
